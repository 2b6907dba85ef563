"""Best-fit packing of tokenized documents into training sequences.

Documents are tokenized once and cut into pieces of at most one sequence. Only
the number of pieces of each length matters for packing, so the whole corpus
becomes one small bin-packing problem with at most as many different lengths
as a sequence has tokens. It is solved by bin completion on the driver, and
every piece then takes a place that the solution has for its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm import tokens
from reelkit.llm.numbering import number_within
from reelkit.session import scratch_dir

#: Steps of the search after its first packing. The best packing so far counts
#: when they are used up.
TRIES = 4000
#: Documents whose tokens a task holds at once.
TEXTS = 256

Counts = dict[int, int]
Filling = tuple[int, ...]


def _sums(pieces: Iterable[tuple[int, int]], most: int) -> Iterator[int]:
    """For the first 0, 1, 2, ... of the (length, number) pairs, the sums up to
    ``most`` that some of their pieces have, as the bits of a number."""
    within, sums = (1 << (most + 1)) - 1, 1
    yield sums
    for n, k in pieces:
        k, step = min(k, most // n), 1
        while k:
            step = min(step, k)
            sums |= sums << (n * step) & within
            k, step = k - step, step * 2
        yield sums


def fillings(counts: Counts, room: int) -> Iterator[Filling]:
    """All undominated ways to fill ``room``, made one at a time: least waste
    first, then those with a longer first piece. No filling at all is the empty one.

    A filling is dominated if a length that is left over could replace some of
    its pieces, or none, and waste less, or just as much but with fewer pieces;
    the pieces that it frees fit wherever it did. Such a length is longer than
    each piece that it replaces. Pieces are added from long to short, so a
    beginning that is dominated is given up with all that follows from it.
    """
    lengths = sorted(n for n, k in counts.items() if k and n <= room)
    reached = list(_sums([(n, counts[n]) for n in lengths], room))

    def exactly(total: int, shortest: int, left: int, one: int, several: int) -> Iterator[Filling]:
        """Fillings with this sum from the ``shortest`` lengths. ``one`` and
        ``several`` are the sums of so many pieces chosen before."""
        if not total:
            if not left & ((2 << waste) - 2):
                yield ()
            return
        for i in range(min(shortest, bisect_right(lengths, total)), 0, -1):
            if not reached[i] >> total & 1:
                return
            n, some, more = lengths[i - 1], one, several
            for k in range(1, min(counts[n], total // n) + 1):
                more |= (some | more) << n
                some |= 1 << n
                over = more
                for wider in range(1, waste + 1):
                    over |= (some | more) << wider
                rest = left ^ 1 << n if k == counts[n] else left
                if over & rest:
                    break
                if reached[i - 1] >> (total - k * n) & 1:
                    for others in exactly(total - k * n, i - 1, rest, some, more):
                        yield (n,) * k + others

    every = sum(1 << n for n in lengths)
    for waste in range(room + 1):
        if reached[-1] >> (room - waste) & 1:
            yield from exactly(room - waste, len(lengths), every, 0, 0)


def least_bins(counts: Counts, size: int) -> int:
    """A number of bins that no packing goes below.

    For every length: pieces that leave less room than it have their bins to
    themselves; of the others, the large ones never share a bin; and pieces of
    that length or more that are not large must fit beside those or in
    further bins."""
    pieces = np.zeros(size + 1, np.int64)
    for n, k in counts.items():
        pieces[n] = k
    number, volume = np.cumsum(pieces), np.cumsum(pieces * np.arange(size + 1))
    half, low = size // 2, np.arange(1, size // 2 + 2)
    beside = number[size - low] - number[half]
    room = beside * size - (volume[size - low] - volume[half])
    over = np.maximum(volume[half] - volume[low - 1] - room, 0)
    return int((number[size] - number[half] + -(-over // size)).max())


def _completed(left: Counts, size: int) -> Iterator[tuple[Filling, int]]:
    """Ways to complete the bin of the longest piece left, each for as many bins
    as there are pieces for, and then for one bin."""
    longest = max(left)
    rest = {**left, longest: left[longest] - 1}
    for choice in fillings(rest, size - longest):
        whole = (longest, *choice)
        most = min(left[n] // whole.count(n) for n in set(whole))
        yield whole, most
        if most > 1:
            yield whole, 1


def pack(counts: Counts, size: int, tries: int = TRIES) -> list[tuple[Filling, int]]:
    """(lengths in a bin, number of such bins) for ``counts`` pieces of each
    length from 1 to ``size``, in as few bins as the search finds.

    Each step takes the longest piece left and completes its bin. The first
    descent takes the best fit each time; it is the packing to beat. Going
    back, the search takes the next of all undominated fillings. A branch ends
    when its bins so far and the least for the rest, which counts the waste so
    far, can't beat the best packing. The search ends when that is proven best
    or after ``tries`` steps.
    """
    counts = {n: k for n, k in counts.items() if k}
    goal, best, best_plan = least_bins(counts, size), float("inf"), None
    branches = [(counts, 0, goal, None, _completed(counts, size))] if counts else []
    while branches and best > goal and (best_plan is None or tries > 0):
        left, bins, least, plan, ways = branches[-1]
        way = next(ways, None) if least < best else None
        if way is None:
            branches.pop()
            continue
        tries -= 1
        filling, times = way
        left, bins, plan = dict(left), bins + times, (way, plan)
        for n in filling:
            left[n] -= times
        left = {n: k for n, k in left.items() if k}
        least = bins + (least_bins(left, size) if left else 0)
        if not left and bins < best:
            best, best_plan = bins, plan
        elif least < best:
            branches.append((left, bins, least, plan, _completed(left, size)))
    made = []
    while best_plan:
        step, best_plan = best_plan
        made.append(step)
    return made[::-1]


def _places(packing: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first number, end number, pieces in a bin, first bin, offset):
    where the pieces of each length go that have numbers in the range."""
    rows, taken, bins = [], {}, 0
    for filling, times in packing:
        offset = 0
        for n in sorted(set(filling), reverse=True):
            each, start = filling.count(n), taken.get(n, 0)
            taken[n] = start + each * times
            rows.append((n, start, taken[n], each, bins, offset))
            offset += each * n
        bins += times
    return rows


def pieces(docs: DataFrame, ranks: str, size: int, end: int, key: str, text: str,
           with_ids: bool = True) -> DataFrame:
    """(key, piece, start, length, ids_crc32, ids) for every piece of every
    document: its tokens and ``end``, cut so that only the first piece may be
    shorter than ``size``. ``ids`` are little-endian unsigned 32-bit integers."""
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                      ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def cut(text: str | None) -> list[dict]:
        ids = [*tokens.encode(tokens.load(ranks), text or "", special=True), end]
        data = np.array(ids, "<u4")
        bounds = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        made = []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            part = data[a:b].tobytes()
            made.append({"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(part),
                         "ids": part if with_ids else None})
        return made

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>")
    def cut_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), TEXTS):
                yield pa.array([cut(t.as_py()) for t in texts.slice(at, TEXTS)], pa.list_(kind))

    return docs.select(F.col(key).alias("_key"), F.inline(cut_all(F.col(text)))).withColumnRenamed(
        "_key", key)


def pack_documents(docs: DataFrame, ranks: str, size: int = 1024, end: int = 2,
                   key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """``pieces`` of ``docs`` with the ``sequence_id`` and ``offset`` of each.

    Every sequence is filled without gaps from offset 0 and holds at most
    ``size`` tokens. A null text counts as empty; it still has its end token.
    Repeated rows are packed each on their own. Rows with a null key are
    packed too. An empty table gives an empty result. Other columns are not
    read. ``with_ids=False`` leaves the token ids out.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "pieces")
    (pieces(docs, ranks, size, end, key, text, with_ids)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    cut = spark.read.parquet(path)
    counts = {r["length"]: r["n"] for r in
              cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # A few thousand rows at most: the packing has about one filling per length.
    places = spark.createDataFrame(
        _places(pack(counts, size)),
        "of long, lowest long, beyond long, each long, first_sequence long, at long")
    number = F.col("_number") - F.col("lowest")
    placed = (number_within(cut.select("_row", "length"), ["length"], "_row", "_number")
              .join(F.broadcast(places), (F.col("length") == F.col("of"))
                    & (F.col("_number") >= F.col("lowest")) & (F.col("_number") < F.col("beyond")))
              .select("_row", F.expr("first_sequence + (_number - lowest) div each").alias(
                          "sequence_id"),
                      (F.col("at") + F.pmod(number, F.col("each")) * F.col("length")).alias(
                          "offset")))
    # Only row numbers and lengths are numbered and placed; token ids move once.
    kept = [c for c in cut.columns if c != "_row" and (c != "ids" or with_ids)]
    return cut.join(placed, "_row").select(*kept, "sequence_id", "offset")
