"""Near-duplicate texts by SimHash and pigeonhole blocks.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the text's word shingles. Texts are linked if their
fingerprints differ in few bits, and a component is everything that links
connect.

Fingerprints are split into twice as many blocks as bits may differ. Two that
differ in at most that many bits have at least half their blocks in common,
so each fingerprint is filed under every half of its blocks and only those
filed together are compared. Equal fingerprints are one class from the start;
copies are never compared with each other. A crowded file is cut into pieces,
and each task compares two pieces and returns only as many links as it takes
to connect them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.components import components
from reelkit.session import scratch_dir

#: Fingerprints in a piece of a crowded file.
PIECE = 4096
#: Hashes whose bits are counted at once.
_CHUNK = 1 << 16
_LINKS = "array<struct<a:bigint,b:bigint>>"


def simhash(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    Only A-Z are lower-cased; words are separated by ASCII white space. With
    fewer words than a shingle has, all of them are the one shingle; without
    words the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [digest(joined[i:j], 42) for i, j in zip(
            starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes)).tobytes()
    return int.from_bytes(bits, "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column; null counts as empty."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())
    return hashed(text.cast("binary"))


def _forest(members: list[dict], most: int) -> list[dict]:
    """Links that connect all fingerprints of a file within ``most`` bits,
    directly or through others, with as few links as possible."""
    prints = np.array([m["print"] for m in members], np.int64).view(np.uint64)
    first = [m["first"] for m in members]
    parent = list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(members) - 1):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= most) + i + 1
        for j in near.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                links.append({"a": first[i], "b": first[j]})
    return links


def _filed(classes: DataFrame, most: int) -> DataFrame:
    """Classes (print, first) under every half of their blocks."""
    n = max(2, 2 * most)
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    halves = [sum(half) for half in combinations(blocks, n - most)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in halves]
    files = F.array(*[F.struct(F.lit(i).alias("half"),
                               F.col("print").bitwiseAND(F.lit(m)).alias("blocks"))
                      for i, m in enumerate(signed)])
    return classes.select("print", "first", F.inline(files))


def links(classes: DataFrame, most: int) -> DataFrame:
    """(a, b) links between classes (print, first; one row for each print)
    whose prints differ in at most ``most`` bits: enough to connect what is
    connected, not all pairs."""
    @F.arrow_udf(_LINKS)
    def compared(files: pa.Array) -> pa.Array:
        return pa.array([_forest(f.as_py(), most) for f in files],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    filed = _filed(classes, most)
    crowds = (filed.groupBy(F.col("half").alias("_half"), F.col("blocks").alias("_blocks"))
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    shared = filed.join(crowds, (F.col("half") == F.col("_half"))
                        & (F.col("blocks") == F.col("_blocks")))
    pieces = F.ceil(F.col("_n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("print"), pieces).cast("int")
    files = (shared.withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), pieces - 1)))
             .groupBy("half", "blocks", F.least("_own", "_other").alias("_p"),
                      F.greatest("_own", "_other").alias("_q"))
             .agg(F.collect_list(F.struct("print", "first")).alias("members"))
             .where(F.size("members") > 1))
    return files.select(F.inline(compared("members"))).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, most: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row: the signed fingerprint
    and the smallest key among all texts that links connect with this one.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows are repeated in the result. Rows with a null key get
    the component of their text, which is null if no such text has a key.
    Other columns are not read. An empty table gives an empty result.
    """
    path = scratch_dir(docs.sparkSession, "fingerprints")
    docs.select(F.col(key).alias("key"),
                fingerprint(F.col(text), shingle).alias("print")).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    classes = prints.groupBy("print").agg(F.min("key").alias("key"))
    joined = (_with_component(classes, most)
              .select(F.col("print").alias("_print"), "component", "key"))
    smallest = (joined.groupBy(F.col("component").alias("_of"))
                .agg(F.min("key").alias("component_id")))
    joined = (joined.join(smallest, F.col("component") == F.col("_of"))
              .select("_print", "component_id"))
    return (prints.join(joined, F.col("print") == F.col("_print"))
            .select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id"))


def _with_component(classes: DataFrame, most: int) -> DataFrame:
    """``classes``, one row for each ``print``, with the ``component`` of each:
    the smallest print that links connect with it."""
    found = components(links(classes.select("print", F.col("print").alias("first")), most))
    return (classes.join(found, F.col("print") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "print")).drop("node"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                shingle: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one row of every component: the one with the smallest key,
    a null key counting as the largest.

    Rows are told apart by key and text, so different texts stay even if they
    repeat a key or have none. Only fingerprints are compared and written;
    texts are moved once, when the chosen rows are taken from ``docs``.
    """
    names = docs.columns
    plain = docs.toDF(*map(str, range(len(names))))
    own = [F.col(f"`{names.index(c)}`") for c in (key, text)]
    # Rows with equal keys and texts are one address, of 128 bits.
    plain = plain.withColumns({"_a": F.xxhash64(*own), "_b": F.xxhash64(F.lit(1), *own)})
    path = scratch_dir(docs.sparkSession, "fingerprints")
    (plain.select(own[0].isNull().alias("none"), own[0].alias("key"), "_a", "_b",
                  fingerprint(own[1], shingle).alias("print")).write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    best = F.min(F.struct("none", "key", "_a", "_b")).alias("best")
    chosen = (_with_component(rows.groupBy("print").agg(best), most)
              .groupBy("component").agg(F.min("best").alias("best"))
              .select(F.col("best._a").alias("_c"), F.col("best._b").alias("_d")))
    every = F.xxhash64(*[F.col(f"`{i}`") for i in range(len(names))])
    again = F.row_number().over(Window.partitionBy("_a", "_b").orderBy(every))
    return (plain.join(chosen, (F.col("_a") == F.col("_c")) & (F.col("_b") == F.col("_d")))
            .withColumn("_again", again).where("_again = 1")
            .select(*[F.col(f"`{i}`").alias(name) for i, name in enumerate(names)]))
