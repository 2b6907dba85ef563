"""Grouping spelling variants of words.

Words are near if one inserted, deleted or replaced character turns one into
the other. Every word's deletions, and its replacements by a greater
character, are generated as hashes and looked up in Bloom filters over the
vocabulary, one for each length, that every task holds. Only hits are
shuffled, joined with the vocabulary and compared exactly, so false hits go
and no pair is missed. Each pair is generated from one side only.

A hash is a polynomial over a word's characters, so that of an edited word
follows from the word's own in one step. All edits of all words of a batch
are hashed at once.

The filters of a pass have a fixed size. A vocabulary that needs more is
searched in several passes, each over the words of some lengths, or over a
share of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import scratch_dir

#: Letters of western European languages.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Vocabulary words whose filters are held at once, and words in a 64-bit block.
WORDS_PER_PASS, WORDS_PER_BLOCK = 1 << 23, 4
#: Bits that a word sets in its block.
BITS = 4
#: Edits hashed at once.
EDITS = 1 << 20

# An odd number has an inverse modulo 2**64, which undoes one multiplication.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
         least_chars: int = 1) -> DataFrame:
    """(key, word) for every maximal run of letters with at least so many
    characters, A-Z in lower case. Null and empty texts have none."""
    words = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    return docs.select(F.col(key).alias("_key"), F.explode(words).alias("_word")).select(
        F.col("_key").alias(key), F.translate("_word", _UPPER, _LOWER).alias("word"))


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, _BASE, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _characters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


def _portions(rows: np.ndarray, chars: int, most: int) -> Iterator[np.ndarray]:
    """``rows`` cut so that each portion has about ``most`` characters or one row."""
    each = max(1, most // chars)
    for start in range(0, len(rows), each):
        yield rows[start:start + each]


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in ``words``, code points) in portions of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        for part in _portions(np.flatnonzero(lengths == length), length, EDITS):
            yield length, part, _characters([words[i] for i in part], length)


def hashed(word: Column) -> Column:
    """The polynomial hash of a word of at least one character."""
    @F.arrow_udf("bigint")
    def hash_all(words: pa.Array) -> pa.Array:
        found = np.zeros(len(words), np.uint64)
        for length, at, codes in _by_length(words.to_pylist()):
            found[at] = (codes * _powers(length)).sum(1, dtype=np.uint64)
        return pa.array(found.view(np.int64))
    return hash_all(word)


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of a word in a filter of so many blocks."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(hashes.shape, np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


class Shard:
    """The filter of the words of one length, or of one of ``parts`` shares of them."""

    def __init__(self, length: int, words: int, part: int = 0, parts: int = 1):
        self.length, self.part, self.parts = length, part, parts
        self.blocks = words // WORDS_PER_BLOCK + 1
        self.bits = np.zeros(self.blocks, np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        block, bits = _place(hashes, self.blocks)
        return ((self.bits[block] & bits) == bits) & (
            hashes % np.uint64(self.parts) == np.uint64(self.part))


def passes(lengths: dict[int, int], most: int = WORDS_PER_PASS) -> list[list[Shard]]:
    """Shards for so many words of each length, dealt into passes of about
    ``most`` words or fewer."""
    dealt, room = [[]], most
    for length, words in sorted(lengths.items()):
        parts = -(-words // most)
        for part in range(parts):
            share = -(-words // parts)
            if share > room and dealt[-1]:
                dealt.append([])
                room = most
            dealt[-1].append(Shard(length, share, part, parts))
            room -= share
    return dealt


def _fill(vocabulary: DataFrame, shards: list[Shard]) -> None:
    """Set the bits of all shards. Spark combines them by block, so the driver
    gets one number for each block at most."""
    by_length = {}
    for i, shard in enumerate(shards):
        by_length.setdefault(shard.length, []).append((i, shard))

    @F.arrow_udf("struct<shard:int,block:bigint,bits:bigint>")
    def placed(lengths: pa.Array, hashes: pa.Array) -> pa.Array:
        sizes, codes = lengths.to_numpy(), hashes.to_numpy().view(np.uint64)
        own, block = np.full(len(sizes), -1, np.int32), np.zeros(len(sizes), np.int64)
        bits = np.zeros(len(sizes), np.uint64)
        for length in np.unique(sizes).tolist():
            for i, shard in by_length.get(length, ()):
                at = np.flatnonzero((sizes == length)
                                    & (codes % np.uint64(shard.parts) == np.uint64(shard.part)))
                own[at] = i
                block[at], bits[at] = _place(codes[at], shard.blocks)
        return pa.StructArray.from_arrays(
            [pa.array(own), pa.array(block), pa.array(bits.view(np.int64))],
            ["shard", "block", "bits"])

    table = (vocabulary.select(placed("length", "hash").alias("p")).select("p.*")
             .where("shard >= 0").groupBy("shard", "block").agg(F.bit_or("bits").alias("bits"))
             .toArrow())
    number, block, bits = (table.column(c).to_numpy() for c in ("shard", "block", "bits"))
    for i, shard in enumerate(shards):
        here = number == i
        shard.bits[block[here]] = bits[here].view(np.uint64)


def _edits(codes: np.ndarray, alphabet: np.ndarray, replaced: bool, deleted: bool
           ) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hashes of edited words), one row of hashes for each word. Words
    that replacements and deletions would give twice are given once."""
    rows, length = codes.shape
    powers = _powers(length)
    terms = codes * powers
    whole = terms.sum(1, dtype=np.uint64)[:, None]
    if deleted and length > 1:
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        gone = upto - terms + (whole - upto) * _INVERSE
        # Deleting any one of several equal neighbours gives the same word.
        gone[:, 1:][codes[:, 1:] == codes[:, :-1]] = 0
        yield length - 1, gone
    if replaced:
        wide = max(1, EDITS // (rows * len(alphabet)))
        for start in range(0, length, wide):
            old = codes[:, start:start + wide, None]
            new = whole[:, :, None] + (alphabet - old) * powers[start:start + wide, None]
            yield length, np.where(alphabet > old, new, np.uint64(0)).reshape(rows, -1)


def _hits(vocabulary: DataFrame, shards: list[Shard], alphabet: np.ndarray) -> DataFrame:
    """(word, n, length_of_edit, hash_of_edit) for every edit that the filters hold."""
    held = vocabulary.sparkSession.sparkContext.broadcast(shards)
    lengths = {s.length for s in shards}
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()),
                        ("length_of_edit", pa.int32()), ("hash_of_edit", pa.int64())])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = {}
        for shard in held.value:
            by_length.setdefault(shard.length, []).append(shard)
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, at, codes in _by_length(words):
                for few in _portions(np.arange(len(at)), length, EDITS // 32):
                    for size, hashes in _edits(codes[few], alphabet, length in by_length,
                                               length - 1 in by_length):
                        hit = np.zeros(hashes.shape, bool)
                        for shard in by_length[size]:
                            hit |= shard.holds(hashes)
                        row, place = np.nonzero(hit & (hashes != 0))
                        if len(row):
                            own = at[few][row]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([words[i] for i in own], pa.string()),
                                 pa.array(counts[own]), pa.array(np.full(len(row), size, np.int32)),
                                 pa.array(hashes[row, place].view(np.int64))], schema=schema)

    asked = vocabulary.where(F.col("length").isin(*lengths | {n + 1 for n in lengths}))
    return asked.select("word", "n").mapInArrow(
        probe, "word string, n long, length_of_edit int, hash_of_edit long")


def near_words(vocabulary: DataFrame, most: int = WORDS_PER_PASS) -> DataFrame:
    """(word, n, near, near_n) for every pair of near words of ``vocabulary``
    (word, n, length, hash), once for each order."""
    lengths = {r["length"]: r["n"] for r in vocabulary.groupBy("length")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    characters = (vocabulary.select(F.explode(F.array_distinct(
                      F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))).alias("c"))
                  .distinct().collect())
    alphabet = np.array(sorted(ord(r["c"]) for r in characters), np.uint64)
    words = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                              F.col("length").alias("_length"), F.col("hash").alias("_hash"))
    pairs = None
    for shards in passes(lengths, most):
        _fill(vocabulary, shards)
        found = (_hits(vocabulary, shards, alphabet)
                 .join(words, (F.col("hash_of_edit") == F.col("_hash"))
                       & (F.col("length_of_edit") == F.col("_length")))
                 .where(F.levenshtein("word", "near", 1) == 1)
                 .select("word", "n", "near", "near_n"))
        pairs = found if pairs is None else pairs.union(found)
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) for ``forms`` (word, root), each followed to its last form.
    Every round doubles how far a word has been followed."""
    spark, reached = forms.sparkSession, 1
    while True:
        path = scratch_dir(spark, "forms")
        forms.write.parquet(path)
        forms = spark.read.parquet(path)
        if reached >= longest:
            return forms
        further = forms.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        forms = (forms.join(further, F.col("root") == F.col("_word"), "left")
                 .select("word", F.coalesce("_root", "root").alias("root")))
        reached *= 2


def group(words: DataFrame, word: str = "word", least_chars: int = 7, least_n: int = 2,
          times: int = 10, most: int = WORDS_PER_PASS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word with at least
    ``least_chars`` characters and ``least_n`` rows.

    ``n`` is the number of its rows and ``n_near`` that of its near words. Its
    ``form`` is the most frequent of these, the first in code-point order among
    equals, if that is at least ``times`` as frequent; ``root`` is the last
    form reached from it, the word itself without one. Null words are left
    out. An empty table gives an empty result. Other columns are not read.
    ``times`` is above 1.
    """
    spark = words.sparkSession
    path = scratch_dir(spark, "vocabulary")
    (words.select(F.col(word).alias("word")).where(F.length("word") >= max(least_chars, 1))
     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n)
     .select("word", "n", F.length("word").alias("length"), hashed(F.col("word")).alias("hash"))
     .write.parquet(path))
    vocabulary = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    summed_path = scratch_dir(spark, "near-words")
    (near_words(vocabulary, most).groupBy("word", "n")
     .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
     .select(F.col("word").alias("_word"), "n_near",
             F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best"))
     .write.parquet(summed_path))
    summed = spark.read.parquet(summed_path)
    highest = vocabulary.agg(F.max("n")).first()[0] or 0
    longest = 0
    while highest >= times * least_n:
        highest, longest = highest // times, longest + 1
    roots = _roots(summed.where("best IS NOT NULL").select(
        F.col("_word").alias("word"), F.col("best.near").alias("root")), longest)
    return (vocabulary.join(summed, F.col("word") == F.col("_word"), "left").drop("_word")
            .join(roots.select(F.col("word").alias("_word"), "root"),
                  F.col("word") == F.col("_word"), "left")
            .select("word", F.col("best.near").alias("form"),
                    F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    (-F.col("best.less")).alias("form_n")))
