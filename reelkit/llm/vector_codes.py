"""Compressing vectors to short codes by product quantisation.

A vector is turned into integers and cut into equal parts. Every part position
has a codebook of a few entries, and a part is coded by its nearest entry.
Codebooks are refined by repeated assignment and averaging; as everything is
counted in integers, the same rows give the same codes on any cluster.

The nearest entry is found in a geometric near-neighbour access tree. A node
chooses entries as split points and gives every other entry to the nearest of
them. It stores how near and how far the entries of each child lie from each
split point. As a query learns its distance to one split point, the triangle
inequality rules out children that lie wholly farther than the best entry so
far. A child is only skipped if all of it is strictly farther; the bounds are
widened for rounding, and distances are compared as integers, so ties go to
the lower index as they would without the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import scratch_dir

#: Components become integers in steps of one part in so many.
STEPS = 4096
#: Vectors with a component of this size or more are left out: squares of their
#: integers could exceed 64 bits.
LIMIT = 4096.0
#: Split points of a tree node, and entries that need no further node.
SPLITS, LEAF = 4, 2
#: How much bounds give way, relatively, to cover rounding.
SLACK = 1e-9


class EntryTree:
    """The nearest of some integer vectors, with ties to the lowest index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._node(np.arange(len(entries)))

    def _squares(self, rows: np.ndarray, entry: int) -> np.ndarray:
        gap = rows - self.entries[entry]
        return (gap * gap).sum(1)

    def _node(self, members: np.ndarray) -> tuple | None:
        """(split points, nearest and farthest distance from each split point to
        each child with its own split point, children)."""
        if not len(members):
            return None
        splits = [int(members[0])]
        far = self._squares(self.entries[members], splits[0])
        wanted = len(members) if len(members) <= LEAF else SPLITS
        while len(splits) < min(wanted, len(members)):
            far[np.isin(members, splits)] = -1
            splits.append(int(members[far.argmax()]))
            far = np.minimum(far, self._squares(self.entries[members], splits[-1]))
        away = np.sqrt(np.array([self._squares(self.entries[members], s) for s in splits], float))
        home = away.argmin(0)
        home[[int(np.flatnonzero(members == s)[0]) for s in splits]] = range(len(splits))
        low = np.array([[a[home == j].min() for j in range(len(splits))] for a in away])
        high = np.array([[a[home == j].max() for j in range(len(splits))] for a in away])
        rest = ~np.isin(members, splits)
        return splits, low, high, [self._node(members[rest & (home == j)])
                                   for j in range(len(splits))]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of every row."""
        best = np.zeros(len(rows), np.int64)
        least = np.full(len(rows), np.iinfo(np.int64).max)
        self._search(self.root, rows, np.arange(len(rows)), best, least)
        return best, least

    def _search(self, node, rows, asked, best, least) -> None:
        if node is None or not len(asked):
            return
        splits, low, high, children = node
        alive = np.ones((len(asked), len(splits)), bool)
        for i, split in enumerate(splits):
            here = np.flatnonzero(alive[:, i])
            at = asked[here]
            square = self._squares(rows[at], split)
            better = (square < least[at]) | ((square == least[at]) & (split < best[at]))
            best[at[better]], least[at[better]] = split, square[better]
            # Entries nearer than ``inner`` or farther than ``outer`` are beaten.
            away, reach = np.sqrt(square.astype(float)), np.sqrt(least[at].astype(float))
            slack = (away + reach) * SLACK
            inner, outer = away - reach - slack, away + reach + slack
            alive[here] &= ((high[i] * (1 + SLACK) >= inner[:, None])
                            & (low[i] * (1 - SLACK) <= outer[:, None]))
            # The split point itself is done, but entries below it may still win.
        for j, child in enumerate(children):
            self._search(child, rows, asked[alive[:, j]], best, least)


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, none null, not finite or too large."""
    # NaN is greater than every number.
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & small, F.lit(False))


def _integers(vectors: pa.Array, dims: int, parts: int) -> np.ndarray:
    """(part, row, place) integers; places beyond the last component are 0."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    width = -(-dims // parts)
    whole = np.zeros((len(flat), width * parts), np.int64)
    whole[:, :dims] = np.floor(flat * STEPS)
    return np.ascontiguousarray(whole.reshape(-1, parts, width).transpose(1, 0, 2))


def _sums(rows: DataFrame, dims: int, codebooks: np.ndarray) -> DataFrame:
    """(part, entry, place, total) of the parts that each entry is nearest to;
    place -1 holds their number. Every task sends one sum for each."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for p, part in enumerate(_integers(batch.column(0), dims, parts)):
                code = trees[p].nearest(part)[0]
                np.add.at(totals[p, :, 1:], code, part)
                totals[p, :, 0] += np.bincount(code, minlength=entries)
        at = np.indices(totals.shape, np.int32).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0]), pa.array(at[1]), pa.array(at[2] - 1), pa.array(totals.ravel())],
            ["part", "entry", "place", "total"])

    made = rows.mapInArrow(add, "part int, entry int, place int, total long")
    return made.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))


def fit(rows: DataFrame, key: str, vector: str, dims: int, parts: int, entries: int,
        rounds: int) -> np.ndarray:
    """Codebooks (part, entry, place) for the usable vectors in ``rows``. They
    start as the vectors with the smallest keys; each round replaces an entry
    by the mean, rounded down, of the parts that it is nearest to."""
    first = (rows.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries)
             .select(F.col(vector).cast("array<double>").alias("v")).collect())
    codebooks = _integers(pa.array([r["v"] for r in first], pa.list_(pa.float64())), dims, parts)
    for _ in range(rounds):
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        # As many rows as the codebooks have components, whatever the size of the table.
        for r in _sums(rows.select(vector), dims, codebooks).collect():
            totals[r["part"], r["entry"], r["place"] + 1] = r["total"]
        count = totals[:, :, :1]
        codebooks = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, comma-joined."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode(vector: Column, dims: int, codebooks: np.ndarray) -> Column:
    """(code, error) of a usable vector: two hexadecimal digits for each part's
    nearest entry, and the squared distances to them added up."""
    @F.arrow_udf("struct<code:string,error:bigint>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [EntryTree(book) for book in codebooks]
        for vectors in batches:
            found = [tree.nearest(part) for tree, part in zip(
                trees, _integers(vectors, dims, len(codebooks)))]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.StructArray.from_arrays(
                [pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], ["code", "error"])
    return coded(vector)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
             label: str = "label", parts: int = 8, entries: int = 16,
             rounds: int = 6) -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) for every usable vector.

    ``label_error`` is the error of all vectors with the same label, nulls
    together; a sum beyond 64 bits is null. At most 256 ``entries``. Vectors that
    are null, or hold null, non-finite or very large components, are left
    out, and so are those of another length than most. If the length is no
    multiple of ``parts``, zeros fill the last part. Repeated rows count and
    are returned each on their own; rows without a key come last among the
    first entries. With fewer vectors than entries there are fewer entries;
    without any the result is empty. Other columns are not read.
    """
    spark = vectors.sparkSession
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, code string, error long, " \
             "label_error long, codebooks_sha256 string"
    length = (vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first())
    if length is None:
        return spark.createDataFrame([], schema)
    dims = length["dims"]
    rows = vectors.select(key, label, vector).where(usable(F.col(vector), dims))
    codebooks = fit(rows, key, vector, dims, parts, entries, rounds)
    path = scratch_dir(spark, "codes")
    (rows.select(F.col(key).alias("key"), F.col(label).alias("label"),
                 encode(F.col(vector), dims, codebooks).alias("c"))
     .select("key", "label", "c.code", "c.error").write.parquet(path))
    coded = spark.read.parquet(path)
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "code", "error", "label_error",
                    F.lit(digest(codebooks)).alias("codebooks_sha256")))
