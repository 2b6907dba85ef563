"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random directions; the
projections, cut into steps, name a bucket. Near vectors often share a bucket,
far ones rarely. Each of several tables has directions of its own. Vectors in
one bucket are compared by their exact cosine, and a pair counts in the first
table that brings it together, so no pair is counted twice or sent anywhere.

Equal vectors are one class from the start and never compared. A crowded
bucket is cut into pieces, and each task compares two of them. It returns how
many links every vector has there, and only as many links as it takes to
connect those that are linked.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.components import components
from reelkit.session import scratch_dir

#: Length of a step on a random direction.
STEP = 2.5
#: Unrelated vectors that a vector meets in a bucket, about, and the share of the
#: pairs at the threshold that the tables find; nearer pairs are found more often.
STRANGERS, REACHED = 4, 0.97
#: Vectors in a piece of a crowded bucket, and rows compared at once.
PIECE, ROWS = 2048, 256
#: Scales at which vectors and directions become integers, so that every sum is
#: exact and a vector has the same buckets wherever they are computed.
UNIT, DIRECTION = 1 << 20, 1 << 12

_FOUND = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]))


def shared_step(distance: float) -> float:
    """The chance that vectors at this distance fall into one step."""
    wide = STEP / distance
    return (math.erf(wide / math.sqrt(2))
            - math.sqrt(2 / math.pi) / wide * (1 - math.exp(-wide * wide / 2)))


def tables_for(vectors: int, least: float) -> tuple[int, int]:
    """Directions of a bucket and number of tables for so many vectors."""
    near, far = shared_step(math.sqrt(max(2 - 2 * least, 1e-9))), shared_step(math.sqrt(2))
    directions = max(1, math.ceil(math.log(max(vectors / STRANGERS, 1)) / -math.log(far)))
    return directions, math.ceil(math.log(1 - REACHED) / math.log1p(-near ** directions))


def units(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors scaled to length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


class Buckets:
    """The buckets of vectors of length one, one for each table."""

    def __init__(self, dims: int, directions: int, tables: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.shape = (-1, tables, directions)
        self.lines = np.round(rng.standard_normal((dims, tables * directions)) * DIRECTION)
        self.starts = np.floor(rng.random(tables * directions) * STEP * DIRECTION * UNIT)
        self.mixed = rng.integers(0, 1 << 63, directions, np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, rows: np.ndarray) -> np.ndarray:
        along = np.round(rows * UNIT) @ self.lines + self.starts
        steps = np.floor(along / (STEP * DIRECTION * UNIT)).astype(np.int64).reshape(self.shape)
        return (steps.view(np.uint64) * self.mixed).sum(2, dtype=np.uint64).view(np.int64)


@lru_cache(maxsize=1)
def _hashing(dims: int, directions: int, tables: int) -> Buckets:
    """The same buckets in every task, set up once in each Python process."""
    return Buckets(dims, directions, tables)


def _compare(rows: np.ndarray, hashing: Buckets, table: int, across: bool, piece: np.ndarray,
             copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """How many rows each one links with in this cell, copies counted, and the
    place of a row that it is connected with. ``across`` two pieces, only rows
    of one are compared with rows of the other."""
    n, buckets = len(rows), None
    links, group, places = np.zeros(n, np.int64), np.arange(n), np.arange(n)
    for start in range(0, n, ROWS):
        near = rows[start:start + ROWS] @ rows.T >= least
        here = places[start:start + ROWS, None]
        near &= here < places
        if across:
            near &= piece[here] != piece
        a, b = np.nonzero(near)
        if not len(a):
            continue
        a += start
        if buckets is None:
            buckets = np.concatenate([hashing.of(rows[i:i + ROWS])[:, :table]
                                      for i in range(0, n, ROWS)])
        for earlier in range(table):
            new = buckets[a, earlier] != buckets[b, earlier]
            a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        for i in np.unique(a):
            joined = np.unique(group[np.append(b[a == i], i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links, group


def links(classes: DataFrame, dims: int, least: float, count: int) -> DataFrame:
    """(a, b, n) for ``classes`` (number, copies, v) of equal vectors: rows
    without ``b`` say that class ``a`` links with ``n`` more vectors; the
    others connect classes ``a`` and ``b``."""
    directions, tables = tables_for(count, least)

    @F.arrow_udf("array<bigint>")
    def filed(vectors: pa.Array) -> pa.Array:
        hashing = _hashing(dims, directions, tables)
        found = [hashing.of(units(vectors.slice(i, ROWS), dims)).ravel()
                 for i in range(0, len(vectors), ROWS)]
        return pa.ListArray.from_arrays(
            np.arange(0, len(vectors) * tables + 1, tables, dtype=np.int32),
            np.concatenate([np.zeros(0, np.int64), *found]))

    @F.arrow_udf("array<struct<a:bigint,b:bigint,n:bigint>>")
    def compared(table: pa.Array, across: pa.Array, cells: pa.Array) -> pa.Array:
        members, made = cells.flatten(), []
        if not len(members):
            return pa.array([[] for _ in cells], _FOUND)
        number, copies, piece = (members.field(f).to_numpy() for f in ("number", "copies", "piece"))
        vectors, hashing = members.field("v"), _hashing(dims, directions, tables)
        ends = np.cumsum(cells.value_lengths().to_numpy())
        for t, two, start, end in zip(table.to_pylist(), across.to_pylist(),
                                      [0, *ends[:-1]], ends):
            cell, own = slice(start, end), number[start:end]
            more, group = _compare(units(vectors.slice(start, end - start), dims), hashing, t,
                                   two, piece[cell], copies[cell], least)
            made.append([{"a": own[i], "b": None, "n": more[i]} for i in np.flatnonzero(more)]
                        + [{"a": own[i], "b": own[group[i]], "n": 0}
                           for i in np.flatnonzero(group != np.arange(len(group)))])
        return pa.array(made, _FOUND)

    held = classes.select("number", F.posexplode(filed("v")).alias("table", "bucket"))
    # Only the rows of buckets with company get their vectors.
    shared = (held.groupBy(F.col("table").alias("_table"), F.col("bucket").alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    pieces = F.ceil(F.col("_n") / PIECE).cast("int")
    cells = (held.join(shared, (F.col("table") == F.col("_table"))
                       & (F.col("bucket") == F.col("_bucket")))
             .withColumn("piece", F.pmod(F.xxhash64("number"), pieces).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
             .join(classes, "number")
             .groupBy("table", "bucket", F.least("piece", "other").alias("_p"),
                      F.greatest("piece", "other").alias("_q"))
             .agg(F.collect_list(F.struct("number", "copies", "piece", "v")).alias("members")))
    return cells.where(F.size("members") > 1).select(
        F.inline(compared("table", F.col("_p") != F.col("_q"), "members")))


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & finite & F.exists(vector, lambda x: x != 0),
                      F.lit(False))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    least: float = 0.9) -> DataFrame:
    """(key, n_links, component_id, kept) for every row: with how many other
    rows its vector has a cosine of ``least`` or more, the smallest key among
    all that links connect with it, and whether that is its own.

    No pair below ``least`` is linked. Vectors that are null, zero or hold null
    or non-finite components link with nothing, nor do those of another length
    than most; they are components of their own. Repeated rows are rows like
    any other and link with each other. A row without a key is kept only if
    its component has no key. An empty table gives an empty result. Other
    columns are not read.
    """
    spark = vectors.sparkSession
    length = (vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first())
    dims = length["dims"] if length else 1
    # Equal vectors have equal addresses of 128 bits.
    address = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    rows = vectors.select(F.col(key).alias("key"), F.when(
        usable(F.col(vector), dims), address).alias("address"), F.col(vector).alias("v"))
    path = scratch_dir(spark, "vector-classes")
    (rows.where(F.col("address").isNotNull()).groupBy("address")
     .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"), F.first("v").alias("v"))
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))
    classes = spark.read.parquet(path)
    found_path = scratch_dir(spark, "vector-links")
    (links(classes.select("number", "copies", "v"), dims, least, classes.count())
     .write.parquet(found_path))
    found = spark.read.parquet(found_path)
    more = (found.where("b IS NULL").groupBy(F.col("a").alias("_linked"))
            .agg(F.sum("n").alias("_more")))
    joined = components(found.where("b IS NOT NULL").select("a", "b").distinct())
    named = (classes.select("address", "copies", "first", "number")
             .join(more, F.col("number") == F.col("_linked"), "left")
             .join(joined, F.col("number") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "number")))
    smallest = (named.groupBy(F.col("component").alias("_of"))
                .agg(F.min("first").alias("component_id")))
    named = (named.join(smallest, F.col("component") == F.col("_of"))
             .select(F.col("address").alias("_address"), "component_id",
                     (F.coalesce("_more", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    own = F.when(F.col("address").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return (rows.join(named, F.col("address") == F.col("_address"), "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    own.alias("component_id"), F.col("key").eqNullSafe(own).alias("kept")))
