"""Nearest neighbours by an adaptive scan over the dimensions.

Vectors are dealt into lists around centroids, and a query looks into the
lists nearest to it. Inside a list the vectors are rotated at random and laid
out in blocks of dimensions. After each block the partial distances, scaled up
to all dimensions, estimate the full ones; a test drops candidates that are
almost surely farther than the nearest found so far. The distances that
are returned are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on, at most, and queries tried on them.
SAMPLE = 20_000
TRIALS = 200
#: Vectors, or queries, that one task takes of a crowded list.
PART = 4096
#: Dimensions in a block, and how unlikely a wrong drop is (standard deviations).
BLOCK, SURE = 16, 2.1
#: Candidates whose distances are computed in full to have something to beat.
FIRST = 64


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 0, rounds: int = 8) -> np.ndarray:
    """k-means centroids of the sample; a centroid left without rows stays."""
    rng = np.random.default_rng(seed)
    centers = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(rounds):
        nearest = nearest_lists(sample, centers, 1)[:, 0]
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centers))[:, None]
        centers = np.where(counts > 0, sums / np.maximum(counts, 1), centers)
    return centers


def nearest_lists(rows: np.ndarray, centers: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the ``n`` nearest centroids of each row, the nearest first."""
    far = (centers ** 2).sum(1) - 2 * rows @ centers.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def rotation(dims: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def scan(query: np.ndarray, turned_query: np.ndarray, ids: np.ndarray, rows: np.ndarray,
         blocks: list[np.ndarray], k: int, own: int) -> list[tuple[float, int]]:
    """The ``k`` nearest (distance, id) of one list's part, without ``own``."""
    dims, best, limit = len(query), [], np.inf
    for alive in (np.arange(min(FIRST, len(ids))), np.arange(FIRST, len(ids))):
        partial, done = np.zeros(len(alive)), 0
        for block in blocks:
            width = block.shape[0]
            gap = block[:, alive] - turned_query[done:done + width, None]
            partial += np.einsum("ij,ij->j", gap, gap)
            done += width
            if done < dims and limit < np.inf:
                near = partial * (dims / done) <= limit * (1 + SURE / np.sqrt(done)) ** 2
                alive, partial = alive[near], partial[near]
        exact = np.sqrt(((rows[alive] - query) ** 2).sum(1))
        best += [(d, i) for d, i in zip(exact.tolist(), ids[alive].tolist()) if i != own]
        best = sorted(best)[:k]
        if len(best) == k:
            limit = best[-1][0] ** 2
    return best


def probes_needed(sample: np.ndarray, centers: np.ndarray, k: int, reached: float = 0.97) -> int:
    """How many lists a query must look into to meet the share ``reached`` of
    its neighbours, measured by brute force on ``TRIALS`` rows of the sample."""
    home, asked = nearest_lists(sample, centers, 1)[:, 0], sample[:TRIALS]
    near = nearest_lists(asked, sample, k + 1)[:, 1:]
    place = np.argsort(nearest_lists(asked, centers, len(centers)), axis=1)
    needed = np.take_along_axis(place, home[near], axis=1)
    return int(np.quantile(needed, reached, method="higher")) + 1 if near.size else 1


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the rows that can be compared: not null, not zero, and every
    component finite."""
    return (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.coalesce(F.forall("v", lambda x: F.coalesce(
                ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
                & F.exists("v", lambda x: x != 0), F.lit(False))))


def _matrix(rows: pa.Array, dims: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sizes(df: DataFrame, column: str, lists: int) -> np.ndarray:
    """Rows in each list; there are at most ``SAMPLE / 8`` lists."""
    counts = np.zeros(lists, np.int64)
    for row in df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row[column]] = row["n"]
    return counts


def search(vectors: DataFrame, queries: DataFrame, k: int = 10,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): for each query the ``k`` nearest vectors
    found, nearest first, ties to the smaller key, without the row that has
    the query's own key. ``score`` is the Euclidean distance.

    A query looks into as many of its nearest lists as ``probes_needed`` finds,
    and into more until they hold over ``k`` vectors. The number of lists
    grows with the square root of the number of vectors, up to an eighth of
    ``SAMPLE``. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those
    with another number of dimensions than most. Repeated vectors are all
    candidates; a repeated query is answered once. Without usable vectors the result is empty. Other columns are
    not read.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, key, vector)
    asked = _usable(queries, key, vector).distinct()
    total = rows.count()
    sample = [r["v"] for r in rows.orderBy(F.xxhash64("id", "v")).limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    widths = [len(v) for v in sample]
    dims = max(set(widths), key=lambda w: (widths.count(w), w))
    rows, asked = (df.where(F.size("v") == dims) for df in (rows, asked))
    known = np.array([v for v in sample if len(v) == dims])
    centers = fit_centroids(known, min(max(1, round(total ** 0.5 / 4)), SAMPLE // 8))
    lists, probes = len(centers), probes_needed(known, centers, k)

    def udf(kind: str, made: pa.DataType, choose: Callable[[np.ndarray], list]):
        return F.arrow_udf(lambda v: pa.array(choose(_matrix(v, dims)), made), kind)

    home = udf("int", pa.int32(), lambda m: nearest_lists(m, centers, 1)[:, 0])
    sizes = _sizes(rows.select(home("v").alias("list")), "list", lists)

    def probed(m: np.ndarray) -> list:
        order = nearest_lists(m, centers, lists)
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1
        return [o[:max(probes, n)] for o, n in zip(order, enough)]

    visits = asked.withColumn("list", F.explode(
        udf("array<int>", pa.list_(pa.int32()), probed)("v")))
    crowds = _sizes(visits.select("list"), "list", lists)
    # Crowded lists are cut both ways: every part of the vectors meets every part of the queries.
    parts = spark.createDataFrame(
        [(i, int(-(-s // PART) or 1), int(-(-c // PART) or 1))
         for i, (s, c) in enumerate(zip(sizes, crowds))], "list int, row_parts int, query_parts int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    held = (rows.withColumn("list", home("v")).join(F.broadcast(parts), "list")
            .withColumn("row_part", own("row_parts")).withColumn("query_part", every("query_parts")))
    visits = (visits.join(F.broadcast(parts), "list")
              .withColumn("query_part", own("query_parts")).withColumn("row_part", every("row_parts")))
    turn = rotation(dims)

    def nearest(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(found) and len(asking):
            ids, data = found["id"].to_numpy(), np.stack(found["v"].to_numpy())
            columns = np.ascontiguousarray((data @ turn).T)
            blocks = [columns[i:i + BLOCK] for i in range(0, dims, BLOCK)]
            for own_id, v in zip(asking["id"], asking["v"]):
                made += [(own_id, i, d) for d, i in scan(v, v @ turn, ids, data, blocks, k, own_id)]
        return pd.DataFrame(made, columns=["query_id", key, "score"])

    cell = ["list", "row_part", "query_part"]
    found = (held.select(*cell, "id", "v").groupBy(*cell)
             .cogroup(visits.select(*cell, "id", "v").groupBy(*cell))
             .applyInPandas(nearest, f"query_id long, {key} long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", key)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
