"""Numbering rows within groups.

``top_per_group`` keeps the first k rows of each group. Filtering a
``row_number`` against a literal lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group and a dominant group costs nothing extra.

``rank_within`` numbers *every* row of each group. A plain window would send
a whole group to one task, which fails when one group holds a large share of
the data. Instead the rows are range-partitioned on (group keys, order), so a
large group spreads over many tasks. Each task numbers its sorted rows
locally; a small table of per-(group, partition) row counts gives each block
the number of rows of its group in earlier partitions, and one join adds that
offset. The count table has at most (partitions + groups) rows.

The locally numbered rows are written once as a parquet table below the
checkpoint root and both the count table and the join read that table. This
pins the numbering: re-running the range shuffle (a retried stage, or a
second branch that adaptive execution coalesced differently) could otherwise
assign rows to other partitions than the count table saw. It also cuts the
lineage, so a lost executor does not force the sort to run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import scratch_dir

_LOW_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  k: int, name: str = "rank") -> DataFrame:
    """Rows numbered 1..k within each group by ``order``; ties get distinct
    numbers, so ``order`` should end in a unique column. For deep ranks, which
    Spark can't limit before the shuffle, use ``rank_within``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "rank", work_dir: str | None = None) -> DataFrame:
    """Every row numbered from 1 within its group by ``order`` (row_number
    semantics), without gathering a group in one task. The numbered rows are
    written under ``work_dir`` (a new folder below the checkpoint root by
    default)."""
    spark = df.sparkSession
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    path = work_dir or scratch_dir(spark, "ranked")
    (df.repartitionByRange(*sort_cols)
       .sortWithinPartitions(*sort_cols)
       .withColumn("_rid", F.monotonically_increasing_id())
       .write.mode("overwrite").parquet(path))
    numbered = spark.read.parquet(path).withColumn("_part", F.shiftright("_rid", _LOW_BITS))
    blocks = (numbered.groupBy(*keys, "_part")
                      .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_part") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    b = blocks.alias("_b")
    n = numbered.alias("_r")
    cond = reduce(lambda a, c: a & c,
                  [F.col(f"_r.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys],
                  F.col("_r._part") == F.col("_b._part"))
    joined = n.join(b, cond, "inner")
    rank = (F.col("_b._before") + F.col("_r._rid") - F.col("_b._first") + 1).cast("int")
    return joined.select(*[F.col(f"_r.{c}") for c in df.columns], rank.alias(name))
