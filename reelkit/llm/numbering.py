"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that one task numbers, on average.
ROWS_PER_PART = 50_000


def number_within(df: DataFrame, groups: list[str], key: str, name: str = "number",
                  rows: str | None = None) -> DataFrame:
    """``df`` with every row numbered from 0 within its group.

    Each group is dealt into parts by a hash of ``key``. A part numbers its own
    rows in the order of ``key``; a table of part sizes tells how many rows
    the group has in earlier parts. Only that table is gathered by group, and
    it has about one row for each ``ROWS_PER_PART`` rows. Rows that repeat a
    key get different numbers. Nulls, in groups and keys, are values like any
    other. The numbering is the same in every run. A row that stands for
    several, as many as its column ``rows`` says, gets the first of their
    numbers.
    """
    weight = F.col(rows) if rows else F.lit(1)
    parts = 1 + df.count() // ROWS_PER_PART
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    earlier = (Window.partitionBy(*groups).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    sizes = (dealt.groupBy(*groups, "_part").agg(F.sum(weight).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .select(*[F.col(g).alias(f"_of_{g}") for g in groups],
                     F.col("_part").alias("_of_part"), "_before"))
    own = (Window.partitionBy(*groups, "_part").orderBy(key)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups],
                  F.col("_part") == F.col("_of_part"))
    return (dealt.withColumn("_own", F.sum(weight).over(own) - weight).join(sizes, same)
            .select(*df.columns, (F.col("_before") + F.col("_own")).alias(name)))
