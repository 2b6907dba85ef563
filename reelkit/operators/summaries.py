"""Grouped summaries with a minimum group size, trends over a bounded key,
and top-N reports.

Group summaries are single ``groupBy().agg()`` calls: Spark computes partial
aggregates in each map task before the one shuffle on the group key, so a
key that holds a large share of the rows costs one partial row per task, not
a skewed reduce task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.columns import round_mean

# The standard measures: mean score to 2 decimals, mean rating count to 0.
STANDARD_AVERAGES = {
    "avg_rating": ("rating_score", 2),
    "avg_rating_count": ("rating_count", 0),
}


def group_summary(df: DataFrame, keys: Sequence[str],
                  averages: Mapping[str, tuple[str, int]] = STANDARD_AVERAGES,
                  min_rows: int = 1, count_name: str = "movie_count") -> DataFrame:
    """Per group: the row count and each rounded mean, for groups of at least
    ``min_rows`` rows."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [round_mean(src, scale).alias(out) for out, (src, scale) in averages.items()]
    return (df.groupBy(*keys).agg(*aggs)
              .where(F.col(count_name) >= min_rows))


def trend(df: DataFrame, key: str = "year", lo: int = 1900, hi: int = 2030,
          averages: Mapping[str, tuple[str, int]] = STANDARD_AVERAGES,
          min_rows: int = 3, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Summary per value of ``key`` within [lo, hi] (and any extra keys),
    ordered by the keys. Gaps are not filled."""
    ranged = df.where(F.col(key).between(lo, hi))
    keys = [*extra_keys, key]
    return group_summary(ranged, keys, averages, min_rows).orderBy(*keys)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a total order; planned as a per-partition
    top-k followed by a single merge of ``n`` rows per partition."""
    return df.orderBy(*order).limit(n)
