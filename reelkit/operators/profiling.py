"""Data-quality profiles: missing values, numeric statistics and the cleaning
audit.

Each profile is one aggregation over one scan. Several stages of the same
table (raw and cleaned) are profiled together by conditional aggregates (see
``stage_aggregates``), so the table is read once, no row is duplicated, and
the only shuffle carries one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.columns import is_missing

NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")


_STATS = {"n": F.count, "a": F.avg, "s": F.stddev_samp, "lo": F.min, "hi": F.max}


def stage_aggregates(raw: DataFrame,
                     stages: dict[str, Callable[[DataFrame], tuple[Column, dict]]],
                     columns: Sequence[str] | None = None,
                     numeric: Sequence[str] = NUMERIC_COLUMNS,
                     stats: Sequence[str] = ("n", "a", "s", "lo", "hi")) -> DataFrame:
    """Profiles of several versions ("stages") of the same table from one
    aggregation over one scan, with no row expansion.

    ``stages`` maps a stage name to a function of the raw frame returning
    ``(keep, exprs)``: a predicate telling whether a row survives into that
    stage, and replacement expressions for the columns the stage changes
    (typed as the raw column for the missing-value test). ``stats`` picks the
    numeric statistics: n (count), a (mean), s (sample standard deviation),
    lo (min), hi (max). Each statistic is
    computed as a conditional aggregate per stage; the result has one row per
    stage in the layout of ``profile_aggregates``.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = list(raw.columns if columns is None else columns)
    aggs, shapes = [], []
    for si, (name, fn) in enumerate(stages.items()):
        keep, exprs = fn(raw)

        def value(c, exprs=exprs):
            return exprs[c].cast(types[c]) if c in exprs else F.col(c)

        fields = [F.lit(name).alias("stage"), F.col(f"_t_{si}").alias("_total")]
        aggs.append(F.count_if(keep).alias(f"_t_{si}"))
        for i, c in enumerate(cols):
            aggs.append(F.count_if(keep & is_missing(value(c), types[c])).alias(f"_m{i}_{si}"))
            fields.append(F.col(f"_m{i}_{si}").alias(f"_m{i}"))
        for i, c in enumerate(numeric):
            x = F.when(keep, value(c).cast("double"))
            for short in stats:
                aggs.append(_STATS[short](x).alias(f"_{short}{i}_{si}"))
                fields.append(F.col(f"_{short}{i}_{si}").alias(f"_{short}{i}"))
        shapes.append(F.struct(*fields))
    return raw.agg(*aggs).select(F.inline(F.array(*shapes)))


def moments_rows(wide: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS,
                 by: Sequence[str] = ()) -> DataFrame:
    """Reshape aggregates into one wide row per group: every ``<col>_mean``,
    then every ``<col>_stddev``."""
    return wide.select(*by, *[F.col(f"_a{i}").alias(f"{c}_mean") for i, c in enumerate(numeric)],
                       *[F.col(f"_s{i}").alias(f"{c}_stddev") for i, c in enumerate(numeric)])


def profile_aggregates(df: DataFrame, by: Sequence[str] = (),
                       columns: Sequence[str] | None = None,
                       numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One wide row per group holding everything the missing-value profile
    and the numeric summary need, computed by a single aggregation."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (df.columns if columns is None else columns) if c not in by]
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(is_missing(c, types[c])).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_a{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    return df.groupBy(*by).agg(*aggs)


def missing_rows(wide: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Reshape ``profile_aggregates`` output into per-column missing counts."""
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(columns)
    ]))
    return (wide.where(F.col("_total") > 0)
                .select(*by, rows, F.col("_total").alias("total"))
                .withColumn("ratio", F.try_divide(F.col("missing").cast("double"),
                                                  F.col("total").cast("double"))))


def numeric_rows(wide: DataFrame, numeric: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Reshape ``profile_aggregates`` output into per-column statistics."""
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
                 F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(numeric)
    ]))
    return wide.select(*by, rows)


def missing_profile(df: DataFrame, by: Sequence[str] = (),
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``by`` and per column: missing count, row total and ratio.

    Missing is null or NaN for floating columns, null or '' for strings and
    null otherwise. An empty input gives no rows.
    """
    cols = [c for c in (columns or df.columns) if c not in by]
    return missing_rows(profile_aggregates(df, by, cols, numeric=()), cols, by)


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per group and numeric column: non-null count, mean, sample standard
    deviation, min and max (as doubles). NaN is a value: it makes mean,
    stddev and max NaN, while min is the smallest other value."""
    return numeric_rows(profile_aggregates(df, by, [], numeric=columns), columns, by)


def numeric_moments(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                    by: Sequence[str] = ()) -> DataFrame:
    """One wide row per group: every ``<col>_mean``, then every ``<col>_stddev``."""
    return df.groupBy(*by).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in columns],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}_stddev") for c in columns])


def cleaning_audit(raw: DataFrame, keep: Column) -> DataFrame:
    """Rows before cleaning, after it and removed, from one aggregation."""
    agg = raw.agg(F.count(F.lit(1)).alias("rows_before"),
                  F.count_if(keep).alias("rows_after"))
    return agg.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def schema_report(df: DataFrame) -> DataFrame:
    """The frame's schema as rows: position, column name, type, nullability."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)
