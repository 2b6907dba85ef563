"""Report sinks: headed UTF-8 CSV with fixed-decimal numbers, and parquet
tables, both replacing what was at the destination before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.columns import fixed


def formatted(df: DataFrame, scale: int = 4) -> DataFrame:
    """Floating columns as text with exactly ``scale`` decimals; nulls stay null."""
    return df.select(*[
        fixed(f.name, scale).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)) else F.col(f.name)
        for f in df.schema.fields])


def write_report(df: DataFrame, path: str, scale: int | None = 4,
                 partition_by: Sequence[str] = (), single_file: bool = False) -> str:
    """Write ``df`` as headed UTF-8 CSV under ``path``, replacing earlier output.

    Empty strings and nulls stay distinguishable (null is written as an empty
    field, '' as ""), quotes are doubled, and leading or trailing blanks are
    kept. Numbers have ``scale`` decimals, or are left as they are if it is None. ``single_file``
    is for small reports; large ones keep their partitioning.
    """
    out = df if scale is None else formatted(df, scale)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").partitionBy(*partition_by)
        .option("header", True).option("encoding", "UTF-8").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as parquet under ``path``, replacing earlier output."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path
