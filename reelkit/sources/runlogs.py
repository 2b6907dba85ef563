"""Timing files: headed CSV files ``<root>/<workload>/<executors>.csv`` with
columns method, executor_instances, time_seconds and, in some, the speedup over
the single-machine baseline. All files below the root are read in one scan, and
the workload is recovered from each file's folder. A timing "file" written by
Spark is a folder of part files (``<executors>.csv/part-*.csv``); both layouts
are recognised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.runs import workers_of
from reelkit.sources.files import write_text_files
from reelkit.sources.text import relative_path

TIMING_COLUMNS = ("method", "executor_instances", "time_seconds", "speedup_vs_pandas")
_FILE = r"^(.*?)/([^/]+)\.csv(?:/part-[^/]*)?$"


def read_timing_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per timing line: workload, file_executors (the setting that the
    file is named for) and ``TIMING_COLUMNS``; a column that a file lacks is
    null. Text where a number belongs is an error."""
    lines = (spark.read.schema(", ".join(f"{c} string" for c in TIMING_COLUMNS))
             .option("header", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").csv(root))
    file = relative_path(F.col("_metadata.file_path"), root)
    return lines.select(
        F.regexp_extract(file, _FILE, 1).alias("workload"),
        F.regexp_extract(file, _FILE, 2).alias("file_executors"), "method", "executor_instances",
        *[F.col(c).cast("double").alias(c) for c in TIMING_COLUMNS[2:]])


def read_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per timing line: workload, method, workers, time_seconds."""
    return read_timing_files(spark, root).select(
        "workload", "method", workers_of("executor_instances").alias("workers"), "time_seconds")


def write_timing_files(timings: DataFrame, root: str) -> str:
    """Write ``timings`` (workload, file_executors and any of ``TIMING_COLUMNS``)
    as one file for each workload and setting, replacing those of that name."""
    columns = [c for c in TIMING_COLUMNS if c in timings.columns]
    path = F.concat("workload", F.lit("/"), "file_executors", F.lit(".csv")).alias("path")
    lines = timings.select(path, F.lit(1).alias("line_no"),
                           F.to_csv(F.struct(*columns)).alias("value"))
    headers = lines.select("path").distinct().select(
        "path", F.lit(0).alias("line_no"), F.lit(",".join(columns)).alias("value"))
    return write_text_files(lines.union(headers), root)
