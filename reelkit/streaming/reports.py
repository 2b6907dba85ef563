"""Incremental versions of the genre summary, the word count, the daily run
statistics and the latest-run table, as Structured Streaming queries.

Each keeps its running aggregates in Spark's checkpointed state store, emits
changed keys in ``update`` mode into a keyed table (``keyed_table``), and can
be stopped and restarted from its checkpoint without losing or repeating
input. Final answers are read from the keyed table; measures that need the
whole group (means, minimum group size) are derived there from the running
counts and sums, so they do not depend on arrival order or batching.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.columns import tokens, utc_date
from reelkit.operators import cleaning, tags
from reelkit.operators.runs import latest_runs
from reelkit.streaming.keyed_table import read_latest, run_to_completion

EXACT = T.DecimalType(28, 10)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` found in ``folder`` (the file
    ``<name>.parquet`` or files in a folder of that name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = folder.rstrip("/")
    if _is_file(spark, f"{folder}/{name}.parquet"):
        # A single-file table: stream the folder, admitting only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(f"{folder}/{name}.parquet")


def _rounded_ratio(total: str, count: str, scale: int):
    exact = F.col(total).cast(EXACT) / F.col(count).cast(T.DecimalType(20, 0))
    return F.round(exact, scale).cast("double")


# ------------------------------------------------------------ genre summary

def genre_updates(movies: DataFrame) -> DataFrame:
    """Running row count and exact sums per genre over cleaned, exploded rows."""
    rows = tags.explode_genres(cleaning.clean(movies))
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum(F.col("rating_score").cast(EXACT)).alias("score_sum"),
        F.sum(F.col("rating_count").cast(EXACT)).alias("count_sum"))


def genre_summary_result(spark: SparkSession, path: str, min_rows: int = 5) -> DataFrame:
    latest = read_latest(spark, path, ["genre"],
                         "genre string, movie_count long, score_sum decimal(38,10), "
                         "count_sum decimal(38,10)")
    return (latest.where(F.col("movie_count") >= min_rows)
                  .select("genre", "movie_count",
                          _rounded_ratio("score_sum", "movie_count", 2).alias("avg_rating"),
                          _rounded_ratio("count_sum", "movie_count", 0).alias("avg_rating_count")))


def maintain_genre_summary(movies: DataFrame, path: str, checkpoint: str) -> None:
    run_to_completion(genre_updates(movies), path, checkpoint)


# ------------------------------------------------------------ word count

def word_updates(lines: DataFrame, col: str = "value") -> DataFrame:
    return (lines.select(F.explode(tokens(col)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_result(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, ["word"], "word string, n long")


def maintain_word_count(lines: DataFrame, path: str, checkpoint: str) -> None:
    run_to_completion(word_updates(lines), path, checkpoint)


# ------------------------------------------------------------ run log

def daily_run_updates(log: DataFrame, lateness: str = "6 days") -> DataFrame:
    """Per UTC day of the run start and method: distinct runs, failures and
    the running sum and count of times. Entries up to ``lateness`` behind
    the newest start seen are accepted; a run_id seen again within that
    horizon is dropped."""
    zone = log.sparkSession.conf.get("spark.sql.session.timeZone")
    deduped = (log.withWatermark("started_at", lateness)
                  .dropDuplicatesWithinWatermark(["run_id"]))
    return (deduped.groupBy(F.window("started_at", "1 day").alias("w"), "method")
                   .agg(F.count(F.lit(1)).alias("runs"),
                        F.count_if(F.col("time_seconds").isNull()).alias("failed"),
                        F.sum("time_seconds").alias("time_sum"),
                        F.count("time_seconds").alias("timed"))
                   .select(utc_date(F.col("w.start"), zone).alias("day"), "method", "runs",
                           "failed", "time_sum", "timed"))


def daily_run_result(spark: SparkSession, path: str) -> DataFrame:
    latest = read_latest(spark, path, ["day", "method"],
                         "day date, method string, runs long, failed long, "
                         "time_sum double, timed long")
    return latest.select("day", "method", "runs", "failed",
                         F.try_divide(F.col("time_sum"), F.col("timed").cast("double"))
                          .alias("mean_time"))


def maintain_daily_runs(log: DataFrame, path: str, checkpoint: str,
                        lateness: str = "6 days") -> None:
    run_to_completion(daily_run_updates(log, lateness), path, checkpoint)


def latest_run_updates(log: DataFrame) -> DataFrame:
    """Running latest usable run per workload, method and executor setting."""
    return latest_runs(log)


def latest_run_result(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, ["workload", "method", "executor_instances"],
                       "workload string, method string, executor_instances string, "
                       "run_id long, time_seconds double, started_at timestamp")


def maintain_latest_runs(log: DataFrame, path: str, checkpoint: str) -> None:
    run_to_completion(latest_run_updates(log), path, checkpoint)
