"""Explicit schemas of the library's input tables and a parquet loader.

Reading with a declared schema avoids an inference pass over the files and
fails fast when a column changes type. Only the columns a query touches are
read, because Catalyst prunes the parquet ``ReadSchema`` to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("year", T.DoubleType()),
    T.StructField("rating_score", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("collect_count", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("countries", T.StringType()),
    T.StructField("directors", T.StringType()),
    T.StructField("summary", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

JOB_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("workload", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("executor_instances", T.StringType()),
    T.StructField("time_seconds", T.DoubleType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

DIGIT_IMAGE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "movies": MOVIE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "job_runs": JOB_RUN_SCHEMA,
    "scheduled_runs": JOB_RUN_SCHEMA,
    "digit_images": DIGIT_IMAGE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
