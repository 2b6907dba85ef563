"""Plain-text folders: one record per line.

Files are split by Spark's line reader, so a large file is read by many tasks.
Only LF ends a line; a CR inside a line is kept as part of its text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uri_prefix(root: str) -> str:
    """``root`` in the form Spark reports file paths, with a trailing slash."""
    root = root.rstrip("/")
    if "://" in root and not root.startswith("file://"):
        return root + "/"
    for scheme in ("file://", "file:"):
        if root.startswith(scheme):
            root = root[len(scheme):]
            break
    return "file:" + os.path.abspath(root) + "/"


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file URI below ``root``, with %-escapes decoded."""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    prefix = uri_prefix(root)
    return F.when(decoded.startswith(prefix),
                  F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``: ``path`` (relative to root),
    ``value`` (the line without its LF)."""
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
          .text(root))
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "value")
