"""Expansion of '/'-separated multi-valued fields (genres, countries) into one
row per listed value.

The explode is a ``Generate`` node inside the scan's stage: no shuffle, and
column pruning passes through it, so only the carried columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.columns import split_tags, trim_spaces
from reelkit.operators.cleaning import PLACEHOLDER, exclude_placeholder

# Movie columns carried onto every tag row.
CARRIED = ("movie_id", "title", "year", "rating_score", "rating_count", "collect_count")


def explode_tags(df: DataFrame, col: str, name: str, sep: str = "/",
                 carry: Sequence[str] = CARRIED,
                 placeholder: str | None = PLACEHOLDER) -> DataFrame:
    """One row per piece of ``col`` split on ``sep``.

    Rows whose whole value is the placeholder are dropped first; pieces are
    trimmed of U+0020 only, and empty or repeated pieces are kept, so
    'Drama/Drama' gives two rows and 'Drama/' gives 'Drama' and ''.
    """
    if placeholder is not None:
        df = exclude_placeholder(df, col, placeholder)
    return df.select(*carry, F.explode(split_tags(col, sep)).alias("_piece")) \
             .select(*carry, trim_spaces("_piece").alias(name))


def explode_genres(cleaned: DataFrame) -> DataFrame:
    return explode_tags(cleaned, "genres", "genre")


def explode_countries(cleaned: DataFrame) -> DataFrame:
    return explode_tags(cleaned, "countries", "country")
