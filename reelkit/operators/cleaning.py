"""Cleaning of the raw film catalogue: drop incomplete rows, fill optional
text with placeholders, and turn the scraped year into an integer.

All steps are narrow transformations (filter and project), so cleaning never
shuffles and its filter reaches the parquet scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields every analysis needs; a row missing any of them is dropped.
REQUIRED = ("movie_id", "title", "year", "rating_score", "rating_count")

# Placeholders for optional text fields that are null.
DEFAULTS = {
    "original_title": "Unknown",
    "genres": "Unknown",
    "countries": "Unknown",
    "directors": "Unknown",
    "summary": "No summary",
}

# Columns cast after the drop and fill.
TYPES = {"year": T.IntegerType()}

PLACEHOLDER = "Unknown"


def complete_row(df: DataFrame, required: Sequence[str] = REQUIRED) -> Column:
    """True when every required column is present: not null, and not NaN for
    floating columns. Written as plain conjuncts so each one is pushed to
    the scan (``dropna`` compiles to a predicate parquet cannot receive)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for name in required:
        cond = F.col(name).isNotNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(name))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep rows whose required fields are all present; '' counts as present."""
    return df.where(complete_row(df, required))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Replace nulls with a per-column constant; '' and blanks stay as they are."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill absent columns: {missing}")
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def to_type(c: Column, target: T.DataType) -> Column:
    """Cast that yields null instead of failing."""
    # Integers from floating values are truncated toward zero; a value that
    # does not fit (or NaN) becomes null instead of raising.
    if isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        as_double = c.try_cast(T.DoubleType())
        return F.when(~F.isnan(as_double), as_double).try_cast(target)
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType] = TYPES) -> DataFrame:
    """Cast columns in place, keeping the column order."""
    return df.select(*[
        to_type(F.col(c), types[c]).alias(c) if c in types else F.col(c)
        for c in df.columns
    ])


def clean(df: DataFrame, required: Sequence[str] = REQUIRED,
          defaults: Mapping[str, str] = DEFAULTS,
          types: Mapping[str, T.DataType] = TYPES) -> DataFrame:
    """Drop incomplete rows, fill defaults, then cast: the cleaned catalogue."""
    return (df.transform(drop_incomplete, required)
              .transform(fill_defaults, defaults)
              .transform(cast_columns, types))


def cleaned_stage(raw: DataFrame, required: Sequence[str] = REQUIRED,
                  defaults: Mapping[str, str] = DEFAULTS,
                  types: Mapping[str, T.DataType] = TYPES) -> tuple[Column, dict]:
    """``clean`` as row-level expressions, for profiling raw and cleaned
    versions of a row in one pass: the keep predicate, and the replacement
    expression of every column cleaning changes."""
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    exprs.update({c: to_type(F.col(c), t) for c, t in types.items()})
    return complete_row(raw, required), exprs


def exclude_placeholder(df: DataFrame, col: str = "genres",
                        value: str = PLACEHOLDER) -> DataFrame:
    """Drop rows whose whole value equals the placeholder (case-sensitive,
    untrimmed); rows where the value is null drop too."""
    return df.where(F.col(col) != F.lit(value))


def year_range(df: DataFrame, col: str = "year", lo: int = 1900, hi: int = 2030) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``, bounds included."""
    return df.where(F.col(col).between(lo, hi))
