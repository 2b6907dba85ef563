"""Column-level building blocks: missing-value tests, tag splitting, word
tokens, exact rounding of means and report formatting.

All of them are Spark built-in expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.split() treats as whitespace, written as a Java
# regular expression that matches a run of them: U+0009..U+000D,
# U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE_RUN = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """True when a value counts as missing for its type; never null.

    Floating columns: null or NaN. Strings: null or exactly ''. Anything else:
    null. A value of blanks is present. The test is chosen by type, so no
    comparison ever casts a number to text.
    """
    col = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def split_tags(c: Column | str, sep: str = "/") -> Column:
    """Split on every occurrence of ``sep``, keeping empty and repeated pieces."""
    return F.split(_col(c), re.escape(sep), -1)


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 from both ends only; tabs and other blanks stay."""
    return F.trim(_col(c), F.lit(" "))


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order; [] for blank text."""
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN, -1), "")


def round_mean(c: Column | str, scale: int) -> Column:
    """Aggregate: the mean of ``c`` rounded half away from zero to ``scale``
    decimals, returned as a double.

    The mean is taken over decimals with ten fractional digits, so the sum is
    exact for values of up to ten decimals and the division carries fourteen
    digits; a tie is then decided on the exact mean instead of on a binary
    double near it.
    """
    exact = F.avg(_col(c).cast(T.DecimalType(30, 10)))
    return F.round(exact, scale).cast(T.DoubleType())


def utc_date(c: Column | str, session_time_zone: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone
    (``to_date`` alone would use the session's zone)."""
    return F.to_date(F.to_utc_timestamp(_col(c), session_time_zone))


def fixed(c: Column | str, scale: int = 4) -> Column:
    """Text with exactly ``scale`` decimals and no grouping commas; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string(f"%.{scale}f", col))


def percent(c: Column | str, scale: int = 2) -> Column:
    """A ratio as a percentage with ``scale`` decimals, e.g. 0.1234 -> '12.34%'."""
    col = _col(c)
    return F.when(col.isNotNull(),
                  F.concat(F.format_string(f"%.{scale}f", col * 100), F.lit("%")))
