"""Column expressions shared by the operators."""

from reelkit.functions.columns import (
    WHITESPACE_RUN,
    fixed,
    is_missing,
    percent,
    round_mean,
    split_tags,
    tokens,
    trim_spaces,
    utc_date,
)

__all__ = [
    "WHITESPACE_RUN",
    "fixed",
    "is_missing",
    "percent",
    "round_mean",
    "split_tags",
    "tokens",
    "trim_spaces",
    "utc_date",
]
