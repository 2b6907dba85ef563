"""Column expressions that locate pattern matches inside texts.

Spark's built-in functions return matched strings but not where they stand.
Splitting a text by the same pattern gives the gaps between the matches, so
the running length of gaps and matches gives every position. All positions
count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"
#: Matches whose spans are built at once. Adding to an array copies it, so a text
#: with very many matches gets one array for each portion.
PORTION = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def match_spans(text: Column, pattern: Column | str, value_group: int = 0,
                min_chars: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose ``value_group``
    has at least ``min_chars`` characters, as (start, end) in text order.
    Shorter matches are dropped after matching, so their text stays consumed.
    A null text gives null."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.arrays_zip(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.regexp_extract_all(text, pattern, F.lit(value_group)))
    no_spans, no_portions = F.array().cast(SPANS), F.array().cast(f"array<{SPANS}>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["0"])
        end = start + F.length(piece["1"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(F.length(piece["2"]) >= min_chars, F.concat(done["spans"], F.array(span)))
             .otherwise(done["spans"]).alias("spans"))

    def portion(done: Column, some: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), no_spans.alias("spans"))
        return F.aggregate(some, begin, step, lambda made: F.struct(
            made["at"].alias("at"),
            F.concat(done["portions"], F.array(made["spans"])).alias("portions")))

    def built(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(every), F.lit(PORTION))
        return F.aggregate(F.transform(starts, lambda i: F.slice(every, i, PORTION)),
                           F.struct(F.lit(0).alias("at"), no_portions.alias("portions")),
                           portion, lambda done: F.flatten(done["portions"]))

    return F.when(text.isNotNull(), let(pieces, built))


def listed(spans: Column) -> Column:
    """(kind, start, end) spans as ``kind:start:end``, comma-joined in order."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
