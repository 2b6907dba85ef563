"""Which of many phrases occur in which lines of a text corpus.

All phrases are looked for at once with an automaton that reads every line
once, however many phrases there are. It is built in each Python process from
a broadcast shard of the phrases. A shard has a fixed size; more phrases than
that take further scans of the lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.session import scratch_dir

#: Characters of the phrases in one shard, about.
SHARD_CHARS = 1 << 22


def _automaton(phrases: list[str]) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for phrase in phrases:
        made.add_word(phrase, phrase)
    made.make_automaton()
    return made


def _found(lines: DataFrame, phrases: list[str]) -> DataFrame:
    """(phrase, path, line_no), once for each line that holds the phrase."""
    held = lines.sparkSession.sparkContext.broadcast(phrases)
    schema = pa.schema([("phrase", pa.string()), ("path", pa.string()), ("line_no", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(held.value)
        for batch in batches:
            found, at = [], []
            for i, line in enumerate(batch.column("value").to_pylist()):
                here = {phrase for _, phrase in automaton.iter(line or "")}
                found += here
                at += [i] * len(here)
            places = batch.select(["path", "line_no"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *places.columns], schema=schema)

    return lines.select("path", "line_no", "value").mapInArrow(
        search, "phrase string, path string, line_no long")


def mentions(lines: DataFrame, phrases: DataFrame, phrase: str,
             shard_chars: int = SHARD_CHARS) -> DataFrame:
    """(phrase, lines, files) for every distinct phrase that occurs in ``lines``
    (path, line_no, value): how many lines hold it as an exact run of
    characters, and how many files these are in.

    Rows of the same path and line number are copies and count once. Phrases
    may overlap and lie inside longer ones. Null and empty phrases are never
    found.
    """
    spark = lines.sparkSession
    path = scratch_dir(spark, "phrases")
    distinct = phrases.where(F.length(phrase) > 0).select(F.col(phrase).alias("phrase")).distinct()
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    shards = 1 + (distinct.agg(F.sum(F.length("phrase"))).first()[0] or 0) // shard_chars
    found = []
    for i in range(shards):
        # One shard at a time reaches the driver; its size does not grow with the table.
        own = distinct.where(F.pmod(F.xxhash64("phrase"), F.lit(shards)) == i).collect()
        if own:
            found.append(_found(lines, [r["phrase"] for r in own]))
    if not found:
        return spark.createDataFrame([], f"{phrase} string, lines long, files long")
    # Distinct lines are counted file by file first, so a frequent phrase is spread.
    per_file = (reduce(DataFrame.union, found).distinct()
                .groupBy("phrase", "path").agg(F.count(F.lit(1)).alias("n")))
    return per_file.groupBy(F.col("phrase").alias(phrase)).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"))
