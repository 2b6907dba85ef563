"""Word statistics over lines of text.

Tokens are the maximal runs of non-whitespace characters (the whitespace set
of Python's ``str.split()``), with case and punctuation kept. Tokenising is a
JVM-side ``split`` plus ``explode``; counting is a ``groupBy`` whose partial
aggregation collapses the frequent words in every map task before the shuffle,
so a word holding a large share of all occurrences does not skew the reduce.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from reelkit.functions.columns import tokens
from reelkit.operators.ranking import top_per_group
from reelkit.session import scratch_dir

#: Neighbouring lines of a file that one task counts together.
BLOCK_LINES = 1000
#: A task can take a token's rows of so many files.
MANY_FILES = 100_000
#: At most so many tokens are too common for one task.
MOST_COMMON = 10_000


def tokenize(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ("path", "line_no"),
             name: str = "tokens") -> DataFrame:
    """Each line with its array of tokens (empty for blank lines)."""
    return lines.select(*keep, tokens(col).alias(name))


def words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, in column ``word``."""
    return lines.select(*keep, F.explode(tokens(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every distinct token: ``word, n``."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, n: int = 10, col: str = "value") -> DataFrame:
    """The ``n`` most frequent tokens, ties broken by token in code-point order."""
    return word_count(lines, col).orderBy(F.desc("n"), F.asc("word")).limit(n)


def top_words_per_group(lines: DataFrame, key: str = "path", k: int = 3,
                        col: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens of each group (e.g. each file)."""
    counts = (words(lines, col, keep=(key,)).groupBy(key, "word")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_per_group(counts, [key], [F.desc("n"), F.asc("word")], k, "rank")
    return ranked.select(key, "rank", "word", "n")


def approx_distinct_words(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Number of distinct tokens estimated by HyperLogLog++ (one row)."""
    return (words(lines, col)
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Bounded-memory heavy-hitter summary of one partition.

    Keeps at most ``counters`` words. Each Arrow batch is counted exactly and
    merged into the summary; when the summary exceeds its size, the
    (counters+1)-th largest count is subtracted from all and non-positive
    entries are dropped. Every kept count undercounts by at most
    partition_tokens / (counters + 1). A final row with a null word carries
    the partition's token total.
    """
    summary = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        batch = pdf["word"]
        total += len(batch)
        summary = summary.add(batch.value_counts(), fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    out = pd.DataFrame({"word": summary.index.astype(object), "c": summary.values})
    yield pd.concat([out, pd.DataFrame({"word": [None], "c": [total]})], ignore_index=True)


def frequent_words(lines: DataFrame, share: float = 0.001, col: str = "value",
                   work_dir: str | None = None) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with estimated
    counts, from one pass of mergeable Misra-Gries summaries.

    Summed over partitions, an estimate undercounts by at most
    N / (counters + 1), where N is the total token count. There are four
    counters for each word that can have the share, so keeping estimates of at
    least (share − 1/(counters + 1))·N returns every token with a true share of
    ``share`` or more and none below half of it. Memory per task is bounded
    by the counters and one Arrow batch; the shuffle carries at most
    ``counters`` rows per task.

    The merged summary (at most counters × partitions rows) is written once
    under ``work_dir`` (a new folder below the checkpoint root by default);
    the token total is read from it as one number, so the text is scanned
    and summarised a single time.
    """
    spark, counters = lines.sparkSession, math.ceil(4 / share)
    schema = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("c", T.LongType())])
    summaries = words(lines, col).mapInPandas(
        lambda it: _misra_gries(it, counters), schema)
    path = work_dir or scratch_dir(spark, "frequent_words")
    summaries.groupBy("word").agg(F.sum("c").alias("n")).write.mode("overwrite").parquet(path)
    merged = spark.read.parquet(path)
    total = merged.where(F.col("word").isNull()).agg(F.sum("n")).first()[0] or 0
    keep_at = share - 1.0 / (counters + 1)
    return (merged.where(F.col("word").isNotNull() & (F.col("n") >= F.lit(total * keep_at)))
                  .select("word", "n"))


def index(lines: DataFrame, scratch: str) -> DataFrame:
    """For every token and file that holds it: its occurrences ``n``, the
    ``first_line`` with it, and ``weight = n · ln(N/d)`` with ``d`` of all ``N``
    files holding it. Rows equal in path and line_no count once. Tasks hold successive
    ranges of tokens. The counts are written to the new folder ``scratch`` once, as
    finding the ranges reads them too."""
    _counts(lines).write.parquet(scratch)
    found = lines.sparkSession.read.parquet(scratch)
    files = lines.select(F.count_distinct("path")).first()[0]
    return _with_spread(found, files).select(
        "word", "path", "n", "first_line", (F.col("n") * F.log(F.lit(files) / F.col("d"))).alias("weight"))


def _counts(lines: DataFrame) -> DataFrame:
    """Occurrences and first line of every token in every file. Neighbouring lines
    stay in one task, so it passes on few counts for each file. Tasks sort their
    counts by token, which makes them small to store and to move."""
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    once = (lines.withColumn("block", block).repartition("path", "block")
            .dropDuplicates(["path", "block", "line_no"]))
    return (words(once, keep=("path", "line_no")).groupBy("word", "path")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"))
            .sortWithinPartitions("word", "path"))


def _with_spread(found: DataFrame, files: int) -> DataFrame:
    """``found`` in ranges of tokens, with the number ``d`` of rows of each token.
    They are counted where the ranges put them together, so they move once."""
    rows = F.count(F.lit(1))

    def among(*place: str) -> WindowSpec:
        return (Window.partitionBy(*place).orderBy("path")
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    if files <= MANY_FILES:
        return found.repartitionByRange("word").withColumn("d", rows.over(among("word")))
    # Tokens with too many rows for one task are counted first, and dealt by path too.
    many = max(MANY_FILES, found.count() // MOST_COMMON)
    common = found.groupBy("word").agg(rows.alias("common")).where(F.col("common") > many)
    return (found.join(F.broadcast(common), "word", "left")
            .withColumn("part", F.when(F.col("common").isNotNull(), F.col("path")))
            .repartitionByRange("word", "part")
            .withColumn("d", F.coalesce("common", rows.over(among("word", "part")))))
