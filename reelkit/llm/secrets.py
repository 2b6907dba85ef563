"""Secret scanning with an incremental ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content. The
ledger, a Parquet table, records for each content which rule versions have
scanned it and what they found. A scan reads the ledger first, runs only the
rules that a content has not met yet, on one copy of that content, appends
what it found, and joins the findings back to every row that holds the
content. Publishing a new rule, or a new version of one, scans old contents
with that rule alone.

Texts are moved once, to their content's chosen row; everything else moves
keys and hashes. A content that fills a large share of the rows is therefore
scanned once and only its narrow rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.spans import match_spans

FOUND = "array<struct<kind:string,start:int,end:int>>"
#: In the ledger every span carries the stamp of the rule version that found it.
STAMPED = "array<struct<stamp:string,kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """A kind of secret: texts that match ``gate`` are searched for ``pattern``;
    a match counts if its ``value_group`` has ``min_chars`` characters."""

    kind: str
    version: int
    gate: str
    pattern: str
    value_group: int
    min_chars: int

    @property
    def stamp(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule(
    "assign", 1, r"(?i)password|passwd|secret|token|api_?key",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)", 2, 6)
ACCESS = Rule("access", 1, "AKIA", "AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", 1, "[0-9a-f]{24}", "[0-9a-f]+", 0, 24)
PRIVATE_KEY = Rule("private_key", 1, "-----BEGIN", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0)
HOST_TOKEN = Rule("host_token", 1, "gh[pousr]_", "gh[pousr]_[A-Za-z0-9]+", 0, 40)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, HOST_TOKEN)


def _findings(text: Column, scanned: Column, rules: Sequence[Rule]) -> Column:
    """Spans of the rules that are not among the ``scanned`` stamps."""
    def run(rule: Rule) -> Column:
        spans = F.transform(
            match_spans(text, rule.pattern, rule.value_group, rule.min_chars),
            lambda s: F.struct(F.lit(rule.stamp).alias("stamp"), F.lit(rule.kind).alias("kind"),
                               s["start"], s["end"]))
        wanted = ~F.array_contains(scanned, rule.stamp) & text.rlike(rule.gate)
        return F.when(wanted, spans.cast(STAMPED)).otherwise(F.array().cast(STAMPED))
    return F.concat(*[run(rule) for rule in rules])


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """One row per content, or None where no ledger was written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(ledger).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("stamps"))).alias("stamps"),
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))


def scan(versions: DataFrame, ledger: str, key: str, text: str,
         rules: Sequence[Rule] = RULES) -> DataFrame:
    """(key, blob, found) for every row of ``versions``; ``found`` lists the
    spans of the given rule versions by start, then by the order of ``rules``.

    A null text counts as empty. Rows with equal texts, or repeated rows, get
    equal findings. An empty table gives an empty result. Other columns are
    not read, whatever their names. ``ledger`` is created if it is absent.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(
        F.col(key).alias("_key"), content.alias("_text"), F.sha2(content, 256).alias("_blob"))
    stamps = F.array(*[F.lit(rule.stamp) for rule in rules])
    chosen = (addressed.groupBy("_blob").agg(F.min("_key").alias("_first"))
              .withColumnRenamed("_blob", "_address"))
    known = _read_ledger(spark, ledger)
    if known is None:
        chosen = chosen.withColumn("_scanned", F.array().cast("array<string>"))
    else:
        chosen = (chosen.join(known, F.col("_address") == F.col("blob"), "left")
                  .select("_address", "_first",
                          F.coalesce("stamps", F.array().cast("array<string>")).alias("_scanned"))
                  .where(F.size(F.array_except(stamps, "_scanned")) > 0))
    unseen = addressed.join(chosen, F.col("_key").eqNullSafe(F.col("_first"))
                            & (F.col("_blob") == F.col("_address")))
    (unseen.select(F.col("_blob").alias("blob"), stamps.alias("stamps"),
                   _findings(F.col("_text"), F.col("_scanned"), rules).alias("found"))
     .write.mode("append").parquet(ledger))

    order = F.create_map(*[x for i, rule in enumerate(rules)
                           for x in (F.lit(rule.kind), F.lit(i))])
    asked = F.filter("found", lambda s: F.array_contains(stamps, s["stamp"]))
    ranked = F.array_sort(F.transform(asked, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    hits = (_read_ledger(spark, ledger).where(F.size("found") > 0)
            .select("blob", F.transform(ranked, lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"),
                s["end"].alias("end"))).alias("found")))
    return (addressed.select(F.col("_key").alias(key), F.col("_blob").alias("blob"))
            .join(hits, "blob", "left")
            .select(key, "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found")))
