"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables, and returns what it keeps. All but the last return the
columns of the documents, with their own values whatever their names. ``run``
writes every stage's result to the shared scratch folder and reads it again,
so a lost executor never repeats a stage.

A text that is null or empty has no known language, so the first stage drops
it. Documents that repeat an id, or have none, are told apart by their texts;
repeated rows are near-duplicates. Among near-duplicates the smallest id stays.
Without documents every stage gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import language, mixing, near_duplicates, packing, personal_data, tokens
from reelkit.session import scratch_dir
from reelkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised. The model learns from those that
    have a language; ``lang`` itself is left as it is."""
    model = language.train(docs)
    return docs.where(language.identify(F.col("text"), model)["accepted"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return personal_data.redacted(docs, personal_data.train(docs))


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.repeated(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, tokens.ranks_file())


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
