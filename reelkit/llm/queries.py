"""The operators of this package applied to a folder of tables.

Every function takes a session and the folder and returns one row per
document, or per pair or piece of a document where it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import (
    language,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    personal_data,
    secrets,
    tokens,
    vector_codes,
    vectors,
)
from reelkit.llm.spans import listed
from reelkit.session import scratch_dir
from reelkit.sources.tables import read_table


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _digest(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text. A quarter of the documents, chosen by a
    checksum of their id, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    table = read_table(spark, root, "embeddings")
    return vectors.search(table, table.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text, from a scan with a new ledger."""
    found = secrets.scan(read_table(spark, root, "documents"), scratch_dir(spark, "secrets"),
                         "doc_id", "text")
    return found.select(
        "doc_id", *[_count("found", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        _digest("found", ("assign", "access", "hex")).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(
        read_table(spark, root, "documents"), tokens.ranks_file(), with_ids=False)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and detections in every text."""
    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return (read_table(spark, root, "documents")
            .select("doc_id", licenses.detect(F.col("text")).alias("found")).select(
                "doc_id", F.col("found.n_words").alias("n_words"),
                F.size("found.places").cast("long").alias("n_base"),
                F.array_min("found.places.word").cast("long").alias("first_word"),
                F.array_max("found.places.word").cast("long").alias("last_word"),
                labels(F.col("found.places.label")).alias("base_labels"),
                labels(F.concat("found.places.label", "found.detections.label")).alias("labels"),
                F.col("found.score").alias("score")))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.find(
        F.col("text"), personal_data.train(docs)).alias("found"))
    return found.select(
        "doc_id", *[_count("found", k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        _digest("found", personal_data.BASE_KINDS).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every text and the group of near-duplicates it is in."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, with its error and that of its label."""
    return vector_codes.compress(read_table(spark, root, "embeddings"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors every vector links with, and the group it is in."""
    return near_vectors.near_duplicates(read_table(spark, root, "embeddings"))
