"""Preparation of labelled image features: validity checks, quarantine,
normalisation, class balance, pixel statistics, and the per-epoch shuffled
shards and mini-batches of data-parallel training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ranking import rank_within

PIXELS = 784
MEAN = 0.1307
STD = 0.3081
SCALE = 255.0


def _validity_checks(pixels: str = "pixels", label: str = "label", length: int = PIXELS) -> list:
    """(reason, failing condition) in the order they are reported."""
    px = F.col(pixels)
    return [
        ("missing_pixels", px.isNull()),
        ("wrong_length", F.size(px) != length),
        ("null_pixel", F.exists(px, lambda v: v.isNull())),
        ("missing_label", F.col(label).isNull()),
    ]


def is_valid(pixels: str = "pixels", label: str = "label", length: int = PIXELS) -> Column:
    """Label present and exactly ``length`` non-null pixels."""
    px = F.col(pixels)
    return (F.col(label).isNotNull() & px.isNotNull() & (F.size(px) == length)
            & F.forall(px, lambda v: v.isNotNull()))


def valid_images(df: DataFrame, id_col: str = "image_id", length: int = PIXELS) -> DataFrame:
    """Usable images, each id once (repeated rows of an id are identical)."""
    return df.where(is_valid(length=length)).dropDuplicates([id_col])


def quarantine(df: DataFrame, id_col: str = "image_id", length: int = PIXELS) -> DataFrame:
    """Images failing a check, each id once, with the first failing check."""
    reason = None
    for name, failed in reversed(_validity_checks(length=length)):
        reason = F.when(failed, F.lit(name)) if reason is None \
            else F.when(failed, F.lit(name)).otherwise(reason)
    return (df.dropDuplicates([id_col]).withColumn("reason", reason)
              .where(F.col("reason").isNotNull()).select(id_col, "split", "reason"))


def normalize(pixels: Column | str, scale: float = SCALE, mean: float = MEAN,
              std: float = STD) -> Column:
    """Each value x as (x / scale − mean) / std, in double precision."""
    px = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(px, lambda v: (v.cast("double") / scale - mean) / std)


def class_balance(valid: DataFrame) -> DataFrame:
    return valid.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def pixel_mean_std(valid: DataFrame, scale: float = SCALE) -> DataFrame:
    """Count, mean and population standard deviation of all scaled pixels, each
    image once. Each row folds its own array first, so nothing is exploded and
    repeats are removed without shuffling pixels."""
    x = F.transform("pixels", lambda v: v.cast("double") / scale)
    per_row = valid.select(
        "image_id",
        F.size("pixels").cast("long").alias("k"),
        F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v).alias("s"),
        F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v).alias("ss")).dropDuplicates(["image_id"])
    agg = per_row.agg(F.sum("k").alias("n_values"), F.sum("s").alias("s"),
                      F.sum("ss").alias("ss"))
    mean = F.col("s") / F.col("n_values")
    var = F.greatest(F.col("ss") / F.col("n_values") - mean * mean, F.lit(0.0))
    return agg.select("n_values", mean.alias("mean"), F.sqrt(var).alias("std"))


def epoch_order(seed: int, epoch: Column, id_col: str = "image_id") -> list[Column]:
    """A fresh pseudo-random order for each epoch, decided by a hash of
    (seed, epoch, id) with the id breaking hash ties."""
    return [F.xxhash64(F.lit(seed), epoch, F.col(id_col)).asc(), F.col(id_col).asc()]


def epoch_shards(train: DataFrame, count: int, shards: int = 3, epochs=(1, 2, 3),
                 seed: int = 0, id_col: str = "image_id") -> DataFrame:
    """Deal each epoch's permutation of ``count`` rows round-robin into
    ``shards`` equal shards of S = ceil(count / shards) rows.

    Slot i of an epoch holds permutation position i mod count, so the first
    shards·S − count rows are repeated as padding; slot i goes to shard
    i mod shards at position i div shards. Positions come from a distributed
    numbering (``rank_within``), never from one task sorting everything.
    Output: epoch, shard, position, plus every input column.
    """
    per_shard = -(-count // shards)
    slots = per_shard * shards
    with_epoch = train.withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in epochs])))
    numbered = rank_within(with_epoch, ["epoch"], epoch_order(seed, F.col("epoch"), id_col),
                           "_perm")
    slots_of = F.sequence((F.col("_perm") - 1).cast("long"), F.lit(slots - 1).cast("long"),
                          F.lit(max(count, 1)).cast("long"))
    dealt = numbered.withColumn("_slot", F.explode(slots_of)) if count else numbered.limit(0)
    return (dealt.withColumn("shard", (F.col("_slot") % shards).cast("int"))
                 .withColumn("position", (F.col("_slot") / shards).cast("long"))
                 .drop("_perm", "_slot"))


def mini_batches(sharded: DataFrame, size: int = 128) -> DataFrame:
    """Rows per consecutive mini-batch of ``size`` positions within each shard."""
    return (sharded.withColumn("batch", (F.col("position") / size).cast("int"))
                   .groupBy("epoch", "shard", "batch")
                   .agg(F.count(F.lit(1)).alias("batch_rows")))
