"""Scoring labelled feature rows with a NumPy model, and the evaluation
metrics built on the scores.

The model's weights travel to executors once as a broadcast variable; each
task scores its Arrow batches with one matrix product per chunk. Everything
after the logits (prediction, loss, accuracy, confusion counts) is Spark
built-in expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.operators.features import MEAN, SCALE, STD


def pixel_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each list of an Arrow column of equally long lists."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1) if len(values) else np.zeros((0, 0))


def _matrix(values: pa.Array, raw_pixels: bool) -> np.ndarray:
    x = pixel_matrix(values)
    return (x / SCALE - MEAN) / STD if raw_pixels else x


def score(df: DataFrame, model, features: str = "features", raw_pixels: bool = False,
          keep: tuple[str, ...] = ("image_id",), chunk: int = 1024,
          weights=None) -> DataFrame:
    """Rows of ``keep`` columns with ``logits`` (array<double>) from ``model``.

    With ``raw_pixels`` the feature column holds raw pixels, normalised inside
    the task (less data moves to Python than normalised doubles). ``weights``
    may be a broadcast of the model that the caller releases after use;
    otherwise one is created.
    """
    spark = df.sparkSession
    if weights is None:
        weights = spark.sparkContext.broadcast(model)
    kept = df.select(*keep)
    schema = T.StructType(kept.schema.fields + [
        T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = weights.value
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                logits = m.logits(_matrix(part.column(features), raw_pixels)).astype(np.float64)
                ends = np.arange(len(logits) + 1, dtype=np.int32) * logits.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(k) for k in keep], pa.ListArray.from_arrays(ends, logits.ravel())],
                    [*keep, "logits"])

    return df.select(*keep, features).mapInArrow(run, schema)


def argmax(logits: Column | str) -> Column:
    """Zero-based index of the largest value; the first wins a tie."""
    a = F.col(logits) if isinstance(logits, str) else logits
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def row_cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """log Σ exp(logits) − logits[label], shifted by the maximum so that
    logits in the thousands do not overflow."""
    a = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    top = F.array_max(a)
    total = F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
    return F.log(total) + top - F.element_at(a, y + 1)


def accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    agg = scored.agg(F.count_if(argmax("logits") == F.col(label)).alias("correct"),
                     F.count(F.lit(1)).alias("total"))
    return agg.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                   F.col("total").cast("double")))


def mean_cross_entropy(scored: DataFrame, label: str = "label") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg(row_cross_entropy("logits", label)).alias("loss"))


def confusion_matrix(scored: DataFrame, label: str = "label") -> DataFrame:
    return (scored.select(F.col(label).alias("label"), argmax("logits").alias("prediction"))
                  .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows")))


def mean_gradient(df: DataFrame, model, features: str = "pixels", raw_pixels: bool = True,
                  label: str = "label", chunk: int = 1024) -> DataFrame:
    """Gradient of the mean cross-entropy over all rows, one row per weight:
    ``class, pixel, grad``.

    Each task sums its rows' gradients (chunk mean times chunk size, in
    chunks of ``chunk`` rows to bound memory) and emits them with its row
    count; one aggregation over the weight index
    divides the total by the total count, which equals averaging shard means
    weighted by shard size.
    """
    spark = df.sparkSession
    weights = spark.sparkContext.broadcast(model)
    schema = "idx int, g double, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = weights.value
        total, count = None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                x = _matrix(part.column(features), raw_pixels)
                _, g = m.loss_and_grad(x, part.column(label).to_numpy().astype(np.int64))
                total = g * len(x) if total is None else total + g * len(x)
                count += len(x)
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total),
                 pa.array(np.full(len(total), count, dtype=np.int64))], ["idx", "g", "n"])

    parts = df.select(features, label).mapInArrow(run, schema)
    per_class = model.weights.shape[1]
    return (parts.groupBy("idx").agg((F.sum("g") / F.sum("n")).alias("grad"))
                 .select((F.col("idx") / per_class).cast("int").alias("class"),
                         (F.col("idx") % per_class).cast("int").alias("pixel"), "grad"))
