"""A keyed result table maintained by a streaming query.

Each micro-batch of an ``update``-mode aggregation holds the new values of
the keys it touched. ``batch_writer`` stores them in a folder of their own,
``<path>/updates/batch_id=<id>``, replacing that folder if the batch is
replayed after a failure, so a replay never double-applies. ``read_latest``
returns, per key, the row of the highest batch id: the current table.

Reading cost would grow with the number of batches, so ``compact`` writes
the current table as a snapshot, ``<path>/snapshots/through=<id>``; readers
then take the newest snapshot plus only the batch folders after it (pruned
by partition value). Compaction is idempotent and never deletes anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/updates/batch_id={batch_id}")
    return write_batch


def run_to_completion(updates: DataFrame, path: str, checkpoint: str,
                      name: str | None = None) -> StreamingQuery:
    """Process everything available now in ``update`` mode, then stop.
    Progress is kept in ``checkpoint``, so a later run resumes after the
    last committed batch."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(batch_writer(path))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's Hadoop file system so
    local, HDFS and object-store paths all work."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch id that a finished snapshot covers. A snapshot without
    its success marker was interrupted and is passed over."""
    if not _exists(spark, f"{path}/snapshots"):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return max((int(name.removeprefix("through=")) for name in names
                if name.startswith("through=")
                and _exists(spark, f"{path}/snapshots/{name}/_SUCCESS")), default=None)


def _updates(spark: SparkSession, path: str) -> DataFrame | None:
    """The batches written so far, None if there are none. A table that exists
    but can't be read is an error."""
    return spark.read.parquet(f"{path}/updates") if _exists(spark, f"{path}/updates") else None


def _latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != order]
    newest = F.max_by(F.struct(*values), F.col(order)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                schema: str | None = None) -> DataFrame:
    """The newest row per key: the newest snapshot overlaid with the batch
    folders written after it."""
    through, updates = _newest_snapshot(spark, path), _updates(spark, path)
    parts = []
    if through is not None:
        parts.append(spark.read.parquet(f"{path}/snapshots/through={through}")
                     .withColumn("batch_id", F.lit(through)))
    if updates is not None:
        parts.append(updates if through is None else updates.where(F.col("batch_id") > through))
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"no batches under {path}")
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(rows, keys, "batch_id")


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot covering every batch written so
    far; returns the last batch id it covers (None when there is nothing)."""
    updates = _updates(spark, path)
    if updates is None:
        return None
    last = updates.agg(F.max("batch_id")).first()[0]
    if _newest_snapshot(spark, path) == last:
        return last
    current = read_latest(spark, path, keys)
    current.write.mode("overwrite").parquet(f"{path}/snapshots/through={last}")
    return last
