"""Headed CSV files whose quoted fields may hold commas, line breaks and
doubled quotes.

Spark reads a file with such records in one task. Here any number of tasks
read one. A line break ends a record if an even number of quotes comes before
it in the file. So a first scan counts the quotes in every block of a file, the
counts are summed up from block to block, and each block then knows whether it
begins inside a quoted field. A second scan joins the lines of each record and
hands them to Spark's own parser. A record that crosses blocks is put together
from its pieces. This needs every quote to belong to a quoted field.

Files whose records all end with LF, such as those written here, need none of
this unless they are large: Spark's reader takes each in one task and one scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Bytes of a file that one task reads, at most, if LF ends its records. Spark writes a file
#: for each partition, and 128 MB of Parquet become several times as much text.
ONE_TASK = 512 << 20


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True, lf_ends: bool = False) -> DataFrame:
    """Read headed CSV with the declared ``schema``, or infer column types
    from the whole input when no schema is given. Only inference from records
    that span lines needs one task for each file; ``multiline=False`` is for
    files without such records. ``lf_ends`` says that LF alone ends the records,
    as in files of ``write_csv``; those of up to ``ONE_TASK`` bytes are then scanned once."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", multiline)
    if schema is None:
        return reader.option("inferSchema", "true").option("samplingRatio", 1.0).csv(path)
    if not multiline:
        return reader.schema(schema).csv(path)
    if not lf_ends:
        return _parsed(records(spark, path), schema)
    table = reader.schema(schema).option("lineSep", "\n").csv(path)
    large = F.col("_metadata.file_size") > ONE_TASK
    if table.where(large).isEmpty():
        return table
    return table.where(~large).unionAll(_parsed(records(spark, path, ONE_TASK), schema))


def _parsed(found: DataFrame, schema: T.StructType) -> DataFrame:
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"} | {"multiLine": "true"}
    row = F.from_csv("record", schema.toDDL(), options)
    return found.select(row.alias("row")).select("row.*")


def records(spark: SparkSession, path: str, above: int = 0) -> DataFrame:
    """(record,) for every record of the CSV files at ``path`` with more than
    ``above`` bytes, but their headers and empty lines."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .where(F.col("_metadata.file_size") > above)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = (Window.partitionBy("file").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    # One row for each block of a file, far fewer bytes than a millionth of the input.
    inside = (lines.groupBy("file", "block").agg(F.sum(quotes).alias("n"))
              .withColumn("before", F.sum("n").over(earlier)).where("before % 2 = 1")
              .select(F.col("file").alias("_file"), F.col("block").alias("_block")))
    placed = (lines.join(F.broadcast(inside), (F.col("file") == F.col("_file"))
                         & (F.col("block") == F.col("_block")), "left")
              .select("value", "file", "block", F.col("_block").isNotNull().alias("inside")))

    def cut(pieces: bool) -> DataFrame:
        return placed.mapInArrow(lambda batches: _cut(batches, pieces),
                                 "file string, block long, begins boolean, record string")

    # Pieces in the order of the file; each that begins a record starts a new one.
    place = ["block", "begins"]
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy(*place))
    crossing = (cut(True).withColumn("number", number).groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct(*place, "record"))).alias("pieces"))
                .select(F.array_join("pieces.record", "\n").alias("record")))
    return (cut(False).select("record").union(crossing)
            .select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''"))


def _cut(batches: Iterator[pa.RecordBatch], pieces: bool) -> Iterator[pa.RecordBatch]:
    """Records within one block from its lines, or the pieces of those that
    reach beyond it: the lines before the first record that begins in a block,
    and the lines of a last record without an end."""
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()),
                        ("begins", pa.bool_()), ("record", pa.string())])

    def rows(block: tuple, begins: bool, found: pa.Array) -> pa.RecordBatch:
        n = len(found)
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]] * n, pa.string()), pa.array([block[1]] * n, pa.int64()),
             pa.array([begins] * n, pa.bool_()), found.cast(pa.string())], schema=schema)

    block, held, inside, header = None, [], False, False
    for batch in batches:
        names, starts = batch.column("file"), batch.column("block").to_numpy()
        changes = np.flatnonzero(starts[1:] != starts[:-1]) + 1
        changes = np.union1d(changes, np.flatnonzero(pc.not_equal(
            names.slice(1), names.slice(0, max(0, len(names) - 1))).to_numpy(False)) + 1)
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(starts)]):
            if a == b:
                continue
            if block != (names[a].as_py(), int(starts[a])):
                if held and pieces:
                    yield rows(block, not inside, pa.array(["\n".join(held)]))
                block, held = (names[a].as_py(), int(starts[a])), []
                inside, header = batch.column("inside")[a].as_py(), starts[a] == 0
            lines = batch.column("value").slice(a, b - a)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            open_before = sum(line.count('"') for line in held) + inside
            ends = np.flatnonzero((quotes + open_before) % 2 == 0) + 1
            if not len(ends):
                held += lines.to_pylist()
                continue
            first = "\n".join([*held, *lines.slice(0, ends[0]).to_pylist()])
            if inside:
                if pieces:
                    yield rows(block, False, pa.array([first]))
            elif not header and not pieces:
                yield rows(block, True, pa.array([first]))
            inside = header = False
            held = lines.slice(ends[-1]).to_pylist()
            if not pieces:
                whole = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()),
                                                 lines.slice(ends[0], ends[-1] - ends[0]))
                yield rows(block, True, pc.binary_join(whole, "\n"))
    if held and pieces:
        yield rows(block, not inside, pa.array(["\n".join(held)]))


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed UTF-8 CSV that ``read_csv`` reads back unchanged: fields
    with a delimiter, quote or line break are quoted with quotes doubled,
    null is an empty field and '' a quoted empty field, blanks are kept."""
    (df.write.mode("overwrite")
       .option("header", True).option("quote", '"').option("escape", '"')
       .option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path
