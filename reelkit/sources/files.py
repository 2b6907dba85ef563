"""Writing many small text files from one table."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def write_text_files(lines: DataFrame, root: str, path: str = "path", order: str = "line_no",
                     value: str = "value") -> str:
    """Write a UTF-8 file below ``root`` for every ``path``, with its lines in
    the given order, each followed by LF; returns ``root``.

    A task streams its lines sorted by file, so no file is held in memory. A
    file that exists is replaced. ``root`` is an absolute path or a URI of a
    store that Arrow knows, such as ``hdfs:`` or ``s3:``.
    """
    top = root if ":" in root else os.path.abspath(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(top)
        current, out, files = None, None, 0
        for batch in batches:
            for name, line in zip(*(column.to_pylist() for column in batch.columns)):
                if name != current:
                    if out:
                        out.close()
                    store.create_dir(os.path.dirname(f"{base}/{name}"), recursive=True)
                    current, files = name, files + 1
                    out = store.open_output_stream(f"{base}/{name}", buffer_size=1 << 16)
                out.write(((line or "") + "\n").encode())
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    (lines.repartition(path).sortWithinPartitions(path, order).select(path, value)
     .mapInArrow(write, "files long").write.format("noop").mode("overwrite").save())
    return root
