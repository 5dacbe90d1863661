"""One small file per group of rows, for hand-offs and archives with a file for each listener and day.

Spark's own writer asks Hadoop for each file and folder, and on a disk path Hadoop starts a process for each of them to set its
permissions; the job's end then moves the files one after the other, and a later read lists them all in Spark's driver. Here the
tasks write the files where they belong, and list and read them again by their outermost folder.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.sources import fs

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# About so many bytes of files are handed on at once.
BATCH_BYTES = 4_000_000


def write_groups(rows: DataFrame, path: str, folders: Sequence[str], text: Column, head: str = "", suffix: str = "") -> None:
    """Write ``text`` of all rows with the same ``folders`` values, one after the other, to one file that begins with ``head``.

    Rows of a group must follow each other in one partition. Files lie in folders named like Spark's partitions
    (``user_name=ann/day=2024-01-05``) on a disk that all executors share. A repeated task replaces its own files; a file has its
    name only when it is whole.
    """
    root, run, start, no_value = fs.disk_path(rows.sparkSession, path), uuid.uuid4().hex, head.encode(), NO_VALUE

    def folder(name: str, value: str | None) -> str:
        escaped = re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", value or "")
        return f"{name}={escaped or no_value}"

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n, group, out = TaskContext.get().partitionId(), 0, None, None
        part = whole = ""
        try:
            for batch in batches:
                *keys, texts = (column.to_pylist() for column in batch.columns)
                for key, value in zip(zip(*keys), texts):
                    if key != group:
                        if out:
                            out.close()
                            os.replace(part, whole)
                        place = os.path.join(root, *map(folder, folders, key))
                        os.makedirs(place, exist_ok=True)
                        name = f"part-{task:05d}-{run}-{n}{suffix}"
                        part, whole = f"{place}/.{name}", f"{place}/{name}"
                        out, group, n = open(part, "wb"), key, n + 1
                        out.write(start)
                    out.write(value)
            if out:
                out.close()
                os.replace(part, whole)
        finally:
            if out:
                out.close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([n], pa.int64())})

    named = rows.select(*[F.col(c).cast("string").alias(c) for c in folders], text.cast("binary").alias("_text"))
    named.mapInArrow(save, "files long").agg(F.sum("files")).collect()
    fs.touch(rows.sparkSession, f"{path}/_SUCCESS")


def read_groups(spark: SparkSession, path: str, folders: T.StructType, columns: Sequence[str],
                records: Callable[[bytes], Iterable[Sequence[str | bytes | None]]]) -> DataFrame:
    """The ``records`` of every file as ``columns`` of text, then the values of its ``folders`` and its ``path``."""
    root, no_value, most = fs.disk_path(spark, path), NO_VALUE, BATCH_BYTES
    tops = [name for name in sorted(os.listdir(root)) if name.startswith(f"{folders.names[0]}=")]
    names = [*folders.names, "path"]

    def batch(rows: list, places: list) -> pa.RecordBatch:
        cells = [*zip(*rows)] + [*zip(*places)]
        return pa.RecordBatch.from_arrays([pa.array([v.encode() if isinstance(v, str) else v for v in c], pa.binary()) for c in cells],
                                          [f"c{i}" for i in range(len(cells))])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, places, size = [], [], 0
        for top in (t for b in batches for t in b.column(0).to_pylist()):
            for place, _, found in os.walk(os.path.join(root, top)):
                said = [part.split("=", 1)[1] for part in os.path.relpath(place, root).split(os.sep)]
                values = [None if v == no_value else re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), v) for v in said]
                for file in (f for f in found if f[0] not in "._"):
                    with open(os.path.join(place, file), "rb") as f:
                        text = f.read()
                    new = [*records(text)]
                    rows += new
                    places += [(*values, f"file:{place}/{file}")] * len(new)
                    size += len(text)
                    if size > most and rows:
                        yield batch(rows, places)
                        rows, places, size = [], [], 0
        if rows:
            yield batch(rows, places)

    tasks = max(1, min(len(tops), 4 * spark.sparkContext.defaultParallelism))
    read = (spark.createDataFrame([(t,) for t in tops], "top string").repartition(tasks)
            .mapInArrow(load, ", ".join(f"c{i} binary" for i in range(len(columns) + len(names)))))
    types = {f.name: f.dataType for f in folders.fields}
    return read.select(*[F.col(f"c{i}").cast("string").cast(types.get(name, T.StringType()) if i >= len(columns) else "string").alias(name)
                         for i, name in enumerate([*columns, *names])])
