"""CSV hand-off files: header, comma separator, doubled quotes, text kept byte-exact.

On write a NULL is an unquoted empty field and '' is a quoted empty field. On
read the null marker is set to a NUL character, which text never holds, so an
unquoted empty field is NULL and a quoted one stays ''. White space is never
trimmed and quoted newlines are read as part of the value.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.sources import files, fs

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
              order_by: Sequence[Column] = ()) -> None:
    """Write ``df`` as CSV; with ``partition_by`` each value combination gets one folder
    and, since rows are first grouped by those columns, one file, in the order of ``order_by``."""
    if partition_by:
        df = df.repartition(*partition_by).sortWithinPartitions(*partition_by, *order_by)
        if mode == "errorifexists" and fs.disk_path(df.sparkSession, path):
            _write_csv_files(df, path, partition_by)
            return
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _write_csv_files(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    if fs.exists(df.sparkSession, path):
        raise FileExistsError(path)
    columns = [c for c in df.columns if c not in partition_by]
    names = F.to_csv(F.struct(*[F.lit(c).alias(f"c{i}") for i, c in enumerate(columns)]), WRITE_OPTIONS)
    line = F.to_csv(F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in columns]), WRITE_OPTIONS)
    files.write_groups(df, path, partition_by, F.concat(line, F.lit("\n")), head=df.sparkSession.range(1).select(names).first()[0] + "\n", suffix=".csv")


def _records_by_name(columns: Sequence[str]) -> Callable[[bytes], Iterator[list[str | None]]]:
    def records(text: bytes) -> Iterator[list[str | None]]:
        csv.field_size_limit(2**31 - 1)
        lines = csv.reader(io.StringIO(text.decode(errors="replace"), newline=""), quoting=csv.QUOTE_NOTNULL, strict=True)
        header = next(lines)
        places = [header.index(c) for c in columns]
        for line in lines:
            if len(line) != len(header):
                raise ValueError(f"{len(line)} values under {len(header)} names")
            yield [line[i] for i in places]

    return records


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str],
                  partition_schema: T.StructType | None = None) -> DataFrame:
    """Read CSV by header name with every value as text."""
    if partition_schema is not None and fs.disk_path(spark, path):
        return files.read_groups(spark, path, partition_schema, columns, _records_by_name(columns)).drop("path")
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if partition_schema is not None:
        fields += list(partition_schema.fields)
    return (spark.read.schema(T.StructType(fields)).options(**READ_OPTIONS)
            .option("enforceSchema", "false").csv(path))
