"""File stream sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playloom.sources import fs


def stream_path(spark: SparkSession, path: str) -> str:
    """The file source lists folders or globs; a single file is turned into a glob
    that matches exactly it (its last character as a one-letter class)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(spark, path) and filesystem.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
