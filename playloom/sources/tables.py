"""Scans of the stored tables by name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playloom.session import scratch_path


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan lazily."""
    return spark.read.parquet(table_path(base, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read back, so that what
    follows neither computes it again nor depends on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
