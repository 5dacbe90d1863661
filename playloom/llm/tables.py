"""Intermediate tables on the storage that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playloom.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's checkpoint folder and read back, so what follows
    neither computes it again nor depends on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
