"""Tables published as immutable snapshots with a pointer to the current one.

Parquet cannot be updated in place, and overwriting a table that the same job
reads fails. A merge therefore writes a new snapshot folder, validates what was
written, and only then publishes it by creating a marker named after it.
Snapshot names sort by creation time, so the newest marker names the current
snapshot. Readers always see a complete snapshot; a failed validation leaves
the previous one current, and nothing is ever deleted or renamed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playloom.sources import fs

MARKERS = "_published"


class SnapshotRejected(RuntimeError):
    """The written snapshot failed validation and was not published."""


def current_path(spark: SparkSession, root: str) -> str | None:
    names = fs.list_names(spark, f"{root}/{MARKERS}")
    return f"{root}/snapshots/{names[-1]}" if names else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return spark.read.parquet(path)


def marker_of(path: str) -> str:
    """The publication marker of a snapshot folder."""
    root, _, name = path.rstrip("/").rpartition("/snapshots/")
    return f"{root}/{MARKERS}/{name}"


def stage(df: DataFrame, root: str, validate: Callable[[DataFrame], None] | None = None,
          partition_by: Sequence[str] = (), prefix: str = "", spread_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot and validate it, without making it current. Returns its path.

    ``prefix`` leads the snapshot name, so e.g. a stream's batch number orders snapshots.
    ``spread_by`` names further columns by which a large partition is split over several tasks.
    """
    spark = df.sparkSession
    name = f"{prefix}{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/snapshots/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = df.repartitionByRange(*partition_by, *spread_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    if validate is not None:
        validate(spark.read.schema(df.schema).parquet(path))
    return path


def publish(df: DataFrame, root: str, validate: Callable[[DataFrame], None] | None = None,
            partition_by: Sequence[str] = (), prefix: str = "", spread_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot, validate it, then make it current; parameters as for ``stage``. Returns its path."""
    path = stage(df, root, validate, partition_by, prefix, spread_by)
    fs.touch(df.sparkSession, marker_of(path))
    return path
