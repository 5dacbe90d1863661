"""Erasing listeners on request from every table that holds their data.

Each table is written anew without their rows. Only when all new tables are written and hold none of the names do
they become current, all together, so no reader sees a listener in one table who is gone from another. Artist
tables name no listener.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators.joins import broadcast_if_small
from playloom.sources import fs, snapshots

# Tables with a user_name, and the columns that partition them.
LISTENER_TABLES = {"listeners": [], "track_pages": [], "play_pages": [], "staged_plays": [], "listen_history": ["listen_date"]}


@dataclass
class Erasure:
    """``report(table_name, user_name, removed_rows, kept_rows)`` has a row per table and name. ``superseded`` lists the
    snapshots that were current before: they still hold the erased rows, and whoever owns the storage must remove them."""

    report: DataFrame
    superseded: list[str]


def first_registered(listeners: DataFrame, n: int = 10) -> list[str]:
    """The ``n`` listeners who registered first."""
    rows = listeners.groupBy("user_name").agg(F.min("registered_at").alias("since")).orderBy("since", "user_name").limit(n)
    return [r.user_name for r in rows.collect()]


def erase_listeners(tables: Mapping[str, DataFrame], names: Collection[str], root: str) -> Erasure:
    """Publish ``tables`` without the rows of ``names``, each as a snapshot below ``root/<table name>``.

    Names match exactly; repeated ones count once, and one that no table has removes nothing. Rows without a name
    stay. If a name is left in any new table, none becomes current and ``SnapshotRejected`` is raised.
    """
    spark = next(iter(tables.values())).sparkSession
    erased = broadcast_if_small(spark.createDataFrame([(n,) for n in sorted(set(names))], "user_name string"))

    def none_left(table: DataFrame) -> None:
        if not table.join(erased, "user_name", "left_semi").isEmpty():
            raise snapshots.SnapshotRejected("a name to be erased is left")

    superseded = [path for t in tables if (path := snapshots.current_path(spark, f"{root}/{t}"))]
    staged = {}
    try:
        for t, rows in tables.items():
            days = LISTENER_TABLES[t]
            kept = rows.join(erased, "user_name", "left_anti").select(rows.columns)
            staged[t] = snapshots.stage(kept, f"{root}/{t}", partition_by=days, spread_by=["user_name"] if days else [])
            none_left(spark.read.schema(rows.schema).parquet(staged[t]))
    except Exception:
        for path in staged.values():
            fs.remove_own(spark, path)
        raise
    report = _report(tables, staged, erased)
    for path in staged.values():
        fs.touch(spark, snapshots.marker_of(path))
    return Erasure(report, superseded)


def _report(tables: Mapping[str, DataFrame], staged: Mapping[str, str], erased: DataFrame) -> DataFrame:
    parts = []
    for t, rows in tables.items():
        removed = rows.join(erased, "user_name", "left_semi").groupBy("user_name").agg(F.count(F.lit(1)).alias("removed_rows"))
        kept = rows.sparkSession.read.schema(rows.schema).parquet(staged[t]).count()
        parts.append(erased.join(removed, "user_name", "left").select(
            F.lit(t).alias("table_name"), "user_name", F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"),
            F.lit(kept).cast("bigint").alias("kept_rows")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# DuckDB restatement for the ten listeners who registered first, over views named like the tables.
LISTENER_ERASURE_SQL = "WITH erased AS (SELECT user_name FROM listeners GROUP BY 1 ORDER BY min(registered_at), 1 LIMIT 10)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, e.user_name, (SELECT count(*) FROM {t} r WHERE r.user_name = e.user_name) AS removed_rows,
       (SELECT count(*) FROM {t} r WHERE r.user_name IS NULL OR r.user_name NOT IN (SELECT user_name FROM erased)) AS kept_rows
FROM erased e""" for t in LISTENER_TABLES)
