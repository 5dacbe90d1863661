"""Catalog maintenance: the unsaved-plays view, column defaults and table migrations.

Views are created from SQL text, so every read re-resolves the tables and sees
rows appended since the view was defined. A read of the unsaved plays first finds the range of staged days and then opens
only those days of the history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.functions.keys import KEY_TIME_FORMAT
from playloom.functions.timefmt import DISPLAY_TIME_FORMAT
from playloom.schemas import ARTIST_DIM_COLUMNS, HISTORY_COLUMNS

# Staged text rows that form a play: valid time, integer streamable, absent text as ''.
STAGED_PLAYS_SQL = f"""
SELECT user_name, coalesce(artist_mbid, '') AS artist_mbid, coalesce(artist_name, '') AS artist_name,
       try_cast(streamable AS SMALLINT) AS streamable, coalesce(mbid, '') AS mbid,
       coalesce(album_mbid, '') AS album_mbid, coalesce(album_name, '') AS album_name,
       coalesce(song_name, '') AS song_name, coalesce(song_url, '') AS song_url,
       CAST(try_to_timestamp(dt_listen, '{DISPLAY_TIME_FORMAT}') AS TIMESTAMP_NTZ) AS dt_listen
FROM {{staged}}
"""

PLAY_KEY_SPARK_SQL = ("md5(concat(artist_mbid, artist_name, CAST(streamable AS STRING), mbid, album_mbid, "
                      f"album_name, song_name, song_url, date_format(dt_listen, '{KEY_TIME_FORMAT}')))")

UNSAVED_PLAYS_VIEW_SQL = f"""
CREATE OR REPLACE TEMPORARY VIEW {{view}} AS
WITH staged AS ({STAGED_PLAYS_SQL}),
keyed AS (
  SELECT {PLAY_KEY_SPARK_SQL} AS surrogate_key, *, to_date(dt_listen) AS listen_date
  FROM staged WHERE dt_listen IS NOT NULL AND streamable IS NOT NULL)
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name,
       song_name, song_url, dt_listen
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM {{history}} h
                  WHERE h.listen_date BETWEEN (SELECT min(listen_date) FROM keyed) AND (SELECT max(listen_date) FROM keyed)
                    AND h.user_name = k.user_name AND h.listen_date = k.listen_date
                    AND h.surrogate_key = k.surrogate_key)
"""


def parquet_source(path: str) -> str:
    """A SQL relation reading Parquet files at ``path``."""
    return "parquet.`" + path.replace("`", "``") + "`"


def define_unsaved_view(spark: SparkSession, view: str, staged: str, history: str) -> DataFrame:
    """Create or replace the view of staged plays not in the history; returns it."""
    spark.sql(UNSAVED_PLAYS_VIEW_SQL.format(view=view, staged=staged, history=history))
    return spark.table(view)


def drop_view(spark: SparkSession, view: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {view}")


def add_audit_column(spark: SparkSession, table: str, default_ts: dt.datetime,
                     column: str = "dt_insert") -> None:
    """Add a timestamp column with a default; rows already stored read the default."""
    stamp = default_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} TIMESTAMP DEFAULT TIMESTAMP'{stamp}+00:00')")


# Column comments of the migrated tables.
COLUMN_COMMENTS = {
    "surrogate_key": "MD5 of the nine play fields",
    "artist_name": "Artist name as reported by the service",
    "dt_listen": "Listening time, UTC wall clock, minute precision",
    "dt_insert": "When the row was written",
}


def migrate_tables(spark: SparkSession, history: DataFrame, dim: DataFrame, location: str,
                   database: str | None = None) -> DataFrame:
    """Create the staging, history and dimension tables with a delta view, comment columns,
    rename the tables to their final names, recreate the view over the new names, and
    drop the retired objects. Returns one row per remaining object with its row count.
    """
    db = database or f"playloom_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    spark.sql(f"""CREATE TABLE {db}.plays_staging (
        user_name STRING, artist_mbid STRING, artist_name STRING, streamable STRING, mbid STRING,
        album_mbid STRING, album_name STRING, song_name STRING, song_url STRING, dt_listen STRING)
        USING parquet""")
    # Tables keep their own folders, so a rename changes only the catalog entry.
    (history.select(*HISTORY_COLUMNS).repartitionByRange("listen_date", "user_name")
     .write.partitionBy("listen_date").format("parquet").option("path", f"{location}/data/plays")
     .saveAsTable(f"{db}.plays"))
    (dim.select(*ARTIST_DIM_COLUMNS).write.format("parquet").option("path", f"{location}/data/artists")
     .saveAsTable(f"{db}.artists"))
    for column, comment in COLUMN_COMMENTS.items():
        spark.sql(f"ALTER TABLE {db}.plays ALTER COLUMN {column} COMMENT '{comment}'")
    spark.sql(f"ALTER TABLE {db}.artists ALTER COLUMN artist_name COMMENT '{COLUMN_COMMENTS['artist_name']}'")

    def view_over(staging: str, plays: str) -> None:
        body = UNSAVED_PLAYS_VIEW_SQL.replace("CREATE OR REPLACE TEMPORARY VIEW", "CREATE OR REPLACE VIEW")
        spark.sql(body.format(view=f"{db}.unsaved_plays", staged=f"{db}.{staging}", history=f"{db}.{plays}"))

    view_over("plays_staging", "plays")
    spark.sql(f"ALTER TABLE {db}.plays_staging RENAME TO {db}.raw_plays")
    spark.sql(f"ALTER TABLE {db}.plays RENAME TO {db}.listen_history")
    spark.sql(f"ALTER TABLE {db}.artists RENAME TO {db}.artist_dim")
    view_over("raw_plays", "listen_history")
    spark.sql(f"ALTER VIEW {db}.unsaved_plays RENAME TO {db}.unsaved_songs")
    spark.sql(f"CREATE TABLE {db}.artists_staging (artist_name STRING, artist_mbid STRING, "
              "artist_url STRING, tags ARRAY<STRING>, dt_published TIMESTAMP_NTZ) USING parquet")
    spark.sql(f"DROP TABLE {db}.artists_staging")
    parts = []
    for name, kind in (("raw_plays", "table"), ("listen_history", "table"), ("artist_dim", "table"),
                       ("unsaved_songs", "view")):
        parts.append(spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(db).alias("database"), F.lit(name).alias("name"),
                             F.lit(kind).alias("kind"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
