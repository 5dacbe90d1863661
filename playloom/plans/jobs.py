"""Jobs that write: landing, history appends, staging reloads, dimension snapshots,
bootstraps, exports and the scheduled daily run.

Each job is one or a few lazy plans ending in a write. History appends are
partitioned by ``listen_date`` and safe to rerun (the anti join sees what the
previous run saved). The artist dimension is replaced by publishing a new,
validated snapshot. Bootstraps refuse to write over an existing table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.functions.timefmt import SECONDS_PER_DAY
from playloom.operators.flatten import flatten, map_to_staging, text_schema
from playloom.operators.merge import unsaved_plays
from playloom.operators import plays as P
from playloom.operators.plays import keyed
from playloom.operators.paging import unfinished_days
from playloom.operators.responses import parse_document, record_texts
from playloom.plans import artists as AR
from playloom.plans import documents as D
from playloom.plans import loads as L
from playloom.plans.loads import DAILY_PLAY_LOAD_SQL, LAST_WINDOW_SQL
from playloom.plans.artists import ONE_PER_KEY_SQL, STAGED_ARTISTS_SQL, UPSERT_SQL, USABLE_FOR_NAMES_SQL
from playloom.plans.fetching import Service, failed_requests, fetched_day
from playloom.plans.reports import artists_for_day
from playloom.schemas import HISTORY, HISTORY_COLUMNS, STAGED_COLUMNS, STAGED_PLAYS, TRACK_RECORD
from playloom.sources import csvio, documents, fs, landing, remote, snapshots
from playloom.sources.tables import written


class DuplicateKeys(snapshots.SnapshotRejected):
    """The dimension holds more than one row for some surrogate key."""


class TableExists(RuntimeError):
    """A bootstrap was asked to create a table that already exists."""


def require_unique_keys(dim: DataFrame) -> None:
    """Block publishing while any key is repeated (or NULL)."""
    if AR.artist_key_check(dim).limit(1).count():
        raise DuplicateKeys("artist dimension has repeated or NULL surrogate keys")


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history with its fixed schema (empty when nothing has been saved yet)."""
    if not fs.exists(spark, history_path):
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(history_path)


def by_day_ranges(df: DataFrame) -> DataFrame:
    """Range-partition rows on (listen_date, user_name) before a day-partitioned write.

    Each task then holds a contiguous run of days, so small days share a file and
    a very large day is split over several tasks: about one file per task plus
    one per day boundary, instead of one per task and day.
    """
    return df.repartitionByRange("listen_date", "user_name")


def append_history(delta: DataFrame, history_path: str) -> None:
    """Append rows under one folder per listen day."""
    (by_day_ranges(delta.select(*HISTORY_COLUMNS))
     .write.mode("append").partitionBy("listen_date").parquet(history_path))


def append_and_count(delta: DataFrame, history_path: str) -> int:
    """Append rows computed once, although they are read from the history that they go to; returns their number."""
    delta = delta.persist()
    try:
        n = delta.count()
        if n:
            append_history(delta, history_path)
        return n
    finally:
        delta.unpersist()


@dataclass
class LoadResult:
    appended: int
    dropped: dict[str, int]


def _epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def run_daily_load(spark: SparkSession, landing_path: str, history_path: str, day: dt.date,
                   load_ts) -> LoadResult:
    """Load one landed day into the history; a rerun appends nothing."""
    responses = landing.read_landing(spark, landing_path).where(F.col("day") == F.lit(day))
    delta, dropped = L.load_plan(responses, read_history(spark, history_path), load_ts, several_days=False)
    return LoadResult(append_and_count(delta, history_path), dropped)


def run_backfill(spark: SparkSession, track_pages: DataFrame, history_path: str,
                 first_day: dt.date, last_day: dt.date, load_ts, progress_path: str,
                 chunk_days: int = 31) -> list[LoadResult]:
    """Load every landed listener-day of [first, last] in chunks of days, in order.

    Responses count whether or not their listener is among the followed ones. Each finished chunk leaves a
    marker under ``progress_path``; a restarted backfill skips marked chunks, and
    a chunk interrupted mid-write is repaired by its rerun (the anti join skips
    what was saved). Within a chunk, days behave as if loaded one by one.
    """
    done = set(fs.list_names(spark, progress_path))
    results = []
    start = first_day
    while start <= last_day:
        end = min(last_day, start + dt.timedelta(days=chunk_days - 1))
        marker = f"{start:%Y%m%d}-{end:%Y%m%d}"
        if marker not in done:
            delta, dropped = L.load_plan(L.responses_for_days(track_pages, start, end), read_history(spark, history_path), load_ts)
            appended = append_and_count(delta, history_path)
            fs.touch(spark, f"{progress_path}/{marker}")
            results.append(LoadResult(appended, dropped))
        start = end + dt.timedelta(days=1)
    return results


def run_staged_load(spark: SparkSession, staged: DataFrame, staging_root: str, history_path: str,
                    load_ts) -> LoadResult:
    """Replace the typed staging table with this batch in one commit, then append unsaved rows."""
    dropped = run_typed_staging_reload(spark, staged, staging_root)
    batch = snapshots.read_current(spark, staging_root)
    delta = (unsaved_plays(keyed(batch), read_history(spark, history_path))
             .withColumn("dt_insert", F.lit(load_ts).cast("timestamp")).select(*HISTORY_COLUMNS))
    return LoadResult(append_and_count(delta, history_path), dropped)


def bootstrap_history(staged: DataFrame, history_path: str, load_ts) -> None:
    """Create the history from a staging batch; refuses an existing table."""
    spark = staged.sparkSession
    if fs.exists(spark, history_path):
        raise TableExists(history_path)
    (by_day_ranges(L.history_bootstrap(staged, load_ts))
     .write.mode("errorifexists").partitionBy("listen_date").parquet(history_path))


def bootstrap_dimension(pages: DataFrame, dim_root: str, load_ts) -> str:
    """Create the dimension from all found lookups; refuses an existing one."""
    spark = pages.sparkSession
    if snapshots.current_path(spark, dim_root) is not None:
        raise TableExists(dim_root)
    return snapshots.publish(AR.artist_dim_bootstrap(pages, load_ts), dim_root, validate=require_unique_keys)


def publish_dimension(dim: DataFrame, dim_root: str) -> str:
    return snapshots.publish(dim, dim_root, validate=require_unique_keys)


def run_artist_refresh_daily(spark: SparkSession, history: DataFrame, pages: DataFrame, dim_root: str,
                             as_of: dt.date, load_ts, strict: bool = False) -> tuple[str, DataFrame]:
    """Upsert the artists played two days before ``as_of``; publish; report unusable names."""
    dim = snapshots.read_current(spark, dim_root)
    new = AR.artist_refresh_daily(history, pages, dim, as_of, load_ts, strict=strict)
    path = publish_dimension(new, dim_root)
    names = artists_for_day(history, as_of).where(F.col("artist_name").isNotNull())
    return path, AR.refresh_report(names, pages)


def run_artist_refresh_full(spark: SparkSession, history: DataFrame, pages: DataFrame, dim_root: str,
                            load_ts) -> tuple[str, DataFrame]:
    dim = snapshots.read_current(spark, dim_root)
    new = AR.artist_refresh_full(history, pages, dim, load_ts)
    path = publish_dimension(new, dim_root)
    names = history.select("artist_name").distinct().where(F.col("artist_name").isNotNull())
    return path, AR.refresh_report(names, pages)


def daily_run_plan(track_pages: DataFrame, history: DataFrame, pages: DataFrame, dim: DataFrame,
                   run_date: dt.date, load_ts) -> DataFrame:
    """The dimension after a scheduled run for ``run_date``, without writing anything.

    The previous day's plays are loaded, then artists played two days back are
    refreshed over the history including those plays.
    """
    day = run_date - dt.timedelta(days=1)
    delta = L.daily_play_load(track_pages, history, day, load_ts)
    return AR.artist_refresh_daily(history.unionByName(delta), pages, dim, run_date, load_ts)


def run_daily(spark: SparkSession, track_pages: DataFrame, pages: DataFrame, landing_path: str,
              history_path: str, dim_root: str, run_date: dt.date, load_ts) -> dict:
    """The scheduled entry point: land the previous day, load it, refresh the artists."""
    day = run_date - dt.timedelta(days=1)
    window = track_pages.where(F.col("from_uts") == F.lit(_epoch(day)))
    failed = landing.land(window, landing_path).count()
    load = run_daily_load(spark, landing_path, history_path, day, load_ts)
    path, report = run_artist_refresh_daily(spark, read_history(spark, history_path), pages, dim_root,
                                            run_date, load_ts)
    return {"failed_fetches": failed, "appended": load.appended, "dropped": load.dropped,
            "dimension": path, "unresolved_artists": report.count()}


def rewrite_history_partitioned(history: DataFrame, out_path: str) -> DataFrame:
    """Write the history with one folder per listen day and return the written table."""
    (by_day_ranges(history.select(*HISTORY_COLUMNS))
     .write.mode("errorifexists").partitionBy("listen_date").parquet(out_path))
    return history.sparkSession.read.schema(HISTORY).parquet(out_path)


def rekey_history(spark: SparkSession, history_root: str) -> str:
    """Publish a rekeyed snapshot of the current history, keeping its day partitioning."""
    current = snapshots.read_current(spark, history_root)
    return snapshots.publish(L.history_rekey(current), history_root, partition_by=["listen_date"], spread_by=["user_name"])


def export_compact(track_pages: DataFrame, out_path: str) -> DataFrame:
    """One eight-column CSV with header per listener and day; returns the exported rows."""
    rows = written(D.compact_export_rows(track_pages), "compact-rows")
    csvio.write_csv(rows.drop("position"), out_path, partition_by=["user_name", "day"])
    return rows


def export_projected(track_pages: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Ten-column CSVs of accepted records; rejected records go to the quarantine table."""
    accepted, rejected = D.projected_export_split(track_pages)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    accepted = written(accepted, "projected-rows")
    csvio.write_csv(accepted.drop("position"), out_path, partition_by=["user_name", "day"])
    return accepted


def csv_round_trip(staged: DataFrame, path: str) -> DataFrame:
    """Write staged rows as CSV with a header and read them back with their types."""
    csvio.write_csv(staged.select(*STAGED_COLUMNS), path)
    back = csvio.read_csv_text(staged.sparkSession, path, STAGED_COLUMNS)
    types = {f.name: f.dataType for f in STAGED_PLAYS.fields}
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in STAGED_COLUMNS])


def run_artist_upsert(spark: SparkSession, pages: DataFrame, dim_root: str, load_ts) -> str:
    """Merge all found lookups into the current dimension and publish the result."""
    dim = snapshots.read_current(spark, dim_root)
    return publish_dimension(AR.artist_upsert(dim, pages, load_ts), dim_root)


def run_new_artist_insert(spark: SparkSession, pages: DataFrame, dim_root: str, load_ts) -> int:
    """Append found artists with new keys to the current dimension snapshot.

    Existing files are never rewritten; only new rows are added. Returns their number.
    """
    current = snapshots.current_path(spark, dim_root)
    if current is None:
        raise FileNotFoundError(f"no dimension published under {dim_root}")
    dim = spark.read.parquet(current)
    new = (AR.one_per_key(AR.staged_from_pages(pages))
           .join(dim.select("surrogate_key"), "surrogate_key", "left_anti")
           .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
           .select(*AR.ARTIST_DIM_COLUMNS)).persist()
    n = new.count()
    if n:
        new.write.mode("append").parquet(current)
    new.unpersist()
    return n


def run_typed_staging_reload(spark: SparkSession, staged: DataFrame, staging_root: str) -> dict[str, int]:
    """Replace the typed staging table with this batch in one commit; returns dropped rows per reason."""
    good, dropped = P.write_loadable(L.typed_staging(staged))
    snapshots.publish(good.select("row_id", *L.TYPED_PLAY_COLUMNS), staging_root)
    return dropped


def write_quarantine(track_pages: DataFrame, path: str) -> DataFrame:
    """Write the rejected records of the latest responses, with their reason and raw record."""
    records = D.quarantine_status(D.latest_records(track_pages))
    rejected = (records.where(F.col("status") == "rejected")
                .select("response_id", "user_name", "from_uts", "position", "reason",
                        F.to_json("record").alias("record")))
    rejected.write.mode("errorifexists").parquet(path)
    return track_pages.sparkSession.read.parquet(path)


# Columns of a flattened file that names the listener-day, and of the rows read back from it.
FILE_KEYS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("file_day", T.StringType())])
NOW_PLAYING_PATH = "@attr.nowplaying"


def export_flattened(track_pages: DataFrame, out_path: str) -> list[str]:
    """Every record of each listener-day's latest response as one CSV with a header; returns its columns.

    The first column has no name and numbers the records from 0. The others are all fields that any record has, by their dotted
    paths; lists are JSON text, and absent values ''.
    """
    responses = landing.landing_rows(track_pages).select("user_name", F.date_format("day", "yyMMdd").alias("file_day"), "body")
    texts = written(responses.select("user_name", "file_day", F.posexplode(record_texts(F.col("body"))).alias("row", "record")), "records")
    schema = text_schema(texts, "record", T.StructType([f for f in TRACK_RECORD.fields if f.name != "@attr"]))
    parsed = texts.withColumn("record", F.from_json("record", schema))
    flat = flatten(parsed, "record", keep=["user_name", "file_day", F.col("row").cast("string").alias("")])
    columns = [c for c in flat.columns if c not in FILE_KEYS.names]
    csvio.write_csv(flat.fillna(""), out_path, partition_by=FILE_KEYS.names, order_by=[F.col("``").cast("int")])
    return columns


def read_flattened(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Flattened CSV files as staged text rows, with the listener and day from their folders."""
    flat = csvio.read_csv_text(spark, path, columns, partition_schema=FILE_KEYS)
    playing = F.coalesce(F.col(f"`{NOW_PLAYING_PATH}`"), F.lit("")) if NOW_PLAYING_PATH in columns else F.lit("")
    staged = map_to_staging(flat, ["user_name", "file_day", F.col("``").cast("int").alias("row_index"), playing.alias("attr_nowplaying")])
    return staged.select(*[c for c in staged.columns if c != "attr_nowplaying"], "attr_nowplaying")


@dataclass
class RebuiltHistory:
    plays: int
    dropped: dict[str, int]
    unreadable: DataFrame


def rebuild_history(spark: SparkSession, archive_path: str, history_path: str, load_ts) -> RebuiltHistory:
    """Create the history anew from an archive of documents; refuses an existing table.

    ``unreadable`` lists the documents that hold no plays part, by listener, day and file.
    """
    if fs.exists(spark, history_path):
        raise TableExists(history_path)
    found = documents.read_archive(spark, archive_path)
    plays, dropped = P.write_loadable(L.plays_of_responses(found, order=["day"]))
    rows = plays.withColumn("dt_insert", F.lit(load_ts).cast("timestamp")).select(*HISTORY_COLUMNS)
    by_day_ranges(rows).write.mode("errorifexists").partitionBy("listen_date").parquet(history_path)
    unreadable = found.where(parse_document("body")["recenttracks"].isNull()).select("user_name", "day", "path")
    return RebuiltHistory(plays.count(), dropped, unreadable)


def run_history_repair(spark: SparkSession, history_root: str) -> tuple[str, DataFrame]:
    """Publish a repaired snapshot of the current history; returns its path and the rows removed per listener and day."""
    current = snapshots.read_current(spark, history_root)
    path = snapshots.publish(L.history_repair(current), history_root, partition_by=["listen_date"], spread_by=["user_name"])
    return path, L.repair_report(current, spark.read.parquet(path))


def run_paged_load(spark: SparkSession, play_pages: DataFrame, history_path: str, first_day: dt.date, last_day: dt.date,
                   load_ts) -> tuple[LoadResult, DataFrame]:
    """Append the plays of all whole fetches in a range of days; also returns the listener-days that have none."""
    delta, dropped = L.play_pages_load(play_pages, read_history(spark, history_path), first_day, last_day, load_ts)
    unfinished = unfinished_days(play_pages.where(L.whole_days(first_day, last_day)))
    return LoadResult(append_and_count(delta, history_path), dropped), unfinished


def run_fetched_day(spark: SparkSession, listeners: DataFrame, history_path: str, dim_root: str, landing_root: str, day: dt.date, load_ts,
                    plays: Service, artists: Service) -> tuple[LoadResult, DataFrame]:
    """Fetch one day's plays and artists, append to the history and publish the dimension. Returns the failed requests too.

    Answers are landed in a new folder below ``landing_root`` for each run.
    """
    path = f"{landing_root}/{day:%Y%m%d}-{uuid.uuid4().hex}"
    fetched = fetched_day(listeners, read_history(spark, history_path), snapshots.read_current(spark, dim_root), day, load_ts, plays, artists, path)
    publish_dimension(fetched.dimension, dim_root)
    return LoadResult(append_and_count(fetched.new_plays, history_path), fetched.dropped), failed_requests(fetched.requests)


def run_compact_export(spark: SparkSession, requests: DataFrame, make_transport, out_path: str) -> DataFrame:
    """Fetch each request, once, and export its plays to the eight-column CSV files."""
    pages = remote.fetch_once(requests, make_transport, keep=["user_name", "from_uts", "to_uts"])
    return export_compact(pages, out_path)


# DuckDB restatement of the dimension after the default scheduled run (run date = the
# day after the newest landed window), over views named like the tables.
DAILY_RUN_SQL = UPSERT_SQL.replace("WITH s AS (", f"""WITH delta AS ({DAILY_PLAY_LOAD_SQL}),
run_names AS (
  SELECT DISTINCT artist_name FROM (
    SELECT artist_name, listen_date FROM listen_history UNION ALL SELECT artist_name, listen_date FROM delta)
  WHERE artist_name IS NOT NULL
    AND listen_date = DATE '1970-01-01' + CAST({LAST_WINDOW_SQL} / 86400 AS INTEGER) - 1),
s AS (""", 1).format(one=ONE_PER_KEY_SQL.format(
    staged=USABLE_FOR_NAMES_SQL.format(staged=STAGED_ARTISTS_SQL, names="SELECT artist_name FROM run_names")))
