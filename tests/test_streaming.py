"""Streams against their batch results, including a stop and restart from the checkpoint."""

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from playloom.plans import jobs as J
from playloom.plans import loads as L
from playloom.plans import reports as R
from playloom.schemas import TRACK_PAGES
from playloom.sources.tables import read_table, table_path
from playloom.streaming import daytime, plays
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def _split(df, column, n):
    """Cut ``df`` into n parts by ranges of ``column`` (order of arrival)."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(column)))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(n)]


def test_daytime_stream_survives_restart(spark, scratch_dir):
    history = read_table(spark, f"{data_root()}/sf0.01", "listen_history")
    parts = _split(history, "dt_insert", 4)
    src, res, ck = f"{scratch_dir}/src", f"{scratch_dir}/res", f"{scratch_dir}/ck"
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.mode("append").parquet(src)
    daytime.run_to_end(spark, src, res, ck, max_files_per_trigger=1)
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(src)
    got = daytime.run_to_end(spark, src, res, ck, max_files_per_trigger=1)
    want = R.daytime_plays_by_year_weekday(history).drop("rank")
    assert_same_rows(rows_of_spark(got.select("year", "day", "cnt")), rows_of_spark(want))


def test_play_stream_is_independent_of_order_and_batches(spark, scratch_dir):
    base = f"{data_root()}/sf0.01"
    pages, history_path = read_table(spark, base, "track_pages"), table_path(base, "listen_history")
    cols = [c for c in J.HISTORY_COLUMNS if c != "dt_insert"]
    batch = L.play_backfill(pages, read_table(spark, base, "listen_history"), *L.day_range(pages), dt.datetime(2025, 1, 1)).select(*cols)
    expected = rows_of_spark(batch)
    assert expected
    for name, order in (("in_turn", F.col("fetched_at")), ("backwards", F.col("fetched_at").desc())):
        src, root, ck = (f"{scratch_dir}/{name}/{part}" for part in ("source", "tables", "checkpoint"))
        parts = _split(pages, order, 3)
        parts[0].coalesce(1).write.mode("append").parquet(src)
        plays.run_to_end(spark, src, history_path, root, ck, max_files_per_trigger=1)
        for part in parts[1:]:
            part.coalesce(1).write.mode("append").parquet(src)
        plays.run_to_end(spark, src, history_path, root, ck, max_files_per_trigger=1)
        gained = plays.run_to_end(spark, src, history_path, root, ck)
        assert_same_rows(rows_of_spark(gained.select(*cols)), expected)


def test_replaced_fetch_takes_its_rows_back(spark, scratch_dir):
    # Made-up responses: the second fetch no longer has the play of the first, and a repeated batch changes nothing.
    def response(number, hour, *songs):
        tracks = [{"name": s, "streamable": "0", "date": {"#text": "05 Jan 2024, 10:00"}} for s in songs]
        return number, "ann", 1704412800, 1704499200, dt.datetime(2024, 1, 6, hour), 200, json.dumps({"recenttracks": {"track": tracks}})

    root, history = f"{scratch_dir}/tables", f"{scratch_dir}/history"
    songs = lambda: sorted(r.song_name for r in plays.read_current_history(spark, history, root).collect())
    for run, given, left in (("1", response(1, 9, "a", "b"), ["a", "b"]), ("2", response(3, 11), []), ("3", response(2, 10, "b"), []), ("4", response(4, 12, "c", "c"), ["c", "c"])):
        plays.load_batch(spark, spark.createDataFrame([given], TRACK_PAGES), history, root, run, dt.datetime(2025, 1, 1))
        assert songs() == left


def test_daytime_stream_keeps_only_recent_snapshots(spark, scratch_dir):
    from playloom.sources import fs
    history = read_table(spark, f"{data_root()}/sf0.001", "listen_history")
    src, res, ck = f"{scratch_dir}/src", f"{scratch_dir}/res", f"{scratch_dir}/ck"
    for part in _split(history, "dt_insert", 4):
        part.coalesce(1).write.mode("append").parquet(src)
    got = daytime.run_to_end(spark, src, res, ck, max_files_per_trigger=1)
    assert len(fs.list_names(spark, f"{res}/snapshots")) == 2
    assert len(fs.list_names(spark, f"{res}/_published")) == 2
    want = R.daytime_plays_by_year_weekday(history).drop("rank")
    assert_same_rows(rows_of_spark(got.select("year", "day", "cnt")), rows_of_spark(want))
