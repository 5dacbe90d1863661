"""More writing jobs: dimension merges on snapshots, staging reloads, quarantine, rekey, the CLI."""

import datetime as dt

from pyspark.sql import functions as F

from playloom import cli
from playloom.plans import artists as AR
from playloom.plans import documents as D
from playloom.plans import jobs as J
from playloom.plans import loads as L
from playloom.sources import snapshots
from playloom.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

LOAD_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def base():
    return f"{data_root()}/sf0.01"


def test_upsert_job_is_idempotent(spark, scratch_dir):
    pages, root = read_table(spark, base(), "artist_pages"), f"{scratch_dir}/dim"
    J.publish_dimension(read_table(spark, base(), "artist_dim"), root)
    J.run_artist_upsert(spark, pages, root, LOAD_TS)
    once = rows_of_spark(snapshots.read_current(spark, root))
    J.run_artist_upsert(spark, pages, root, LOAD_TS)
    assert_same_rows(rows_of_spark(snapshots.read_current(spark, root)), once)


def test_insert_job_only_appends(spark, scratch_dir):
    pages, root = read_table(spark, base(), "artist_pages"), f"{scratch_dir}/dim"
    dim = read_table(spark, base(), "artist_dim")
    path = J.publish_dimension(dim, root)
    added = J.run_new_artist_insert(spark, pages, root, LOAD_TS)
    assert snapshots.current_path(spark, root) == path
    after = snapshots.read_current(spark, root)
    assert after.count() == dim.count() + added
    assert_same_rows(rows_of_spark(after), rows_of_spark(AR.new_artist_insert(dim, pages, LOAD_TS)))
    assert J.run_new_artist_insert(spark, pages, root, LOAD_TS) == 0


def test_typed_staging_reload_replaces_contents(spark, scratch_dir):
    staged, root = read_table(spark, base(), "staged_plays"), f"{scratch_dir}/staging"
    drops = J.run_typed_staging_reload(spark, staged.limit(10), root)
    drops = J.run_typed_staging_reload(spark, staged, root)
    assert_same_rows(rows_of_spark(snapshots.read_current(spark, root)),
                     rows_of_spark(L.typed_staging_reload(staged)))
    assert sum(drops.values()) == staged.count() - L.typed_staging_reload(staged).count()


def test_staged_load_rerun_appends_nothing(spark, scratch_dir):
    staged = read_table(spark, base(), "staged_plays")
    hist = f"{scratch_dir}/history"
    J.append_history(read_table(spark, base(), "listen_history"), hist)
    first = J.run_staged_load(spark, staged, f"{scratch_dir}/staging", hist, LOAD_TS)
    assert first.appended == L.staged_history_load(staged, read_table(spark, base(), "listen_history"),
                                                   LOAD_TS).count() > 0
    assert J.run_staged_load(spark, staged, f"{scratch_dir}/staging", hist, LOAD_TS).appended == 0


def test_quarantine_table_holds_rejected_records(spark, scratch_dir):
    pages = read_table(spark, base(), "track_pages")
    written = J.write_quarantine(pages, f"{scratch_dir}/q")
    status = D.malformed_play_quarantine(pages)
    assert written.count() == status.where("status = 'rejected'").count()
    assert written.where(F.col("reason").isNull()).count() == 0


def test_rekey_publishes_partitioned_snapshot(spark, scratch_dir):
    history, root = read_table(spark, base(), "listen_history"), f"{scratch_dir}/history"
    snapshots.publish(history, root, partition_by=["listen_date"])
    path = J.rekey_history(spark, root)
    assert snapshots.current_path(spark, root) == path
    rekeyed = snapshots.read_current(spark, root)
    assert_same_rows(rows_of_spark(rekeyed.select(*history.columns)), rows_of_spark(L.history_rekey(history)))
    assert L.stale_history_keys(rekeyed).where("stored_key IS NOT NULL").count() == 0
    twice = J.rekey_history(spark, root)
    assert_same_rows(rows_of_spark(spark.read.parquet(twice).select(*history.columns)),
                     rows_of_spark(rekeyed.select(*history.columns)))


def test_cli_daily_run_is_repeatable(spark, scratch_dir):
    tables = base()
    hist, dim_root, landing = f"{scratch_dir}/history", f"{scratch_dir}/dim", f"{scratch_dir}/landing"
    J.append_history(read_table(spark, tables, "listen_history"), hist)
    J.publish_dimension(read_table(spark, tables, "artist_dim"), dim_root)
    run_date = L.day_range(read_table(spark, tables, "track_pages"))[1] + dt.timedelta(days=1)
    args = ["daily-run", "--tables", tables, "--history", hist, "--landing", landing, "--dimension", dim_root,
            "--run-date", run_date.isoformat(), "--load-ts", "2025-01-01T00:00:00"]
    first = cli.main(args)
    assert first["appended"] > 0
    dim_after = rows_of_spark(snapshots.read_current(spark, dim_root).drop("dt_insert"))
    second = cli.main(args)
    assert second["appended"] == 0
    assert_same_rows(rows_of_spark(snapshots.read_current(spark, dim_root).drop("dt_insert")), dim_after)
    want = J.daily_run_plan(read_table(spark, tables, "track_pages"), read_table(spark, tables, "listen_history"),
                            read_table(spark, tables, "artist_pages"), read_table(spark, tables, "artist_dim"),
                            run_date, LOAD_TS)
    assert_same_rows(dim_after, rows_of_spark(want.drop("dt_insert")))


def test_cli_backfill_resumes(spark, scratch_dir):
    tables = base()
    hist, progress = f"{scratch_dir}/history", f"{scratch_dir}/progress"
    J.append_history(read_table(spark, tables, "listen_history"), hist)
    last = L.day_range(read_table(spark, tables, "track_pages"))[1]
    first = last - dt.timedelta(days=13)
    args = ["backfill", "--tables", tables, "--history", hist, "--first-day", first.isoformat(),
            "--last-day", last.isoformat(), "--progress", progress, "--chunk-days", "7",
            "--load-ts", "2025-01-01T00:00:00"]
    done = cli.main(args)
    assert done["chunks"] == 2 and done["appended"] > 0
    again = cli.main(args)
    assert again == {"appended": 0, "chunks": 0, "listener_days_to_fetch": done["listener_days_to_fetch"]}


def test_repair_publishes_and_reports(spark, scratch_dir):
    history, root = read_table(spark, base(), "listen_history"), f"{scratch_dir}/history"
    snapshots.publish(history, root, partition_by=["listen_date"])
    path, removed = J.run_history_repair(spark, root)
    assert snapshots.current_path(spark, root) == path
    repaired = spark.read.parquet(path)
    assert sum(r.removed for r in removed.collect()) == history.count() - repaired.count() > 0
    assert repaired.where("surrogate_key IS NULL").count() == 0
    assert_same_rows(rows_of_spark(L.history_repair(repaired).select(*history.columns)), rows_of_spark(repaired.select(*history.columns)))
