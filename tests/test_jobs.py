"""Properties of the writing jobs: reruns add nothing, orders agree, round trips are exact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playloom.plans import artists as AR
from playloom.plans import catalog as C
from playloom.plans import jobs as J
from playloom.plans import loads as L
from playloom.sources import csvio, landing, snapshots
from playloom.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

LOAD_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.01"


def _copy_history(spark, base, path):
    J.append_history(read_table(spark, base, "listen_history"), path)


def test_daily_load_rerun_adds_nothing(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages")
    land, hist = f"{scratch_dir}/landing", f"{scratch_dir}/history"
    _copy_history(spark, base, hist)
    last = L.day_range(pages)[1]
    landing.land(pages, land)
    first = J.run_daily_load(spark, land, hist, last, LOAD_TS)
    expected = L.daily_play_load(pages, read_table(spark, base, "listen_history"), last, LOAD_TS).count()
    assert first.appended == expected > 0
    again = J.run_daily_load(spark, land, hist, last, LOAD_TS)
    assert again.appended == 0
    assert set(first.dropped) <= {"marker", "no_date", "bad_date", "bad_streamable"}


def test_backfill_equals_daily_loads_in_order(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages")
    history = read_table(spark, base, "listen_history")
    last = L.day_range(pages)[1]
    first = last - dt.timedelta(days=6)
    one_shot = rows_of_spark(L.play_backfill(pages, history, first, last, LOAD_TS))
    hist = f"{scratch_dir}/history"
    _copy_history(spark, base, hist)
    day = first
    while day <= last:
        delta = L.daily_play_load(pages, J.read_history(spark, hist), day, LOAD_TS)
        J.append_history(delta, hist)
        day += dt.timedelta(days=1)
    gained = J.read_history(spark, hist).exceptAll(history.select(*J.HISTORY_COLUMNS))
    assert_same_rows(one_shot, rows_of_spark(gained))


def test_backfill_job_resumes_without_duplicates(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages")
    last = L.day_range(pages)[1]
    first = last - dt.timedelta(days=9)
    hist, progress = f"{scratch_dir}/history", f"{scratch_dir}/progress"
    _copy_history(spark, base, hist)
    J.run_backfill(spark, pages, hist, first, first + dt.timedelta(days=4), LOAD_TS, progress, 5)
    after_part = J.read_history(spark, hist).count()
    J.run_backfill(spark, pages, hist, first, last, LOAD_TS, progress, 5)
    total = J.read_history(spark, hist).count()
    J.run_backfill(spark, pages, hist, first, last, LOAD_TS, progress, 5)
    assert J.read_history(spark, hist).count() == total >= after_part


def test_backfill_job_loads_unlisted_listeners(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages").withColumn("user_name", F.concat(F.lit("not followed "), "user_name"))
    first, last = L.day_range(pages)
    loads = J.run_backfill(spark, pages, f"{scratch_dir}/history", first, last, LOAD_TS, f"{scratch_dir}/progress")
    assert sum(load.appended for load in loads) == J.read_history(spark, f"{scratch_dir}/history").count() > 1000
    assert sum(load.dropped.get("marker", 0) for load in loads) > 0


def test_upsert_twice_equals_once(spark, base):
    pages = read_table(spark, base, "artist_pages")
    dim = read_table(spark, base, "artist_dim")
    once = AR.artist_upsert(dim, pages, LOAD_TS)
    twice = AR.artist_upsert(once, pages, LOAD_TS)
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice))
    assert AR.artist_key_check(once).count() == 0


def test_insert_only_keeps_existing_rows(spark, base):
    pages = read_table(spark, base, "artist_pages")
    dim = read_table(spark, base, "artist_dim")
    out = AR.new_artist_insert(dim, pages, LOAD_TS)
    kept = out.join(dim.select("surrogate_key"), "surrogate_key", "left_semi")
    assert_same_rows(rows_of_spark(kept.select(*dim.columns)), rows_of_spark(dim))


def test_dimension_publish_validates_keys(spark, base, scratch_dir):
    dim = read_table(spark, base, "artist_dim")
    root = f"{scratch_dir}/dim"
    J.publish_dimension(dim, root)
    with pytest.raises(J.DuplicateKeys):
        J.publish_dimension(dim.unionByName(dim.limit(1)), root)
    assert snapshots.read_current(spark, root).count() == dim.count()


def test_bootstraps_refuse_existing_tables(spark, base, scratch_dir):
    staged = read_table(spark, base, "staged_plays")
    pages = read_table(spark, base, "artist_pages")
    J.bootstrap_history(staged, f"{scratch_dir}/h", LOAD_TS)
    with pytest.raises(J.TableExists):
        J.bootstrap_history(staged, f"{scratch_dir}/h", LOAD_TS)
    J.bootstrap_dimension(pages, f"{scratch_dir}/d", LOAD_TS)
    with pytest.raises(J.TableExists):
        J.bootstrap_dimension(pages, f"{scratch_dir}/d", LOAD_TS)
    assert J.read_history(spark, f"{scratch_dir}/h").count() == L.history_bootstrap(staged, LOAD_TS).count()


def test_artist_refresh_publishes_and_reports(spark, base, scratch_dir):
    history = read_table(spark, base, "listen_history")
    pages = read_table(spark, base, "artist_pages")
    root = f"{scratch_dir}/dim"
    J.publish_dimension(read_table(spark, base, "artist_dim"), root)
    as_of = history.agg(F.max("listen_date")).first()[0] + dt.timedelta(days=2)
    path, report = J.run_artist_refresh_daily(spark, history, pages, root, as_of, LOAD_TS)
    assert snapshots.current_path(spark, root) == path
    assert set(r.outcome for r in report.collect()) <= {"missing", "not_found", "http"}


def test_csv_round_trip_is_exact(spark, base, scratch_dir):
    staged = read_table(spark, base, "staged_plays")
    back = J.csv_round_trip(staged, f"{scratch_dir}/csv")
    assert_same_rows(rows_of_spark(back), rows_of_spark(staged))


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names with the characters that break naive CSV handling.
    rows = [(1, "a, b", ' "quoted" ', "", None, "line1\nline2", "Привет", "Café", "  edge  ")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, e string, f string, "
                                     "g string, h string")
    csvio.write_csv(df, f"{scratch_dir}/x")
    back = csvio.read_csv_text(spark, f"{scratch_dir}/x", df.columns).withColumn("id", F.col("id").cast("long"))
    assert rows_of_spark(back) == rows_of_spark(df)


def test_exports_write_one_file_per_listener_day(spark, base, scratch_dir):
    import glob
    pages = read_table(spark, base, "track_pages")
    rows = J.export_compact(pages, f"{scratch_dir}/compact")
    days = rows.select("user_name", "day").distinct().count()
    files = glob.glob(f"{scratch_dir}/compact/user_name=*/day=*/*.csv")
    assert len(files) == days
    accepted = J.export_projected(pages, f"{scratch_dir}/proj", f"{scratch_dir}/quarantine")
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine")
    from playloom.plans import documents as D
    assert accepted.count() + rejected.count() == D.marker_free_records(pages).count()
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_compact_export_parses_once_and_writes_only_the_files(spark, base, scratch_dir):
    import glob
    import os
    rows = J.export_compact(read_table(spark, base, "track_pages"), f"{scratch_dir}/compact")
    assert {len(os.listdir(day)) for day in glob.glob(f"{scratch_dir}/compact/*/*")} == {1}
    assert "from_json" not in rows._jdf.queryExecution().toString()


def test_projected_export_parses_once_and_writes_only_the_files(spark, base, scratch_dir):
    import glob
    import os
    rows = J.export_projected(read_table(spark, base, "track_pages"), f"{scratch_dir}/projected", f"{scratch_dir}/quarantine")
    assert {len(os.listdir(day)) for day in glob.glob(f"{scratch_dir}/projected/*/*")} == {1}
    assert "from_json" not in rows._jdf.queryExecution().toString()


def test_landing_replaces_only_written_days(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages")
    path = f"{scratch_dir}/landing"
    landing.land(pages, path)
    full = rows_of_spark(landing.read_landing(spark, path))
    last = L.day_range(pages)[1]
    one_day = pages.where(F.col("from_uts") == int((last - dt.date(1970, 1, 1)).days * 86400))
    landing.land(one_day, path)
    assert_same_rows(rows_of_spark(landing.read_landing(spark, path)), full)


def test_refetch_of_one_listener_leaves_the_others(spark, base, scratch_dir):
    pages = read_table(spark, base, "track_pages")
    path = f"{scratch_dir}/landing"
    landing.land(pages, path)
    full = rows_of_spark(landing.read_landing(spark, path))
    user = pages.where("http_status = 200").first()["user_name"]
    landing.land(pages.where(F.col("user_name") == user), path)
    assert_same_rows(rows_of_spark(landing.read_landing(spark, path)), full)


def test_loads_see_rows_saved_by_others(spark, base, scratch_dir):
    pages, path = read_table(spark, base, "track_pages"), f"{scratch_dir}/history"
    read_table(spark, base, "listen_history").write.parquet(path)
    history = spark.read.parquet(path)
    first, last = L.day_range(pages)
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    gained = L.play_backfill(pages, history, first, last, dt.datetime(2025, 1, 1))
    saved = gained.toPandas()
    assert len(saved) and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    spark.createDataFrame(saved, gained.schema).write.mode("append").parquet(path)
    assert L.play_backfill(pages, spark.read.parquet(path), first, last, dt.datetime(2025, 1, 1)).count() == 0


def test_partitioned_history_reads_one_day(spark, base, scratch_dir):
    history = read_table(spark, base, "listen_history")
    out = J.rewrite_history_partitioned(history, f"{scratch_dir}/h")
    assert_same_rows(rows_of_spark(out.select(*history.columns)), rows_of_spark(history))
    day = history.agg(F.max("listen_date")).first()[0]
    one = out.where(F.col("listen_date") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(listen_date" in plan
    assert one.count() == history.where(F.col("listen_date") == F.lit(day)).count()


def test_unsaved_view_empties_after_load(spark, base, scratch_dir):
    hist = f"{scratch_dir}/history"
    _copy_history(spark, base, hist)
    view = C.define_unsaved_view(spark, "unsaved_for_test",
                                 C.parquet_source(table_path(base, "staged_plays")), C.parquet_source(hist))
    rows = view.collect()
    assert rows
    delta = view.withColumn("dt_insert", F.lit(LOAD_TS).cast("timestamp")).withColumn(
        "listen_date", F.to_date("dt_listen"))
    J.append_history(delta, hist)
    spark.catalog.refreshByPath(hist)
    assert spark.table("unsaved_for_test").count() == 0
    C.drop_view(spark, "unsaved_for_test")
    assert not spark.catalog.tableExists("unsaved_for_test")


def test_audit_column_changes_the_table(spark, base):
    staged = read_table(spark, base, "staged_plays")
    staged.write.format("parquet").saveAsTable("staged_for_audit")
    C.add_audit_column(spark, "staged_for_audit", LOAD_TS)
    table = spark.table("staged_for_audit")
    assert "dt_insert" in table.columns
    assert table.where(F.col("dt_insert") != F.lit(LOAD_TS).cast("timestamp")).count() == 0
    spark.sql("DROP TABLE staged_for_audit")


def test_table_migration_keeps_data(spark, base, scratch_dir):
    history = read_table(spark, base, "listen_history")
    dim = read_table(spark, base, "artist_dim")
    rows = C.migrate_tables(spark, history, dim, f"{scratch_dir}/wh").collect()
    out = {r["name"]: r["n_rows"] for r in rows} | {"database": rows[0]["database"]}
    assert out["listen_history"] == history.count()
    assert out["artist_dim"] == dim.count()
    assert out["raw_plays"] == 0 and out["unsaved_songs"] == 0
    # The view works over the renamed tables: a new staged play shows up, a saved one doesn't.
    db = out["database"]
    spark.sql(f"INSERT INTO {db}.raw_plays VALUES ('ann', '', 'A', '0', '', '', '', 'song', '', '5 Jan 2024, 10:00')")
    spark.sql(f"INSERT INTO {db}.raw_plays SELECT user_name, artist_mbid, artist_name, CAST(streamable AS STRING), mbid, album_mbid, album_name, song_name, "
              f"song_url, date_format(dt_listen, 'd MMM yyyy, HH:mm') FROM {db}.listen_history WHERE listen_date = DATE'2024-03-01'")
    assert [r.song_name for r in spark.table(f"{db}.unsaved_songs").collect()] == ["song"]
    assert not spark.catalog.tableExists(f"{db}.unsaved_plays")


def test_compact_export_files_read_back_exactly(spark, base, scratch_dir):
    from pyspark.sql import types as T
    pages = read_table(spark, base, "track_pages")
    rows = J.export_compact(pages, f"{scratch_dir}/compact")
    text_cols = [c for c in rows.columns if c not in ("user_name", "day", "position")]
    parts = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("day", T.DateType())])
    back = csvio.read_csv_text(spark, f"{scratch_dir}/compact", text_cols, partition_schema=parts)
    assert_same_rows(rows_of_spark(back.select("user_name", "day", *text_cols)),
                     rows_of_spark(rows.select("user_name", "day", *text_cols)))
