"""Named queries over a folder of tables, each a function of (spark, base folder).

These bind the plans to the stored tables with default parameters: a fixed load
time so results are reproducible, and report dates derived from the data (the
newest saved day, the newest landed window). Jobs that write tables live in
``playloom.jobs``; these functions return the rows those jobs would write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playloom.plans import artists as AR
from playloom.plans import audits, documents as D, loads as L, reports as R
from playloom.plans import catalog as C
from playloom.plans import jobs as J
from playloom.plans import similar as G
from playloom.plans import artist_versions, charts, erasure, fetching, habits, recap, reconciliation, shared_listeners
from playloom.streaming import daytime as daytime_stream
from playloom.streaming import plays as play_stream
from playloom.sources import documents
from playloom.sources.tables import table_path
from playloom.session import require_utc, scratch_path
from playloom.sources.tables import read_table

# Load time stamped on rows written by the default runs.
LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    require_utc(spark)
    return read_table(spark, base, name)


def _as_of(spark, base) -> dt.date:
    return R.default_as_of(_t(spark, base, "listen_history"))


def _last_day(spark, base) -> dt.date:
    return L.day_range(_t(spark, base, "track_pages"))[1]


# reports over the history

def daytime_plays_by_year_weekday(spark, base):
    return R.daytime_plays_by_year_weekday(_t(spark, base, "listen_history"))


def user_plays_by_year_weekday(spark, base):
    return R.user_plays_by_year_weekday(_t(spark, base, "listen_history"))


def daytime_plays(spark, base):
    return R.daytime_plays(_t(spark, base, "listen_history"))


def latest_plays(spark, base):
    return R.latest_plays(_t(spark, base, "listen_history"))


def listen_hour_profile(spark, base):
    return R.listen_hour_profile(_t(spark, base, "listen_history"))


def top_artists_per_listener_year(spark, base):
    return R.top_artists_per_listener_year(_t(spark, base, "listen_history"))


def approx_artist_listeners(spark, base):
    return R.approx_artist_listeners(_t(spark, base, "listen_history"))


def approx_artist_reach_by_user_year(spark, base):
    return R.approx_artist_reach_by_user_year(_t(spark, base, "listen_history"))


def plays_two_days_back(spark, base):
    return R.plays_two_days_back(_t(spark, base, "listen_history"), _as_of(spark, base))


def artists_for_day(spark, base):
    return R.artists_for_day(_t(spark, base, "listen_history"), _as_of(spark, base))


def artists_all_history(spark, base):
    return R.artists_all_history(_t(spark, base, "listen_history"))


def artist_lookup_requests(spark, base):
    return R.artist_lookup_requests(_t(spark, base, "listen_history"), _as_of(spark, base))


def enriched_plays(spark, base):
    return R.enriched_plays(_t(spark, base, "listen_history"), _t(spark, base, "artist_dim"))


def tag_plays_by_year(spark, base):
    return R.tag_plays_by_year(_t(spark, base, "listen_history"), _t(spark, base, "artist_dim"))


# history maintenance

def history_rekey(spark, base):
    return L.history_rekey(_t(spark, base, "listen_history"))


def history_repair(spark, base):
    return L.history_repair(_t(spark, base, "listen_history"))


def stale_history_keys(spark, base):
    return L.stale_history_keys(_t(spark, base, "listen_history"))


def history_key_audit(spark, base):
    return audits.history_key_audit(_t(spark, base, "listen_history"))


# staged rows

def typed_staging_reload(spark, base):
    return L.typed_staging_reload(_t(spark, base, "staged_plays"))


def unsaved_plays(spark, base):
    return L.unsaved_staged_plays(_t(spark, base, "staged_plays"), _t(spark, base, "listen_history"))


def staged_history_load(spark, base):
    return L.staged_history_load(_t(spark, base, "staged_plays"), _t(spark, base, "listen_history"), LOAD_TS)


def history_bootstrap(spark, base):
    return L.history_bootstrap(_t(spark, base, "staged_plays"), LOAD_TS)


def play_surrogate_keys(spark, base):
    return L.play_surrogate_keys(_t(spark, base, "staged_plays"))


def listen_time_parse(spark, base):
    return L.listen_time_parse(_t(spark, base, "staged_plays"))


def dated_staged_rows(spark, base):
    return L.dated_staged_rows(_t(spark, base, "staged_plays"))


def staged_column_mapping(spark, base):
    return L.staged_column_mapping(_t(spark, base, "staged_plays"))


def audit_column_backfill(spark, base):
    return L.audit_column_backfill(_t(spark, base, "staged_plays"), LOAD_TS)


# landed responses

def daily_play_load(spark, base):
    return L.daily_play_load(_t(spark, base, "track_pages"), _t(spark, base, "listen_history"),
                             _last_day(spark, base), LOAD_TS)


def play_backfill(spark, base):
    pages = _t(spark, base, "track_pages")
    first, last = L.day_range(pages)
    return L.play_backfill(pages, _t(spark, base, "listen_history"), first, last, LOAD_TS)


def paged_play_load(spark, base):
    pages = _t(spark, base, "play_pages")
    return L.play_pages_load(pages, _t(spark, base, "listen_history"), *L.day_range(pages), LOAD_TS)[0]


def play_documents(spark, base):
    return D.play_documents(_t(spark, base, "track_pages"))


def truncated_play_days(spark, base):
    return D.truncated_play_days(_t(spark, base, "track_pages"))


def empty_play_days(spark, base):
    return D.empty_play_days(_t(spark, base, "track_pages"))


def exploded_play_records(spark, base):
    return D.exploded_play_records(_t(spark, base, "track_pages"))


def compact_play_fields(spark, base):
    return D.compact_play_fields(_t(spark, base, "track_pages"))


def projected_play_fields(spark, base):
    return D.projected_play_fields(_t(spark, base, "track_pages"))


def marker_free_records(spark, base):
    return D.marker_free_records(_t(spark, base, "track_pages"))


def leading_marker_drop(spark, base):
    return D.leading_marker_drop(_t(spark, base, "track_pages"))


def malformed_play_quarantine(spark, base):
    return D.malformed_play_quarantine(_t(spark, base, "track_pages"))


def failed_play_fetches(spark, base):
    return D.failed_play_fetches(_t(spark, base, "track_pages"))


def late_scrobbles(spark, base):
    return D.late_scrobbles(_t(spark, base, "track_pages"))


def play_day_windows(spark, base):
    return D.play_day_windows(_t(spark, base, "track_pages"))


def play_requests(spark, base):
    first, last = L.day_range(_t(spark, base, "track_pages"))
    return D.play_requests(_t(spark, base, "listeners"), first, last)


def missing_listener_days(spark, base):
    first, last = L.day_range(_t(spark, base, "track_pages"))
    return D.missing_listener_days(_t(spark, base, "listeners"), _t(spark, base, "track_pages"), first, last)


def raw_response_landing(spark, base):
    return D.raw_response_landing(_t(spark, base, "track_pages"))


# artists

def artist_fields(spark, base):
    return AR.artist_fields(_t(spark, base, "artist_pages"))


def artist_surrogate_keys(spark, base):
    return AR.artist_surrogate_keys(_t(spark, base, "artist_pages"))


def artist_publish_parse(spark, base):
    return AR.artist_publish_parse(_t(spark, base, "artist_pages"))


def latest_staged_artists(spark, base):
    return AR.latest_staged_artists(_t(spark, base, "artist_pages"))


def unsaved_artists(spark, base):
    return AR.unsaved_artists(_t(spark, base, "artist_pages"), _t(spark, base, "artist_dim"))


def restaged_dim_artists(spark, base):
    return AR.restaged_dim_artists(_t(spark, base, "artist_dim"), _t(spark, base, "artist_pages"))


def artist_upsert(spark, base):
    return AR.artist_upsert(_t(spark, base, "artist_dim"), _t(spark, base, "artist_pages"), LOAD_TS)


def new_artist_insert(spark, base):
    return AR.new_artist_insert(_t(spark, base, "artist_dim"), _t(spark, base, "artist_pages"), LOAD_TS)


def artist_dim_bootstrap(spark, base):
    return AR.artist_dim_bootstrap(_t(spark, base, "artist_pages"), LOAD_TS)


def artist_refresh_daily(spark, base):
    return AR.artist_refresh_daily(_t(spark, base, "listen_history"), _t(spark, base, "artist_pages"),
                                   _t(spark, base, "artist_dim"), _as_of(spark, base), LOAD_TS)


def artist_refresh_full(spark, base):
    return AR.artist_refresh_full(_t(spark, base, "listen_history"), _t(spark, base, "artist_pages"),
                                  _t(spark, base, "artist_dim"), LOAD_TS)


def artist_lookup_pairs(spark, base):
    return AR.artist_lookup_pairs(_t(spark, base, "listen_history"), _t(spark, base, "artist_pages"),
                                  _as_of(spark, base))


def failed_artist_lookups(spark, base):
    return AR.failed_artist_lookups(_t(spark, base, "artist_pages"))


def artist_key_check(spark, base):
    return AR.artist_key_check(_t(spark, base, "artist_dim"))


# queries whose job writes files; outputs go to a fresh folder under the checkpoint root

def compact_play_export(spark, base):
    return J.export_compact(_t(spark, base, "track_pages"), scratch_path(spark, "compact-export"))


def projected_play_export(spark, base):
    return J.export_projected(_t(spark, base, "track_pages"), scratch_path(spark, "projected-export"),
                              scratch_path(spark, "projected-quarantine"))


def csv_round_trip(spark, base):
    return J.csv_round_trip(_t(spark, base, "staged_plays"), scratch_path(spark, "staged-csv"))


def history_partitioned_write(spark, base):
    return J.rewrite_history_partitioned(_t(spark, base, "listen_history"), scratch_path(spark, "history"))


def daily_run(spark, base):
    run_date = _last_day(spark, base) + dt.timedelta(days=1)
    return J.daily_run_plan(_t(spark, base, "track_pages"), _t(spark, base, "listen_history"),
                            _t(spark, base, "artist_pages"), _t(spark, base, "artist_dim"), run_date, LOAD_TS)


def unsaved_plays_view(spark, base):
    return C.define_unsaved_view(spark, "unsaved_plays_view",
                                 C.parquet_source(table_path(base, "staged_plays")),
                                 C.parquet_source(table_path(base, "listen_history")))


def table_migration(spark, base):
    return C.migrate_tables(spark, _t(spark, base, "listen_history"), _t(spark, base, "artist_dim"),
                            scratch_path(spark, "warehouse"))


def daytime_weekday_stream(spark, base):
    root = scratch_path(spark, "daytime-stream")
    return daytime_stream.run_to_end(spark, table_path(base, "listen_history"), f"{root}/result",
                                     f"{root}/checkpoint")


def document_archive_rebuild(spark, base):
    root = scratch_path(spark, "archive")
    documents.write_archive(_t(spark, base, "track_pages"), f"{root}/documents")
    J.rebuild_history(spark, f"{root}/documents", f"{root}/history", LOAD_TS)
    return J.read_history(spark, f"{root}/history")


def flattened_play_export(spark, base):
    path = scratch_path(spark, "flattened-export")
    return J.read_flattened(spark, path, J.export_flattened(_t(spark, base, "track_pages"), path))


def fetched_daily_run(spark, base):
    pages, last = _t(spark, base, "play_pages"), L.day_range(_t(spark, base, "play_pages"))[1]
    plays = fetching.recorded_service(pages, {"user_name": "user_name", "from_uts": "from_uts", "page": "page", "fetch_id": "fetch_id"}, "page_id", ["fetch_id"])
    artists = fetching.recorded_service(_t(spark, base, "artist_pages"), {"artist_name": "artist_query", "lang": "lang"}, "lookup_id")
    return fetching.fetched_day(_t(spark, base, "listeners"), _t(spark, base, "listen_history"), _t(spark, base, "artist_dim"), last, LOAD_TS,
                                plays, artists, scratch_path(spark, "fetched-day")).requests


def listener_erasure(spark, base):
    tables = {t: _t(spark, base, t) for t in erasure.LISTENER_TABLES}
    return erasure.erase_listeners(tables, erasure.first_registered(tables["listeners"]), scratch_path(spark, "erasure")).report


def artist_attribute_history(spark, base):
    return artist_versions.artist_attribute_history(_t(spark, base, "artist_dim"), _t(spark, base, "artist_pages"))


def artist_identities(spark, base):
    return artist_versions.artist_identities(_t(spark, base, "artist_dim"), _t(spark, base, "artist_pages"))


def play_stream_load(spark, base):
    root = scratch_path(spark, "play-stream")
    return play_stream.run_to_end(spark, table_path(base, "track_pages"), table_path(base, "listen_history"), root, f"{root}/checkpoint")


# the similar-artists graph

def similar_artist_components(spark, base):
    return G.similar_artist_components(_t(spark, base, "artist_pages"))


def similar_artist_rank(spark, base):
    return G.similar_artist_rank(_t(spark, base, "artist_pages"))


def inferred_artist_tags(spark, base):
    return G.inferred_artist_tags(_t(spark, base, "artist_pages"))


def artists_with_shared_listeners(spark, base):
    return shared_listeners.artists_with_shared_listeners(_t(spark, base, "listen_history"))


# listening habits

def listening_sessions(spark, base):
    return habits.listening_sessions(_t(spark, base, "listen_history"))


def artist_discoveries_by_month(spark, base):
    return habits.artist_discoveries_by_month(_t(spark, base, "listen_history"))


def listener_retention_by_month(spark, base):
    return habits.listener_retention_by_month(_t(spark, base, "listeners"), _t(spark, base, "listen_history"))


def weekly_artist_chart(spark, base):
    return charts.weekly_artist_chart(_t(spark, base, "listen_history"))


def song_skip_rates(spark, base):
    return recap.song_skip_rates(_t(spark, base, "listen_history"), _t(spark, base, "track_lengths"))


def listener_year_recap(spark, base):
    return recap.listener_year_recap(_t(spark, base, "listen_history"), _t(spark, base, "artist_dim"), _t(spark, base, "track_lengths"))


def history_reconciliation(spark, base):
    return reconciliation.history_reconciliation(_t(spark, base, "track_pages"), _t(spark, base, "listen_history"))


def listening_time_by_month(spark, base):
    return charts.listening_time_by_month(_t(spark, base, "listen_history"), _t(spark, base, "track_lengths"))
