"""Each named query against its DuckDB restatement, at two scales and on the dirty tables."""

import pytest

import playloom.queries as Q
from playloom.plans import artist_versions, artists as AR, audits, charts, documents as D, erasure, fetching, habits, jobs as J, loads as L, recap, reconciliation, reports as R, shared_listeners, similar
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

CASES = {
    "daytime_plays": (Q.daytime_plays, R.DAYTIME_PLAYS_SQL),
    "daytime_plays_by_year_weekday": (Q.daytime_plays_by_year_weekday, R.DAYTIME_COUNTS_RANKED_SQL),
    "user_plays_by_year_weekday": (Q.user_plays_by_year_weekday, R.DAYTIME_COUNTS_BY_USER_SQL),
    "latest_plays": (Q.latest_plays, R.LATEST_PLAYS_SQL),
    "listen_hour_profile": (Q.listen_hour_profile, R.LISTEN_HOUR_PROFILE_SQL),
    "top_artists_per_listener_year": (Q.top_artists_per_listener_year, R.TOP_ARTISTS_SQL),
    "plays_two_days_back": (Q.plays_two_days_back, R.PLAYS_TWO_DAYS_BACK_SQL),
    "artists_for_day": (Q.artists_for_day, R.ARTISTS_FOR_DAY_SQL),
    "artists_all_history": (Q.artists_all_history, R.ARTISTS_ALL_HISTORY_SQL),
    "artist_lookup_requests": (Q.artist_lookup_requests, R.ARTIST_LOOKUP_REQUESTS_SQL),
    "enriched_plays": (Q.enriched_plays, R.ENRICHED_PLAYS_SQL),
    "tag_plays_by_year": (Q.tag_plays_by_year, R.TAG_PLAYS_BY_YEAR_SQL),
    "history_key_audit": (Q.history_key_audit, audits.HISTORY_KEY_AUDIT_SQL),
    "typed_staging_reload": (Q.typed_staging_reload, L.TYPED_STAGING_RELOAD_SQL),
    "unsaved_plays": (Q.unsaved_plays, L.UNSAVED_PLAYS_SQL),
    "staged_history_load": (Q.staged_history_load, L.STAGED_HISTORY_LOAD_SQL),
    "history_bootstrap": (Q.history_bootstrap, L.HISTORY_BOOTSTRAP_SQL),
    "play_surrogate_keys": (Q.play_surrogate_keys, L.PLAY_SURROGATE_KEYS_SQL),
    "listen_time_parse": (Q.listen_time_parse, L.LISTEN_TIME_PARSE_SQL),
    "dated_staged_rows": (Q.dated_staged_rows, L.DATED_STAGED_ROWS_SQL),
    "staged_column_mapping": (Q.staged_column_mapping, L.STAGED_COLUMN_MAPPING_SQL),
    "audit_column_backfill": (Q.audit_column_backfill, L.AUDIT_COLUMN_BACKFILL_SQL),
    "history_rekey": (Q.history_rekey, L.HISTORY_REKEY_SQL),
    "stale_history_keys": (Q.stale_history_keys, L.STALE_HISTORY_KEYS_SQL),
    "play_day_windows": (Q.play_day_windows, D.PLAY_DAY_WINDOWS_SQL),
    "play_requests": (Q.play_requests, D.PLAY_REQUESTS_SQL),
    "missing_listener_days": (Q.missing_listener_days, D.MISSING_LISTENER_DAYS_SQL),
    "failed_play_fetches": (Q.failed_play_fetches, D.FAILED_PLAY_FETCHES_SQL),
    "raw_response_landing": (Q.raw_response_landing, D.RAW_RESPONSE_LANDING_SQL),
    "artist_key_check": (Q.artist_key_check, AR.ARTIST_KEY_CHECK_SQL),
    "unsaved_plays_view": (Q.unsaved_plays_view, L.UNSAVED_VIEW_ROWS_SQL),
    "weekly_artist_chart": (Q.weekly_artist_chart, charts.WEEKLY_ARTIST_CHART_SQL),
    "listening_time_by_month": (Q.listening_time_by_month, charts.LISTENING_TIME_BY_MONTH_SQL),
    "listening_sessions": (Q.listening_sessions, habits.LISTENING_SESSIONS_SQL),
    "artist_discoveries_by_month": (Q.artist_discoveries_by_month, habits.ARTIST_DISCOVERIES_BY_MONTH_SQL),
    "compact_play_fields": (Q.compact_play_fields, D.COMPACT_PLAY_FIELDS_SQL),
    "marker_free_records": (Q.marker_free_records, D.MARKER_FREE_RECORDS_SQL),
    "leading_marker_drop": (Q.leading_marker_drop, D.LEADING_MARKER_DROP_SQL),
    "play_documents": (Q.play_documents, D.PLAY_DOCUMENTS_SQL),
    "artist_surrogate_keys": (Q.artist_surrogate_keys, AR.ARTIST_SURROGATE_KEYS_SQL),
    "artist_publish_parse": (Q.artist_publish_parse, AR.ARTIST_PUBLISH_PARSE_SQL),
    "failed_artist_lookups": (Q.failed_artist_lookups, AR.FAILED_ARTIST_LOOKUPS_SQL),
    "projected_play_fields": (Q.projected_play_fields, D.PROJECTED_PLAY_FIELDS_SQL),
    "malformed_play_quarantine": (Q.malformed_play_quarantine, D.MALFORMED_PLAY_QUARANTINE_SQL),
    "empty_play_days": (Q.empty_play_days, D.EMPTY_PLAY_DAYS_SQL),
    "truncated_play_days": (Q.truncated_play_days, D.TRUNCATED_PLAY_DAYS_SQL),
    "daily_play_load": (Q.daily_play_load, L.DAILY_PLAY_LOAD_SQL),
    "play_backfill": (Q.play_backfill, L.PLAY_BACKFILL_SQL),
    "paged_play_load": (Q.paged_play_load, L.PAGED_PLAY_LOAD_SQL),
    "fetched_daily_run": (Q.fetched_daily_run, fetching.FETCHED_DAY_SQL),
    "listener_erasure": (Q.listener_erasure, erasure.LISTENER_ERASURE_SQL),
    "history_repair": (Q.history_repair, L.HISTORY_REPAIR_SQL),
    "document_archive_rebuild": (Q.document_archive_rebuild, L.DOCUMENT_ARCHIVE_SQL),
    "flattened_play_export": (Q.flattened_play_export, D.FLATTENED_EXPORT_SQL),
    "artist_attribute_history": (Q.artist_attribute_history, artist_versions.ARTIST_ATTRIBUTE_HISTORY_SQL),
    "artist_identities": (Q.artist_identities, artist_versions.ARTIST_IDENTITIES_SQL),
    "artists_with_shared_listeners": (Q.artists_with_shared_listeners, shared_listeners.SHARED_LISTENERS_SQL),
    "song_skip_rates": (Q.song_skip_rates, recap.SONG_SKIP_RATES_SQL),
    "listener_year_recap": (Q.listener_year_recap, recap.LISTENER_YEAR_RECAP_SQL),
    "history_reconciliation": (Q.history_reconciliation, reconciliation.HISTORY_RECONCILIATION_SQL),
    "artist_fields": (Q.artist_fields, AR.ARTIST_FIELDS_SQL),
    "latest_staged_artists": (Q.latest_staged_artists, AR.LATEST_STAGED_ARTISTS_SQL),
    "unsaved_artists": (Q.unsaved_artists, AR.UNSAVED_ARTISTS_SQL),
    "restaged_dim_artists": (Q.restaged_dim_artists, AR.RESTAGED_DIM_ARTISTS_SQL),
    "artist_upsert": (Q.artist_upsert, AR.ARTIST_UPSERT_SQL),
    "new_artist_insert": (Q.new_artist_insert, AR.NEW_ARTIST_INSERT_SQL),
    "artist_dim_bootstrap": (Q.artist_dim_bootstrap, AR.ARTIST_DIM_BOOTSTRAP_SQL),
    "artist_refresh_daily": (Q.artist_refresh_daily, AR.ARTIST_REFRESH_DAILY_SQL),
    "artist_refresh_full": (Q.artist_refresh_full, AR.ARTIST_REFRESH_FULL_SQL),
    "artist_lookup_pairs": (Q.artist_lookup_pairs, AR.ARTIST_LOOKUP_PAIRS_SQL),
    "daytime_weekday_stream": (Q.daytime_weekday_stream, R.DAYTIME_COUNTS_SQL),
    "compact_play_export": (Q.compact_play_export, D.COMPACT_EXPORT_ROWS_SQL),
    "projected_play_export": (Q.projected_play_export, D.PROJECTED_EXPORT_ROWS_SQL),
    "late_scrobbles": (Q.late_scrobbles, D.LATE_SCROBBLES_SQL),
    "daily_run": (Q.daily_run, J.DAILY_RUN_SQL),
    "similar_artist_components": (Q.similar_artist_components, similar.SIMILAR_ARTIST_COMPONENTS_SQL),
    "listener_retention_by_month": (Q.listener_retention_by_month, habits.LISTENER_RETENTION_BY_MONTH_SQL),
    "csv_round_trip": (Q.csv_round_trip, L.CSV_ROUND_TRIP_SQL),
    "history_partitioned_write": (Q.history_partitioned_write, L.HISTORY_PARTITIONED_WRITE_SQL),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    base = f"{data_root()}/{folder}"
    fn, sql = CASES[name]
    df = fn(spark, base)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(base), sql, df.columns))
