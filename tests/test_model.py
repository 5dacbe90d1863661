"""Response and artist queries against the plain-Python model, at two scales and on the dirty tables."""

import datetime as dt

import pytest

import playloom.queries as Q
from tests import model as M
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]
LOAD_TS = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    base = f"{data_root()}/{request.param}"
    return base, {t: M.rows(base, t) for t in
                  ("track_pages", "listen_history", "artist_pages", "artist_dim", "listeners")}


def _check(spark, base, fn, expected, drop=()):
    df = fn(spark, base)
    if drop:
        df = df.drop(*drop)
    assert_same_rows(rows_of_spark(df), [tuple(M_norm(r)) for r in expected])


def M_norm(row):
    from tests.compare import _norm
    return tuple(_norm(x) for x in row)


def test_compact_play_fields(spark, tables):
    base, t = tables
    _check(spark, base, Q.compact_play_fields, M.compact_play_fields(t["track_pages"]))


def test_projected_play_fields(spark, tables):
    base, t = tables
    _check(spark, base, Q.projected_play_fields, M.projected_play_fields(t["track_pages"]))


def test_marker_free_records(spark, tables):
    base, t = tables
    _check(spark, base, Q.marker_free_records, M.marker_free_records(t["track_pages"]))


def test_leading_marker_drop(spark, tables):
    base, t = tables
    _check(spark, base, Q.leading_marker_drop, M.leading_marker_drop(t["track_pages"]))


def test_malformed_play_quarantine(spark, tables):
    base, t = tables
    _check(spark, base, Q.malformed_play_quarantine, M.quarantine(t["track_pages"]))


def test_play_documents(spark, tables):
    base, t = tables
    _check(spark, base, Q.play_documents, M.play_documents(t["track_pages"]))


def test_empty_play_days(spark, tables):
    base, t = tables
    _check(spark, base, Q.empty_play_days, M.empty_play_days(t["track_pages"]))


def test_truncated_play_days(spark, tables):
    base, t = tables
    _check(spark, base, Q.truncated_play_days, M.truncated_play_days(t["track_pages"]))


def test_late_scrobbles(spark, tables):
    base, t = tables
    _check(spark, base, Q.late_scrobbles, M.late_scrobbles(t["track_pages"]))


def test_exploded_play_records(spark, tables):
    import json
    base, t = tables
    got = sorted((r.response_id, r.position, r.is_marker, json.dumps(json.loads(r.record), sort_keys=True))
                 for r in Q.exploded_play_records(spark, base).collect())
    want = sorted((p["response_id"], pos, M.marker(rec), json.dumps(rec, sort_keys=True))
                  for p in t["track_pages"] if p["http_status"] == 200
                  for pos, rec in enumerate(M.track_list(p["body"]) or []))
    assert got == want


def _days(t):
    ups = [p["from_uts"] for p in t["track_pages"] if p["http_status"] == 200]
    return M.day_of(min(ups)), M.day_of(max(ups))


def test_daily_play_load(spark, tables):
    base, t = tables
    last = _days(t)[1]
    _check(spark, base, Q.daily_play_load, M.load_days(t["track_pages"], t["listen_history"], last, last),
           drop=["dt_insert"])


def test_play_backfill(spark, tables):
    base, t = tables
    first, last = _days(t)
    _check(spark, base, Q.play_backfill, M.load_days(t["track_pages"], t["listen_history"], first, last),
           drop=["dt_insert"])


def _dim_out(rows):
    return [r[:6] + (r[6],) for r in rows]


def test_artist_fields(spark, tables):
    base, t = tables
    want = [(s["lookup_id"], s["artist_query"], s["artist_name"], s["artist_mbid"], s["artist_url"], s["tags"],
             s["dt_published"]) for s in M.found(t["artist_pages"])]
    _check(spark, base, Q.artist_fields, want)


def test_artist_surrogate_keys(spark, tables):
    base, t = tables
    want = [(s["lookup_id"], s["artist_name"], s["surrogate_key"]) for s in M.found(t["artist_pages"])]
    _check(spark, base, Q.artist_surrogate_keys, want)


def test_artist_publish_parse(spark, tables):
    base, t = tables
    want = [(s["lookup_id"], s["published_text"], s["dt_published"]) for s in M.found(t["artist_pages"])]
    _check(spark, base, Q.artist_publish_parse, want)


def test_latest_staged_artists(spark, tables):
    from collections import Counter
    base, t = tables
    staged = M.found(t["artist_pages"])
    n = Counter(s["surrogate_key"] for s in staged)
    want = [(k, s["artist_name"], s["artist_mbid"], s["artist_url"], s["tags"], s["dt_published"], n[k])
            for k, s in M.one_per_key(staged).items()]
    _check(spark, base, Q.latest_staged_artists, want)


def test_unsaved_artists(spark, tables):
    base, t = tables
    keys = {d["surrogate_key"] for d in t["artist_dim"]}
    want = [(s["lookup_id"], s["surrogate_key"], s["artist_name"], s["artist_mbid"], s["artist_url"], s["tags"],
             s["dt_published"]) for s in M.found(t["artist_pages"]) if s["surrogate_key"] not in keys]
    _check(spark, base, Q.unsaved_artists, want)


def test_restaged_dim_artists(spark, tables):
    base, t = tables
    urls = {s["artist_url"] for s in M.found(t["artist_pages"])}
    want = [r for r in M.dim_rows(t["artist_dim"]).values() if r[3] in urls]
    _check(spark, base, Q.restaged_dim_artists, want)


def test_artist_upsert(spark, tables):
    base, t = tables
    _check(spark, base, Q.artist_upsert, M.upsert(t["artist_dim"], M.found(t["artist_pages"]), LOAD_TS))


def test_new_artist_insert(spark, tables):
    base, t = tables
    _check(spark, base, Q.new_artist_insert, M.insert_new(t["artist_dim"], M.found(t["artist_pages"]), LOAD_TS))


def test_artist_dim_bootstrap(spark, tables):
    base, t = tables
    _check(spark, base, Q.artist_dim_bootstrap, M.insert_new([], M.found(t["artist_pages"]), LOAD_TS))


def _names_two_back(history, as_of):
    day = as_of - dt.timedelta(days=2)
    return {h["artist_name"] for h in history if h["listen_date"] == day and h["artist_name"] is not None}


def _as_of(t):
    return max(h["listen_date"] for h in t["listen_history"]) + dt.timedelta(days=2)


def test_artist_refresh_daily(spark, tables):
    base, t = tables
    names = _names_two_back(t["listen_history"], _as_of(t))
    _check(spark, base, Q.artist_refresh_daily,
           M.upsert(t["artist_dim"], M.usable_for(names, t["artist_pages"]), LOAD_TS))


def test_artist_refresh_full(spark, tables):
    base, t = tables
    names = {h["artist_name"] for h in t["listen_history"] if h["artist_name"] is not None}
    _check(spark, base, Q.artist_refresh_full,
           M.insert_new(t["artist_dim"], M.usable_for(names, t["artist_pages"]), LOAD_TS))


def test_artist_lookup_pairs(spark, tables):
    base, t = tables
    names = _names_two_back(t["listen_history"], _as_of(t))
    _check(spark, base, Q.artist_lookup_pairs, M.lookup_pairs(names, t["artist_pages"]))


def test_failed_artist_lookups(spark, tables):
    base, t = tables
    _check(spark, base, Q.failed_artist_lookups, M.failed_lookups(t["artist_pages"]))


def test_daily_run(spark, tables):
    base, t = tables
    run_date = _days(t)[1] + dt.timedelta(days=1)
    day = run_date - dt.timedelta(days=1)
    delta = M.load_days(t["track_pages"], t["listen_history"], day, day)
    history = t["listen_history"] + [{"artist_name": r[3], "listen_date": r[11]} for r in delta]
    names = _names_two_back(history, run_date)
    _check(spark, base, Q.daily_run, M.upsert(t["artist_dim"], M.usable_for(names, t["artist_pages"]), LOAD_TS))
