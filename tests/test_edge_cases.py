"""Hand-built rows for the awkward cases: golden keys, body shapes, dates, hours, artists."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playloom.functions import artist_surrogate_key, is_daytime, parse_display_time, play_surrogate_key
from playloom.plans import artists as AR
from playloom.plans import documents as D
from playloom.plans import loads as L
from playloom.schemas import HISTORY, TRACK_PAGES

DAY = dt.date(2024, 12, 20)
UTS = (DAY - dt.date(1970, 1, 1)).days * 86400
AT = dt.datetime(2024, 12, 21, 3, 0, tzinfo=dt.timezone.utc)


def rec(name, date="20 Dec 2024, 10:00", marker=False, album=True, image=True, artist="Artist A", streamable="0"):
    r = {"artist": {"mbid": "", "#text": artist}, "streamable": streamable, "mbid": "", "name": name,
         "url": f"https://example.org/{name}"}
    if image:
        r["image"] = [{"size": "small", "#text": f"https://img.example.org/{name}.png"}]
    else:
        r["image"] = []
    if album:
        r["album"] = {"mbid": "", "#text": "Album A"}
    if date is not None:
        r["date"] = {"#text": date}
    if marker:
        r["@attr"] = {"nowplaying": "true"}
        r.pop("date", None)
    return r


def body(track, total=None):
    attr = {"user": "u", "page": "1", "perPage": "200", "totalPages": "1",
            "total": str(total if total is not None else (len(track) if isinstance(track, list) else 1))}
    return json.dumps({"recenttracks": {"track": track, "@attr": attr}}, ensure_ascii=False)


def pages(spark, bodies, status=200):
    rows = [(i, "listener", UTS, UTS + 86400, AT + dt.timedelta(minutes=i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TRACK_PAGES)


def empty_history(spark):
    return spark.createDataFrame([], HISTORY)


def test_golden_keys(spark):
    row = spark.createDataFrame(
        [("", "Artist A", 0, "", "", "Album A", "Song A", "https://example.org/a", dt.datetime(2024, 1, 1, 10))],
        "artist_mbid string, artist_name string, streamable smallint, mbid string, album_mbid string, "
        "album_name string, song_name string, song_url string, dt_listen timestamp_ntz")
    assert row.select(play_surrogate_key()).first()[0] == "476bc83376aa2e90919995da0a324b5b"
    artist = spark.createDataFrame([("Артист Б", "", "https://example.org/b")], "artist_name string, "
                                   "artist_mbid string, artist_url string")
    assert artist.select(artist_surrogate_key()).first()[0] == "20a1599dc93ed1ad0de2457be82e3609"


def test_display_time_forms(spark):
    texts = ["05 Jun 2022, 21:56", "5 Jun 2022 21:56", "", None, "31 Feb 2022, 10:00", "12 Dec 2024, 23:49:11"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_display_time("t")).collect()]
    assert got == [dt.datetime(2022, 6, 5, 21, 56), dt.datetime(2022, 6, 5, 21, 56), None, None, None, None]


def test_daytime_hour_edges(spark):
    times = [dt.datetime(2024, 1, 1, h, m) for h, m in ((2, 59), (3, 0), (16, 59), (17, 0))]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(is_daytime("t")).collect()] == [False, True, True, False]


def test_lone_object_is_one_record(spark):
    df = pages(spark, [body(rec("solo"))])
    assert [(r.position, r.song_name) for r in D.compact_play_fields(df).collect()] == [(0, "solo")]
    assert D.play_documents(df).first().track_shape == "object"


def test_marker_positions(spark):
    df = pages(spark, [body([rec("a"), rec("now", marker=True), rec("b")])])
    assert sorted(r.position for r in D.marker_free_records(df).collect()) == [0, 2]
    assert sorted(r.position for r in D.leading_marker_drop(df).collect()) == [0, 1, 2]
    lead = pages(spark, [body([rec("now", marker=True), rec("a")])])
    assert sorted(r.position for r in D.leading_marker_drop(lead).collect()) == [1]


def test_empty_and_marker_only_days(spark):
    df = pages(spark, [body([]), body([rec("now", marker=True)])])
    df = df.withColumn("from_uts", F.col("from_uts") + F.col("response_id") * 86400)
    got = sorted((r.n_markers) for r in D.empty_play_days(df).collect())
    assert got == [0, 1]
    assert L.daily_play_load(df, empty_history(spark), DAY, AT).count() == 0


def test_quarantine_reasons_add_up(spark):
    recs = [rec("ok"), rec("noalbum", album=False), rec("noimage", image=False), rec("nodate", date=""),
            rec("bad", date="31 Feb 2024, 10:00"), rec("now", marker=True)]
    df = pages(spark, [body(recs)])
    got = {r.position: (r.status, r.reason) for r in D.malformed_play_quarantine(df).collect()}
    assert got == {0: ("good", None), 1: ("rejected", "no_album"), 2: ("rejected", "no_image"),
                   3: ("rejected", "no_date"), 4: ("rejected", "bad_date"), 5: ("marker", None)}
    loaded = {r.song_name for r in L.daily_play_load(df, empty_history(spark), DAY, AT).collect()}
    assert loaded == {"ok", "noalbum", "noimage"}


def test_full_page_is_flagged(spark):
    df = pages(spark, [body([rec(f"s{i}", date=f"20 Dec 2024, {i // 60 % 24:02d}:{i % 60:02d}") for i in range(200)],
                            total=250)])
    r = D.truncated_play_days(df).first()
    assert r.reported_total == 250
    assert D.play_documents(df).first().truncated


def test_double_scrobble_kept_then_not_reloaded(spark):
    df = pages(spark, [body([rec("same"), rec("same")])])
    first = L.daily_play_load(df, empty_history(spark), DAY, AT)
    assert first.count() == 2
    assert L.daily_play_load(df, first, DAY, AT).count() == 0


def test_latest_fetch_wins_and_late_plays_reported(spark):
    df = pages(spark, [body([rec("a")]), body([rec("b", date="20 Dec 2024, 11:00"), rec("a")])])
    assert {r.song_name for r in L.daily_play_load(df, empty_history(spark), DAY, AT).collect()} == {"a", "b"}
    assert [r.song_name for r in D.late_scrobbles(df).collect()] == ["b"]


def test_non_integer_streamable_is_dropped(spark):
    df = pages(spark, [body([rec("x", streamable="yes"), rec("y", streamable="1")])])
    got = L.daily_play_load(df, empty_history(spark), DAY, AT).collect()
    assert [(r.song_name, r.streamable) for r in got] == [("y", 1)]


def artist_pages(spark, rows):
    return spark.createDataFrame(
        [(i, q, "ru", AT + dt.timedelta(minutes=i), s, b) for i, (q, s, b) in enumerate(rows)],
        "lookup_id long, artist_query string, lang string, fetched_at timestamp, http_status int, body string")


def artist_body(name, mbid=None, tags=None, published=None, url=None):
    a = {"name": name, "url": url or f"https://example.org/music/{name}"}
    if mbid is not None:
        a["mbid"] = mbid
    if tags is not None:
        a["tags"] = {"tag": [{"name": t, "url": ""} for t in tags]}
    if published is not None:
        a["bio"] = {"published": published, "summary": "", "content": ""}
    return json.dumps({"artist": a}, ensure_ascii=False)


def test_artist_defaults(spark):
    df = artist_pages(spark, [("Bare", 200, artist_body("Bare"))])
    r = AR.artist_fields(df).first()
    assert (r.artist_mbid, r.tags, r.dt_published) == ("", [], None)


def test_unknown_artist_is_reported_and_others_load(spark):
    unknown = json.dumps({"error": 6, "message": "not found", "links": []})
    df = artist_pages(spark, [("Known", 200, artist_body("Known", tags=["rock"])), ("Nobody", 200, unknown),
                              ("Down", 500, "")])
    failed = {r.artist_query: (r.failure, r.error_code) for r in AR.failed_artist_lookups(df).collect()}
    assert failed == {"Nobody": ("not_found", 6), "Down": ("http", None)}
    assert [r.artist_name for r in AR.artist_fields(df).collect()] == ["Known"]


def test_strict_refresh_fails_on_http_error(spark):
    history = spark.createDataFrame(
        [("k", "u", "", "Down", 0, "", "", "", "", "", dt.datetime(2024, 12, 18, 10), AT, dt.date(2024, 12, 18))],
        HISTORY)
    df = artist_pages(spark, [("Down", 500, "")])
    dim = spark.createDataFrame([], "surrogate_key string, artist_name string, artist_mbid string, "
                                "artist_url string, tags array<string>, dt_published timestamp_ntz, dt_insert timestamp")
    with pytest.raises(AR.LookupFailure):
        AR.artist_refresh_daily(history, df, dim, dt.date(2024, 12, 20), AT, strict=True)
    assert AR.artist_refresh_daily(history, df, dim, dt.date(2024, 12, 20), AT).count() == 0


def test_two_staged_rows_with_one_key_keep_later_published(spark):
    df = artist_pages(spark, [("X", 200, artist_body("X", tags=["b"], published="01 Jan 2023, 10:00")),
                              ("X", 200, artist_body("X", tags=["a"], published="01 Jan 2024, 10:00")),
                              ("X", 200, artist_body("X", tags=["c"]))])
    rows = AR.latest_staged_artists(df).collect()
    assert [(r.tags, r.dt_published, r.n_lookups) for r in rows] == [(["a"], dt.datetime(2024, 1, 1, 10), 3)]
