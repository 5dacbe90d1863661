"""Loading pages and fetching a day, on made-up answers of the service."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playloom.operators.paging import unfinished_days
from playloom.plans import fetching
from playloom.plans import jobs as J
from playloom.schemas import ARTIST_DIM
from playloom.sources import snapshots

DAY, FROM, LOAD_TS = dt.date(2024, 1, 5), 1704412800, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PAGES = "page_id long, fetch_id long, user_name string, from_uts long, to_uts long, page int, fetched_at timestamp, http_status int, body string"


def page(number, fetch, user, at, hour, songs=(), total=1, status=200):
    tracks = [{"name": s, "artist": {"#text": s[0]}, "streamable": "0", "date": {"#text": "05 Jan 2024, 10:00"}} for s in songs]
    body = json.dumps({"recenttracks": {"track": tracks, "@attr": {"totalPages": str(total)}}}) if status == 200 else ""
    return number, fetch, user, FROM, FROM + 86400, at, dt.datetime(2024, 1, 6, hour), status, body


ANSWERS = [
    # ann: the later fetch lacks a page, so the earlier one counts, with the page that was asked for again.
    page(1, 10, "ann", 1, 1, ["a1", "a2"], 2), page(2, 10, "ann", 2, 1, status=503), page(3, 10, "ann", 2, 2, ["a2", "b1"]),
    page(4, 11, "ann", 1, 5, ["x1"], 2), page(5, 11, "ann", 2, 5, status=500),
    # bob: the page that failed never came.
    page(6, 12, "bob", 1, 1, ["c1"], 3), page(7, 12, "bob", 2, 1, ["c2"]), page(8, 12, "bob", 3, 1, status=429),
    # cem: of two whole fetches the later one; dora: no plays.
    page(9, 13, "cem", 1, 1, ["d1"]), page(10, 14, "cem", 1, 3, ["d2"]), page(11, 15, "dora", 1, 1, total=0)]


@pytest.fixture
def answers(spark):
    return spark.createDataFrame(ANSWERS, PAGES).repartition(3)


def songs(spark, path):
    return sorted((r.user_name, r.song_name) for r in J.read_history(spark, path).collect())


def test_days_load_whole_or_not_at_all(spark, answers, scratch_dir):
    path = f"{scratch_dir}/history"
    loaded, unfinished = J.run_paged_load(spark, answers, path, DAY, DAY, LOAD_TS)
    assert songs(spark, path) == [("ann", "a1"), ("ann", "a2"), ("ann", "a2"), ("ann", "b1"), ("cem", "d2")] and loaded.appended == 5
    assert [tuple(r) for r in unfinished.collect()] == [("bob", FROM, 1, 1)]
    assert J.run_paged_load(spark, answers, path, DAY, DAY, LOAD_TS)[0].appended == 0
    assert unfinished_days(answers.limit(0)).count() == 0


def test_a_fetched_day(spark, answers, scratch_dir):
    listeners = spark.createDataFrame([(u, dt.datetime(2024, 1, d), None) for u, d in (("ann", 1), ("bob", 1), ("cem", 5), ("eva", 5), ("late", 6))],
                                      "user_name string, registered_at timestamp, fetch_from date")
    lookups = [(1, "d", "ru", 1, 200, {"artist": {"name": "D", "url": "u/d"}}), (2, "d", "ru", 2, 503, {}), (3, "d", "en", 3, 200, {"artist": {"name": "English"}}),
               (4, "x", "ru", 1, 200, {"error": 6})]
    artists = spark.createDataFrame([(i, q, lang, dt.datetime(2024, 1, h), s, json.dumps(b)) for i, q, lang, h, s, b in lookups],
                                    "lookup_id long, artist_query string, lang string, fetched_at timestamp, http_status int, body string")
    asked = []

    def counted(service):
        def ask(requests):
            asked.append(requests.count())
            return service(requests)
        return ask

    plays = counted(fetching.recorded_service(answers, {c: c for c in ("user_name", "from_uts", "page", "fetch_id")}, "page_id", ["fetch_id"]))
    names = counted(fetching.recorded_service(artists, {"artist_name": "artist_query", "lang": "lang"}, "lookup_id"))
    history, dim = f"{scratch_dir}/history", f"{scratch_dir}/dim"
    J.publish_dimension(spark.createDataFrame([], ARTIST_DIM), dim)
    loaded, failed = J.run_fetched_day(spark, listeners, history, dim, f"{scratch_dir}/landing", DAY, LOAD_TS, plays, names)
    # ann's latest first page belongs to the fetch that lacks a page, bob lacks one too, and nobody answers for eva.
    assert songs(spark, history) == [("cem", "d2")] and loaded.appended == 1
    assert sorted(tuple(r) for r in failed.fillna(0).collect()) == [("plays", "ann", 2, 500, 5), ("plays", "bob", 3, 429, 8), ("plays", "eva", 1, 0, 0)]
    assert asked == [4, 3, 1]
    assert [(r.artist_name, r.artist_url) for r in snapshots.read_current(spark, dim).collect()] == [("D", "u/d")]
    assert J.run_fetched_day(spark, listeners, history, dim, f"{scratch_dir}/landing", DAY, LOAD_TS, plays, names)[0].appended == 0


def test_a_live_service_is_called_once_per_request(spark, scratch_dir):
    class Made:  # answers with the page's own number as the song
        def fetch(self, requests):
            bodies = [page(0, 0, "", 0, 0, [f"s{p}"], 3)[-1] for p in requests["page"]]
            return requests.assign(http_status=200, body=bodies)[["http_status", "body"]]

    listeners = spark.createDataFrame([("ann", dt.datetime(2024, 1, 1), None)], "user_name string, registered_at timestamp, fetch_from date")
    got = fetching.fetch_play_pages(listeners, DAY, fetching.live_service(Made, 2), f"{scratch_dir}/pages")
    assert sorted((r.page, r.http_status) for r in got.collect()) == [(1, 200), (2, 200), (3, 200)]
    assert got.where(F.col("body").contains("s3")).count() == 1
