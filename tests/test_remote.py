"""Fetching through an injected transport, and the fetch-to-CSV export."""

import datetime as dt
import io
import json
import sys
import urllib.error
import urllib.parse

import pandas as pd
import pytest
from pyspark import cloudpickle

from playloom.plans import documents as D
from playloom.plans import jobs as J
from playloom.sources import remote

# Executors may not have the tests folder on their path, so this module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.date(2024, 12, 20)


class CannedTransport:
    """Made-up service answers: one play per listener, a 503 for the listener named 'busy'."""

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        status, body = [], []
        for _, r in requests.iterrows():
            if r["user_name"] == "busy":
                status.append(503)
                body.append(json.dumps({"error": 8, "message": "busy"}))
                continue
            track = [{"@attr": {"nowplaying": "true"}, "name": "now", "artist": {"#text": "A", "mbid": ""}},
                     {"name": f"song of {r['user_name']}", "artist": {"#text": "A", "mbid": ""},
                      "album": {"#text": "B", "mbid": ""}, "mbid": "", "url": "u", "streamable": "0",
                      "date": {"#text": "20 Dec 2024, 10:00"}}]
            status.append(200)
            body.append(json.dumps({"recenttracks": {"track": track}}))
        return pd.DataFrame({"http_status": status, "body": body})


def _requests(spark):
    listeners = spark.createDataFrame(
        [("alice", dt.datetime(2024, 1, 1), None, None), ("busy", dt.datetime(2024, 1, 1), None, None),
         ("late", dt.datetime(2024, 1, 1), None, dt.date(2025, 1, 1))],
        "user_name string, registered_at timestamp, country string, fetch_from date")
    return D.play_requests(listeners, DAY, DAY)


def test_fetch_returns_status_and_body_per_request(spark):
    got = remote.fetch(_requests(spark), CannedTransport, keep=["user_name", "from_uts", "to_uts"], tasks=2)
    rows = {r.user_name: r for r in got.collect()}
    assert set(rows) == {"alice", "busy"}
    assert rows["busy"].http_status == 503 and rows["alice"].http_status == 200
    assert rows["alice"].fetched_at is not None
    assert "api_key" not in " ".join(got.columns)


def test_compact_export_from_fetch(spark, scratch_dir):
    rows = J.run_compact_export(spark, _requests(spark), CannedTransport, f"{scratch_dir}/out").collect()
    assert [(r.user_name, r.position, r.song_name) for r in rows] == [("alice", 1, "song of alice")]


class CountingTransport(CannedTransport):
    """Leaves one file per request that it gets."""

    def __init__(self, folder):
        self.folder = folder

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        for name in requests["user_name"]:
            with open(f"{self.folder}/sent-{name}", "a") as f:
                f.write("x")
        return super().fetch(requests)


def test_compact_export_sends_each_request_once(spark, tmp_path):
    folder = str(tmp_path)
    J.run_compact_export(spark, _requests(spark), lambda: CountingTransport(folder), f"{folder}/out").collect()
    assert {p.name: p.read_text() for p in tmp_path.glob("sent-*")} == {"sent-alice": "x", "sent-busy": "x"}


class Answer(io.BytesIO):
    status = 200


def _service(total, broken_page=None):
    """A made-up service that has ``total`` plays in pages and repeats the play in progress on each."""
    def urlopen(url, timeout):
        query = {k: v[0] for k, v in urllib.parse.parse_qs(urllib.parse.urlparse(url).query).items()}
        page, limit = int(query.get("page", 1)), int(query["limit"])
        if page == broken_page:
            raise urllib.error.HTTPError(url, 500, "broken", {}, io.BytesIO(b"broken"))
        tracks = [{"name": "now", "@attr": {"nowplaying": "true"}}]
        tracks += [{"name": f"song {i}"} for i in range((page - 1) * limit, min(page * limit, total))]
        attributes = {"page": str(page), "totalPages": str(-(-total // limit)), "total": str(total)}
        return Answer(json.dumps({"recenttracks": {"track": tracks, "@attr": attributes}}, indent=1).encode())
    return urlopen


def _fetched(monkeypatch, urlopen):
    monkeypatch.setattr(remote.urllib.request, "urlopen", urlopen)
    transport = remote.HttpTransport("http://service.invalid", "made-up key", "user.getrecenttracks",
                                     remote.recent_plays_params, retries=1, retry_delay_s=0)
    request = pd.DataFrame({"user_name": ["alice"], "from_uts": [0], "to_uts": [86400], "page_limit": [200]})
    return transport.fetch(request).iloc[0]


def test_all_pages_of_a_day_arrive_in_one_body(monkeypatch):
    got = _fetched(monkeypatch, _service(450))
    names = [t["name"] for t in json.loads(got["body"])["recenttracks"]["track"]]
    assert got["http_status"] == 200 and names == ["now", *(f"song {i}" for i in range(450))]


def test_a_failed_page_fails_the_request(monkeypatch):
    assert _fetched(monkeypatch, _service(450, broken_page=3))["http_status"] == 500


@pytest.mark.parametrize("total", [0, 3])
def test_a_single_page_is_returned_as_it_came(monkeypatch, total):
    body = _fetched(monkeypatch, _service(total))["body"]
    assert body == json.dumps(json.loads(body), indent=1)
