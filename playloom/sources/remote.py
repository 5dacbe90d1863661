"""Calls to the remote music service from executors.

A request table is spread over a bounded number of tasks (the service limits
request rates), and each task sends its requests through a transport built on
the executor. The transport is injected: ``HttpTransport`` talks to the live
service; tests and replays pass their own. Credentials live in the transport
object, never in a column or a plan. Each response is returned as status and
verbatim body, to be landed before any parsing, so a retried task downstream
never repeats a request.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.session import scratch_path

DEFAULT_FETCH_TASKS = 8


class Transport(Protocol):
    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        """Return ``http_status`` (int) and ``body`` (str) for each request row, in order."""


class HttpTransport:
    """GET requests against the service's REST endpoint, with retries like the scheduler's.

    Plays that come in several pages are joined into one body; a request of which any page fails has
    failed as a whole. A body of one page is returned as it came.
    """

    def __init__(self, base_url: str, api_key: str, method: str, params: Callable[[pd.Series], dict],
                 retries: int = 3, retry_delay_s: float = 10.0, timeout_s: float = 30.0):
        self.base_url = base_url
        self._api_key = api_key
        self.method = method
        self.params = params
        self.retries = retries
        self.retry_delay_s = retry_delay_s
        self.timeout_s = timeout_s

    def _get(self, query: dict) -> tuple[int, str]:
        url = self.base_url + "?" + urllib.parse.urlencode(
            {**query, "method": self.method, "api_key": self._api_key, "format": "json"})
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if status < 500 and status != 429:
                    return status, body
            except (urllib.error.URLError, TimeoutError):
                status, body = 503, ""
            if attempt < self.retries:
                time.sleep(self.retry_delay_s)
        return status, body

    def _get_all_pages(self, query: dict) -> tuple[int, str]:
        status, body = self._get(query)
        first = _plays(body) if status == 200 else None
        n_pages = int(first.get("@attr", {}).get("totalPages") or 1) if first else 1
        if n_pages <= 1:
            return status, body
        tracks = _tracks(first)
        for page in range(2, n_pages + 1):
            status, more = self._get({**query, "page": page})
            plays = _plays(more) if status == 200 else None
            if plays is None:
                return (502 if status == 200 else status), more
            # The play in progress is repeated on every page.
            tracks += [t for t in _tracks(plays) if t.get("@attr", {}).get("nowplaying") != "true"]
        attributes = {**first["@attr"], "totalPages": "1", "perPage": str(len(tracks))}
        return 200, json.dumps({"recenttracks": {**first, "track": tracks, "@attr": attributes}}, ensure_ascii=False)

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        got = [self._get_all_pages(self.params(row)) for _, row in requests.iterrows()]
        return pd.DataFrame({"http_status": [g[0] for g in got], "body": [g[1] for g in got]})


def _plays(body: str) -> dict | None:
    """The plays part of a body, or None if it has none."""
    try:
        document = json.loads(body)
    except ValueError:
        return None
    plays = document.get("recenttracks") if isinstance(document, dict) else None
    return plays if isinstance(plays, dict) else None


def _tracks(plays: dict) -> list[dict]:
    """The records of a page; the service writes a single one without a list."""
    found = plays.get("track") or []
    return found if isinstance(found, list) else [found]


def recent_plays_params(row: pd.Series) -> dict:
    """Query of ``user.getrecenttracks`` for one request row."""
    return {"user": row["user_name"], "from": int(row["from_uts"]), "to": int(row["to_uts"]),
            "limit": int(row["page_limit"])}


def artist_info_params(row: pd.Series) -> dict:
    """Query of ``artist.getinfo`` for one artist name."""
    return {"artist": row["artist_name"], "lang": row["lang"]}


def fetch(requests: DataFrame, make_transport: Callable[[], Transport], keep: Sequence[str],
          tasks: int = DEFAULT_FETCH_TASKS) -> DataFrame:
    """Send every request row through a transport; returns ``keep`` + status, body, fetch time."""
    fields = [requests.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("http_status", T.IntegerType()),
                                    T.StructField("body", T.StringType()),
                                    T.StructField("fetched_at", T.TimestampType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            if batch.empty:
                continue
            got = transport.fetch(batch).reset_index(drop=True)
            out = batch[list(keep)].reset_index(drop=True)
            out["http_status"] = got["http_status"].astype("int32")
            out["body"] = got["body"].astype(object)
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
            yield out

    return requests.repartition(tasks).mapInPandas(run, schema)


def fetch_once(requests: DataFrame, make_transport: Callable[[], Transport], keep: Sequence[str],
               path: str | None = None, tasks: int = DEFAULT_FETCH_TASKS) -> DataFrame:
    """Like ``fetch``, with a ``response_id``, but the responses are written before anything reads them, so later
    steps never send a request again. ``path`` is a new folder, by default one in the session's checkpoint folder."""
    spark = requests.sparkSession
    path = path or scratch_path(spark, "responses")
    fetched = fetch(requests, make_transport, keep, tasks).withColumn("response_id", F.monotonically_increasing_id())
    fetched.write.mode("errorifexists").parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)
