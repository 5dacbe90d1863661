"""The scheduled daily job from the first request on: fetch plays page by page, load them, look up the day's artists.

What to ask for next depends on earlier answers, so requests are tables that grow out of tables of answers. A
*service* is any function from a table of requests to the same rows with ``answer_id``, ``http_status`` and
``body`` (NULL for a request without an answer). ``live_service`` calls the real one, ``recorded_service`` answers from recorded
responses by a join. Every answer is written with its status and body before it is read, so a request is sent once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators.merge import upsert_dimension
from playloom.operators.paging import total_pages
from playloom.operators.ranking import latest_per_group
from playloom.plans import artists as AR
from playloom.plans.documents import play_requests
from playloom.plans.loads import PLAYS_OF_BODIES_SQL, load_plan
from playloom.sources import remote

Service = Callable[[DataFrame], DataFrame]
LOOKUP_LANGUAGE = "ru"


def recorded_service(recorded: DataFrame, keys: dict[str, str], id_col: str, more: Sequence[str] = ()) -> Service:
    """Answers each request with its latest successful recorded response, else its latest one, the larger id among equals.

    ``keys`` maps columns of the requests to those of ``recorded``; columns that the requests lack aren't compared. ``more`` names
    further columns of the responses to return.
    """
    def answer(requests: DataFrame) -> DataFrame:
        on = {ours: theirs for ours, theirs in keys.items() if ours in requests.columns}
        order = [(F.col("http_status") == 200).desc(), F.desc("fetched_at"), F.desc(id_col)]
        asked = requests.select(*(F.col(ours).alias(theirs) for ours, theirs in on.items())).distinct()
        # Ids are ranked first; only the bodies that answer a request are joined to them.
        best = latest_per_group(recorded.select(*on.values(), id_col, "http_status", "fetched_at").join(asked, list(on.values()), "left_semi"),
                                list(on.values()), order)
        found = recorded.join(best.select(id_col), id_col, "left_semi").select(
            *(F.col(theirs).alias(ours) for ours, theirs in on.items()), F.col(id_col).alias("answer_id"), "http_status", "body",
            *(c for c in more if c not in on))
        return requests.join(found, list(on), "left")

    return answer


def live_service(make_transport: Callable[[], remote.Transport], tasks: int = remote.DEFAULT_FETCH_TASKS) -> Service:
    """Sends each request through a transport. Ids of answers are numbers within one table of requests."""
    def answer(requests: DataFrame) -> DataFrame:
        return remote.fetch(requests, make_transport, requests.columns, tasks).withColumn("answer_id", F.monotonically_increasing_id())

    return answer


def _landed(answers: DataFrame, path: str) -> DataFrame:
    answers.write.mode("errorifexists").parquet(path)
    return answers.sparkSession.read.schema(answers.schema).parquet(path)


def fetch_play_pages(listeners: DataFrame, day: dt.date, service: Service, path: str) -> DataFrame:
    """Answers to all page requests for one day: page 1 of every followed listener, then the pages that it announces.

    They are landed in new folders below ``path``. Later pages belong to the fetch of the first one, if answers name it.
    """
    first = play_requests(listeners, day, day).select("user_name", "from_uts", "to_uts", "page_limit", F.lit(1).alias("page"))
    first = _landed(service(first), f"{path}/first_pages")
    fetch = [c for c in ("fetch_id",) if c in first.columns]
    more = (first.where("http_status = 200").select("user_name", "from_uts", "to_uts", "page_limit", *fetch, total_pages().alias("total")).where("total > 1")
            .withColumn("page", F.explode(F.sequence(F.lit(2), F.col("total")))).drop("total"))
    return first.unionByName(_landed(service(more), f"{path}/further_pages"))


@dataclass
class FetchedDay:
    requests: DataFrame
    new_plays: DataFrame
    dropped: dict[str, int]
    dimension: DataFrame


def fetched_day(listeners: DataFrame, history: DataFrame, dim: DataFrame, day: dt.date, load_ts, plays: Service, artists: Service,
                path: str) -> FetchedDay:
    """Fetch one day's plays and its artists, and work out what to append to the history and the new dimension.

    A listener's plays are loaded only if every page came. Artists are those that the history has on that day, new plays
    included; each name is looked up once. ``requests`` has one row per request: kind, subject, page, http_status, answer_id.
    """
    pages = fetch_play_pages(listeners, day, plays, path)
    whole = pages.groupBy("user_name").agg(F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed")).where("failed = 0")
    new, dropped = load_plan(pages.join(whole, "user_name", "left_semi"), history, load_ts, several_days=False)
    new = _landed(new, f"{path}/new_plays")
    names = (history.select("artist_name", "listen_date").unionByName(new.select("artist_name", "listen_date"))
             .where((F.col("listen_date") == F.lit(day)) & F.col("artist_name").isNotNull()).select("artist_name").distinct())
    looked_up = _landed(artists(names.withColumn("lang", F.lit(LOOKUP_LANGUAGE))), f"{path}/artists")
    staged = AR.staged_from_pages(looked_up.select(
        F.col("answer_id").alias("lookup_id"), F.col("artist_name").alias("artist_query"), F.lit(load_ts).cast("timestamp").alias("fetched_at"), "http_status", "body"))
    requests = pages.select(F.lit("plays").alias("kind"), F.col("user_name").alias("subject"), "page", "http_status", "answer_id").unionByName(
        looked_up.select(F.lit("artist").alias("kind"), F.col("artist_name").alias("subject"), F.lit(1).alias("page"), "http_status", "answer_id"))
    return FetchedDay(requests, new, dropped, upsert_dimension(dim, AR.one_per_key(staged), load_ts))


def failed_requests(requests: DataFrame) -> DataFrame:
    """Requests without an answer, or whose answer is an error."""
    return requests.where(F.coalesce(F.col("http_status") != 200, F.lit(True)))


# DuckDB restatement of the requests of the newest day that has pages, over views named like the tables.
FETCHED_DAY_SQL = """
WITH d AS (SELECT max(from_uts) AS at, DATE '1970-01-01' + CAST(max(from_uts) / 86400 AS INTEGER) AS day FROM play_pages),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY user_name, page ORDER BY http_status = 200 DESC, fetched_at DESC, page_id DESC) AS any_fetch,
         row_number() OVER (PARTITION BY user_name, fetch_id, page ORDER BY http_status = 200 DESC, fetched_at DESC, page_id DESC) AS in_fetch
  FROM play_pages p, d WHERE from_uts = d.at),
followed AS (SELECT user_name FROM listeners, d WHERE coalesce(fetch_from, CAST(registered_at AT TIME ZONE 'UTC' AS DATE)) <= d.day),
firsts AS (SELECT f.user_name, 1 AS page, r.http_status, r.page_id, r.fetch_id, r.body FROM followed f
           LEFT JOIN (SELECT * FROM ranked WHERE page = 1 AND any_fetch = 1) r USING (user_name)),
wanted AS (SELECT user_name, fetch_id, CAST(unnest(range(2, 1 + CAST(json_extract_string(body, '$.recenttracks."@attr".totalPages') AS INTEGER))) AS INTEGER) AS page
           FROM firsts WHERE http_status = 200),
pages AS (SELECT user_name, page, http_status, page_id, body FROM firsts UNION ALL
          SELECT w.user_name, w.page, r.http_status, r.page_id, r.body FROM wanted w
          LEFT JOIN (SELECT * FROM ranked WHERE in_fetch = 1) r ON r.user_name = w.user_name AND r.fetch_id = w.fetch_id AND r.page = w.page),
plays AS ({plays}),
names AS (SELECT DISTINCT artist_name FROM (SELECT artist_name, listen_date FROM listen_history UNION ALL SELECT artist_name, listen_date FROM plays), d
          WHERE listen_date = d.day AND artist_name IS NOT NULL),
lookups AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_query ORDER BY http_status = 200 DESC, fetched_at DESC, lookup_id DESC) AS best
                           FROM artist_pages WHERE lang = 'ru') WHERE best = 1)
SELECT 'plays' AS kind, user_name AS subject, page, http_status, page_id AS answer_id FROM pages
UNION ALL SELECT 'artist', n.artist_name, 1, l.http_status, l.lookup_id FROM names n LEFT JOIN lookups l ON l.artist_query = n.artist_name
""".format(plays=PLAYS_OF_BODIES_SQL.format(
    bodies="SELECT user_name, 0 AS from_uts, body FROM pages WHERE user_name NOT IN (SELECT user_name FROM pages WHERE http_status IS DISTINCT FROM 200)"))
