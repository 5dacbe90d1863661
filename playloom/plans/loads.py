"""Loading plays into the history: from landed responses or from staged CSV rows.

A load picks the latest successful response per listener-day, explodes its
records, types and keys them, then anti-joins them against the history
narrowed to the batch's days. Reruns add nothing because saved keys no longer
pass the anti join; equal plays inside one batch are all saved (a double
scrobble stays two rows). Staged rows take the same path from their text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions import parse_display_time, play_surrogate_key
from playloom.functions.timefmt import SECONDS_PER_DAY
from playloom.operators import plays as P
from playloom.operators.merge import first_batch_wins, unsaved_plays
from playloom.operators.paging import pages_to_load
from playloom.operators.responses import explode_records, latest_successful, successful
from playloom.schemas import HISTORY_COLUMNS, LOAD_RECORDS, STAGED_COLUMNS

TYPED_PLAY_COLUMNS = ["user_name", "artist_mbid", "artist_name", "streamable", "mbid", "album_mbid",
                      "album_name", "song_name", "song_url", "dt_listen"]


def _epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def day_range(track_pages: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC window day among the successful responses."""
    lo, hi = successful(track_pages).agg(F.min("from_uts"), F.max("from_uts")).first()
    start = dt.date(1970, 1, 1) + dt.timedelta(days=lo // SECONDS_PER_DAY)
    end = dt.date(1970, 1, 1) + dt.timedelta(days=hi // SECONDS_PER_DAY)
    return start, end


def whole_days(first_day: dt.date, last_day: dt.date) -> Column:
    """Whether a window starts at 00:00 UTC of a day in [first, last]."""
    return F.col("from_uts").between(_epoch(first_day), _epoch(last_day)) & (F.col("from_uts") % SECONDS_PER_DAY == 0)


def responses_for_days(track_pages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Latest successful response per listener and whole-day window starting in [first, last]."""
    pages = track_pages.select("response_id", "user_name", "from_uts", "fetched_at", "http_status", "body")
    return latest_successful(pages.where(whole_days(first_day, last_day)))


def plays_of_responses(responses: DataFrame, order: Sequence[str] = ("from_uts",)) -> DataFrame:
    """All records of the responses as typed, keyed plays with ``drop_reason``."""
    keep = ["user_name", *[c for c in order if c != "user_name"]]
    recs = explode_records(responses.select(*keep, "body"), schema=LOAD_RECORDS)
    return P.keyed(P.plays_from_records(recs, keep))


def load_plan(responses: DataFrame, history: DataFrame, load_ts, several_days: bool = True,
              order: Sequence[str] = ("from_uts",)) -> tuple[DataFrame, dict[str, int]]:
    """Rows a one-by-one load of ``responses`` (one per listener-day) would append, and drop counts.

    Responses are loaded as if in ``order`` (window day by default): a key
    appended by an earlier response is not appended again by a later one.

    The bodies are parsed once, right away; the rows to append are a plan over the written plays. A writing
    job caches them before it appends them, and releases them afterwards.
    """
    batch, dropped = P.write_loadable(plays_of_responses(responses, order))
    if several_days:
        batch = first_batch_wins(batch, list(order))
    delta = (unsaved_plays(batch, history)
             .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
             .select(*HISTORY_COLUMNS))
    return delta, dropped


def play_backfill_plan(track_pages: DataFrame, history: DataFrame, first_day: dt.date,
                       last_day: dt.date, load_ts) -> tuple[DataFrame, dict[str, int]]:
    """The backfill of [first, last] straight from the response log."""
    return load_plan(responses_for_days(track_pages, first_day, last_day), history, load_ts,
                     several_days=first_day != last_day)


def play_backfill(track_pages: DataFrame, history: DataFrame, first_day: dt.date,
                  last_day: dt.date, load_ts) -> DataFrame:
    return play_backfill_plan(track_pages, history, first_day, last_day, load_ts)[0]


def daily_play_load(track_pages: DataFrame, history: DataFrame, day: dt.date, load_ts) -> DataFrame:
    """Rows one day's load appends to the history."""
    return play_backfill_plan(track_pages, history, day, day, load_ts)[0]


def play_pages_load(play_pages: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date,
                    load_ts) -> tuple[DataFrame, dict[str, int]]:
    """Rows to append from the latest whole fetch of each listener-day in [first, last], and drop counts."""
    return load_plan(pages_to_load(play_pages.where(whole_days(first_day, last_day))), history, load_ts, several_days=False)


def typed_staging(staged: DataFrame) -> DataFrame:
    """Dated, valid staged rows cast to their column types, with ``drop_reason``."""
    return P.typed_staged(staged)


def typed_staging_reload(staged: DataFrame) -> DataFrame:
    return (P.loadable(typed_staging(staged))
            .select("row_id", *TYPED_PLAY_COLUMNS))


def keyed_staging(staged: DataFrame) -> DataFrame:
    return P.keyed(P.loadable(typed_staging(staged)))


def unsaved_staged_plays(staged: DataFrame, history: DataFrame) -> DataFrame:
    return (unsaved_plays(keyed_staging(staged), history)
            .select("row_id", "surrogate_key", *TYPED_PLAY_COLUMNS))


def staged_history_load(staged: DataFrame, history: DataFrame, load_ts) -> DataFrame:
    return (unsaved_plays(keyed_staging(staged), history)
            .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
            .select(*HISTORY_COLUMNS))


def history_bootstrap(staged: DataFrame, load_ts) -> DataFrame:
    """A first history built from a staging batch: keyed, stamped and dated."""
    return (keyed_staging(staged)
            .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
            .select(*HISTORY_COLUMNS))


def play_surrogate_keys(staged: DataFrame) -> DataFrame:
    return keyed_staging(staged).select("row_id", "surrogate_key")


def listen_time_parse(staged: DataFrame) -> DataFrame:
    return staged.select("row_id", F.col("dt_listen").alias("dt_text"),
                         parse_display_time("dt_listen").alias("dt_listen"))


def dated_staged_rows(staged: DataFrame) -> DataFrame:
    """Rows with a listening date; none at all when the input has no date column."""
    if "dt_listen" not in staged.columns:
        return staged.where(F.lit(False))
    return staged.where(F.col("dt_listen").isNotNull() & (F.col("dt_listen") != ""))


def staged_column_mapping(staged: DataFrame) -> DataFrame:
    """Dated rows mapped to the nine staging columns as text, NULL as ''."""
    text = P.staged_text(dated_staged_rows(staged))
    return text.select("row_id", "user_name", "artist_mbid", "artist_name", "streamable", "mbid",
                       "album_mbid", "album_name", "song_name", "song_url", "dt_listen")


def audit_column_backfill(staged: DataFrame, default_ts) -> DataFrame:
    """Staged rows with the new ``dt_insert`` column holding its default."""
    return staged.select(*STAGED_COLUMNS, F.lit(default_ts).cast("timestamp").alias("dt_insert"))


def history_rekey(history: DataFrame) -> DataFrame:
    """Every history row with its key recomputed by the current formula."""
    return history.withColumn("surrogate_key", play_surrogate_key()).select(*HISTORY_COLUMNS)


# History columns that some rows lack; the key needs all of them.
OPTIONAL_TEXT = ["artist_mbid", "mbid", "album_mbid", "album_name", "song_name", "song_url"]


def history_repair(history: DataFrame) -> DataFrame:
    """The history with absent text as '', current keys, and each play only as its first load saved it.

    Rows without a key never matched a later load, which then saved them again. Once they have their key, all rows of
    a listener, day and key with the earliest ``dt_insert`` stay, since one load saves equal plays together.
    """
    filled = history_rekey(history.fillna("", OPTIONAL_TEXT))
    saved = Window.partitionBy("user_name", "listen_date", "surrogate_key")
    return filled.withColumn("_first", F.min("dt_insert").over(saved)).where(F.col("dt_insert") == F.col("_first")).drop("_first")


def repair_report(history: DataFrame, repaired: DataFrame) -> DataFrame:
    """(user_name, listen_date, removed) for every listener and day that lost rows."""
    per_day = [df.groupBy("user_name", "listen_date").agg(F.count(F.lit(1)).alias(name)) for df, name in ((history, "before"), (repaired, "after"))]
    return (per_day[0].join(per_day[1], ["user_name", "listen_date"]).where("before > after")
            .select("user_name", "listen_date", (F.col("before") - F.col("after")).alias("removed")))


def stale_history_keys(history: DataFrame) -> DataFrame:
    """Groups of rows whose stored key differs from the recomputed one."""
    recomputed = play_surrogate_key()
    stored = F.col("surrogate_key")
    return (history.select("user_name", "listen_date", stored.alias("stored_key"),
                           recomputed.alias("recomputed_key"))
            .where(~F.col("stored_key").eqNullSafe(F.col("recomputed_key"))
                   | F.col("stored_key").isNull() | F.col("recomputed_key").isNull())
            .groupBy("user_name", "listen_date", "stored_key", "recomputed_key")
            .agg(F.count(F.lit(1)).alias("n_rows")))



# DuckDB restatements over views named like the tables; the load time is the
# default one of the named queries.

PLAY_KEY_SQL = ("md5(artist_mbid || artist_name || CAST(streamable AS VARCHAR) || mbid || album_mbid"
                " || album_name || song_name || song_url || strftime(dt_listen, '%Y-%m-%d %H:%M:%S'))")

TYPED_STAGING_SQL = """
SELECT * FROM (
  SELECT row_id, user_name, coalesce(artist_mbid, '') AS artist_mbid, coalesce(artist_name, '') AS artist_name,
         try_cast(streamable AS SMALLINT) AS streamable, coalesce(mbid, '') AS mbid,
         coalesce(album_mbid, '') AS album_mbid, coalesce(album_name, '') AS album_name,
         coalesce(song_name, '') AS song_name, coalesce(song_url, '') AS song_url,
         coalesce(try_strptime(dt_listen, '%d %b %Y, %H:%M'), try_strptime(dt_listen, '%d %b %Y %H:%M')) AS dt_listen
  FROM staged_plays)
WHERE dt_listen IS NOT NULL AND streamable IS NOT NULL
"""

KEYED_STAGING_SQL = f"""
SELECT *, {PLAY_KEY_SQL} AS surrogate_key, CAST(dt_listen AS DATE) AS listen_date FROM ({TYPED_STAGING_SQL})
"""

UNSAVED_STAGED_SQL = f"""
SELECT * FROM ({KEYED_STAGING_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM listen_history h WHERE h.user_name = s.user_name
                  AND h.listen_date = s.listen_date AND h.surrogate_key = s.surrogate_key)
"""

TYPED_STAGING_RELOAD_SQL = f"""
SELECT row_id, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name, song_name,
       song_url, dt_listen FROM ({TYPED_STAGING_SQL})
"""

UNSAVED_PLAYS_SQL = f"""
SELECT row_id, surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid,
       album_name, song_name, song_url, dt_listen FROM ({UNSAVED_STAGED_SQL})
"""

STAGED_HISTORY_LOAD_SQL = f"""
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name,
       song_name, song_url, dt_listen, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert, listen_date
FROM ({UNSAVED_STAGED_SQL})
"""

HISTORY_BOOTSTRAP_SQL = f"""
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name,
       song_name, song_url, dt_listen, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert, listen_date
FROM ({KEYED_STAGING_SQL})
"""

PLAY_SURROGATE_KEYS_SQL = f"SELECT row_id, surrogate_key FROM ({KEYED_STAGING_SQL})"

LISTEN_TIME_PARSE_SQL = """
SELECT row_id, dt_listen AS dt_text,
       coalesce(try_strptime(dt_listen, '%d %b %Y, %H:%M'), try_strptime(dt_listen, '%d %b %Y %H:%M')) AS dt_listen
FROM staged_plays
"""

DATED_STAGED_ROWS_SQL = "SELECT * FROM staged_plays WHERE dt_listen IS NOT NULL AND dt_listen <> ''"

STAGED_COLUMN_MAPPING_SQL = """
SELECT row_id, user_name, coalesce(artist_mbid, '') AS artist_mbid, coalesce(artist_name, '') AS artist_name,
       coalesce(streamable, '') AS streamable, coalesce(mbid, '') AS mbid, coalesce(album_mbid, '') AS album_mbid,
       coalesce(album_name, '') AS album_name, coalesce(song_name, '') AS song_name,
       coalesce(song_url, '') AS song_url, dt_listen
FROM staged_plays WHERE dt_listen IS NOT NULL AND dt_listen <> ''
"""

AUDIT_COLUMN_BACKFILL_SQL = "SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert FROM staged_plays"

HISTORY_REKEY_SQL = f"SELECT * REPLACE ({PLAY_KEY_SQL} AS surrogate_key) FROM listen_history"

STALE_HISTORY_KEYS_SQL = f"""
SELECT user_name, listen_date, stored_key, recomputed_key, count(*) AS n_rows FROM (
  SELECT user_name, listen_date, surrogate_key AS stored_key, {PLAY_KEY_SQL} AS recomputed_key FROM listen_history)
WHERE stored_key IS DISTINCT FROM recomputed_key OR stored_key IS NULL OR recomputed_key IS NULL
GROUP BY ALL
"""

UNSAVED_VIEW_ROWS_SQL = f"""
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name,
       song_name, song_url, dt_listen FROM ({UNSAVED_STAGED_SQL})
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM staged_plays"

HISTORY_PARTITIONED_WRITE_SQL = "SELECT * FROM listen_history"

# Loadable plays of the latest successful responses for whole-day windows from
# {first} to {last} (epoch seconds), typed and keyed, with the window start.
LATEST_BODIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, from_uts ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM track_pages
  WHERE http_status = 200 AND from_uts BETWEEN {first} AND {last} AND from_uts % 86400 = 0)
WHERE rn = 1
"""

# The same for any rows of {bodies} with a listener, a window start and a body.
PLAYS_OF_BODIES_SQL = """
WITH l AS ({bodies}),
t AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.recenttracks.track') END AS track FROM l),
r AS (SELECT *, CASE json_type(track) WHEN 'ARRAY' THEN json_extract(track, '$[*]')
                                     WHEN 'OBJECT' THEN [track] END AS recs FROM t),
e AS (SELECT user_name, from_uts, unnest(recs) AS rec FROM r WHERE recs IS NOT NULL),
f AS (
  SELECT user_name, from_uts,
         coalesce(json_extract_string(rec, '$.artist.mbid'), '') AS artist_mbid,
         coalesce(json_extract_string(rec, '$.artist."#text"'), '') AS artist_name,
         TRY_CAST(coalesce(json_extract_string(rec, '$.streamable'), '') AS SMALLINT) AS streamable,
         coalesce(json_extract_string(rec, '$.mbid'), '') AS mbid,
         coalesce(json_extract_string(rec, '$.album.mbid'), '') AS album_mbid,
         coalesce(json_extract_string(rec, '$.album."#text"'), '') AS album_name,
         coalesce(json_extract_string(rec, '$.name'), '') AS song_name,
         coalesce(json_extract_string(rec, '$.url'), '') AS song_url,
         coalesce(try_strptime(json_extract_string(rec, '$.date."#text"'), '%d %b %Y, %H:%M'),
                  try_strptime(json_extract_string(rec, '$.date."#text"'), '%d %b %Y %H:%M')) AS dt_listen
  FROM e WHERE NOT coalesce(json_type(rec, '$."@attr"') <> 'NULL', false))
SELECT *, md5(artist_mbid || artist_name || CAST(streamable AS VARCHAR) || mbid || album_mbid || album_name
              || song_name || song_url || strftime(dt_listen, '%Y-%m-%d %H:%M:%S')) AS surrogate_key,
       CAST(dt_listen AS DATE) AS listen_date
FROM f WHERE dt_listen IS NOT NULL AND streamable IS NOT NULL
"""

RESPONSE_PLAYS_SQL = PLAYS_OF_BODIES_SQL.format(bodies=LATEST_BODIES_SQL)

# Appended rows: a key is appended from the first window holding it, unless already saved.
RESPONSE_LOAD_SQL = """
WITH p AS ({plays}),
w AS (SELECT *, min(from_uts) OVER (PARTITION BY user_name, listen_date, surrogate_key) AS first_uts FROM p)
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name, song_name,
       song_url, dt_listen, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert, listen_date
FROM w
WHERE from_uts = first_uts
  AND NOT EXISTS (SELECT 1 FROM listen_history h WHERE h.user_name = w.user_name
                  AND h.listen_date = w.listen_date AND h.surrogate_key = w.surrogate_key)
"""

LAST_WINDOW_SQL = "(SELECT max(from_uts) - max(from_uts) % 86400 FROM track_pages WHERE http_status = 200)"
FIRST_WINDOW_SQL = "(SELECT min(from_uts) - min(from_uts) % 86400 FROM track_pages WHERE http_status = 200)"

DAILY_PLAY_LOAD_SQL = RESPONSE_LOAD_SQL.format(
    plays=RESPONSE_PLAYS_SQL.format(first=LAST_WINDOW_SQL, last=LAST_WINDOW_SQL))

PLAY_BACKFILL_SQL = RESPONSE_LOAD_SQL.format(
    plays=RESPONSE_PLAYS_SQL.format(first=FIRST_WINDOW_SQL, last=LAST_WINDOW_SQL))

# Rows to append from pages: the latest whole fetch of each listener-day counts.
PAGED_PLAY_LOAD_SQL = """
WITH answers AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_name, from_uts, fetch_id, page ORDER BY fetched_at DESC, page_id DESC) AS best
                 FROM play_pages WHERE http_status = 200 AND from_uts % 86400 = 0) WHERE best = 1),
sized AS (SELECT *, max(CASE WHEN page = 1 THEN CAST(json_extract_string(body, '$.recenttracks."@attr".totalPages') AS INTEGER) END)
                    OVER (PARTITION BY user_name, from_uts, fetch_id) AS total FROM answers),
whole AS (SELECT user_name, from_uts, fetch_id, max(fetched_at) AS answered_at FROM sized WHERE page <= total
          GROUP BY ALL HAVING count(*) = max(total)),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_name, from_uts ORDER BY answered_at DESC, fetch_id DESC) AS best FROM whole) WHERE best = 1),
p AS ({plays})
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name, song_name,
       song_url, dt_listen, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert, listen_date
FROM p WHERE NOT EXISTS (SELECT 1 FROM listen_history h WHERE h.user_name = p.user_name
                         AND h.listen_date = p.listen_date AND h.surrogate_key = p.surrogate_key)
""".format(plays=PLAYS_OF_BODIES_SQL.format(bodies="SELECT s.* FROM sized s JOIN chosen c USING (user_name, from_uts, fetch_id) WHERE s.page <= s.total"))

HISTORY_REPAIR_SQL = f"""
WITH filled AS (SELECT * REPLACE (coalesce(artist_mbid, '') AS artist_mbid, coalesce(mbid, '') AS mbid, coalesce(album_mbid, '') AS album_mbid,
                                  coalesce(album_name, '') AS album_name, coalesce(song_name, '') AS song_name, coalesce(song_url, '') AS song_url) FROM listen_history),
keyed AS (SELECT * REPLACE ({PLAY_KEY_SQL} AS surrogate_key) FROM filled)
SELECT * FROM keyed QUALIFY dt_insert = min(dt_insert) OVER (PARTITION BY user_name, listen_date, surrogate_key)
"""

# Every play of every archived document: the latest response of each listener and day.
DOCUMENT_ARCHIVE_SQL = """
SELECT surrogate_key, user_name, artist_mbid, artist_name, streamable, mbid, album_mbid, album_name, song_name,
       song_url, dt_listen, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert, listen_date FROM ({plays})
""".format(plays=PLAYS_OF_BODIES_SQL.format(bodies="""
  SELECT * FROM track_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY user_name, from_uts // 86400 ORDER BY fetched_at DESC, response_id DESC) = 1"""))
