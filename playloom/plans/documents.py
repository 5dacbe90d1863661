"""Queries over the landed recent-plays responses.

Summaries that need one number per response (shape, counts, totals) parse the
body first and then pick the latest response among small rows, so bodies are
never shuffled for them. Record-level queries pick the latest response first,
which shuffles each body once, keyed by listener-day (a group holds only the
few fetches of one day, so no key is hot).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions import epoch_of_day, parse_display_time, utc_day_of_epoch
from playloom.operators.ranking import latest_per_group
from playloom.operators.responses import (
    latest_first, LISTENER_DAY, PAGE_LIMIT, explode_records, is_marker,
    latest_successful, parse_document, record_fields, record_texts, records_of, spread_for_parsing, successful, track_text,
    with_day)
from playloom.schemas import MARKER_ONLY
from playloom.sources.landing import landing_rows
from playloom.functions.timefmt import SECONDS_PER_DAY

PAGE_COLUMNS = ["response_id", "user_name", "from_uts", "fetched_at", "body"]


def latest_records(track_pages: DataFrame) -> DataFrame:
    """Every record of the latest successful response of each listener-day."""
    return explode_records(latest_successful(track_pages.select(*PAGE_COLUMNS, "http_status")).drop("http_status"))


def document_shape(track_pages: DataFrame) -> DataFrame:
    """Per successful response: parse status, track shape, record and marker counts, reported total."""
    doc = parse_document("body")
    pages = spread_for_parsing(successful(track_pages)).select("response_id", "user_name", "from_uts", "fetched_at",
                                           track_text(doc).alias("_track"),
                                           doc["recenttracks"]["@attr"]["total"].alias("_total"))
    recs = records_of(F.col("_track"))
    shape = (F.when(F.col("_track").isNull(), F.lit("none"))
             .when(F.ltrim(F.col("_track")).startswith("["), F.lit("list"))
             .when(F.ltrim(F.col("_track")).startswith("{"), F.lit("object"))
             .otherwise(F.lit("none")))
    out = pages.select(
        "response_id", "user_name", "from_uts", "fetched_at",
        F.col("_track").isNotNull().alias("parsed"),
        shape.alias("track_shape"),
        F.coalesce(F.size(recs), F.lit(0)).cast("int").alias("n_records"),
        F.coalesce(F.size(F.filter(recs, is_marker)), F.lit(0)).cast("int").alias("n_markers"),
        F.col("_total").try_cast("int").alias("reported_total"))
    out = out.withColumn("n_records", F.when(F.col("track_shape") == "none", F.lit(0))
                         .otherwise(F.col("n_records")))
    return out.withColumn("truncated", (F.col("n_records") == PAGE_LIMIT)
                          | F.coalesce(F.col("reported_total") > F.col("n_records"), F.lit(False)))


def play_documents(track_pages: DataFrame) -> DataFrame:
    return document_shape(track_pages).select(
        "response_id", "user_name", "parsed", "track_shape", "n_records", "n_markers",
        "reported_total", "truncated")


def truncated_play_days(track_pages: DataFrame) -> DataFrame:
    """Latest responses that are full at the page limit and may have lost plays."""
    latest = latest_per_group(document_shape(track_pages), LISTENER_DAY, latest_first())
    return (with_day(latest.where(F.col("n_records") == PAGE_LIMIT))
            .select("user_name", "day", "response_id", "reported_total"))


def empty_play_days(track_pages: DataFrame) -> DataFrame:
    """Latest responses with no play: no track list, an empty one, or only markers."""
    latest = latest_per_group(document_shape(track_pages), LISTENER_DAY, latest_first())
    return (with_day(latest.where(F.col("n_records") - F.col("n_markers") <= 0))
            .select("user_name", "day", "response_id", "n_markers"))


def exploded_play_records(track_pages: DataFrame) -> DataFrame:
    """Every record of every successful response, re-serialised as compact JSON."""
    rows = (spread_for_parsing(successful(track_pages)).select("response_id", "user_name", record_texts(F.col("body")).alias("_recs"))
            .select("response_id", "user_name", F.posexplode("_recs").alias("position", "record")))
    marker = F.from_json(F.col("record"), MARKER_ONLY)["@attr"].isNotNull()
    return rows.select("response_id", "user_name", "position", marker.alias("is_marker"), "record")


def compact_play_fields(track_pages: DataFrame) -> DataFrame:
    recs = latest_records(track_pages)
    return recs.select("response_id", "position", *record_fields(F.col("record"), streamable=False))


def projected_play_fields(track_pages: DataFrame) -> DataFrame:
    recs = latest_records(track_pages)
    return recs.select("response_id", "position", *record_fields(F.col("record"), image=True))


def marker_free_records(track_pages: DataFrame) -> DataFrame:
    r = F.col("record")
    return (latest_records(track_pages).where(~F.col("is_marker"))
            .select("response_id", "position", r["artist"]["#text"].alias("artist_name"),
                    r["name"].alias("song_name"), r["date"]["#text"].alias("dt_listen")))


def leading_marker_drop(track_pages: DataFrame) -> DataFrame:
    r = F.col("record")
    return (latest_records(track_pages)
            .where(~((F.col("position") == 0) & F.col("is_marker")))
            .select("response_id", "position", "is_marker", r["artist"]["#text"].alias("artist_name"),
                    r["name"].alias("song_name"), r["date"]["#text"].alias("dt_listen")))


def quarantine_status(records: DataFrame) -> DataFrame:
    """Status ('good', 'rejected', 'marker') and first failing reason of each record."""
    r = F.col("record")
    date_text = r["date"]["#text"]
    reason = (F.when(r["artist"].isNull(), F.lit("no_artist"))
              .when(r["album"].isNull(), F.lit("no_album"))
              .when(date_text.isNull() | (date_text == ""), F.lit("no_date"))
              .when(parse_display_time(date_text).isNull(), F.lit("bad_date"))
              .when(r["image"].isNull() | (F.size(r["image"]) == 0), F.lit("no_image")))
    return (records
            .withColumn("reason", F.when(F.col("is_marker"), F.lit(None).cast("string")).otherwise(reason))
            .withColumn("status", F.when(F.col("is_marker"), F.lit("marker"))
                        .when(F.col("reason").isNotNull(), F.lit("rejected"))
                        .otherwise(F.lit("good"))))


def malformed_play_quarantine(track_pages: DataFrame) -> DataFrame:
    return (quarantine_status(latest_records(track_pages))
            .select("response_id", "position", "status", "reason"))


def failed_play_fetches(track_pages: DataFrame) -> DataFrame:
    """Listener-days with no successful, parseable response, for a refetch."""
    doc_ok = parse_document("body")["recenttracks"].isNotNull()
    good = (F.col("http_status") == 200) & doc_ok
    groups = (spread_for_parsing(track_pages).select("user_name", "from_uts", "fetched_at", "response_id",
                                                     "http_status", good.alias("_good"))
              .groupBy("user_name", "from_uts")
              .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                   F.max(F.col("_good").cast("int")).alias("_any_good"),
                   F.max_by(F.struct("http_status", "fetched_at"),
                            F.struct("fetched_at", "response_id")).alias("_last")))
    return (with_day(groups.where(F.col("_any_good") == 0))
            .select("user_name", "day", "attempts", F.col("_last.http_status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at")))


def late_scrobbles(track_pages: DataFrame) -> DataFrame:
    """Play occurrences in the last good fetch of a listener-day beyond those in the first.

    The fetches are compared by their times alone; only the first and last bodies of listener-days with two or more
    good fetches are then joined to them and exploded.
    """
    doc_ok = parse_document("body")["recenttracks"].isNotNull()
    good = successful(track_pages).where(doc_ok).select(*LISTENER_DAY, "response_id", "fetched_at")
    when = F.struct("fetched_at", "response_id")
    ends = good.groupBy(*LISTENER_DAY).agg(F.min(when).alias("_first"), F.max(when).alias("_last")).where("_first != _last")
    chosen = ends.select(F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("last_fetched_at"),
                         F.explode(F.array(F.struct(F.col("_first.response_id"), F.lit(True).alias("_is_first")),
                                           F.struct(F.col("_last.response_id"), F.lit(False).alias("_is_first")))).alias("_end"))
    bodies = track_pages.select("response_id", *LISTENER_DAY, "body").join(chosen.select("first_fetched_at", "last_fetched_at", "_end.*"), "response_id")
    recs = explode_records(bodies.drop("response_id"))
    r = F.col("record")
    ident = [F.coalesce(r["artist"]["#text"], F.lit("")).alias("artist_name"),
             F.coalesce(r["name"], F.lit("")).alias("song_name"),
             F.coalesce(r["album"]["#text"], F.lit("")).alias("_album"),
             F.coalesce(r["date"]["#text"], F.lit("")).alias("dt_text")]
    keys = ["user_name", "from_uts", "first_fetched_at", "last_fetched_at",
            "artist_name", "song_name", "_album", "dt_text"]
    counts = (recs.where(~F.col("is_marker"))
              .select("user_name", "from_uts", "first_fetched_at", "last_fetched_at", "_is_first", *ident)
              .groupBy(*keys)
              .agg(F.sum(F.col("_is_first").cast("int")).alias("_in_first"),
                   F.sum((~F.col("_is_first")).cast("int")).alias("_in_last")))
    extra = counts.where(F.col("_in_last") > F.col("_in_first"))
    surplus = F.sequence(F.lit(1), (F.col("_in_last") - F.col("_in_first")).cast("int"))
    return (with_day(extra)
            .select("user_name", "day", "artist_name", "song_name", "dt_text", "first_fetched_at",
                    "last_fetched_at", F.explode(surplus).alias("_k"))
            .drop("_k"))


def play_day_windows(track_pages: DataFrame) -> DataFrame:
    day = utc_day_of_epoch("from_uts")
    return track_pages.select(
        "response_id", day.alias("day"),
        F.date_format(day, "yyMMdd").alias("stamp_start"),
        F.date_format(utc_day_of_epoch("to_uts"), "yyyyMMdd").alias("stamp_end"),
        ((F.col("from_uts") % SECONDS_PER_DAY == 0)
         & (F.col("to_uts") - F.col("from_uts") == SECONDS_PER_DAY)).alias("whole_day"))


def listener_first_day(listeners: DataFrame):
    return F.coalesce(F.col("fetch_from"), F.to_date(F.col("registered_at")))


def play_requests(listeners: DataFrame, first_day: dt.date, last_day: dt.date,
                  page_limit: int = PAGE_LIMIT) -> DataFrame:
    """One request per listener and day in range, with its window in epoch seconds."""
    start = F.greatest(F.lit(first_day).cast("date"), listener_first_day(listeners))
    days = (listeners.select("user_name", start.alias("_start"))
            .where(F.col("_start") <= F.lit(last_day).cast("date"))
            .select("user_name", F.explode(F.sequence("_start", F.lit(last_day).cast("date"))).alias("day")))
    return days.select("user_name", "day", epoch_of_day("day").alias("from_uts"),
                       (epoch_of_day("day") + SECONDS_PER_DAY).alias("to_uts"),
                       F.date_format("day", "yyMMdd").alias("day_stamp"),
                       F.lit(page_limit).cast("int").alias("page_limit"))


def missing_listener_days(listeners: DataFrame, track_pages: DataFrame, first_day: dt.date,
                          last_day: dt.date) -> DataFrame:
    """Expected listener-days without a good response, with the attempts made for each."""
    expected = play_requests(listeners, first_day, last_day).select("user_name", "day", "from_uts")
    doc_ok = parse_document("body")["recenttracks"].isNotNull()
    attempts = (spread_for_parsing(track_pages)
                .select("user_name", "from_uts", ((F.col("http_status") == 200) & doc_ok).alias("_good"))
                .groupBy("user_name", "from_uts")
                .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                     F.max(F.col("_good").cast("int")).alias("_covered")))
    return (expected.join(attempts, ["user_name", "from_uts"], "left")
            .where(F.coalesce(F.col("_covered"), F.lit(0)) == 0)
            .select("user_name", "day", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")))


def compact_export_rows(track_pages: DataFrame) -> DataFrame:
    """Rows of the eight-column export: every record but a leading marker, '' for absent text."""
    recs = with_day(latest_records(track_pages))
    kept = recs.where(~((F.col("position") == 0) & F.col("is_marker")))
    return kept.select("user_name", "day", "position",
                       *record_fields(F.col("record"), absent="", streamable=False))


def projected_export_split(track_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) records of the ten-column export; markers are in neither."""
    r = F.col("record")
    recs = with_day(latest_records(track_pages)).where(~F.col("is_marker"))
    reason = (F.when(r["artist"].isNull(), F.lit("no_artist"))
              .when(r["album"].isNull(), F.lit("no_album"))
              .when(r["date"].isNull(), F.lit("no_date"))
              .when(F.coalesce(F.size(r["image"]), F.lit(0)) <= 0, F.lit("no_image")))
    tagged = recs.withColumn("reason", reason)
    accepted = (tagged.where(F.col("reason").isNull())
                .select("user_name", "day", "position", *record_fields(r, absent="", image=True)))
    rejected = (tagged.where(F.col("reason").isNotNull())
                .select("response_id", "user_name", "day", "position", "reason",
                        F.to_json(r).alias("record")))
    return accepted, rejected


def raw_response_landing(track_pages: DataFrame) -> DataFrame:
    """The response that lands for each listener-day: latest successful, body byte-exact."""
    return landing_rows(track_pages).select("user_name", "day", "response_id", "fetched_at", "body")


# DuckDB restatements over views named like the tables. The date range of the
# named queries is that of the successful responses.

UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"

PLAY_DAY_WINDOWS_SQL = f"""
SELECT response_id, {UTC_DAY_SQL.format(c='from_uts')} AS day,
       strftime({UTC_DAY_SQL.format(c='from_uts')}, '%y%m%d') AS stamp_start,
       strftime({UTC_DAY_SQL.format(c='to_uts')}, '%Y%m%d') AS stamp_end,
       (from_uts % 86400 = 0 AND to_uts - from_uts = 86400) AS whole_day
FROM track_pages
"""

REQUESTS_SQL = f"""
WITH r AS (SELECT {UTC_DAY_SQL.format(c='min(from_uts)')} AS s, {UTC_DAY_SQL.format(c='max(from_uts)')} AS e
           FROM track_pages WHERE http_status = 200),
l AS (SELECT user_name,
             greatest(r.s, coalesce(fetch_from, CAST(timezone('UTC', registered_at) AS DATE))) AS st, r.e
      FROM listeners, r)
SELECT user_name, CAST(g.d AS DATE) AS day,
       CAST((CAST(g.d AS DATE) - DATE '1970-01-01') AS BIGINT) * 86400 AS from_uts,
       CAST((CAST(g.d AS DATE) - DATE '1970-01-01') AS BIGINT) * 86400 + 86400 AS to_uts,
       strftime(CAST(g.d AS DATE), '%y%m%d') AS day_stamp, 200 AS page_limit
FROM l, generate_series(CAST(l.st AS TIMESTAMP), CAST(l.e AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE l.st <= l.e
"""

PLAY_REQUESTS_SQL = REQUESTS_SQL

GOOD_BODY_SQL = ("(http_status = 200 AND CASE WHEN json_valid(body) THEN "
                 "coalesce(json_type(body, '$.recenttracks') = 'OBJECT', false) ELSE false END)")

MISSING_LISTENER_DAYS_SQL = f"""
WITH q AS ({REQUESTS_SQL}),
a AS (SELECT user_name, from_uts, count(*) AS attempts, max(CASE WHEN {GOOD_BODY_SQL} THEN 1 ELSE 0 END) AS covered
      FROM track_pages GROUP BY 1, 2)
SELECT q.user_name, q.day, CAST(coalesce(a.attempts, 0) AS INTEGER) AS attempts
FROM q LEFT JOIN a ON q.user_name = a.user_name AND q.from_uts = a.from_uts
WHERE coalesce(a.covered, 0) = 0
"""

FAILED_PLAY_FETCHES_SQL = f"""
WITH g AS (
  SELECT user_name, from_uts, http_status, fetched_at,
         count(*) OVER (PARTITION BY user_name, from_uts) AS attempts,
         max(CASE WHEN {GOOD_BODY_SQL} THEN 1 ELSE 0 END) OVER (PARTITION BY user_name, from_uts) AS any_good,
         row_number() OVER (PARTITION BY user_name, from_uts ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM track_pages)
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, CAST(attempts AS INTEGER) AS attempts,
       http_status AS last_status, fetched_at AS last_fetched_at
FROM g WHERE rn = 1 AND any_good = 0
"""

RAW_RESPONSE_LANDING_SQL = f"""
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, response_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, {UTC_DAY_SQL.format(c='from_uts')}
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM track_pages WHERE http_status = 200)
WHERE rn = 1
"""

LATEST_GOOD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, from_uts ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM track_pages WHERE http_status = 200)
WHERE rn = 1
"""

# Records of a set of responses with their 0-based position; a lone object is one record.
RECORDS_SQL = """
WITH t AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.recenttracks.track') END AS track
           FROM ({pages})),
r AS (SELECT *, CASE json_type(track) WHEN 'ARRAY' THEN json_extract(track, '$[*]')
                                     WHEN 'OBJECT' THEN [track] END AS recs FROM t)
SELECT response_id, user_name, from_uts, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS position
FROM r WHERE recs IS NOT NULL
"""

MARKER_SQL = "coalesce(json_type(rec, '$.\"@attr\"') <> 'NULL', false)"

COMPACT_PLAY_FIELDS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.artist.mbid') AS artist_mbid,
       json_extract_string(rec, '$.artist."#text"') AS artist_name,
       json_extract_string(rec, '$.mbid') AS mbid,
       json_extract_string(rec, '$.album.mbid') AS album_mbid,
       json_extract_string(rec, '$.album."#text"') AS album_name,
       json_extract_string(rec, '$.name') AS song_name,
       json_extract_string(rec, '$.url') AS song_url,
       json_extract_string(rec, '$.date."#text"') AS dt_listen
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)})
"""

MARKER_FREE_RECORDS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.artist."#text"') AS artist_name,
       json_extract_string(rec, '$.name') AS song_name,
       json_extract_string(rec, '$.date."#text"') AS dt_listen
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)}) WHERE NOT {MARKER_SQL}
"""

LEADING_MARKER_DROP_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position, {MARKER_SQL} AS is_marker,
       json_extract_string(rec, '$.artist."#text"') AS artist_name,
       json_extract_string(rec, '$.name') AS song_name,
       json_extract_string(rec, '$.date."#text"') AS dt_listen
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)}) WHERE NOT (position = 0 AND {MARKER_SQL})
"""

PLAY_DOCUMENTS_SQL = """
WITH t AS (SELECT response_id, user_name,
                  CASE WHEN json_valid(body) THEN json_extract(body, '$.recenttracks.track') END AS track,
                  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.recenttracks."@attr".total') END AS total
           FROM track_pages WHERE http_status = 200),
r AS (SELECT *, CASE json_type(track) WHEN 'ARRAY' THEN json_extract(track, '$[*]')
                                     WHEN 'OBJECT' THEN [track] END AS recs FROM t)
SELECT response_id, user_name, coalesce(json_type(track) <> 'NULL', false) AS parsed,
       CASE json_type(track) WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'none' END AS track_shape,
       CAST(coalesce(len(recs), 0) AS INTEGER) AS n_records,
       CAST(coalesce(len(list_filter(recs, lambda x: coalesce(json_type(x, '$."@attr"') <> 'NULL', false))), 0)
            AS INTEGER) AS n_markers,
       TRY_CAST(total AS INTEGER) AS reported_total,
       (coalesce(len(recs), 0) = 200 OR coalesce(TRY_CAST(total AS INTEGER) > coalesce(len(recs), 0), false))
            AS truncated
FROM r
"""

PROJECTED_PLAY_FIELDS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.artist.mbid') AS artist_mbid,
       json_extract_string(rec, '$.artist."#text"') AS artist_name,
       json_extract_string(rec, '$.streamable') AS streamable,
       json_extract_string(rec, '$.mbid') AS mbid,
       json_extract_string(rec, '$.album.mbid') AS album_mbid,
       json_extract_string(rec, '$.album."#text"') AS album_name,
       json_extract_string(rec, '$.name') AS song_name,
       json_extract_string(rec, '$.url') AS song_url,
       json_extract_string(rec, '$.date."#text"') AS dt_listen,
       json_extract_string(rec, '$.image[0]."#text"') AS image_url
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)})
"""

DATE_TEXT_SQL = "json_extract_string(rec, '$.date.\"#text\"')"
PARSED_DATE_SQL = (f"coalesce(try_strptime({DATE_TEXT_SQL}, '%d %b %Y, %H:%M'), "
                   f"try_strptime({DATE_TEXT_SQL}, '%d %b %Y %H:%M'))")

MALFORMED_PLAY_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT response_id, position, {MARKER_SQL} AS marker,
         CASE WHEN coalesce(json_type(rec, '$.artist'), 'NULL') = 'NULL' THEN 'no_artist'
              WHEN coalesce(json_type(rec, '$.album'), 'NULL') = 'NULL' THEN 'no_album'
              WHEN coalesce({DATE_TEXT_SQL}, '') = '' THEN 'no_date'
              WHEN {PARSED_DATE_SQL} IS NULL THEN 'bad_date'
              WHEN coalesce(json_array_length(rec, '$.image'), 0) = 0 THEN 'no_image' END AS why
  FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)}))
SELECT response_id, CAST(position AS INTEGER) AS position,
       CASE WHEN marker THEN 'marker' WHEN why IS NOT NULL THEN 'rejected' ELSE 'good' END AS status,
       CASE WHEN marker THEN NULL ELSE why END AS reason
FROM r
"""

SHAPE_OF_LATEST_SQL = f"""
WITH l AS ({LATEST_GOOD_SQL}),
t AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.recenttracks.track') END AS track,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.recenttracks."@attr".total') END AS total
      FROM l),
r AS (SELECT *, CASE json_type(track) WHEN 'ARRAY' THEN json_extract(track, '$[*]')
                                     WHEN 'OBJECT' THEN [track] END AS recs FROM t)
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, response_id,
       CAST(coalesce(len(recs), 0) AS INTEGER) AS n_records,
       CAST(coalesce(len(list_filter(recs, lambda x: coalesce(json_type(x, '$."@attr"') <> 'NULL', false))), 0)
            AS INTEGER) AS n_markers,
       TRY_CAST(total AS INTEGER) AS reported_total
FROM r
"""

EMPTY_PLAY_DAYS_SQL = f"""
SELECT user_name, day, response_id, n_markers FROM ({SHAPE_OF_LATEST_SQL}) WHERE n_records - n_markers <= 0
"""

TRUNCATED_PLAY_DAYS_SQL = f"""
SELECT user_name, day, response_id, reported_total FROM ({SHAPE_OF_LATEST_SQL}) WHERE n_records = 200
"""

COMPACT_EXPORT_ROWS_SQL = f"""
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, CAST(position AS INTEGER) AS position,
       coalesce(json_extract_string(rec, '$.artist.mbid'), '') AS artist_mbid,
       coalesce(json_extract_string(rec, '$.artist."#text"'), '') AS artist_name,
       coalesce(json_extract_string(rec, '$.mbid'), '') AS mbid,
       coalesce(json_extract_string(rec, '$.album.mbid'), '') AS album_mbid,
       coalesce(json_extract_string(rec, '$.album."#text"'), '') AS album_name,
       coalesce(json_extract_string(rec, '$.name'), '') AS song_name,
       coalesce(json_extract_string(rec, '$.url'), '') AS song_url,
       coalesce(json_extract_string(rec, '$.date."#text"'), '') AS dt_listen
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)}) WHERE NOT (position = 0 AND {MARKER_SQL})
"""

PROJECTED_EXPORT_ROWS_SQL = f"""
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, CAST(position AS INTEGER) AS position,
       coalesce(json_extract_string(rec, '$.artist.mbid'), '') AS artist_mbid,
       coalesce(json_extract_string(rec, '$.artist."#text"'), '') AS artist_name,
       coalesce(json_extract_string(rec, '$.streamable'), '') AS streamable,
       coalesce(json_extract_string(rec, '$.mbid'), '') AS mbid,
       coalesce(json_extract_string(rec, '$.album.mbid'), '') AS album_mbid,
       coalesce(json_extract_string(rec, '$.album."#text"'), '') AS album_name,
       coalesce(json_extract_string(rec, '$.name'), '') AS song_name,
       coalesce(json_extract_string(rec, '$.url'), '') AS song_url,
       coalesce(json_extract_string(rec, '$.date."#text"'), '') AS dt_listen,
       coalesce(json_extract_string(rec, '$.image[0]."#text"'), '') AS image_url
FROM ({RECORDS_SQL.format(pages=LATEST_GOOD_SQL)})
WHERE NOT {MARKER_SQL}
  AND coalesce(json_type(rec, '$.artist'), 'NULL') <> 'NULL'
  AND coalesce(json_type(rec, '$.album'), 'NULL') <> 'NULL'
  AND coalesce(json_type(rec, '$.date'), 'NULL') <> 'NULL'
  AND coalesce(json_array_length(rec, '$.image'), 0) > 0
"""

LATE_SCROBBLES_SQL = f"""
WITH g AS (
  SELECT *, count(*) OVER w AS n, min(fetched_at) OVER w AS first_fetched_at, max(fetched_at) OVER w AS last_fetched_at,
         row_number() OVER (PARTITION BY user_name, from_uts ORDER BY fetched_at, response_id) AS rf,
         row_number() OVER (PARTITION BY user_name, from_uts ORDER BY fetched_at DESC, response_id DESC) AS rl
  FROM track_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.recenttracks') = 'OBJECT'
  WINDOW w AS (PARTITION BY user_name, from_uts)),
sel AS (SELECT * FROM g WHERE n > 1 AND (rf = 1 OR rl = 1)),
r AS (SELECT x.*, sel.rf = 1 AS is_first, sel.first_fetched_at, sel.last_fetched_at
      FROM ({RECORDS_SQL.format(pages="SELECT * FROM sel")}) x JOIN sel USING (response_id)
      WHERE NOT {MARKER_SQL.replace("rec", "x.rec")}),
c AS (SELECT user_name, from_uts, first_fetched_at, last_fetched_at,
             coalesce(json_extract_string(rec, '$.artist."#text"'), '') AS artist_name,
             coalesce(json_extract_string(rec, '$.name'), '') AS song_name,
             coalesce(json_extract_string(rec, '$.album."#text"'), '') AS album,
             coalesce(json_extract_string(rec, '$.date."#text"'), '') AS dt_text,
             sum(CASE WHEN is_first THEN 1 ELSE 0 END) AS in_first,
             sum(CASE WHEN is_first THEN 0 ELSE 1 END) AS in_last
      FROM r GROUP BY ALL)
SELECT user_name, {UTC_DAY_SQL.format(c='from_uts')} AS day, artist_name, song_name, dt_text,
       first_fetched_at, last_fetched_at
FROM c, range(CAST(in_last - in_first AS BIGINT)) AS k(i)
WHERE in_last > in_first
"""

# Staging columns of every record of the latest response of each listener and day, numbered in body order.
FLATTENED_EXPORT_SQL = """
WITH l AS (SELECT * FROM track_pages WHERE http_status = 200
           QUALIFY row_number() OVER (PARTITION BY user_name, from_uts // 86400 ORDER BY fetched_at DESC, response_id DESC) = 1),
t AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.recenttracks.track') END AS track FROM l),
r AS (SELECT *, CASE json_type(track) WHEN 'ARRAY' THEN json_extract(track, '$[*]') WHEN 'OBJECT' THEN [track] END AS recs FROM t),
e AS (SELECT user_name, from_uts, unnest(recs) AS rec, unnest(range(len(recs))) AS place FROM r WHERE recs IS NOT NULL)
SELECT user_name, strftime(DATE '1970-01-01' + CAST(from_uts // 86400 AS INTEGER), '%y%m%d') AS file_day, CAST(place AS INTEGER) AS row_index,
       coalesce(json_extract_string(rec, '$.artist.mbid'), '') AS artist_mbid, coalesce(json_extract_string(rec, '$.artist."#text"'), '') AS artist_name,
       coalesce(json_extract_string(rec, '$.streamable'), '') AS streamable, coalesce(json_extract_string(rec, '$.mbid'), '') AS mbid,
       coalesce(json_extract_string(rec, '$.album.mbid'), '') AS album_mbid, coalesce(json_extract_string(rec, '$.album."#text"'), '') AS album_name,
       coalesce(json_extract_string(rec, '$.name'), '') AS song_name, coalesce(json_extract_string(rec, '$.url'), '') AS song_url,
       coalesce(json_extract_string(rec, '$.date."#text"'), '') AS dt_listen, coalesce(json_extract_string(rec, '$."@attr".nowplaying'), '') AS attr_nowplaying
FROM e
"""
