"""Artist dimension queries: staged fields, keys, merges and refreshes.

The dimension holds one row per key and is small next to the history, so the
merges are plain joins on the key; the refreshes reduce the history to distinct
names (one aggregation with partial combine) before touching the lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions import parse_display_time
from playloom.operators import artists as A
from playloom.operators.merge import insert_new_artists, latest_staged_per_key, upsert_dimension
from playloom.plans.reports import artists_all_history, artists_for_day
from playloom.schemas import ARTIST_DIM_COLUMNS

STAGED_COLUMNS = ["surrogate_key", "artist_name", "artist_mbid", "artist_url", "tags", "dt_published"]


class LookupFailure(RuntimeError):
    """Raised in strict mode when a lookup came back with a non-200 status."""


def staged_from_pages(pages: DataFrame) -> DataFrame:
    """Every found lookup as a staged artist row (repeat lookups repeat)."""
    return A.staged_artists(A.found(pages))


def artist_fields(pages: DataFrame) -> DataFrame:
    return staged_from_pages(pages).select(
        "lookup_id", "artist_query", "artist_name", "artist_mbid", "artist_url", "tags", "dt_published")


def artist_surrogate_keys(pages: DataFrame) -> DataFrame:
    return staged_from_pages(pages).select("lookup_id", "artist_name", "surrogate_key")


def artist_publish_parse(pages: DataFrame) -> DataFrame:
    text = A.published_text(F.col("doc.artist.bio"))
    return A.found(pages).select("lookup_id", text.alias("published_text"),
                                 parse_display_time(text).alias("dt_published"))


def latest_staged_artists(pages: DataFrame) -> DataFrame:
    staged = staged_from_pages(pages)
    counts = staged.groupBy("surrogate_key").agg(F.count(F.lit(1)).cast("int").alias("n_lookups"))
    return (latest_staged_per_key(staged).join(counts, "surrogate_key")
            .select(*STAGED_COLUMNS, "n_lookups"))


def unsaved_artists(pages: DataFrame, dim: DataFrame) -> DataFrame:
    return (staged_from_pages(pages)
            .join(dim.select("surrogate_key"), "surrogate_key", "left_anti")
            .select("lookup_id", *STAGED_COLUMNS))


def restaged_dim_artists(dim: DataFrame, pages: DataFrame) -> DataFrame:
    urls = staged_from_pages(pages).select("artist_url")
    return dim.join(urls, "artist_url", "left_semi").select(*ARTIST_DIM_COLUMNS)


def one_per_key(staged: DataFrame) -> DataFrame:
    return latest_staged_per_key(staged).select(*STAGED_COLUMNS)


def artist_upsert(dim: DataFrame, pages: DataFrame, load_ts) -> DataFrame:
    return upsert_dimension(dim, one_per_key(staged_from_pages(pages)), load_ts)


def new_artist_insert(dim: DataFrame, pages: DataFrame, load_ts) -> DataFrame:
    return insert_new_artists(dim, one_per_key(staged_from_pages(pages)), load_ts)


def artist_dim_bootstrap(pages: DataFrame, load_ts) -> DataFrame:
    return (one_per_key(staged_from_pages(pages))
            .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
            .select(*ARTIST_DIM_COLUMNS))


def staged_for_names(names: DataFrame, pages: DataFrame) -> DataFrame:
    """For each name its latest found lookup as a staged row; names without one are skipped."""
    wanted = pages.join(names.select(F.col("artist_name").alias("artist_query")), "artist_query", "left_semi")
    return A.staged_artists(A.usable_lookup(wanted))


def refresh_report(names: DataFrame, pages: DataFrame) -> DataFrame:
    """Names with no usable lookup and the outcome of their latest lookup."""
    pairs = A.lookup_pairs(names, pages)
    usable = staged_for_names(names, pages).select(F.col("artist_query").alias("request_name"))
    return pairs.join(usable, "request_name", "left_anti")


def check_strict(names: DataFrame, pages: DataFrame) -> None:
    """Fail when any requested name's latest lookup has a non-200 status."""
    bad = A.lookup_pairs(names, pages).where(F.col("outcome") == "http").limit(1).count()
    if bad:
        raise LookupFailure("artist lookups failed with a non-200 status")


def artist_refresh_daily(history: DataFrame, pages: DataFrame, dim: DataFrame, as_of: dt.date,
                         load_ts, strict: bool = False) -> DataFrame:
    """Upsert the artists played two days before ``as_of``; returns the whole new dimension."""
    names = artists_for_day(history, as_of).where(F.col("artist_name").isNotNull())
    if strict:
        check_strict(names, pages)
    return upsert_dimension(dim, one_per_key(staged_for_names(names, pages)), load_ts)


def artist_refresh_full(history: DataFrame, pages: DataFrame, dim: DataFrame, load_ts) -> DataFrame:
    """Insert-only refresh from every artist ever played."""
    names = artists_all_history(history).where(F.col("artist_name").isNotNull())
    return insert_new_artists(dim, one_per_key(staged_for_names(names, pages)), load_ts)


def artist_lookup_pairs(history: DataFrame, pages: DataFrame, as_of: dt.date) -> DataFrame:
    names = artists_for_day(history, as_of).where(F.col("artist_name").isNotNull())
    return A.lookup_pairs(names, pages)


def failed_artist_lookups(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Failed lookups; in strict mode any non-200 status fails the job instead."""
    failed = A.failed_lookups(pages)
    if strict and failed.where(F.col("failure") == "http").limit(1).count():
        raise LookupFailure("artist lookups failed with a non-200 status")
    return failed


def artist_key_check(dim: DataFrame) -> DataFrame:
    """Keys held by more than one row; NULL keys are one row whenever there are any."""
    counts = dim.groupBy("surrogate_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("surrogate_key").isNull())


# DuckDB restatement over a view named artist_dim.
ARTIST_KEY_CHECK_SQL = """
SELECT surrogate_key, count(*) AS n_rows FROM artist_dim
GROUP BY 1 HAVING count(*) > 1 OR surrogate_key IS NULL
"""

# Found lookups with their staged fields, over a view named artist_pages.
FOUND_ARTISTS_SQL = """
SELECT lookup_id, artist_query,
       coalesce(json_extract_string(body, '$.artist.name'), '') AS artist_name,
       coalesce(json_extract_string(body, '$.artist.mbid'), '') AS artist_mbid,
       coalesce(json_extract_string(body, '$.artist.url'), '') AS artist_url,
       json_extract_string(body, '$.artist.bio.published') AS published_text
FROM artist_pages
WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.artist') = 'OBJECT'
"""

ARTIST_SURROGATE_KEYS_SQL = f"""
SELECT lookup_id, artist_name, md5(artist_name || artist_mbid || artist_url) AS surrogate_key
FROM ({FOUND_ARTISTS_SQL})
"""

ARTIST_PUBLISH_PARSE_SQL = f"""
SELECT lookup_id, published_text,
       coalesce(try_strptime(published_text, '%d %b %Y, %H:%M'), try_strptime(published_text, '%d %b %Y %H:%M'))
           AS dt_published
FROM ({FOUND_ARTISTS_SQL})
"""

FAILED_ARTIST_LOOKUPS_SQL = """
SELECT lookup_id, artist_query, http_status,
       CASE WHEN http_status <> 200 THEN 'http' ELSE 'not_found' END AS failure,
       CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.error') AS INTEGER) END AS error_code
FROM artist_pages
WHERE NOT (http_status = 200 AND coalesce(json_valid(body) AND json_type(body, '$.artist') = 'OBJECT', false))
"""

# Every found lookup as a staged artist row; a lone tag object counts as one tag.
STAGED_ARTISTS_SQL = """
WITH f AS (
  SELECT lookup_id, artist_query, fetched_at, body,
         coalesce(json_extract_string(body, '$.artist.name'), '') AS artist_name,
         coalesce(json_extract_string(body, '$.artist.mbid'), '') AS artist_mbid,
         coalesce(json_extract_string(body, '$.artist.url'), '') AS artist_url,
         coalesce(try_strptime(json_extract_string(body, '$.artist.bio.published'), '%d %b %Y, %H:%M'),
                  try_strptime(json_extract_string(body, '$.artist.bio.published'), '%d %b %Y %H:%M'))
             AS dt_published
  FROM artist_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.artist') = 'OBJECT')
SELECT lookup_id, artist_query, fetched_at, artist_name, artist_mbid, artist_url,
       CASE json_type(body, '$.artist.tags.tag')
            WHEN 'ARRAY' THEN json_extract_string(body, '$.artist.tags.tag[*].name')
            WHEN 'OBJECT' THEN [json_extract_string(body, '$.artist.tags.tag.name')]
            ELSE CAST([] AS VARCHAR[]) END AS tags,
       dt_published, md5(artist_name || artist_mbid || artist_url) AS surrogate_key
FROM f
"""

ONE_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY surrogate_key
                               ORDER BY dt_published DESC NULLS LAST, tags ASC, lookup_id DESC) AS rn
  FROM ({staged}))
WHERE rn = 1
"""

ARTIST_FIELDS_SQL = f"""
SELECT lookup_id, artist_query, artist_name, artist_mbid, artist_url, tags, dt_published FROM ({STAGED_ARTISTS_SQL})
"""

LATEST_STAGED_ARTISTS_SQL = f"""
WITH s AS ({STAGED_ARTISTS_SQL}),
n AS (SELECT surrogate_key, CAST(count(*) AS INTEGER) AS n_lookups FROM s GROUP BY 1)
SELECT o.surrogate_key, o.artist_name, o.artist_mbid, o.artist_url, o.tags, o.dt_published, n.n_lookups
FROM ({ONE_PER_KEY_SQL.format(staged=STAGED_ARTISTS_SQL)}) o JOIN n USING (surrogate_key)
"""

UNSAVED_ARTISTS_SQL = f"""
SELECT lookup_id, surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published
FROM ({STAGED_ARTISTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM artist_dim d WHERE d.surrogate_key = s.surrogate_key)
"""

RESTAGED_DIM_ARTISTS_SQL = f"""
SELECT * FROM artist_dim WHERE artist_url IN (SELECT artist_url FROM ({STAGED_ARTISTS_SQL}))
"""

UPSERT_SQL = """
WITH s AS ({one})
SELECT coalesce(d.surrogate_key, s.surrogate_key) AS surrogate_key,
       CASE WHEN d.surrogate_key IS NOT NULL THEN d.artist_name ELSE s.artist_name END AS artist_name,
       CASE WHEN d.surrogate_key IS NOT NULL THEN d.artist_mbid ELSE s.artist_mbid END AS artist_mbid,
       CASE WHEN d.surrogate_key IS NOT NULL THEN d.artist_url ELSE s.artist_url END AS artist_url,
       CASE WHEN s.surrogate_key IS NOT NULL THEN s.tags ELSE d.tags END AS tags,
       CASE WHEN s.surrogate_key IS NOT NULL THEN s.dt_published ELSE d.dt_published END AS dt_published,
       CASE WHEN s.surrogate_key IS NOT NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE d.dt_insert END
           AS dt_insert
FROM artist_dim d FULL OUTER JOIN s ON d.surrogate_key = s.surrogate_key
"""

INSERT_NEW_SQL = """
WITH s AS ({one})
SELECT surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published, dt_insert FROM artist_dim
UNION ALL
SELECT surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert
FROM s WHERE NOT EXISTS (SELECT 1 FROM artist_dim d WHERE d.surrogate_key = s.surrogate_key)
"""

ARTIST_UPSERT_SQL = UPSERT_SQL.format(one=ONE_PER_KEY_SQL.format(staged=STAGED_ARTISTS_SQL))
NEW_ARTIST_INSERT_SQL = INSERT_NEW_SQL.format(one=ONE_PER_KEY_SQL.format(staged=STAGED_ARTISTS_SQL))
ARTIST_DIM_BOOTSTRAP_SQL = f"""
SELECT surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dt_insert
FROM ({ONE_PER_KEY_SQL.format(staged=STAGED_ARTISTS_SQL)})
"""

# Names played on the newest saved day (the default report date is two days after it).
DAY_NAMES_SQL = """
SELECT DISTINCT artist_name FROM listen_history
WHERE listen_date = (SELECT max(listen_date) FROM listen_history) AND artist_name IS NOT NULL
"""
ALL_NAMES_SQL = "SELECT DISTINCT artist_name FROM listen_history WHERE artist_name IS NOT NULL"

USABLE_FOR_NAMES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_query ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM ({staged}) WHERE artist_query IN ({names}))
WHERE rn = 1
"""

ARTIST_REFRESH_DAILY_SQL = UPSERT_SQL.format(one=ONE_PER_KEY_SQL.format(
    staged=USABLE_FOR_NAMES_SQL.format(staged=STAGED_ARTISTS_SQL, names=DAY_NAMES_SQL)))
ARTIST_REFRESH_FULL_SQL = INSERT_NEW_SQL.format(one=ONE_PER_KEY_SQL.format(
    staged=USABLE_FOR_NAMES_SQL.format(staged=STAGED_ARTISTS_SQL, names=ALL_NAMES_SQL)))

ARTIST_LOOKUP_PAIRS_SQL = f"""
WITH n AS ({DAY_NAMES_SQL}),
l AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_query ORDER BY fetched_at DESC, lookup_id DESC) AS rn
        FROM artist_pages WHERE artist_query IN (SELECT artist_name FROM n))
      WHERE rn = 1),
o AS (SELECT *, (http_status = 200 AND coalesce(json_valid(body) AND json_type(body, '$.artist') = 'OBJECT', false))
                AS found FROM l)
SELECT n.artist_name AS request_name, o.lookup_id, o.http_status,
       CASE WHEN o.lookup_id IS NULL THEN 'missing' WHEN o.http_status <> 200 THEN 'http'
            WHEN NOT o.found THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN o.found THEN json_extract_string(o.body, '$.artist.name') END AS response_name
FROM n LEFT JOIN o ON o.artist_query = n.artist_name
"""
