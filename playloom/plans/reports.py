"""Reports over the play history.

Every report scans only the columns it needs and aggregates with partial
(map-side) aggregation, so one hot artist or a very active listener shrinks to
one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions import is_daytime, shift_to_local, weekday_label
from playloom.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from playloom.operators.ranking import latest_per_group, top_k_per_group

DAYS_BACK = 2
LATEST_PLAYS = 10
TOP_ARTISTS = 10
# Binary logarithm of the size of the distinct-count sketches.
SKETCH_LOG_SIZE = 12


def _distinct_about(column: str):
    """Distinct values from a small sketch, exact but for hash collisions in small groups.
    The sketch skips empty text, so every value gets a first character."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), SKETCH_LOG_SIZE))



def default_as_of(history: DataFrame) -> dt.date:
    """A report date whose two-days-back day is the newest saved day."""
    last = history.agg(F.max("listen_date")).first()[0]
    return last + dt.timedelta(days=DAYS_BACK)


def day_two_back(as_of: dt.date, days_back: int = DAYS_BACK):
    return F.date_sub(F.lit(as_of).cast("date"), days_back)


def daytime_plays(history: DataFrame) -> DataFrame:
    """History rows whose hour, five hours after the stored UTC time, is 8..21."""
    return history.where(is_daytime("dt_listen"))


def _year_day() -> list:
    return [F.year("dt_listen").alias("year"), weekday_label("dt_listen").alias("day")]


def daytime_counts(history: DataFrame, by_user: bool = False) -> DataFrame:
    """Daytime plays per (listener,) year and weekday; year and weekday use the unshifted time."""
    keys = (["user_name"] if by_user else []) + _year_day()
    return (daytime_plays(history.select("user_name", "dt_listen") if by_user else history.select("dt_listen"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")))


def daytime_plays_by_year_weekday(history: DataFrame) -> DataFrame:
    """The flagship report, ranked by count, year and weekday name.

    The ranking window has no partition key, but it runs on the aggregate, which
    holds at most seven rows per year.
    """
    counts = daytime_counts(history)
    w = Window.orderBy(F.col("cnt").asc(), F.col("year").asc(), F.col("day").asc())
    return counts.select(F.row_number().over(w).alias("rank"), "year", "day", "cnt")


def user_plays_by_year_weekday(history: DataFrame) -> DataFrame:
    return daytime_counts(history, by_user=True).select("user_name", "year", "day", "cnt")


def latest_plays(history: DataFrame, k: int = LATEST_PLAYS) -> DataFrame:
    """Each listener's k most recent plays with a song label and local time."""
    order = [F.col("dt_listen").desc_nulls_first(), F.col("surrogate_key").asc_nulls_last(),
             F.col("dt_insert").asc()]
    cols = ["user_name", "dt_listen", "surrogate_key", "dt_insert", "artist_name", "album_name", "song_name"]
    top = top_k_per_group(history.select(*cols), ["user_name"], order, k, rank_col="position")
    return top.select(
        "user_name", F.col("position").cast("int").alias("position"), "dt_listen",
        F.concat(F.col("artist_name"), F.lit(" :: "), F.col("album_name"), F.lit(" :: "),
                 F.col("song_name")).alias("song"),
        shift_to_local("dt_listen").alias("dt_local"), "dt_insert")


def listen_hour_profile(history: DataFrame) -> DataFrame:
    """Plays and active local days per listener and local hour."""
    local = shift_to_local("dt_listen")
    return (history.where(F.col("dt_listen").isNotNull())
            .select("user_name", F.hour(local).alias("local_hour"), F.to_date(local).alias("local_day"))
            .groupBy("user_name", "local_hour")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("local_day").alias("days")))


def top_artists_per_listener_year(history: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    counts = (history.where(F.col("artist_name").isNotNull())
              .groupBy("user_name", F.year("dt_listen").alias("year"), "artist_name")
              .agg(F.count(F.lit(1)).alias("plays")))
    top = top_k_per_group(counts, ["user_name", "year"],
                          [F.col("plays").desc(), F.col("artist_name").asc()], k)
    return top.select("user_name", "year", F.col("rank").cast("int").alias("rank"), "artist_name", "plays")


def approx_artist_listeners(history: DataFrame) -> DataFrame:
    """Exact plays and sketched distinct listeners per artist (one small sketch per group)."""
    return (history.groupBy("artist_name")
            .agg(F.count(F.lit(1)).alias("plays"),
                 _distinct_about("user_name").alias("listeners")))


def approx_artist_reach_by_user_year(history: DataFrame) -> DataFrame:
    return (history.groupBy("user_name", F.year("dt_listen").alias("year"))
            .agg(_distinct_about("artist_name").alias("distinct_artists")))


def plays_two_days_back(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Every play of the day two days before ``as_of``, duplicates kept."""
    return (history.where(F.col("listen_date") == day_two_back(as_of))
            .select("user_name", "artist_mbid", "artist_name"))


def artists_for_day(history: DataFrame, as_of: dt.date) -> DataFrame:
    return (history.where(F.col("listen_date") == day_two_back(as_of))
            .select("artist_name").distinct())


def artists_all_history(history: DataFrame) -> DataFrame:
    return history.select("artist_name").distinct()


def artist_lookup_requests(history: DataFrame, as_of: dt.date, lang: str = "ru") -> DataFrame:
    """Names to look up for a run date; NULL names are never sent."""
    return (artists_for_day(history, as_of).where(F.col("artist_name").isNotNull())
            .withColumn("lang", F.lit(lang)))


def current_dim_per_name(dim: DataFrame) -> DataFrame:
    """One dimension row per artist name: latest ``dt_insert``, ties by larger key."""
    return latest_per_group(dim, ["artist_name"],
                            [F.col("dt_insert").desc(), F.col("surrogate_key").desc()])


def enriched_plays(history: DataFrame, dim: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every play with the current dimension attributes of its artist (NULL when unknown).

    The dimension is broadcast when it has at most ``broadcast_rows`` names;
    otherwise both sides shuffle on the name and adaptive execution splits the
    partition of a hot artist.
    """
    d = current_dim_per_name(dim).select(
        "artist_name", F.col("surrogate_key").alias("dim_key"), "artist_url", "tags", "dt_published")
    plays = history.select("surrogate_key", "user_name", "artist_name", "song_name", "dt_listen", "listen_date")
    return plays.join(broadcast_if_small(d, broadcast_rows), "artist_name", "left").select(
        "surrogate_key", "user_name", "artist_name", "song_name", "dt_listen", "listen_date",
        "dim_key", "artist_url", "tags", "dt_published")


def tags_of_artists(dim: DataFrame) -> DataFrame:
    """(artist_name, tag): the distinct normalised tags of each artist's current dimension row."""
    return (current_dim_per_name(dim)
            .select("artist_name", F.explode(F.array_distinct(
                F.transform("tags", lambda t: F.lower(F.trim(t))))).alias("tag"))
            .where(F.col("tag").isNotNull()))


def tag_plays_by_year(history: DataFrame, dim: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Plays and listeners per normalised tag and year.

    History is first reduced to (artist, year, listener) counts, so the join with
    the tags sees one row per listener and artist-year instead of one per play.
    """
    per_user = (history.groupBy("artist_name", F.year("dt_listen").alias("year"), "user_name")
                .agg(F.count(F.lit(1)).alias("plays")))
    return (per_user.join(broadcast_if_small(tags_of_artists(dim), broadcast_rows), "artist_name")
            .groupBy("tag", "year")
            .agg(F.sum("plays").alias("plays"), F.countDistinct("user_name").alias("listeners")))


# DuckDB restatements of the reports, over views named like the tables. The
# report date is the default one: two days after the newest saved day.

DAYTIME_PLAYS_SQL = """
SELECT * FROM listen_history
WHERE hour(dt_listen + INTERVAL 5 HOUR) > 7 AND hour(dt_listen + INTERVAL 5 HOUR) < 22
"""

DAYTIME_COUNTS_RANKED_SQL = """
WITH c AS (
  SELECT CAST(year(dt_listen) AS INTEGER) AS year, rpad(strftime(dt_listen, '%A'), 9, ' ') AS day,
         count(*) AS cnt
  FROM listen_history
  WHERE hour(dt_listen + INTERVAL 5 HOUR) > 7 AND hour(dt_listen + INTERVAL 5 HOUR) < 22
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY cnt, year, day) AS INTEGER) AS rank, year, day, cnt FROM c
"""

DAYTIME_COUNTS_BY_USER_SQL = """
SELECT user_name, CAST(year(dt_listen) AS INTEGER) AS year, rpad(strftime(dt_listen, '%A'), 9, ' ') AS day,
       count(*) AS cnt
FROM listen_history
WHERE hour(dt_listen + INTERVAL 5 HOUR) > 7 AND hour(dt_listen + INTERVAL 5 HOUR) < 22
GROUP BY 1, 2, 3
"""

LATEST_PLAYS_SQL = """
SELECT user_name, position, dt_listen, song, dt_local, dt_insert FROM (
  SELECT user_name,
         CAST(row_number() OVER (PARTITION BY user_name ORDER BY dt_listen DESC NULLS FIRST,
                                 surrogate_key ASC NULLS LAST, dt_insert ASC) AS INTEGER) AS position,
         dt_listen, artist_name || ' :: ' || album_name || ' :: ' || song_name AS song,
         dt_listen + INTERVAL 5 HOUR AS dt_local, dt_insert
  FROM listen_history)
WHERE position <= 10
"""

LISTEN_HOUR_PROFILE_SQL = """
SELECT user_name, CAST(hour(dt_listen + INTERVAL 5 HOUR) AS INTEGER) AS local_hour, count(*) AS plays,
       count(DISTINCT CAST(dt_listen + INTERVAL 5 HOUR AS DATE)) AS days
FROM listen_history WHERE dt_listen IS NOT NULL GROUP BY 1, 2
"""

TOP_ARTISTS_SQL = """
SELECT user_name, year, rank, artist_name, plays FROM (
  SELECT user_name, CAST(year(dt_listen) AS INTEGER) AS year, artist_name, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY user_name, year(dt_listen)
                                 ORDER BY count(*) DESC, artist_name ASC) AS INTEGER) AS rank
  FROM listen_history WHERE artist_name IS NOT NULL
  GROUP BY user_name, year(dt_listen), artist_name)
WHERE rank <= 10
"""

PLAYS_TWO_DAYS_BACK_SQL = """
SELECT user_name, artist_mbid, artist_name FROM listen_history
WHERE listen_date = (SELECT max(listen_date) FROM listen_history)
"""

ARTISTS_FOR_DAY_SQL = """
SELECT DISTINCT artist_name FROM listen_history
WHERE listen_date = (SELECT max(listen_date) FROM listen_history)
"""

ARTISTS_ALL_HISTORY_SQL = "SELECT DISTINCT artist_name FROM listen_history"

ARTIST_LOOKUP_REQUESTS_SQL = """
SELECT DISTINCT artist_name, 'ru' AS lang FROM listen_history
WHERE listen_date = (SELECT max(listen_date) FROM listen_history) AND artist_name IS NOT NULL
"""

CURRENT_DIM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY dt_insert DESC, surrogate_key DESC) AS rn
  FROM artist_dim) WHERE rn = 1
"""

ENRICHED_PLAYS_SQL = f"""
WITH d AS ({CURRENT_DIM_SQL})
SELECT h.surrogate_key, h.user_name, h.artist_name, h.song_name, h.dt_listen, h.listen_date,
       d.surrogate_key AS dim_key, d.artist_url, d.tags, d.dt_published
FROM listen_history h LEFT JOIN d ON h.artist_name = d.artist_name
"""

TAG_PLAYS_BY_YEAR_SQL = f"""
WITH d AS ({CURRENT_DIM_SQL}),
t AS (SELECT DISTINCT d.artist_name, lower(trim(u.tag, ' ')) AS tag FROM d, unnest(d.tags) AS u(tag))
SELECT t.tag, CAST(year(h.dt_listen) AS INTEGER) AS year, count(*) AS plays,
       count(DISTINCT h.user_name) AS listeners
FROM listen_history h JOIN t ON h.artist_name = t.artist_name
WHERE t.tag IS NOT NULL GROUP BY 1, 2
"""

# The streaming report's final table: the flagship counts without the rank.
DAYTIME_COUNTS_SQL = """
SELECT CAST(year(dt_listen) AS INTEGER) AS year, rpad(strftime(dt_listen, '%A'), 9, ' ') AS day, count(*) AS cnt
FROM listen_history
WHERE hour(dt_listen + INTERVAL 5 HOUR) > 7 AND hour(dt_listen + INTERVAL 5 HOUR) < 22
GROUP BY 1, 2
"""
