"""What listeners do with songs and years: skipped songs, and the yearly review of each listener.

Plays are reduced to counts per listener and artist, song or day first. No window holds more than a listener's
days or a day's plays, except over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.plans.charts import known_lengths
from playloom.plans.reports import CURRENT_DIM_SQL, tags_of_artists
from playloom.sources.tables import written


def song_skip_rates(history: DataFrame, track_lengths: DataFrame) -> DataFrame:
    """Per song with a known length: plays, listeners, skipped plays and their share.

    A play is skipped if the song would have lasted at least a minute beyond the start of the listener's next play. Equal plays
    of one minute count once.
    """
    day = F.to_date("dt_listen").alias("day")
    moments = history.select("user_name", "dt_listen", day).distinct()
    # The next play of the day, or else the first one of the listener's next day with plays.
    next_day = F.lead("first").over(Window.partitionBy("user_name").orderBy("day"))
    days = moments.groupBy("user_name", "day").agg(F.min("dt_listen").alias("first")).select("user_name", "day", next_day.alias("next_day"))
    later = F.lead("dt_listen").over(Window.partitionBy("user_name", "day").orderBy("dt_listen"))
    following = moments.withColumn("later", later).join(days, ["user_name", "day"]).select("user_name", "dt_listen", F.coalesce("later", "next_day").alias("next"))
    plays = history.where("song_url IS NOT NULL").select("user_name", "song_url", "dt_listen").distinct().join(following, ["user_name", "dt_listen"])
    gap_ms = F.unix_millis(F.col("next").cast("timestamp")) - F.unix_millis(F.col("dt_listen").cast("timestamp"))
    skipped = F.coalesce(F.col("duration_ms") >= gap_ms + 60_000, F.lit(False))
    per_listener = (plays.join(known_lengths(track_lengths), "song_url").groupBy("song_url", "user_name")
                    .agg(F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skipped")))
    return (per_listener.groupBy("song_url").agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("skipped").alias("skipped"))
            .withColumn("skip_rate", F.col("skipped") / F.col("plays")))


def _top(plays: str, value: str) -> Column:
    """The value with most plays, the smallest among equals."""
    return F.min(F.struct((-F.col(plays)).alias("less"), F.col(value).alias("value")))


def listener_year_recap(history: DataFrame, dim: DataFrame, track_lengths: DataFrame) -> DataFrame:
    """Per listener and year: plays, days, longest streak, artists old and new, favourites and time spent listening.

    ``top_artist_rank`` is the listener's place among all who played that artist in that year. A year's favourites go to the
    smallest value among equals.
    """
    key = ["user_name", "year"]
    counts = written(history.groupBy("user_name", F.to_date("dt_listen").alias("day"), "artist_name", "song_url")
                     .agg(F.count(F.lit(1)).alias("plays")).withColumn("year", F.year("day")), "plays_per_day")

    active = counts.groupBy(*key, "day").agg(F.sum("plays").alias("plays"))
    island = F.date_sub("day", F.row_number().over(Window.partitionBy(*key).orderBy("day")))  # the same for consecutive days
    days = (active.withColumn("island", island).groupBy(*key, "island").agg(F.count(F.lit(1)).alias("days"), F.sum("plays").alias("plays"))
            .groupBy(*key).agg(F.sum("plays").alias("plays"), F.sum("days").alias("active_days"), F.max("days").alias("longest_streak")))

    of_artist = written(counts.where("artist_name IS NOT NULL").groupBy(*key, "artist_name").agg(F.sum("plays").alias("plays")), "plays_per_artist")
    first = F.min("year").over(Window.partitionBy("user_name", "artist_name"))
    artists = (of_artist.withColumn("first", first).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("artists"), F.count_if(F.col("first") == F.col("year")).alias("new_artists"), _top("plays", "artist_name").alias("top"))
               .select(*key, "artists", "new_artists", F.col("top.value").alias("top_artist"), (-F.col("top.less")).alias("top_artist_plays")))
    # Listeners are counted per number of plays, so that an artist that everybody hears has few rows to put in order.
    ahead = F.sum("listeners").over(Window.partitionBy("year", "top_artist").orderBy(F.desc("top_artist_plays")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = (of_artist.groupBy("year", F.col("artist_name").alias("top_artist"), F.col("plays").alias("top_artist_plays")).agg(F.count(F.lit(1)).alias("listeners"))
             .select("year", "top_artist", "top_artist_plays", (F.coalesce(ahead, F.lit(0)) + 1).alias("top_artist_rank")))

    of_song = counts.groupBy(*key, "song_url").agg(F.sum("plays").alias("plays")).join(known_lengths(track_lengths), "song_url", "left")
    named = F.col("song_url").isNotNull() & (F.col("song_url") != "")
    songs = of_song.groupBy(*key).agg(F.min(F.when(named, F.struct((-F.col("plays")).alias("less"), F.col("song_url").alias("value"))))["value"].alias("top_song_url"),
                                      F.coalesce(F.sum(F.col("plays") * F.col("duration_ms")), F.lit(0)).cast("bigint").alias("listened_ms"))
    tags = (of_artist.join(tags_of_artists(dim), "artist_name").groupBy(*key, "tag").agg(F.sum("plays").alias("plays"))
            .groupBy(*key).agg(_top("plays", "tag")["value"].alias("top_tag")))
    return (days.join(artists, key, "left").join(ranks, ["year", "top_artist", "top_artist_plays"], "left").join(songs, key, "left").join(tags, key, "left")
            .fillna(0, ["artists", "new_artists"])
            .select(*key, "plays", "active_days", "longest_streak", "artists", "new_artists", "top_artist", "top_artist_plays", "top_artist_rank",
                    "top_song_url", "top_tag", "listened_ms"))


# DuckDB restatements over views named like the tables.
_LENGTHS_SQL = """SELECT song_url, duration_ms FROM track_lengths WHERE duration_ms > 0
  QUALIFY row_number() OVER (PARTITION BY song_url ORDER BY updated_at DESC, length_id DESC) = 1"""

SONG_SKIP_RATES_SQL = f"""
WITH l AS ({_LENGTHS_SQL}),
m AS (SELECT user_name, dt_listen, lead(dt_listen) OVER (PARTITION BY user_name ORDER BY dt_listen) AS next FROM (SELECT DISTINCT user_name, dt_listen FROM listen_history)),
p AS (SELECT DISTINCT user_name, song_url, dt_listen FROM listen_history WHERE song_url IS NOT NULL)
SELECT song_url, count(*) AS plays, count(DISTINCT user_name) AS listeners,
       count(*) FILTER (dt_listen + duration_ms * INTERVAL 1 MILLISECOND >= next + INTERVAL 1 MINUTE) AS skipped,
       count(*) FILTER (dt_listen + duration_ms * INTERVAL 1 MILLISECOND >= next + INTERVAL 1 MINUTE) / count(*) AS skip_rate
FROM p JOIN m USING (user_name, dt_listen) JOIN l USING (song_url) GROUP BY song_url
"""

LISTENER_YEAR_RECAP_SQL = f"""
WITH l AS ({_LENGTHS_SQL}),
h AS (SELECT *, CAST(year(dt_listen) AS INTEGER) AS year, CAST(dt_listen AS DATE) AS day FROM listen_history),
t AS (SELECT DISTINCT d.artist_name, lower(trim(u.tag, ' ')) AS tag FROM ({CURRENT_DIM_SQL}) d, unnest(d.tags) AS u(tag) WHERE u.tag IS NOT NULL),
days AS (SELECT user_name, year, day, row_number() OVER (PARTITION BY user_name, year ORDER BY day) AS n FROM (SELECT DISTINCT user_name, year, day FROM h)),
streaks AS (SELECT user_name, year, max(length) AS longest_streak FROM (SELECT user_name, year, count(*) AS length FROM days GROUP BY user_name, year, day - CAST(n AS INTEGER)) GROUP BY ALL),
a AS (SELECT user_name, year, artist_name, count(*) AS n, min(min(year)) OVER (PARTITION BY user_name, artist_name) AS first FROM h GROUP BY user_name, year, artist_name),
r AS (SELECT *, rank() OVER (PARTITION BY year, artist_name ORDER BY n DESC) AS place, row_number() OVER (PARTITION BY user_name, year ORDER BY n DESC, artist_name) AS best FROM a),
s AS (SELECT user_name, year, song_url FROM h WHERE song_url <> '' GROUP BY user_name, year, song_url QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY count(*) DESC, song_url) = 1),
g AS (SELECT user_name, year, tag FROM h JOIN t USING (artist_name) GROUP BY user_name, year, tag QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY count(*) DESC, tag) = 1),
b AS (SELECT user_name, year, count(*) AS plays, count(DISTINCT day) AS active_days, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms
      FROM h LEFT JOIN l USING (song_url) GROUP BY ALL),
n AS (SELECT user_name, year, count(*) AS artists, count(*) FILTER (first = year) AS new_artists FROM a GROUP BY ALL)
SELECT b.*, longest_streak, artists, new_artists, r.artist_name AS top_artist, r.n AS top_artist_plays, r.place AS top_artist_rank, s.song_url AS top_song_url, g.tag AS top_tag
FROM b JOIN streaks USING (user_name, year) JOIN n USING (user_name, year) JOIN r ON r.user_name = b.user_name AND r.year = b.year AND r.best = 1
LEFT JOIN s ON s.user_name = b.user_name AND s.year = b.year LEFT JOIN g ON g.user_name = b.user_name AND g.year = b.year
"""
