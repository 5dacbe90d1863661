"""Reports over long periods: the weekly artist chart and time spent listening.

Both reduce the history to counts per small key before anything else, so a hot artist or
track is combined in every task and never gathers in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHART_LENGTH = 50


def weekly_artist_chart(history: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """Per week from Monday, the artists with the most listeners (then plays, then name), with
    last week's rank, best rank so far and number of charts so far.

    Plays without an artist or a date are left out. Spark keeps only the first ranks of each
    task before it brings a week together, so a week's many artists don't meet in one task.
    """
    by_listener = (history.where(F.col("artist_name").isNotNull() & F.col("listen_date").isNotNull())
                   .groupBy(F.trunc("listen_date", "week").alias("week_start"), "artist_name", "user_name")
                   .agg(F.count(F.lit(1)).alias("plays")))
    by_artist = (by_listener.groupBy("week_start", "artist_name")
                 .agg(F.count("user_name").alias("listeners"), F.sum("plays").alias("plays")))
    in_week = Window.partitionBy("week_start").orderBy(F.desc("listeners"), F.desc("plays"), "artist_name")
    chart = by_artist.withColumn("rank", F.row_number().over(in_week)).where(F.col("rank") <= length)
    by_week = Window.partitionBy("artist_name").orderBy("week_start")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return chart.select("week_start", "rank", "artist_name", "listeners", "plays",
                        F.when(week_before, F.lag("rank").over(by_week)).alias("previous_rank"),
                        F.min("rank").over(so_far).alias("peak_rank"),
                        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))


def known_lengths(track_lengths: DataFrame) -> DataFrame:
    """(song_url, duration_ms): each track's latest length above zero."""
    return (track_lengths.where("duration_ms > 0 AND song_url IS NOT NULL").groupBy("song_url")
            .agg(F.max(F.struct("updated_at", "length_id", "duration_ms"))["duration_ms"].alias("duration_ms")))


def listening_time_by_month(history: DataFrame, track_lengths: DataFrame) -> DataFrame:
    """Per listener and month: plays, plays of tracks with a known length, and the sum of these lengths.

    A track's latest length above zero counts. Every play is in ``plays``, whatever is known of its track.
    """
    per_track = (history.groupBy("user_name", F.trunc(F.to_date("dt_listen"), "month").alias("month"), "song_url")
                 .agg(F.count(F.lit(1)).alias("plays")))
    timed = F.when(F.col("duration_ms").isNotNull(), F.col("plays")).otherwise(0)
    return (per_track.join(known_lengths(track_lengths), "song_url", "left").groupBy("user_name", "month")
            .agg(F.sum("plays").alias("plays"), F.sum(timed).alias("timed_plays"),
                 F.coalesce(F.sum(F.col("plays") * F.col("duration_ms")), F.lit(0)).cast("bigint").alias("listened_ms")))


WEEKLY_ARTIST_CHART_SQL = f"""
WITH ranked AS (
  SELECT CAST(date_trunc('week', listen_date) AS DATE) AS week_start, artist_name,
         count(DISTINCT user_name) AS listeners, count(*) AS plays,
         row_number() OVER (PARTITION BY CAST(date_trunc('week', listen_date) AS DATE)
                            ORDER BY count(DISTINCT user_name) DESC, count(*) DESC, artist_name) AS rank
  FROM listen_history WHERE artist_name IS NOT NULL AND listen_date IS NOT NULL GROUP BY 1, 2),
chart AS (SELECT * FROM ranked WHERE rank <= {CHART_LENGTH})
SELECT c.week_start, CAST(c.rank AS INTEGER) AS rank, c.artist_name, c.listeners, c.plays,
       CAST((SELECT p.rank FROM chart p WHERE p.artist_name = c.artist_name AND p.week_start = c.week_start - 7) AS INTEGER) AS previous_rank,
       CAST((SELECT min(p.rank) FROM chart p WHERE p.artist_name = c.artist_name AND p.week_start <= c.week_start) AS INTEGER) AS peak_rank,
       (SELECT count(*) FROM chart p WHERE p.artist_name = c.artist_name AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
"""

LISTENING_TIME_BY_MONTH_SQL = """
WITH lengths AS (
  SELECT song_url, duration_ms FROM track_lengths WHERE duration_ms > 0
  QUALIFY row_number() OVER (PARTITION BY song_url ORDER BY updated_at DESC NULLS LAST, length_id DESC NULLS LAST) = 1)
SELECT user_name, CAST(date_trunc('month', dt_listen) AS DATE) AS month, count(*) AS plays,
       count(duration_ms) AS timed_plays, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms
FROM listen_history LEFT JOIN lengths USING (song_url) GROUP BY 1, 2
"""
