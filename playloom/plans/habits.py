"""Listening habits: sessions and discoveries.

Sessions split a listener's plays at gaps over 30 minutes. Plays are first
reduced to one row per listener and distinct play time (partial aggregation
per task), so the per-day window sees at most one row per minute of the day,
however many plays a heavy listener has. Day fragments are then joined across
midnight with a window over fragments per listener, which holds at most about
49 fragments per day (fragments are separated by more than 30 minutes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30


def _gap_over(later, earlier, minutes: int):
    return (F.unix_timestamp(later.cast("timestamp")) - F.unix_timestamp(earlier.cast("timestamp"))) > minutes * 60


def listening_sessions(history: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per listening session: start, end, plays (repeats counted) and length in minutes."""
    per_time = (history.where(F.col("dt_listen").isNotNull())
                .groupBy("user_name", F.to_date("dt_listen").alias("day"), "dt_listen")
                .agg(F.count(F.lit(1)).alias("plays")))
    in_day = Window.partitionBy("user_name", "day").orderBy("dt_listen")
    starts = F.coalesce(_gap_over(F.col("dt_listen"), F.lag("dt_listen").over(in_day), gap_minutes), F.lit(True))
    fragments = (per_time.withColumn("_new", starts.cast("int"))
                 .withColumn("_frag", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("user_name", "day", "_frag")
                 .agg(F.min("dt_listen").alias("start"), F.max("dt_listen").alias("end"),
                      F.sum("plays").alias("plays")))
    by_user = Window.partitionBy("user_name").orderBy("start")
    joins = F.coalesce(_gap_over(F.col("start"), F.lag("end").over(by_user), gap_minutes), F.lit(True))
    sessions = (fragments.withColumn("_new", joins.cast("int"))
                .withColumn("_session", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_name", "_session")
                .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                     F.sum("plays").alias("plays")))
    minutes = ((F.unix_timestamp(F.col("session_end").cast("timestamp"))
                - F.unix_timestamp(F.col("session_start").cast("timestamp"))) / 60).cast("int")
    return sessions.select("user_name", "session_start", "session_end", F.col("plays").cast("bigint"),
                           minutes.alias("minutes"))


def artist_discoveries_by_month(history: DataFrame) -> DataFrame:
    """Per listener and month, artists played for the first time, and all plays that month."""
    first = (history.where(F.col("artist_name").isNotNull() & F.col("dt_listen").isNotNull())
             .groupBy("user_name", "artist_name").agg(F.min("dt_listen").alias("first_play")))
    found = (first.groupBy("user_name", F.date_trunc("month", F.col("first_play").cast("timestamp"))
                           .cast("date").alias("month"))
             .agg(F.count(F.lit(1)).alias("new_artists")))
    plays = (history.where(F.col("dt_listen").isNotNull())
             .groupBy("user_name", F.date_trunc("month", F.col("dt_listen").cast("timestamp")).cast("date")
                      .alias("month"))
             .agg(F.count(F.lit(1)).alias("plays")))
    return (plays.join(found, ["user_name", "month"], "left")
            .select("user_name", "month", F.coalesce("new_artists", F.lit(0)).alias("new_artists"), "plays"))


RETENTION_MONTHS = (1, 3, 6)


def listener_retention_by_month(listeners: DataFrame, history: DataFrame,
                                months: tuple[int, ...] = RETENTION_MONTHS) -> DataFrame:
    """Per signup month: listeners who signed up, and how many of them played in the
    calendar month 1, 3 and 6 months later.

    History is first reduced to distinct (listener, month) pairs, so each listener
    counts once per month however much they play.
    """
    cohorts = listeners.select("user_name", F.trunc(F.to_date("registered_at"), "month").alias("cohort_month"))
    active = (history.where(F.col("dt_listen").isNotNull())
              .select("user_name", F.trunc(F.to_date("dt_listen"), "month").alias("month")).distinct())
    offsets = (active.join(cohorts, "user_name")
               .withColumn("_k", F.months_between("month", "cohort_month").cast("int")))
    retained = offsets.groupBy("cohort_month").agg(
        *[F.sum(F.when(F.col("_k") == k, 1).otherwise(0)).cast("bigint").alias(f"retained_{k}m") for k in months])
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("listeners"))
    return (sizes.join(retained, "cohort_month", "left")
            .select("cohort_month", "listeners",
                    *[F.coalesce(F.col(f"retained_{k}m"), F.lit(0).cast("bigint")).alias(f"retained_{k}m")
                      for k in months]))


# DuckDB restatements over views named listen_history and listeners.

LISTENING_SESSIONS_SQL = """
WITH g AS (
  SELECT user_name, dt_listen,
         CASE WHEN lag(dt_listen) OVER w IS NULL OR dt_listen - lag(dt_listen) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new
  FROM listen_history WHERE dt_listen IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY dt_listen)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_name ORDER BY dt_listen
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_name, min(dt_listen) AS session_start, max(dt_listen) AS session_end, count(*) AS plays,
       CAST(date_diff('minute', min(dt_listen), max(dt_listen)) AS INTEGER) AS minutes
FROM s GROUP BY user_name, sid
"""

ARTIST_DISCOVERIES_BY_MONTH_SQL = """
WITH f AS (SELECT user_name, artist_name, min(dt_listen) AS first_play FROM listen_history
           WHERE artist_name IS NOT NULL AND dt_listen IS NOT NULL GROUP BY 1, 2),
n AS (SELECT user_name, CAST(date_trunc('month', first_play) AS DATE) AS month, count(*) AS new_artists
      FROM f GROUP BY 1, 2),
p AS (SELECT user_name, CAST(date_trunc('month', dt_listen) AS DATE) AS month, count(*) AS plays
      FROM listen_history WHERE dt_listen IS NOT NULL GROUP BY 1, 2)
SELECT p.user_name, p.month, coalesce(n.new_artists, 0) AS new_artists, p.plays
FROM p LEFT JOIN n ON p.user_name = n.user_name AND p.month = n.month
"""

LISTENER_RETENTION_BY_MONTH_SQL = """
WITH c AS (SELECT user_name, CAST(date_trunc('month', timezone('UTC', registered_at)) AS DATE) AS cohort_month
           FROM listeners),
a AS (SELECT DISTINCT user_name, CAST(date_trunc('month', dt_listen) AS DATE) AS month
      FROM listen_history WHERE dt_listen IS NOT NULL),
j AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS k FROM a JOIN c USING (user_name)),
r AS (SELECT cohort_month, sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS r1, sum(CASE WHEN k = 3 THEN 1 ELSE 0 END) AS r3,
             sum(CASE WHEN k = 6 THEN 1 ELSE 0 END) AS r6 FROM j GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS listeners FROM c GROUP BY 1)
SELECT s.cohort_month, s.listeners, CAST(coalesce(r.r1, 0) AS BIGINT) AS retained_1m,
       CAST(coalesce(r.r3, 0) AS BIGINT) AS retained_3m, CAST(coalesce(r.r6, 0) AS BIGINT) AS retained_6m
FROM s LEFT JOIN r USING (cohort_month)
"""
