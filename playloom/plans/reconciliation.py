"""The play history against the service's latest answers: plays saved too seldom or too often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators.plays import loadable
from playloom.operators.ranking import latest_per_group
from playloom.operators.responses import PAGE_LIMIT, latest_first, parse_document, records_of, successful, track_text, with_day
from playloom.plans.loads import PLAYS_OF_BODIES_SQL, plays_of_responses
from playloom.sources.tables import written

_PLAY = ["user_name", "artist_name", "album_name", "song_name", "dt_listen"]


def history_reconciliation(track_pages: DataFrame, history: DataFrame) -> DataFrame:
    """Plays whose number in the latest answers (``answered``) and in the history (``saved``) differ.

    A play is known by listener, artist, album, song and time; keys and ids don't matter. Plays that only the history has count
    on days with an answer for the listener. ``full_answer`` marks days whose answer is full, so that it may lack plays.
    """
    doc = parse_document("body")
    answers = with_day(successful(track_pages).select("response_id", "user_name", "from_uts", "fetched_at", doc["recenttracks"].isNotNull().alias("readable"),
                                                      F.coalesce(F.size(records_of(track_text(doc))), F.lit(0)).alias("records"))).where("readable")
    latest = written(latest_per_group(answers, ["user_name", "day"], latest_first()), "answers")
    plays = loadable(plays_of_responses(track_pages.join(latest.select("response_id"), "response_id", "left_semi")))
    answered = plays.groupBy(*_PLAY).agg(F.count(F.lit(1)).alias("answered"))
    text = [F.coalesce(c, F.lit("")).alias(c) for c in _PLAY[1:4]]
    saved = history.select("user_name", *text, "dt_listen").groupBy(*_PLAY).agg(F.count(F.lit(1)).alias("saved"))
    days = latest.select("user_name", F.col("day").alias("listen_date"), (F.col("records") >= PAGE_LIMIT).alias("full_answer"))
    both = (answered.join(saved, _PLAY, "full_outer").fillna(0, ["answered", "saved"]).where("answered != saved")
            .withColumn("listen_date", F.to_date("dt_listen")).join(days, ["user_name", "listen_date"], "left"))
    return both.where("answered > 0 OR full_answer IS NOT NULL").select(
        *_PLAY, "listen_date", "answered", "saved", F.coalesce("full_answer", F.lit(False)).alias("full_answer"))


HISTORY_RECONCILIATION_SQL = """
WITH answers AS (
  SELECT *, from_uts // 86400 AS day FROM track_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.recenttracks') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY user_name, from_uts // 86400 ORDER BY fetched_at DESC, response_id DESC) = 1),
days AS (SELECT user_name, DATE '1970-01-01' + CAST(day AS INTEGER) AS listen_date, coalesce(json_array_length(body, '$.recenttracks.track'), 0) >= 200 AS full_answer FROM answers),
a AS (SELECT user_name, artist_name, album_name, song_name, dt_listen, count(*) AS answered FROM ({plays}) GROUP BY ALL),
s AS (SELECT user_name, coalesce(artist_name, '') AS artist_name, coalesce(album_name, '') AS album_name, coalesce(song_name, '') AS song_name, dt_listen,
             count(*) AS saved FROM listen_history GROUP BY ALL),
b AS (SELECT user_name, artist_name, album_name, song_name, dt_listen, CAST(dt_listen AS DATE) AS listen_date, coalesce(answered, 0) AS answered, coalesce(saved, 0) AS saved
      FROM a FULL JOIN s USING (user_name, artist_name, album_name, song_name, dt_listen))
SELECT b.*, coalesce(full_answer, false) AS full_answer FROM b LEFT JOIN days USING (user_name, listen_date)
WHERE answered <> saved AND (answered > 0 OR full_answer IS NOT NULL)
""".format(plays=PLAYS_OF_BODIES_SQL.format(bodies="SELECT * FROM answers"))
