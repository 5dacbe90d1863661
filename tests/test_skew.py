"""Skewed input: one listener and one artist each hold about a third of the plays."""

import datetime as dt
import random

import duckdb
import pytest

from playloom.plans import habits, reports as R
from playloom.schemas import HISTORY
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # Made-up plays: 'heavy' listens to 'Hot Artist' most of the time; a few rows are odd.
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2023, 12, 30)
    for i in range(30000):
        user = "heavy" if i % 3 == 0 else f"user{rnd.randint(1, 40)}"
        artist = "Hot Artist" if i % 3 != 2 else f"Artist {rnd.randint(1, 300)}"
        t = start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 10))
        key = f"{i % 5000:032x}"
        rows.append((key, user, "", artist, 0, "", "", "Album", f"Song {i % 50}", "u", t,
                     dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc), t.date()))
    rows += [rows[0]] * 3
    rows.append((None, "heavy", "", None, 1, "", "", None, "x", "u", start, dt.datetime(2024, 1, 20), start.date()))
    path = str(tmp_path_factory.mktemp("skew") / "listen_history.parquet")
    spark.createDataFrame(rows, HISTORY).repartition(8).write.parquet(path)
    dim_rows = [(f"{i:032x}", f"Artist {i}", "", f"https://example.org/{i}", ["rock", " Pop"],
                 None, dt.datetime(2024, 1, 1)) for i in range(1, 301)]
    dim_rows.append(("f" * 32, "Hot Artist", "", "https://example.org/hot", ["pop"], None, dt.datetime(2024, 1, 1)))
    dim_path = str(tmp_path_factory.mktemp("skew") / "artist_dim.parquet")
    spark.createDataFrame(dim_rows, "surrogate_key string, artist_name string, artist_mbid string, artist_url string, "
                          "tags array<string>, dt_published timestamp_ntz, dt_insert timestamp").write.parquet(dim_path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listen_history AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW artist_dim AS SELECT * FROM read_parquet('{dim_path}/*.parquet')")
    return spark.read.parquet(path), spark.read.parquet(dim_path), con


CASES = {
    "latest_plays": (lambda h, d: R.latest_plays(h), R.LATEST_PLAYS_SQL),
    "top_artists": (lambda h, d: R.top_artists_per_listener_year(h), R.TOP_ARTISTS_SQL),
    "enriched_shuffled": (lambda h, d: R.enriched_plays(h, d, broadcast_rows=0), R.ENRICHED_PLAYS_SQL),
    "tags_shuffled": (lambda h, d: R.tag_plays_by_year(h, d, broadcast_rows=0), R.TAG_PLAYS_BY_YEAR_SQL),
    "hour_profile": (lambda h, d: R.listen_hour_profile(h), R.LISTEN_HOUR_PROFILE_SQL),
    "sessions": (lambda h, d: habits.listening_sessions(h), habits.LISTENING_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_matches_sql(spark, skewed, name):
    history, dim, con = skewed
    fn, sql = CASES[name]
    df = fn(history, dim)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns))
