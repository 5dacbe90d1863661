"""Property tests over generated text: CSV round trips and keys agree with hashlib."""

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playloom.functions import play_surrogate_key
from playloom.sources import csvio

# Text as stored: any Unicode except NUL (text columns never hold it) and lone surrogates.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30)
VALUE = st.one_of(st.none(), TEXT, st.sampled_from(["", " ", '"', ",", "\n", "\r\n", "a,\"b\"\n", "Й", "é"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(VALUE, VALUE, VALUE), min_size=1, max_size=60))
def test_csv_round_trip_is_exact(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a string, b string, c string")
    csvio.write_csv(df, path)
    back = csvio.read_csv_text(spark, path, df.columns).selectExpr("CAST(id AS BIGINT) id", "a", "b", "c")
    assert sorted(back.collect()) == sorted(df.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, st.integers(0, 1), TEXT, TEXT, TEXT, TEXT, TEXT,
                          st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1))), min_size=1, max_size=40))
def test_play_key_matches_hashlib(spark, rows):
    rows = [r[:8] + (r[8].replace(second=0, microsecond=0),) for r in rows]
    df = spark.createDataFrame(rows, "artist_mbid string, artist_name string, streamable smallint, mbid string, "
                                     "album_mbid string, album_name string, song_name string, song_url string, "
                                     "dt_listen timestamp_ntz")
    got = [r[0] for r in df.select(play_surrogate_key()).collect()]
    want = [hashlib.md5("".join([r[0], r[1], str(r[2]), *r[3:8], r[8].strftime("%Y-%m-%d %H:%M:%S")])
                        .encode("utf-8")).hexdigest() for r in rows]
    assert got == want


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _expected(text):
    for fmt in ("%d %b %Y, %H:%M", "%d %b %Y %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 31), st.sampled_from(MONTHS), st.integers(1990, 2030),
                          st.booleans(), st.integers(0, 23), st.integers(0, 59)), min_size=1, max_size=80))
def test_display_time_parse_matches_strptime(spark, rows):
    from playloom.functions import parse_display_time
    texts = [f"{d:02d} {m} {y}{',' if comma else ''} {h:02d}:{mi:02d}" for d, m, y, comma, h, mi in rows]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_display_time("t")).collect()]
    assert got == [_expected(t) for t in texts]
