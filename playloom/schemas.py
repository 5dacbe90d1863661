"""Explicit schemas of the payloads and tables.

Bodies are always read with these schemas, never inferred over the input, so a
scan costs one pass and a malformed body becomes NULL instead of a new column.
Sub-objects whose shape varies (a list or a lone object) are kept as raw JSON
text and parsed a second time at the root, where Spark accepts either form.
"""

from pyspark.sql import types as T

S = T.StringType()

NAMED_TEXT = T.StructType([T.StructField("mbid", S), T.StructField("#text", S)])
IMAGE = T.StructType([T.StructField("size", S), T.StructField("#text", S)])

# One element of recenttracks.track. '@attr' is kept as raw JSON: only its presence matters.
TRACK_RECORD = T.StructType([
    T.StructField("artist", NAMED_TEXT),
    T.StructField("streamable", S),
    T.StructField("image", T.ArrayType(IMAGE)),
    T.StructField("mbid", S),
    T.StructField("album", NAMED_TEXT),
    T.StructField("name", S),
    T.StructField("url", S),
    T.StructField("date", T.StructType([T.StructField("uts", S), T.StructField("#text", S)])),
    T.StructField("@attr", S),
])
TRACK_RECORDS = T.ArrayType(TRACK_RECORD)
# A record as loads read it: the image list is not needed there.
LOAD_RECORDS = T.ArrayType(T.StructType([f for f in TRACK_RECORD.fields if f.name != "image"]))
# Just the marker key of a record, for reading it from the record's raw text.
MARKER_ONLY = T.StructType([T.StructField("@attr", S)])

PAGE_ATTR = T.StructType([T.StructField(n, S) for n in ("user", "page", "perPage", "totalPages", "total")])

# A recent-plays response; 'track' is raw text because it is a list or a lone object.
TRACK_DOCUMENT = T.StructType([
    T.StructField("recenttracks", T.StructType([
        T.StructField("track", S),
        T.StructField("@attr", PAGE_ATTR),
    ])),
])

# An artist-info response. Lists that may come as a lone object are raw text, parsed on
# demand; of the (long) bio only the publish date is read, so the text is never copied.
ARTIST_DOCUMENT = T.StructType([
    T.StructField("artist", T.StructType([
        T.StructField("name", S),
        T.StructField("mbid", S),
        T.StructField("url", S),
        T.StructField("tags", S),
        T.StructField("bio", T.StructType([T.StructField("published", S)])),
        T.StructField("similar", S),
    ])),
    T.StructField("error", S),
    T.StructField("message", S),
])
NAME_LIST = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("url", S)]))

# Tables.
HISTORY = T.StructType([
    T.StructField("surrogate_key", S),
    T.StructField("user_name", S),
    T.StructField("artist_mbid", S),
    T.StructField("artist_name", S),
    T.StructField("streamable", T.ShortType()),
    T.StructField("mbid", S),
    T.StructField("album_mbid", S),
    T.StructField("album_name", S),
    T.StructField("song_name", S),
    T.StructField("song_url", S),
    T.StructField("dt_listen", T.TimestampNTZType()),
    T.StructField("dt_insert", T.TimestampType()),
    T.StructField("listen_date", T.DateType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

ARTIST_DIM = T.StructType([
    T.StructField("surrogate_key", S),
    T.StructField("artist_name", S),
    T.StructField("artist_mbid", S),
    T.StructField("artist_url", S),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("dt_published", T.TimestampNTZType()),
    T.StructField("dt_insert", T.TimestampType()),
])
ARTIST_DIM_COLUMNS = [f.name for f in ARTIST_DIM.fields]

TRACK_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("user_name", S),
    T.StructField("from_uts", T.LongType()),
    T.StructField("to_uts", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

STAGED_TEXT_COLUMNS = ["artist_mbid", "artist_name", "streamable", "mbid", "album_mbid",
                       "album_name", "song_name", "song_url", "dt_listen"]
STAGED_PLAYS = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("user_name", S),
     T.StructField("file_day", S), T.StructField("row_index", T.IntegerType())]
    + [T.StructField(c, S) for c in STAGED_TEXT_COLUMNS]
    + [T.StructField("attr_nowplaying", S)])
STAGED_COLUMNS = [f.name for f in STAGED_PLAYS.fields]
