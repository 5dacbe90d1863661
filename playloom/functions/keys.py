"""Surrogate keys of plays and artists.

Both keys are the lower-hex MD5 of their fields concatenated with no separator.
The formula is kept as the history was built with it: a NULL field makes the key
NULL, and adjacent fields can collide ('ab' + 'c' == 'a' + 'bc').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine play columns, in the order they enter the play key.
PLAY_COLUMNS = [
    "artist_mbid",
    "artist_name",
    "streamable",
    "mbid",
    "album_mbid",
    "album_name",
    "song_name",
    "song_url",
    "dt_listen",
]

# Text form of the listening time inside the key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def play_surrogate_key(artist_mbid="artist_mbid", artist_name="artist_name",
                       streamable="streamable", mbid="mbid", album_mbid="album_mbid",
                       album_name="album_name", song_name="song_name",
                       song_url="song_url", dt_listen="dt_listen") -> Column:
    """MD5 of the nine play values; ``streamable`` as digits, time as yyyy-MM-dd HH:mm:ss."""
    return F.md5(F.concat(
        _col(artist_mbid), _col(artist_name), _col(streamable).cast("string"),
        _col(mbid), _col(album_mbid), _col(album_name), _col(song_name),
        _col(song_url), F.date_format(_col(dt_listen), KEY_TIME_FORMAT)))


def artist_surrogate_key(artist_name="artist_name", artist_mbid="artist_mbid",
                         artist_url="artist_url") -> Column:
    """MD5 of name, mbid and url; an artist that gains an mbid gets a new key."""
    return F.md5(F.concat(_col(artist_name), _col(artist_mbid), _col(artist_url)))
