"""Recent-plays responses: choosing the response of a listener-day and reading its records.

A listener-day may be fetched several times (a retry after an error, a rerun, a
refetch months later). The response that counts is the latest successful one;
ties on fetch time go to the larger response id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom import schemas
from playloom.functions import utc_day_of_epoch
from playloom.operators.ranking import latest_per_group

LISTENER_DAY = ["user_name", "from_uts"]


def latest_first() -> list[Column]:
    """Newest fetch first; ties go to the larger response id."""
    return [F.col("fetched_at").desc(), F.col("response_id").desc()]



PAGE_LIMIT = 200



def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over the cores before parsing bodies, when the scan gives fewer tasks.

    A few large Parquet row groups can leave the whole JSON parse in one or two
    tasks; a large input already has enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def successful(track_pages: DataFrame) -> DataFrame:
    return track_pages.where(F.col("http_status") == 200)


def latest_successful(track_pages: DataFrame) -> DataFrame:
    """The latest status-200 response per listener and window start."""
    return latest_per_group(successful(track_pages), LISTENER_DAY, latest_first())


def parse_document(body: str | Column = "body") -> Column:
    """The response parsed with the fixed document schema; NULL when the body is not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, schemas.TRACK_DOCUMENT)


def track_text(doc: Column) -> Column:
    return doc["recenttracks"]["track"]


def records_of(track: Column, schema: T.ArrayType = schemas.TRACK_RECORDS) -> Column:
    """The track records as an array; a lone object becomes a one-element array."""
    return F.from_json(track, schema)


def record_texts(body: Column) -> Column:
    """The track records as an array of JSON texts; a lone object becomes a one-element array."""
    track = track_text(parse_document(body))
    return F.when(F.ltrim(track).startswith("{"), F.array(track)).otherwise(F.from_json(track, "array<string>"))


def with_records(df: DataFrame, body: str = "body", schema: T.ArrayType = schemas.TRACK_RECORDS) -> DataFrame:
    """Add ``records``: NULL when the body does not parse or has no track list."""
    doc = parse_document(body)
    return df.withColumn("records", records_of(track_text(doc), schema))


def is_marker(rec: Column) -> Column:
    """A now-playing marker carries an '@attr' object."""
    return rec["@attr"].isNotNull()


def explode_records(df: DataFrame, body: str = "body", schema: T.ArrayType = schemas.TRACK_RECORDS) -> DataFrame:
    """One row per track record with its 0-based ``position``, ``record`` and ``is_marker``."""
    out = with_records(df, body, schema).drop(body)
    other = [c for c in out.columns if c != "records"]
    return (out.select(*other, F.posexplode("records").alias("position", "record"))
            .withColumn("is_marker", is_marker(F.col("record"))))


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day_of_epoch("from_uts"))


def record_fields(rec: Column, absent: str | None = None, streamable: bool = True,
                  image: bool = False) -> list[Column]:
    """The play fields of a record; missing values become ``absent`` when it is given."""
    def fill(c: Column) -> Column:
        return c if absent is None else F.coalesce(c, F.lit(absent))

    fields = [
        fill(rec["artist"]["mbid"]).alias("artist_mbid"),
        fill(rec["artist"]["#text"]).alias("artist_name"),
    ]
    if streamable:
        fields.append(fill(rec["streamable"]).alias("streamable"))
    fields += [
        fill(rec["mbid"]).alias("mbid"),
        fill(rec["album"]["mbid"]).alias("album_mbid"),
        fill(rec["album"]["#text"]).alias("album_name"),
        fill(rec["name"]).alias("song_name"),
        fill(rec["url"]).alias("song_url"),
        fill(rec["date"]["#text"]).alias("dt_listen"),
    ]
    if image:
        fields.append(fill(F.get(rec["image"], 0)["#text"]).alias("image_url"))
    return fields
