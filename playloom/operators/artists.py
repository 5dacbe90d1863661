"""Artist-info responses: outcomes, staged artist fields and the lookup of played names.

An unknown artist answers status 200 with an error object and no ``artist``
key; such a lookup is 'not_found'. Any other status is an 'http' failure. A
name may fail one day and succeed on another, so each row is classified on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom import schemas
from playloom.functions import artist_surrogate_key, parse_display_time
from playloom.operators.ranking import latest_per_group



def latest_lookup_first() -> list[Column]:
    """Newest lookup first; ties go to the larger lookup id."""
    return [F.col("fetched_at").desc(), F.col("lookup_id").desc()]


def with_document(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``outcome`` ('ok', 'not_found' or 'http')."""
    doc = F.from_json(F.col("body"), schemas.ARTIST_DOCUMENT)
    return (pages.withColumn("doc", doc)
            .withColumn("outcome",
                        F.when(F.col("http_status") != 200, F.lit("http"))
                        .when(F.col("doc.artist").isNull(), F.lit("not_found"))
                        .otherwise(F.lit("ok"))))


def tag_names(tags_json: Column) -> Column:
    """Names of ``tags.tag`` in order; [] when tags or tag is absent. A lone tag object counts."""
    tag_list = F.from_json(F.get_json_object(tags_json, "$.tag"), schemas.NAME_LIST)
    return F.coalesce(F.transform(tag_list, lambda t: t["name"]), F.array().cast("array<string>"))


def similar_names(similar_json: Column) -> Column:
    """Names of ``similar.artist`` in order; [] when absent."""
    items = F.from_json(F.get_json_object(similar_json, "$.artist"), schemas.NAME_LIST)
    return F.coalesce(F.transform(items, lambda t: t["name"]), F.array().cast("array<string>"))


def published_text(bio: Column) -> Column:
    return bio["published"]


def found(pages: DataFrame) -> DataFrame:
    """Lookups with status 200 and an artist object."""
    return with_document(pages).where(F.col("outcome") == "ok")


def staged_artists(found_pages: DataFrame) -> DataFrame:
    """Found lookups to the staged artist fields plus ``surrogate_key``.

    Missing name, mbid and url become ''; missing tags []; a missing or invalid
    publish date NULL, never a placeholder.
    """
    a = F.col("doc.artist")
    return (found_pages.select(
        "lookup_id", "artist_query", "fetched_at",
        F.coalesce(a["name"], F.lit("")).alias("artist_name"),
        F.coalesce(a["mbid"], F.lit("")).alias("artist_mbid"),
        F.coalesce(a["url"], F.lit("")).alias("artist_url"),
        tag_names(a["tags"]).alias("tags"),
        parse_display_time(published_text(a["bio"])).alias("dt_published"))
        .withColumn("surrogate_key", artist_surrogate_key()))


def latest_lookup(pages: DataFrame) -> DataFrame:
    """The latest lookup per query name, whatever its outcome."""
    return latest_per_group(pages, ["artist_query"], latest_lookup_first())


def usable_lookup(pages: DataFrame) -> DataFrame:
    """The latest found lookup per query name (failed lookups are passed over)."""
    return latest_per_group(found(pages), ["artist_query"], latest_lookup_first())


def lookup_pairs(names: DataFrame, pages: DataFrame) -> DataFrame:
    """Each requested name with its latest lookup and outcome ('missing' when never looked up)."""
    latest = with_document(latest_lookup(pages.join(
        names.select(F.col("artist_name").alias("artist_query")), "artist_query", "left_semi")))
    right = latest.select(
        F.col("artist_query").alias("request_name"), "lookup_id", "http_status", "outcome",
        F.when(F.col("outcome") == "ok", F.col("doc.artist.name")).alias("response_name"))
    return (names.select(F.col("artist_name").alias("request_name"))
            .join(right, "request_name", "left")
            .select("request_name", "lookup_id", "http_status",
                    F.coalesce(F.col("outcome"), F.lit("missing")).alias("outcome"),
                    "response_name"))


def failed_lookups(pages: DataFrame) -> DataFrame:
    """Failed lookups with the body's integer error code when it has one."""
    return (with_document(pages).where(F.col("outcome") != "ok")
            .select("lookup_id", "artist_query", "http_status",
                    F.col("outcome").alias("failure"),
                    F.col("doc.error").try_cast("int").alias("error_code")))
