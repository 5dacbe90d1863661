"""What the artist dimension doesn't show: earlier versions of an artist's attributes, and keys that mean the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.operators.graph import star_components
from playloom.plans.artists import STAGED_ARTISTS_SQL, staged_from_pages

_IDENTITY = ["surrogate_key", "artist_name", "artist_mbid", "artist_url"]
_ATTRIBUTES = [*_IDENTITY, "tags", "dt_published"]


def artist_attribute_history(dim: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of an artist's tags and publish date, with the period it was valid in.

    Dimension rows and found lookups are observations. A version begins with an observation that differs from the one before
    it, so values that return later begin a new one, and ends when the next begins. Of several
    observations of a key at one time, the lookup with the largest id counts.
    """
    seen = (dim.select(*_ATTRIBUTES, F.col("dt_insert").alias("at"), F.lit(None).cast("bigint").alias("lookup_id"))
            .unionByName(staged_from_pages(pages).select(*_ATTRIBUTES, F.col("fetched_at").alias("at"), "lookup_id")))
    same_time = Window.partitionBy("surrogate_key", "at").orderBy(F.desc_nulls_last("lookup_id"))
    seen = seen.withColumn("_n", F.row_number().over(same_time)).where("_n = 1").drop("_n")
    in_time = Window.partitionBy("surrogate_key").orderBy("at")
    values = F.struct("tags", "dt_published")
    # The row before the first has no key, so its values aren't compared.
    changed = F.lag("surrogate_key").over(in_time).isNull() | ~values.eqNullSafe(F.lag(values).over(in_time))
    versions = (seen.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(in_time))
                .groupBy("surrogate_key", "version").agg(F.min_by(F.struct(*_ATTRIBUTES[1:]), "at").alias("first"), F.min("at").alias("valid_from"),
                                                         F.count(F.lit(1)).alias("observations")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("surrogate_key").orderBy("version"))
    return versions.withColumn("valid_to", valid_to).select("surrogate_key", "first.*", "valid_from", "valid_to", "observations")


def artist_identities(dim: DataFrame, pages: DataFrame) -> DataFrame:
    """Each artist key with ``identity_key``, the smallest key of the same artist, and ``n_keys``, how many keys it has.

    Keys denote one artist if they share a URL or an MBID, directly or through other keys. Shared values stand as points
    between the keys, so n keys with one URL give n links and not a link for each pair.
    """
    keys = (dim.select(*_IDENTITY).unionByName(staged_from_pages(pages).select(*_IDENTITY))
            .groupBy("surrogate_key").agg(F.min(F.struct(*_IDENTITY[1:])).alias("names")).select("surrogate_key", "names.*"))
    shared = keys.select("surrogate_key", F.explode(F.array(
        F.when(F.col("artist_url") != "", F.concat(F.lit("url "), F.col("artist_url"))),
        F.when(F.col("artist_mbid") != "", F.concat(F.lit("mbid "), F.col("artist_mbid"))))).alias("value")).where("value IS NOT NULL")
    joining = shared.groupBy("value").agg(F.count(F.lit(1)).alias("keys")).where("keys > 1").select("value")
    links = shared.join(joining, "value").select(F.concat(F.lit("key "), F.col("surrogate_key")).alias("src"), F.col("value").alias("dst"))
    joined = star_components(links).where(F.col("id").startswith("key ")).select(F.substring("id", 5, 1 << 30).alias("surrogate_key"), "component")
    groups = joined.groupBy("component").agg(F.min("surrogate_key").alias("identity_key"), F.count(F.lit(1)).alias("n_keys"))
    return (keys.join(joined.join(groups, "component").drop("component"), "surrogate_key", "left")
            .withColumns({"identity_key": F.coalesce("identity_key", "surrogate_key"), "n_keys": F.coalesce("n_keys", F.lit(1).cast("bigint"))}))


# DuckDB restatements over views named like the tables.
ARTIST_ATTRIBUTE_HISTORY_SQL = f"""
WITH o AS (
  SELECT surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published, dt_insert AS seen_at, NULL AS lookup_id FROM artist_dim UNION ALL
  SELECT surrogate_key, artist_name, artist_mbid, artist_url, tags, dt_published, fetched_at, lookup_id FROM ({STAGED_ARTISTS_SQL})),
d AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY surrogate_key, seen_at ORDER BY lookup_id DESC NULLS LAST) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR tags IS DISTINCT FROM lag(tags) OVER w OR dt_published IS DISTINCT FROM lag(dt_published) OVER w AS starts
      FROM d WINDOW w AS (PARTITION BY surrogate_key ORDER BY seen_at)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY surrogate_key ORDER BY seen_at) AS version FROM c)
SELECT surrogate_key, arg_min(artist_name, seen_at) AS artist_name, arg_min(artist_mbid, seen_at) AS artist_mbid, arg_min(artist_url, seen_at) AS artist_url,
       first(tags ORDER BY seen_at) AS tags, first(dt_published ORDER BY seen_at) AS dt_published, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY surrogate_key ORDER BY version) AS valid_to, count(*) AS observations
FROM v GROUP BY surrogate_key, version
"""

# Reachability by a recursive union, meant only for checking small tables.
ARTIST_IDENTITIES_SQL = f"""
WITH RECURSIVE k AS (
  SELECT DISTINCT surrogate_key, artist_name, artist_mbid, artist_url FROM (
    SELECT surrogate_key, artist_name, artist_mbid, artist_url FROM artist_dim UNION ALL
    SELECT surrogate_key, artist_name, artist_mbid, artist_url FROM ({STAGED_ARTISTS_SQL}))),
e AS (SELECT a.surrogate_key AS a, b.surrogate_key AS b FROM k a JOIN k b
      ON (a.artist_url = b.artist_url AND a.artist_url <> '') OR (a.artist_mbid = b.artist_mbid AND a.artist_mbid <> '')),
reach(a, b) AS (SELECT surrogate_key, surrogate_key FROM k UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT k.*, g.identity_key, g.n_keys FROM k JOIN (SELECT a, min(b) AS identity_key, count(*) AS n_keys FROM reach GROUP BY a) g ON g.a = k.surrogate_key
"""
