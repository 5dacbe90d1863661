"""The similar-artists graph from the artist lookups: components, importance, and tags for artists without any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators import artists as A
from playloom.operators.graph import connected_components, pagerank, spread_labels
from playloom.sources.tables import written


def _valid(c):
    return c.isNotNull() & (c != "")


def _pairs(used: DataFrame) -> DataFrame:
    """(name, similar name) for each used lookup, one row per listed similar artist."""
    return used.select(F.col("doc.artist.name").alias("src"),
                       F.explode(A.similar_names(F.col("doc.artist.similar"))).alias("dst"))


def similar_artist_components(pages: DataFrame) -> DataFrame:
    """Per vertex: its component (smallest name in it) and the component's size."""
    used = A.with_document(A.latest_lookup(pages)).where(F.col("outcome") == "ok")
    names = used.select(F.col("doc.artist.name").alias("id"))
    pairs = _pairs(used)
    edges = pairs.where(_valid(F.col("src")) & _valid(F.col("dst")))
    vertices = (names.unionByName(pairs.select(F.col("dst").alias("id")))
                .where(_valid(F.col("id"))).distinct())
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("artist_name"), "component", "component_size")


def similar_artist_rank(pages: DataFrame) -> DataFrame:
    """PageRank of artists in the directed similar-artists graph."""
    used = A.with_document(A.usable_lookup(pages))
    edges = (_pairs(used).where(_valid(F.col("src")) & _valid(F.col("dst")) & (F.col("src") != F.col("dst")))
             .distinct())
    return pagerank(edges).select(F.col("id").alias("artist_name"), "score")


def inferred_artist_tags(pages: DataFrame) -> DataFrame:
    """Tags for artists without own ones, from the artists most like them: in rounds, the tag that most tagged neighbours have."""
    used = A.with_document(A.latest_lookup(pages)).where(F.col("outcome") == "ok")
    artist = F.col("doc.artist")
    known = written(used.select(artist["name"].alias("id"), A.tag_names(artist["tags"]).alias("tags"),
                                A.similar_names(artist["similar"]).alias("similar")).where(_valid(F.col("id"))), "artists")
    tags = known.select("id", F.explode("tags").alias("label")).select("id", F.trim(F.lower("label")).alias("label"))
    links = known.select(F.col("id").alias("src"), F.explode("similar").alias("dst"))
    spread = spread_labels(links.where(_valid(F.col("dst"))), tags.where(_valid(F.col("label"))))
    return spread.select(F.col("id").alias("artist_name"), F.col("label").alias("tag"), "round", "neighbours")


# DuckDB restatement over a view named artist_pages: reachability by a recursive union,
# which is quadratic in a component's size and meant only for checking small graphs.
SIMILAR_ARTIST_COMPONENTS_SQL = """
WITH RECURSIVE latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_query ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM artist_pages) WHERE rn = 1),
used AS (SELECT json_extract_string(body, '$.artist.name') AS name, body FROM latest
         WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.artist') = 'OBJECT'),
sims AS (SELECT name, unnest(CASE json_type(body, '$.artist.similar.artist')
                               WHEN 'ARRAY' THEN json_extract_string(body, '$.artist.similar.artist[*].name')
                               WHEN 'OBJECT' THEN [json_extract_string(body, '$.artist.similar.artist.name')]
                               ELSE CAST([] AS VARCHAR[]) END) AS sim_name
         FROM used),
v AS (SELECT name AS id FROM used WHERE name IS NOT NULL AND name <> ''
      UNION SELECT sim_name FROM sims WHERE sim_name IS NOT NULL AND sim_name <> ''),
e AS (SELECT name AS src, sim_name AS dst FROM sims WHERE name <> '' AND sim_name <> ''
      UNION SELECT sim_name, name FROM sims WHERE name <> '' AND sim_name <> ''),
reach(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM reach r JOIN e ON r.b = e.src)
SELECT a AS artist_name, min(b) AS component, count(DISTINCT b) AS component_size FROM reach GROUP BY a
"""
