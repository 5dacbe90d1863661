"""Artists whose listeners overlap most, from the whole play history.

Two things make this join large: artists that almost everybody hears, and listeners who hear almost everything. Neither
is expanded into all pairs. Artists with exactly the same listeners count as one set, which takes care of the many artists with a
listener or two. For each set, a first pass looks only at the sets next to it in size among what each of its listeners
hears. That yields ten similar sets at least, so a set whose size alone rules out reaching the tenth of them
is never paired with it. The final join deals a listener's sets out by size as well, so an
active listener is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.operators.ranking import top_k_per_group
from playloom.sources.tables import written

SIMILAR_ARTISTS = 10


def _similarity(common: str, a: str, b: str) -> Column:
    return F.col(common) / (F.col(a) + F.col(b) - F.col(common))


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size)).cast("int")


def _listener_sets(heard: DataFrame) -> DataFrame:
    """(artist_name, set_id, size): equal ids, of 128 bits, mean the same listeners."""
    bits = [F.hex(F.bit_xor(F.xxhash64("user_name", F.lit(salt)))) for salt in (1, 2)]
    return heard.groupBy("artist_name").agg(F.concat_ws("-", *bits).alias("set_id"), F.count(F.lit(1)).alias("size"))


def _least_similarity(of_listener: DataFrame, k: int) -> DataFrame:
    """(set_id, least): a similarity that at least ``k`` other sets reach, 0 if no such number is known."""
    around = Window.partitionBy("user_name").orderBy("size", "set_id").rowsBetween(-k, k)
    near = of_listener.withColumn("near", F.collect_list(F.struct(F.col("set_id").alias("other"), F.col("size").alias("other_size"))).over(around))
    # Listeners for whom two sets are neighbours are some of those that they share.
    met = (near.select("set_id", "size", F.explode("near").alias("near")).where("set_id != near.other")
           .groupBy("set_id", "size", "near.other", "near.other_size").agg(F.count(F.lit(1)).alias("common")))
    best = top_k_per_group(met.withColumn("similarity", _similarity("common", "size", "other_size")), ["set_id"], [F.desc("similarity")], k)
    return best.groupBy("set_id").agg(F.when(F.count(F.lit(1)) == k, F.min("similarity") * (1 - 1e-12)).otherwise(0.0).alias("least"))


def artists_with_shared_listeners(history: DataFrame, k: int = SIMILAR_ARTISTS) -> DataFrame:
    """(artist_name, rank, similar_artist, common_listeners, similarity): the ``k`` most similar artists of each.

    Similarity is the share of common listeners among all listeners of the two. Ties go to more common listeners, then to the
    smaller name. Artists that share no listener aren't similar. Rows without an artist or a listener don't count.
    """
    heard = written(history.select("artist_name", "user_name").where("artist_name IS NOT NULL AND user_name IS NOT NULL").distinct(), "heard")
    artists = written(_listener_sets(heard), "listener_sets")
    sets = artists.groupBy("set_id", "size").agg(F.min("artist_name").alias("first_name"))
    of_listener = written(heard.join(sets.withColumnRenamed("first_name", "artist_name"), "artist_name").select("user_name", "set_id", "size"), "sets_of_listeners")

    least = of_listener.join(_least_similarity(of_listener, k), "set_id", "left").fillna(0.0, ["least"])
    fewest, most = F.greatest(F.ceil(F.col("size") * F.col("least")), F.lit(1)), F.when(F.col("least") > 0, F.floor(F.col("size") / F.col("least"))).otherwise(F.lit(2**62))
    asking = least.select("user_name", "set_id", "size", "least", fewest.alias("fewest"), most.alias("most")).withColumn(
        "band", F.explode(F.sequence(_size_band(F.col("fewest")), _size_band(F.col("most")))))
    offered = of_listener.select("user_name", F.col("set_id").alias("other"), F.col("size").alias("other_size"), _size_band(F.col("size")).alias("band"))
    pairs = (asking.join(offered, ["user_name", "band"]).where("set_id != other AND other_size BETWEEN fewest AND most")
             .groupBy("set_id", "size", "least", "other", "other_size").agg(F.count(F.lit(1)).alias("common_listeners"))
             .withColumn("similarity", _similarity("common_listeners", "size", "other_size")).where("similarity >= least"))
    order = [F.desc("similarity"), F.desc("common_listeners")]
    closest = top_k_per_group(pairs.join(sets.select(F.col("set_id").alias("other"), "first_name"), "other"), ["set_id"], [*order, F.asc("first_name")], k)

    # One more than needed, since an artist is on the list of its own set.
    names = top_k_per_group(artists, ["set_id"], [F.asc("artist_name")], k + 1).select(F.col("set_id").alias("other"), F.col("artist_name").alias("similar_artist"))
    own = sets.select("set_id", F.col("set_id").alias("other"), F.col("size").alias("common_listeners"), F.lit(1.0).alias("similarity"))
    listed = closest.select("set_id", "other", "common_listeners", "similarity").unionByName(own).join(names, "other").drop("other")
    short = top_k_per_group(listed, ["set_id"], [*order, F.asc("similar_artist")], k + 1, "place")
    found = artists.select("artist_name", "set_id").join(short, "set_id").where("artist_name != similar_artist")
    return top_k_per_group(found, ["artist_name"], [F.asc("place")], k).select("artist_name", "rank", "similar_artist", "common_listeners", "similarity")


# DuckDB restatement that counts every pair of artists a listener has heard.
SHARED_LISTENERS_SQL = """
WITH h AS (SELECT DISTINCT artist_name, user_name FROM listen_history),
n AS (SELECT artist_name, count(*) AS size FROM h GROUP BY 1),
c AS (SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS common_listeners FROM h a JOIN h b USING (user_name)
      WHERE a.artist_name <> b.artist_name GROUP BY ALL),
s AS (SELECT c.*, common_listeners / (x.size + y.size - common_listeners) AS similarity
      FROM c JOIN n x ON x.artist_name = c.artist_name JOIN n y ON y.artist_name = similar_artist)
SELECT *, CAST(row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, common_listeners DESC, similar_artist) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
"""
