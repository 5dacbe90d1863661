"""Merges into the history and the artist dimension.

The history is large and partitioned by ``listen_date``; a batch only touches a
few days, so the anti join first narrows the history to the days that occur in the batch.
That filter reaches the scan as a partition (or row-group) filter and keeps the
shuffle proportional to the batch, not to the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.schemas import ARTIST_DIM_COLUMNS

PLAY_MATCH_KEYS = ["user_name", "listen_date", "surrogate_key"]


def _on_days(days: Sequence[dt.date]) -> str:
    """Condition for ``listen_date`` to be one of the sorted ``days``; days in a row make one range."""
    ranges: list[list[dt.date]] = []
    for day in days:
        if ranges and day - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return " OR ".join(f"listen_date BETWEEN DATE'{first}' AND DATE'{last}'" for first, last in ranges) or "false"


def unsaved_plays(batch: DataFrame, history: DataFrame,
                  keys: Sequence[str] = PLAY_MATCH_KEYS) -> DataFrame:
    """Batch rows with no history row of equal listener, day and key.

    Equal rows inside the batch are all kept; NULL keys never match. The batch is read twice, first
    for its days, so it should be cheap to read.
    """
    days = sorted(row[0] for row in batch.select("listen_date").distinct().collect() if row[0])
    saved = history.where(_on_days(days)).where(F.col("surrogate_key").isNotNull()).select(*keys)
    return batch.join(saved, list(keys), "left_anti") if days else batch


def first_batch_wins(plays: DataFrame, batch_col: str | Sequence[str],
                     keys: Sequence[str] = PLAY_MATCH_KEYS) -> DataFrame:
    """Across several batches loaded in order, keep each key only from the first batch holding it.

    Equal rows of that batch are all kept, as a one-at-a-time load would save them.
    """
    order = F.col(batch_col) if isinstance(batch_col, str) else F.struct(*batch_col)
    w = Window.partitionBy(*keys)
    return (plays.withColumn("_batch", order).withColumn("_first", F.min("_batch").over(w))
            .where(F.col("_batch") == F.col("_first")).drop("_first", "_batch"))


def latest_staged_per_key(staged: DataFrame, key: str = "surrogate_key",
                          tiebreak: str | None = "lookup_id") -> DataFrame:
    """One staged artist per key: latest ``dt_published`` (NULL earliest), then smallest tags."""
    order = [F.col("dt_published").desc_nulls_last(), F.col("tags").asc()]
    if tiebreak:
        order.append(F.col(tiebreak).desc())
    w = Window.partitionBy(key).orderBy(*order)
    return staged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_dimension(dim: DataFrame, staged: DataFrame, load_ts) -> DataFrame:
    """Insert new keys; for known keys keep name, mbid and url, take tags and publish date.

    ``staged`` has one row per key. Every staged key gets ``dt_insert = load_ts``.
    """
    s = staged.select("surrogate_key", "artist_name", "artist_mbid", "artist_url", "tags",
                      "dt_published", F.lit(True).alias("_staged"))
    d = dim.select(*ARTIST_DIM_COLUMNS, F.lit(True).alias("_in_dim"))
    joined = d.alias("d").join(s.alias("s"), "surrogate_key", "full_outer")
    is_staged = F.col("s._staged").isNotNull()
    in_dim = F.col("d._in_dim").isNotNull()
    return joined.select(
        "surrogate_key",
        F.when(in_dim, F.col("d.artist_name")).otherwise(F.col("s.artist_name")).alias("artist_name"),
        F.when(in_dim, F.col("d.artist_mbid")).otherwise(F.col("s.artist_mbid")).alias("artist_mbid"),
        F.when(in_dim, F.col("d.artist_url")).otherwise(F.col("s.artist_url")).alias("artist_url"),
        F.when(is_staged, F.col("s.tags")).otherwise(F.col("d.tags")).alias("tags"),
        F.when(is_staged, F.col("s.dt_published")).otherwise(F.col("d.dt_published")).alias("dt_published"),
        F.when(is_staged, F.lit(load_ts).cast("timestamp")).otherwise(F.col("d.dt_insert")).alias("dt_insert"),
    )


def insert_new_artists(dim: DataFrame, staged: DataFrame, load_ts) -> DataFrame:
    """Existing rows untouched, plus staged keys absent from the dimension."""
    d = dim.select(*ARTIST_DIM_COLUMNS)
    new = (staged.join(d.select("surrogate_key"), "surrogate_key", "left_anti")
           .withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
           .select(*ARTIST_DIM_COLUMNS))
    return d.unionByName(new)
