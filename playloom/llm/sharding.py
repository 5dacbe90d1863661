"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring of hash values. A document belongs to the first point at or after its
own hash. Where that shard is full, the documents of the arc that no longer fit go on
clockwise to the next shard with room, so shard sizes are balanced exactly and few documents move
when shards come or go. Only counts per arc, one for each virtual node, are planned on
the Spark driver; documents are placed by column expressions.
"""

from __future__ import annotations

import bisect
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL_NODES = 64
_RING = 1 << 32


def _points(spark, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order."""
    nodes = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(_RING)).alias("at"), (F.col("id") % shards).cast("int").alias("shard"))
    return sorted((r["at"], r["shard"]) for r in nodes.collect())


def plan_arcs(counts: dict[int, int], owners: list[int], shards: int) -> list[dict]:
    """Which shard takes which documents of each arc: ``arc``, ranks ``[first, after)``, ``shard`` and the ``slot`` of the first.

    Every shard has room for an equal part of all documents, the first ones for one more where they don't
    divide evenly. Arcs fill their owners first; what is left over continues clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, parts, left = [0] * shards, [], []

    def take(arc, first, n, shard):
        n = min(n, room[shard] - used[shard])
        if n:
            parts.append({"arc": arc, "first": first, "after": first + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return n

    for arc in sorted(counts):
        taken = take(arc, 0, counts[arc], owners[arc])
        if taken < counts[arc]:
            left.append((arc, taken))
    for arc, first in left:
        at = arc
        while first < counts[arc]:
            at = (at + 1) % len(owners)
            first += take(arc, first, counts[arc] - first, owners[at])
    return parts


def assign_shards(docs: DataFrame, shards: int, key_cols: list[str], virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` with ``shard INT`` from 0 and ``slot BIGINT``, the row's place in its shard, from 0 without gaps.

    Shards differ by one row at most. ``key_cols`` place a row on the ring and order the rows of an arc; they should tell rows apart,
    as rows that are equal in them share an arc, are sorted by one task, and take their slots in any order.
    Null keys are keys like others. Pass narrow rows: they are shuffled once. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    points = _points(spark, shards, virtual_nodes)
    places, owners = [p for p, _ in points], [s for _, s in points]
    # The given columns travel in one struct, so that none can clash with the columns made here.
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    keys = [F.col("row")[c] for c in key_cols]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.pmod(F.xxhash64(*key_cols), F.lit(_RING)).alias("_at"))
    # The ring is cut into equal cells, so that a cell's number leads to the few points in it.
    cells = 4096
    width = _RING // cells
    starts = F.from_json(F.lit(json.dumps([bisect.bisect_left(places, c * width) for c in range(cells)])), "array<int>")
    table = F.from_json(F.lit(json.dumps(places)), "array<bigint>")
    after = F.get(starts, (F.col("_at") / width).cast("int"))
    most = max(bisect.bisect_left(places, (c + 1) * width) - bisect.bisect_left(places, c * width) for c in range(cells))
    passed = sum((F.coalesce(F.get(table, F.col("_arc") + i) < F.col("_at"), F.lit(False)).cast("int") for i in range(most)), F.lit(0))
    placed = (rows.withColumn("_arc", after)
              .withColumn("_arc", F.pmod(F.col("_arc") + passed, F.lit(len(places)))))

    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    parts = F.from_json(F.lit(json.dumps(plan_arcs(counts, owners, shards))),
                        "array<struct<arc:int,first:bigint,after:bigint,shard:int,slot:bigint>>")
    parts = spark.range(1).select(F.inline(parts))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_arc").orderBy("_at", *keys)) - 1)
    # One row for each virtual node and a few more, whatever the number of documents.
    return (ranked.join(F.broadcast(parts), (F.col("_arc") == F.col("arc")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("after")))
            .select(*(F.col("row")[c].alias(c) for c in kept), "shard", (F.col("slot") + F.col("_rank") - F.col("first")).alias("slot")))
