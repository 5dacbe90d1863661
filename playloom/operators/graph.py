"""Graph algorithms on edge DataFrames: connected components, PageRank and the spreading of labels.

All iterate joins and aggregations on the edge list; the Spark driver only loops
over iterations and reads one number per iteration. Each iteration reads the
previous state twice (to send messages and to compare), so the state is
written as a reliable checkpoint in the session's checkpoint folder after
every iteration: the next plan starts from those files, its size stays
constant, and a lost executor never recomputes more than one iteration. Aggregations by vertex combine partially per task,
so a vertex with very many neighbours does not pile up in one task. When the
vertex count (known after the first pass) is small enough, the per-vertex
state is broadcast into the edge joins, leaving one shuffle per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators.joins import DEFAULT_BROADCAST_ROWS
from playloom.session import checkpoint_root, scratch_path


def _cut(df: DataFrame) -> DataFrame:
    """Continue from ``df`` written into the checkpoint folder.

    The frame is cached while it is written, so the write does not compute it a second time.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def _cut_on_first_use(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``_cut``, but the write happens right after the first action on the result
    (the iteration's convergence check), saving a job. Returns the result and the cached
    frame, to be released once that action has run."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    return cached.checkpoint(eager=False), cached


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def star_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Undirected ``edges(src, dst)`` → ``(id, component)`` for every vertex that has an edge to
    another one, the component being the smallest id reachable.

    Each round links a vertex's larger neighbours, then its smaller ones, to the smallest
    vertex it knows, so paths shrink by a factor per round and a long chain takes
    about as many rounds as its length has binary digits. A round is joins and
    minimum aggregations only: no vertex's neighbours are ever gathered in one row. Edges with
    a null end are left out. Raises ``RuntimeError`` rather than return unfinished labels.
    """
    # Edges point from the larger to the smaller end throughout.
    edges = _cut(edges.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    for _ in range(max_rounds):
        if _is_forest_of_stars(edges):
            return (edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
                    .unionByName(edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()))
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        hooked = (both.where("dst > src").join(nearest, "src")
                  .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        lowest = hooked.groupBy("src").agg(F.min("dst").alias("low"))
        edges = _cut(hooked.join(lowest, "src").where("dst != low")
                     .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                     .unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct())
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every vertex either points to one centre or is a centre that points nowhere."""
    roles = (edges.select(F.col("src").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
             .unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    unsettled = (roles.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .where("up > 1 OR (up = 1 AND down = 1)"))
    return unsettled.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``vertices(id)``, undirected ``edges(src, dst)`` → ``(id, component)``, the component being
    the smallest id reachable; a vertex without edges is its own component."""
    found = star_components(edges.select("src", "dst"), max_rounds)
    return (vertices.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
             max_iterations: int = 10_000, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PageRank of directed ``edges(src, dst)`` (distinct, no self loops) → ``(id, score)``.

    Teleport is uniform over all N vertices and a vertex without out-edges
    spreads its score uniformly, so scores sum to 1. Iterates until the total
    absolute change of an iteration is below ``tolerance``; raises ``RuntimeError``
    rather than return scores that have not settled.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    vertices = ids.join(out_deg, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out"))
    vertices = _cut(vertices)
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("score"))
    small = n <= broadcast_rows
    ranks = vertices.select("id", "out", F.lit(1.0 / n).alias("score"))
    dangling = ranks.where("out = 0").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        shares = ranks.where("out > 0").select(F.col("id").alias("src"), (F.col("score") / F.col("out")).alias("share"))
        contrib = (edges.join(_maybe_broadcast(shares, small), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, "id", "left")
               .select("id", "out", F.col("score").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")))
        new, cached = _cut_on_first_use(new)
        change, dangling = new.agg(F.sum(F.abs(F.col("score") - F.col("_old"))),
                                   F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0))).first()
        cached.unpersist()
        ranks = new.drop("_old")
        dangling = dangling or 0.0
        if change < tolerance:
            return ranks.select("id", "score")
    raise RuntimeError(f"scores have not settled after {max_iterations} iterations")


def spread_labels(edges: DataFrame, labels: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Undirected ``edges(src, dst)``, ``labels(id, label)`` → ``(id, label, round, neighbours)`` for vertices that had no label.

    In each round, every vertex still without labels whose neighbours have some gets the label that most of these
    neighbours have, or all of them that tie; ``neighbours`` says how many that is. Repeated edges and labels count once.
    Labels move one link per round, so a vertex only hears from those reached in the round before, and only these and
    those of one round earlier have to be told from new ones. Raises ``RuntimeError`` rather than return unfinished labels.
    """
    labels = _cut(labels.select("id", "label").distinct())
    labelled = labels.select("id").distinct()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where("src != dst").distinct()
    edges = _cut(both.join(labelled.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"))
    path = scratch_path(edges.sparkSession, "labels")
    schema = edges.select(F.col("dst").alias("id")).join(labels, "id").select(
        "id", "label", F.lit(0).cast("bigint").alias("neighbours"), F.lit(0).alias("round")).schema
    latest, known = labels, None
    for number in range(1, max_rounds + 1):
        votes = (edges.join(latest.select(F.col("id").alias("src"), "label"), "src")
                 .groupBy(F.col("dst").alias("id"), "label").agg(F.count(F.lit(1)).alias("neighbours")))
        if known is not None:
            votes = votes.join(known, "id", "left_anti")
        most = votes.groupBy("id").agg(F.max("neighbours").alias("neighbours"))
        votes.join(most, ["id", "neighbours"]).select("id", "label", "neighbours").write.parquet(f"{path}/round={number}")
        found = edges.sparkSession.read.schema(schema).parquet(path)
        new = found.where(F.col("round") == number)
        if new.isEmpty():
            return found.select("id", "label", "round", "neighbours")
        latest, known = new, found.where(F.col("round") >= number - 1).select("id").distinct()
    raise RuntimeError(f"labels still spread after {max_rounds} rounds")
