"""Hard negatives: for a vector and each of its best matches of the same label, rows of other labels that match almost as well.

How well two rows match is the inner product of their vectors. All rows are packed into R-trees: sorted into slabs by one
coordinate after the other, cut into leaves, and leaves into larger boxes. The lowest and highest coordinates of a box bound the
inner product of everything in it. A search opens the most promising box first and skips boxes whose bounds lie outside
the scores asked for, or strictly below the last of the best rows so far. What a search asks goes to every
task in blocks of a fixed size, and each task answers with its best rows only.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.tables import written
from playloom.operators.ranking import top_k_per_group

LEAF_ROWS, FAN_OUT = 128, 8
# Searches that are sent to the tasks at once; so many vectors are on the driver at a time.
BLOCK = 8192
_TREE = "ids array<bigint>, labels array<bigint>, vectors binary"
_ASK = ["ask", "own_id", "label", "vector", "low", "high"]


def packed_order(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows in which each stretch of ``LEAF_ROWS`` lies close together."""
    leaves = math.ceil(len(vectors) / LEAF_ROWS)
    axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:max(1, int(math.log2(leaves)))] if len(vectors) else ()

    def tiled(rows, axes):
        leaves = math.ceil(len(rows) / LEAF_ROWS)
        if leaves <= 1 or not len(axes):
            return [rows]
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        slab = math.ceil(leaves / math.ceil(leaves ** (1 / len(axes)))) * LEAF_ROWS
        return [part for at in range(0, len(rows), slab) for part in tiled(rows[at:at + slab], axes[1:])]

    return np.concatenate(tiled(np.arange(len(vectors)), axes))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1 if len(vectors) else 0)


class Asked:
    """A block of searches, each for the ``count`` best rows with a score from ``low`` to ``high``, and what they have found."""

    def __init__(self, table: pa.Table, same_label: bool, count: int):
        self.ask, self.own_id, self.label, self.low, self.high = (table[c].to_numpy() for c in ("ask", "own_id", "label", "low", "high"))
        self.vectors = _matrix(table["vector"])
        self.rising, self.falling = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        self.same_label, self.count = same_label, count
        # Of the last row that still counts: nothing worse is of use.
        self.floor, self.floor_id = self.low.copy(), np.full(len(self.low), np.iinfo(np.int64).max)
        self.best = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self._new: list[tuple] = []

    def bounds(self, which: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each search can meet in each box."""
        up, down = self.rising[which], self.falling[which]
        slack = 1e-12 * np.abs(self.vectors[which]).sum(axis=1, keepdims=True) * max(np.abs(low).max(), np.abs(high).max())
        return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack

    def look(self, which: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare searches with the rows of a leaf."""
        scores = self.vectors[which] @ vectors.T
        fits = (scores >= self.floor[which, None]) & (scores <= self.high[which, None]) & ((labels == self.label[which, None]) == self.same_label)
        search, row = np.nonzero(fits)
        scores, search, found = scores[search, row], which[search], ids[row]
        new = (found != self.own_id[search]) & ((scores > self.floor[search]) | (found < self.floor_id[search]))
        if new.any():
            self._new.append((search[new], scores[new], found[new]))
            if sum(len(n[0]) for n in self._new) > len(self.ask) / 2:
                self.settle()

    def settle(self) -> None:
        """Keep the best rows of each search, the smaller id first among equals."""
        search, scores, ids = (np.concatenate(parts) for parts in zip(self.best, *self._new))
        self._new = []
        order = np.lexsort((ids, -scores, search))
        search, scores, ids = search[order], scores[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept, last = place < self.count, place == self.count - 1
        self.floor[search[last]], self.floor_id[search[last]] = scores[last], ids[last]
        self.best = search[kept], scores[kept], ids[kept]


def search_tree(asked: Asked, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Take the rows of one tree, in packed order, into account."""
    starts = np.arange(0, len(ids), LEAF_ROWS)
    levels = [(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        levels.append(tuple(f.reduceat(box, starts) for f, box in zip((np.minimum, np.maximum), levels[-1])))
    everyone = np.arange(len(asked.ask))
    queue, pushed = [(0.0, 0, len(levels), 0, everyone, np.full(len(everyone), np.inf))], 0
    while queue:
        _, _, level, node, which, most = heapq.heappop(queue)
        which = which[most >= asked.floor[which]]
        if not len(which):
            continue
        if level == 0:
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            asked.look(which, ids[rows], labels[rows], vectors[rows])
            continue
        inside = slice(node * FAN_OUT, (node + 1) * FAN_OUT)
        low, high = (box[inside] for box in levels[level - 1])
        least, most = asked.bounds(which, low, high)
        for i in range(len(low)):
            open_to = (most[:, i] >= asked.floor[which]) & (least[:, i] <= asked.high[which])
            if open_to.any():
                pushed += 1
                heapq.heappush(queue, (-most[open_to, i].max(), pushed, level - 1, inside.start + i, which[open_to], most[open_to, i]))


def pack_rows(rows: DataFrame) -> DataFrame:
    """``rows(id, label, vector)`` as trees, written once. Rows are first spread over the tasks in slabs by their first coordinate."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                order = packed_order(vectors)
                ids, labels = (batch.column(c).to_numpy()[order] for c in ("id", "label"))
                yield pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([labels], pa.list_(pa.int64())), pa.array([vectors[order].tobytes()])],
                                                 names=["ids", "labels", "vectors"])

    # The id splits a slab that many equal vectors would make too large.
    return written(rows.repartitionByRange(F.get("vector", F.lit(0)), "id").mapInArrow(pack, _TREE), "trees")


def best_rows(trees: DataFrame, asks: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(ask, id, score, rank) of the ``count`` best rows for each of ``asks(ask, own_id, label, vector, low, high)``."""
    asks = written(asks.select(*_ASK), "asks")
    blocks, found = max(1, math.ceil(asks.count() / BLOCK * 1.25)), None
    for block in range(blocks):
        table = asks.where(F.pmod(F.xxhash64("ask"), F.lit(blocks)) == block).toArrow()

        def search(batches, table=table):
            asked = Asked(table, same_label, count)
            for batch in batches:
                for ids, labels, vectors in zip(*(batch.column(c) for c in ("ids", "labels", "vectors"))):
                    ids, labels = ids.values.to_numpy(), labels.values.to_numpy()
                    if len(asked.ask):
                        search_tree(asked, ids, labels, np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(ids), -1))
            if asked._new:
                asked.settle()
            which, scores, ids = asked.best
            yield pa.RecordBatch.from_arrays([pa.array(asked.ask[which], pa.int64()), pa.array(ids, pa.int64()), pa.array(scores)], names=["ask", "id", "score"])

        part = trees.mapInArrow(search, "ask bigint, id bigint, score double")
        found = part if found is None else found.unionByName(part)
    return top_k_per_group(found, ["ask"], [F.desc("score"), F.asc("id")], count)


def usable_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of rows with an id, a label and a vector of finite numbers, as long as most vectors are."""
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def mine_hard_negatives(rows: DataFrame, is_anchor: F.Column, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
                        positives: int = 5, negatives: int = 5, low_percent: float = 80, high_percent: float = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    Anchors are the rows that the condition ``is_anchor`` on the id column holds for. Their positives are the ``positives`` other rows of the same
    label with the highest scores, and the negatives of such a pair the ``negatives`` rows of other labels whose scores are
    the highest from ``low_percent`` to ``high_percent`` per cent of the positive's. The smaller id comes first among equal scores. Ids and
    labels are whole numbers. Rows without one of them, and rows whose vector is null, has null or infinite numbers, or another length than most, take
    no part. A pair without negatives gives no row.
    """
    kept = usable_rows(rows, id_col, vector_col, label_col)
    trees = pack_rows(kept)
    anchors = written(usable_rows(rows.where(is_anchor), id_col, vector_col, label_col).withColumn("ask", F.monotonically_increasing_id()), "anchors")
    everything = anchors.withColumns({"own_id": F.col("id"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    matches = best_rows(trees, everything, True, positives).select(F.col("ask").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = written(matches.join(anchors.withColumnRenamed("ask", "anchor"), "anchor").withColumn("ask", F.monotonically_increasing_id()), "pairs")
    windows = pairs.withColumns({"own_id": F.col("id"), "low": F.col("positive_score") * low_percent / 100, "high": F.col("positive_score") * high_percent / 100})
    found = best_rows(trees, windows, False, negatives).select("ask", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs.select("ask", F.col("id").alias("anchor_id"), "positive_id", "positive_score"), "ask").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
