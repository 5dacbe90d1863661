"""Hard negatives against comparing every row with every other. The vectors are made up for the test."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playloom.llm import hard_negatives as H


def clustered(rng, n, dimensions=6, spread=2):
    centres = rng.integers(-30, 30, (12, dimensions))
    return (centres[rng.integers(0, 12, n)] + rng.integers(-spread, spread + 1, (n, dimensions))).astype(float)


def mined(rows, anchors, positives, negatives, low, high):
    out, usable = [], [r for r in rows if None not in r and len(r[2]) == 6 and all(x is not None and np.isfinite(x) for x in r[2])]
    for a, label, v in usable:
        if a in anchors:
            ranked = sorted((-np.dot(v, w), i, other) for i, other, w in usable if i != a)
            for score, i, _ in [r for r in ranked if r[2] == label][:positives]:
                fits = [r for r in ranked if r[2] != label and low * -score <= 100 * -r[0] <= high * -score][:negatives]
                out += [(a, i, place, j, -score, -s) for place, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_equal_all_comparisons(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(clustered(rng, 1500))]
    rows += [(2000 + i, i % 2, rows[0][2]) for i in range(200)]  # equal vectors, hence ties
    rows += [(3000, None, rows[1][2]), (3001, 1, None), (3002, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3003, 1, [float("inf")] * 6), (3004, 1, [float("nan")] * 6), (3005, 1, [5.0]), (3006, 1, []), (None, 1, rows[2][2])]
    table = spark.createDataFrame(rows, "key long, low long, rank array<double>").repartition(7)
    for settings in ((5, 5, 80, 100), (2, 9, 50, 99)):
        got = H.mine_hard_negatives(table, F.col("key") % 50 == 0, "key", "rank", "low", *settings)
        expected = mined(rows, range(0, 4000, 50), *settings)
        assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 100
    assert H.mine_hard_negatives(table.limit(0), F.col("key") % 50 == 0, "key", "rank", "low").count() == 0
    assert H.mine_hard_negatives(table, F.col("key") < 0, "key", "rank", "low").count() == 0


def test_searches_in_blocks_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(i, i % 4, v.tolist()) for i, v in enumerate(clustered(rng, 600))], "id long, label long, vector array<double>")
    whole = H.mine_hard_negatives(table, F.col("id") % 20 == 0).collect()
    monkeypatch.setattr(H, "BLOCK", 40)
    assert sorted(H.mine_hard_negatives(table, F.col("id") % 20 == 0).collect()) == sorted(whole) != []


def test_boxes_out_of_reach_stay_closed(monkeypatch):
    rng, looked = np.random.default_rng(1), []
    vectors = clustered(rng, 20_000)
    order = H.packed_order(vectors)
    assert sorted(order) == list(range(len(vectors)))
    asks = pa.table({"ask": [0, 1], "own_id": [-1, -1], "label": [0, 0], "vector": vectors[:2].tolist(), "low": [-np.inf] * 2, "high": [np.inf] * 2})
    asked, look = H.Asked(asks, True, 5), H.Asked.look
    monkeypatch.setattr(H.Asked, "look", lambda self, which, ids, *rest: (looked.append(len(which) * len(ids)), look(self, which, ids, *rest)))
    H.search_tree(asked, order, np.zeros(len(order), np.int64), vectors[order])
    asked.settle()
    for ask in (0, 1):
        best = np.lexsort((np.arange(len(vectors)), -(vectors @ vectors[ask])))[:5]
        assert asked.best[2][asked.best[0] == ask].tolist() == best.tolist()
    assert sum(looked) < 0.3 * 2 * len(vectors)
