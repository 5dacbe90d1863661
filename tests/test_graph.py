"""Graph operators: components of long chains, hubs and odd edges; no unfinished results."""

import pytest

from playloom.operators.graph import connected_components, pagerank


def components(spark, ids, edges, **kw):
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.component for r in connected_components(v, e, **kw).collect()}


def test_long_chain_settles_in_few_rounds(spark):
    n = 5000
    order = [(i * 2741) % n for i in range(n)]  # 2741 shares no factor with 5000, so ids lie mixed along the chain
    got = components(spark, range(n), list(zip(order, order[1:])), max_rounds=49)
    assert set(got.values()) == {0} and len(got) == n


def test_hub_loops_nulls_and_repeats(spark):
    edges = [(100, i) for i in range(50, 99)] + [(7, 7), (8, 9), (9, 8), (8, 9), (None, 3), (3, None)]
    got = components(spark, [3, 7, 8, 9, *range(50, 101)], edges)
    assert got[3] == 3 and got[7] == 7 and got[9] == 8 and got[100] == 50 and got[98] == 50 and got[99] == 99


def test_no_edges(spark):
    assert components(spark, [1, 2], []) == {1: 1, 2: 2}


def test_unfinished_runs_raise(spark):
    with pytest.raises(RuntimeError):
        components(spark, range(6), [(i, i + 1) for i in range(5)], max_rounds=1)
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long")
    with pytest.raises(RuntimeError):
        pagerank(e, max_iterations=2)
