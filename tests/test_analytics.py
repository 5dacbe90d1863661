"""Queries without an exact SQL statement: sketches within bounds, graph against
brute force, recommendations by their properties and held-out hits."""

import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import playloom.queries as Q
from playloom.plans import reports as R
from tests import model as M
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_artist_listeners_within_bounds(spark, folder):
    base = f"{data_root()}/{folder}"
    exact = dict(duckdb.sql(f"SELECT artist_name, count(DISTINCT user_name) FROM '{base}/listen_history.parquet' "
                            "GROUP BY 1").fetchall())
    plays = dict(duckdb.sql(f"SELECT artist_name, count(*) FROM '{base}/listen_history.parquet' GROUP BY 1").fetchall())
    got = Q.approx_artist_listeners(spark, base).collect()
    assert len(got) == len(exact)
    errors = [abs(r.listeners - exact[r.artist_name]) / max(exact[r.artist_name], 1) for r in got]
    assert all(r.plays == plays[r.artist_name] for r in got)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reach_within_bounds(spark, folder):
    base = f"{data_root()}/{folder}"
    exact = {(u, y): n for u, y, n in duckdb.sql(
        f"SELECT user_name, CAST(year(dt_listen) AS INTEGER), count(DISTINCT artist_name) "
        f"FROM '{base}/listen_history.parquet' GROUP BY 1, 2").fetchall()}
    got = Q.approx_artist_reach_by_user_year(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.user_name, r.year)]
        assert abs(r.distinct_artists - want) <= (0.05 if want <= 100 else 0.15) * max(want, 1)


def _similar(base):
    pages = M.rows(base, "artist_pages")
    latest, usable = {}, {}
    for p in pages:
        k, q = (p["fetched_at"], p["lookup_id"]), p["artist_query"]
        if q not in latest or k > latest[q][0]:
            latest[q] = (k, p)
        if M.artist_doc(p) is not None and (q not in usable or k > usable[q][0]):
            usable[q] = (k, p)

    def pairs(p):
        a = M.artist_doc(p)
        sims = (a.get("similar") or {}).get("artist") or []
        sims = [sims] if isinstance(sims, dict) else sims
        return a.get("name"), [s.get("name") for s in sims]
    return ([pairs(p) for _, p in latest.values() if M.artist_doc(p) is not None],
            [pairs(p) for _, p in usable.values()])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_components_against_search(spark, folder):
    base = f"{data_root()}/{folder}"
    adj, verts = defaultdict(set), set()
    for name, sims in _similar(base)[0]:
        if name:
            verts.add(name)
        for s in sims:
            if s:
                verts.add(s)
                if name:
                    adj[name].add(s)
                    adj[s].add(name)
    want = {}
    for v in verts:
        if v in want:
            continue
        seen, stack = {v}, [v]
        while stack:
            for y in adj[stack.pop()] - seen:
                seen.add(y)
                stack.append(y)
        smallest = min(seen, key=lambda s: s.encode("utf-8"))
        want.update({x: (smallest, len(seen)) for x in seen})
    got = {r.artist_name: (r.component, r.component_size) for r in Q.similar_artist_components(spark, base).collect()}
    assert got == want


def test_pagerank_against_power_iteration(spark):
    base = f"{data_root()}/sf0.01"
    edges = {(n, s) for n, sims in _similar(base)[1] for s in sims if n and s and s != n}
    verts = sorted({a for a, _ in edges} | {b for _, b in edges})
    n, out = len(verts), defaultdict(int)
    for a, _ in edges:
        out[a] += 1
    r = {v: 1 / n for v in verts}
    while True:
        dangling = sum(r[v] for v in verts if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in verts}
        for a, b in edges:
            new[b] += 0.85 * r[a] / out[a]
        change, r = sum(abs(new[v] - r[v]) for v in verts), new
        if change < 1e-9:
            break
    got = {x.artist_name: x.score for x in Q.similar_artist_rank(spark, base).collect()}
    assert set(got) == set(r)
    assert max(abs(got[v] - r[v]) for v in r) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


@pytest.mark.parametrize("size", [5, 15])
def test_sketches_of_small_groups_are_exact(spark, size):
    plays = spark.range(20_000 * size).selectExpr(
        "concat('a', id % 20000) AS artist_name", "IF(id < 20000, '', concat('u', id)) AS user_name")
    worst = R.approx_artist_listeners(plays).agg(F.max(F.abs(F.col("listeners") - size))).first()[0]
    assert worst <= 0.05 * size
