"""Labels spread over a graph, and tags over similar artists, against plain loops."""

import json
import random
from collections import Counter, defaultdict

import pytest

from playloom.operators.graph import spread_labels
from playloom.queries import inferred_artist_tags
from playloom.sources.tables import read_table
from tests.conftest import data_root


def spread(edges, labels):
    near, known, rows = defaultdict(set), defaultdict(set), set()
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    for v, label in labels:
        known[v].add(label)
    for number in range(1, 10_000):
        gained = {}
        for v in near.keys() - known.keys():
            votes = Counter(label for n in near[v] if n in known for label in known[n])
            if votes:
                most = max(votes.values())
                gained[v] = {label for label, n in votes.items() if n == most}
                rows |= {(v, label, number, most) for label in gained[v]}
        if not gained:
            return rows
        known.update(gained)


@pytest.mark.parametrize("seed", range(3))
def test_labels_spread_as_in_a_plain_loop(spark, seed):
    pick = random.Random(seed)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(75)] + [(1, 1), (2, 3), (3, 2)]
    labels = [(pick.randrange(60), pick.choice("abc")) for _ in range(8)] * 2
    got = spread_labels(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame(labels, "id long, label string"))
    assert sorted(map(tuple, got.collect())) == sorted(spread(edges, labels))


def test_no_labels_or_links(spark):
    edges, labels = spark.createDataFrame([(1, 2)], "src long, dst long"), spark.createDataFrame([(1, "a")], "id long, label string")
    assert spread_labels(edges, labels.limit(0)).collect() == [] == spread_labels(edges.limit(0), labels).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tags_of_similar_artists(spark, folder):
    latest = {}
    for r in read_table(spark, f"{data_root()}/{folder}", "artist_pages").orderBy("fetched_at", "lookup_id").collect():
        latest[r.artist_query] = r
    edges, labels = [], []
    for r in latest.values():
        artist = json.loads(r.body).get("artist") if r.http_status == 200 else None
        if artist and artist.get("name"):
            listed = lambda part, key: (lambda x: x if isinstance(x, list) else [x])(((artist.get(part) or {}).get(key)) or [])
            edges += [(artist["name"], s["name"]) for s in listed("similar", "artist") if s.get("name")]
            labels += [(artist["name"], tag) for t in listed("tags", "tag") if (tag := (t.get("name") or "").lower().strip(" "))]
    got = [tuple(r) for r in inferred_artist_tags(spark, f"{data_root()}/{folder}").collect()]
    assert sorted(got) == sorted(spread(edges, labels)) and got
