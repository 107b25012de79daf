"""Graph analyses checked against small plain-Python implementations.

Inputs are the sample listings and a made-up graph with chains, a star, a
triangle, self-loops, repeats and an isolated self-loop vertex.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from rapport import schemas
from rapport.plans import graph as gp

# Made-up listings: a chain 1-2-...-9 listed in mixed directions, a star around 20,
# a triangle 30-31-32 with a repeat, a self-loop-only vertex 40, and a pair 50->51 listed twice.
MADE_UP = (
    [(i, i + 1) if i % 2 else (i + 1, i) for i in range(1, 9)]
    + [(20, k) for k in range(21, 27)]
    + [(30, 31), (31, 32), (32, 30), (31, 30), (30, 31)]
    + [(40, 40), (9, 9)]
    + [(50, 51), (50, 51)]
)


def listings_rows(pairs):
    return [(n, a, b, dt.date(2020, 1, 1), "friend") for n, (a, b) in enumerate(pairs)]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(listings_rows(MADE_UP), schemas.FRIENDSHIPS), MADE_UP


@pytest.fixture(scope="module")
def sample(spark, tables_root):
    root = tables_root
    t = pq.read_table(f"{root}/friendships.parquet", columns=["person_id", "my_friend"]).to_pylist()
    pairs = [(r["person_id"], r["my_friend"]) for r in t]
    return spark.read.schema(schemas.FRIENDSHIPS).parquet(f"{root}/friendships.parquet"), pairs


def simple_graph(pairs):
    adj = defaultdict(set)
    verts = set()
    for a, b in pairs:
        verts.update((a, b))
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return verts, adj


def py_components(pairs):
    verts, adj = simple_graph(pairs)
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            u = queue.popleft()
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    queue.append(w)
        for u in seen:
            comp[u] = min(seen)
    return comp


def py_hops(pairs, source):
    verts, adj = simple_graph(pairs)
    if source not in verts:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                queue.append(w)
    return dist


def py_lpa(pairs, rounds=5):
    verts, adj = simple_graph(pairs)
    label = {v: v for v in verts}
    for _ in range(rounds):
        new = {}
        for v in verts:
            if not adj[v]:
                new[v] = label[v]
                continue
            counts = defaultdict(int)
            for w in adj[v]:
                counts[label[w]] += 1
            best = max(counts.values())
            new[v] = min(lab for lab, c in counts.items() if c == best)
        label = new
    return label


def py_core(pairs):
    verts, adj = simple_graph(pairs)
    deg = {v: len(adj[v]) for v in verts}
    core, removed, k = {}, set(), 0
    while len(removed) < len(verts):
        v = min((u for u in verts if u not in removed), key=lambda u: deg[u])
        k = max(k, deg[v])
        core[v] = k
        removed.add(v)
        for w in adj[v]:
            if w not in removed:
                deg[w] -= 1
    return core


def py_pagerank(vertices, weights):
    ids = sorted(vertices)
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for (u, _), w in weights.items():
        out[idx[u]] += w
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        y = np.full(n, 0.15 / n + 0.85 * x[out == 0].sum() / n)
        for (u, v), w in weights.items():
            y[idx[v]] += 0.85 * x[idx[u]] * w / out[idx[u]]
        if np.abs(y - x).max() < 1e-15:
            break
        x = y
    return {v: x[idx[v]] for v in ids}


def py_reach(pairs):
    verts, adj = simple_graph(pairs)
    reach = {}
    for p in verts:
        if not adj[p]:
            continue
        s = set(adj[p])
        for w in adj[p]:
            s |= adj[w]
        s.discard(p)
        reach[p] = len(s)
    return reach


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_connected_components(request, which):
    df, pairs = request.getfixturevalue(which)
    got = {r.person_id: r.component for r in gp.connected_components(df).collect()}
    assert got == py_components(pairs)


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_hops_from_person(request, which):
    df, pairs = request.getfixturevalue(which)
    source = pairs[0][0]
    got = {r.person_id: r.hops for r in gp.hops_from_person(df, source).collect()}
    assert got == py_hops(pairs, source)
    assert gp.hops_from_person(df, -1).count() == 0


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_label_propagation(request, which):
    df, pairs = request.getfixturevalue(which)
    got = {r.person_id: r.community for r in gp.label_propagation_communities(df).collect()}
    assert got == py_lpa(pairs)


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_k_core(request, which):
    df, pairs = request.getfixturevalue(which)
    got = {r.person_id: r.core for r in gp.k_core_number(df).collect()}
    assert got == py_core(pairs)


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_friendship_pagerank_within_one_percent(request, which):
    df, pairs = request.getfixturevalue(which)
    verts = {v for p in pairs for v in p}
    weights = {(a, b): 1.0 for a, b in set(pairs) if a != b}
    want = py_pagerank(verts, weights)
    got = {r.person_id: r.rank for r in gp.friendship_pagerank(df).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 0.01
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_visit_pagerank_weights_repeats(spark):
    # Made-up visits: 1 visits 2 three times and 3 once; 3 visits its own page.
    rows = [(i, a, b, "profile_view", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)) for i, (a, b) in
            enumerate([(1, 2), (1, 2), (1, 2), (1, 3), (3, 3), (2, 4)])]
    df = spark.createDataFrame(rows, schemas.ACCESS_LOGS)
    weights = {(1, 2): 3.0, (1, 3): 1.0, (2, 4): 1.0}
    want = py_pagerank({1, 2, 3, 4}, weights)
    got = {r.person_id: r.rank for r in gp.visit_pagerank(df).collect()}
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 0.01


@pytest.mark.parametrize("which", ["made_up", "sample"])
def test_two_hop_reach_exact_below_threshold(request, which):
    df, pairs = request.getfixturevalue(which)
    got = {r.person_id: r.reach for r in gp.two_hop_reach(df).collect()}
    assert got == py_reach(pairs)


def test_two_hop_reach_estimates_large_neighbourhoods(spark):
    # Made-up star: hub 0 with 3000 spokes, plus a tail 1-5000-5001.
    pairs = [(0, k) for k in range(1, 3001)] + [(1, 5000), (5000, 5001)]
    df = spark.createDataFrame(listings_rows(pairs), schemas.FRIENDSHIPS)
    got = {r.person_id: r.reach for r in gp.two_hop_reach(df).collect()}
    want = py_reach(pairs)
    assert got.keys() == want.keys()
    for v, w in want.items():
        if w < 1000:
            assert got[v] == w
        else:
            assert abs(got[v] - w) <= 0.05 * w
    assert got[5001] == 2 and got[5000] == 3


def test_pagerank_moves_only_ranks_between_rounds(spark):
    links = gp.dealt_links(spark.createDataFrame([(i % 50, i, 1.0) for i in range(500)], "src long, dst long, share double"))
    ranks = spark.createDataFrame([(i, 0.1) for i in range(500)], "src long, rank double")
    plan = links.join(ranks.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    links.unpersist()


def test_pagerank_is_stored_when_it_returns(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (4, 1, 1.0)], "src long, dst long, weight double")
    ranks = gp.pagerank(spark.range(1, 5).toDF("v"), edges, tolerance=10.0, checkpoint_every=1000)
    assert "Join" not in ranks._jdf.queryExecution().executedPlan().toString()
