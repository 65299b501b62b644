"""Graph operators against direct Python calculations on random and real graphs."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairgraph.operators import graph as G
from pairgraph.operators.sketches import distinct_neighbours


def _neighbours(edges):
    nb = {}
    for s, d in edges:
        nb.setdefault(s, Counter())[d] += 1
        nb.setdefault(d, Counter())[s] += 1
    return nb


def _cn(nb, a, b, bag=True):
    x, y = nb.get(a, Counter()), nb.get(b, Counter())
    if bag:
        return sum(min(x[k], y[k]) for k in x if k in y)
    return sum(1 for k in x if k in y)


edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1,
                      max_size=60)


@settings(max_examples=12, deadline=None)
@given(edge_lists)
def test_common_neighbours_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    nb = _neighbours(edges)
    for mode in ("bag", "set"):
        got = {(r.src, r.dst): r.common_neighbours
               for r in G.common_neighbours(df, df, mode).collect()}
        for (a, b), v in got.items():
            assert v == _cn(nb, a, b, mode == "bag")
            assert v == got.get((b, a), v)


@settings(max_examples=10, deadline=None)
@given(edge_lists)
def test_triangles_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    adj = {}
    for s, d in edges:
        if s != d:
            adj.setdefault(s, set()).add(d)
            adj.setdefault(d, set()).add(s)
    tri = Counter()
    total = 0
    for a in adj:
        for b in adj[a]:
            for c in adj[a] & adj[b]:
                if a < b < c:
                    total += 1
                    tri[a] += 1
                    tri[b] += 1
                    tri[c] += 1
    got = {r.node_id: r.triangles for r in G.triangle_count(df).collect()}
    assert set(got) == {v for e in edges for v in e}
    assert all(got[v] == tri[v] for v in got)
    assert G.triangle_total(df).first().triangles == total


def _numpy_pagerank(edges, d=0.85):
    edges = sorted({(s, t) for s, t in edges if s != t})
    nodes = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        c = np.zeros(n)
        for s, t in edges:
            c[idx[t]] += r[idx[s]] / out[idx[s]]
        new = (1 - d) / n + d * (c + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            return dict(zip(nodes, new))
        r = new
    return dict(zip(nodes, r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_neighbour_counts_error(spark, data_root, folder):
    events = spark.read.parquet(f"{data_root}/{folder}/citation_events.parquet")
    edges = events.selectExpr("citing AS src", "cited AS dst")
    got = {r.node_id: r.distinct_neighbours for r in distinct_neighbours(edges).collect()}
    exact = {}
    for r in events.select("citing", "cited").collect():
        exact.setdefault(r.citing, set()).add(r.cited)
        exact.setdefault(r.cited, set()).add(r.citing)
    assert set(got) == set(exact)
    for v, s in exact.items():
        n = len(s)
        if n < 100:
            assert got[v] == n
        else:
            assert abs(got[v] - n) <= 0.02 * n


def test_neighbour_lists_keep_loops_twice(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (1, 2)], "src bigint, dst bigint")
    lists = {r.node_id: (r.neighbours, r.degree) for r in G.neighbour_lists(df).collect()}
    assert lists[1] == ([1, 1, 2, 2, 2], 5)
    assert lists[2] == ([1, 1, 1], 3)
