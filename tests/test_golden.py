"""A hand-made five-paper graph with known features (text, year gap, neighbours, triangles)."""

import pytest
from pyspark.sql import functions as F

from pairgraph.operators import graph as G
from pairgraph.operators.features import FEATURES, link_features

NODES = [
    (1, 2000, "Graph theory of the graph", "Ann Lee,Bo Wu", "Phys Rev", "graph graph models of links"),
    (2, 2003, "The graph graph survey", "Bo Wu,Cy Oh", "Phys Rev", "graph graph graph links"),
    (3, 1998, "Link prediction", None, None, None),
    (4, 2003, "graph models", "Ann Lee, Bo Wu", None, "Models of links"),
    (5, 2001, "Isolated", "Di Xu", "Nucl Phys", "nothing shared"),
]
PAIRS = [(1, 2, 1), (2, 1, 1), (1, 3, 1), (3, 1, 0), (2, 3, 0), (1, 4, 1), (2, 4, 0), (3, 4, 1),
         (4, 9, 0)]

# src, dst, label, then the ten features in vector order.
EXPECTED = [
    (1, 2, 1, 1, 1, 2, 3, 3, 0.566667, 0.411765, 1.0, 0.5625, 2),
    (1, 3, 1, 0, 0, 0, 0, 2, 0.176471, 0.272727, 0.095238, 0.272727, 2),
    (1, 4, 1, 1, 1, 0, 1, 3, 0.275862, 0.928571, 0.25, 0.5, 2),
    (2, 1, 1, 1, 1, 2, 3, 3, 0.566667, 0.411765, 1.0, 0.5625, 2),
    (2, 3, 0, 0, 0, 0, 0, 5, 0.121212, 0.083333, 0.095238, 0.1875, 3),
    (2, 4, 0, 1, 0, 0, 1, 0, 0.307692, 0.388889, 0.25, 0.225806, 2),
    (3, 1, 0, 0, 0, 0, 0, 2, 0.176471, 0.272727, 0.095238, 0.272727, 2),
    (3, 4, 1, 0, 0, 0, 0, 5, 0.285714, 0.26087, 0.285714, 0.304348, 2),
]


@pytest.fixture(scope="module")
def golden(spark):
    papers = spark.createDataFrame(
        NODES, "id bigint, pub_year int, title string, authors string, journal string, "
               "abstract string")
    pairs = spark.createDataFrame(PAIRS, "src bigint, dst bigint, label int")
    return papers, pairs


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_feature_table(golden, stop_list):
    papers, pairs = golden
    out = link_features(papers, pairs, stop_list)
    assert out.columns == ["src", "dst", "label", *FEATURES]
    assert _rounded(out.collect()) == _rounded(EXPECTED)


def test_set_mode_and_journal_bug(golden, stop_list):
    papers, pairs = golden
    s = {(r.src, r.dst): r for r in link_features(papers, pairs, stop_list, overlap="set",
                                                   similarity="set", neighbours="set").collect()}
    assert s[(1, 2)].abstract_intersection == 2
    assert s[(2, 3)].common_neighbours == 2
    b = {(r.src, r.dst): r for r in link_features(papers, pairs, stop_list,
                                                   journal_mode="abstract").collect()}
    assert b[(1, 2)].journal_intersection == 3 and round(b[(1, 2)].journal_jaccard, 6) == 0.5625
    assert b[(1, 4)].journal_intersection == 2
    assert round(b[(1, 4)].journal_jaccard, 6) == 0.444444


def test_positive_edges_only(golden, stop_list):
    papers, pairs = golden
    out = link_features(papers, pairs, stop_list, edges=G.pair_edges(pairs, positive_only=True))
    cn = {(r.src, r.dst): r.common_neighbours for r in out.collect()}
    assert cn[(1, 2)] == 0 and cn[(2, 1)] == 0
    assert all(v == 1 for k, v in cn.items() if k not in ((1, 2), (2, 1)))


def test_triangles(golden):
    _, pairs = golden
    tri = {r.node_id: r.triangles for r in G.triangle_count(G.pair_edges(pairs)).collect()}
    assert tri == {1: 3, 2: 3, 3: 3, 4: 3, 9: 0}
    assert G.triangle_total(G.pair_edges(pairs)).first().triangles == 4


def test_no_python_and_no_cartesian_product(golden, stop_list):
    papers, pairs = golden
    plan = link_features(papers, pairs, stop_list)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
