"""Communities: their quality, their names, and the same result for any order of the rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pairgraph.operators.communities import communities, modularity

EDGES = "src long, dst long"


def quality(edges, of):
    """Modularity by its definition."""
    simple = {frozenset(e) for e in edges if e[0] != e[1]}
    inside, degree = defaultdict(int), defaultdict(int)
    for a, b in map(tuple, simple):
        inside[of[a]] += of[a] == of[b]
        degree[of[a]] += 1
        degree[of[b]] += 1
    return sum(inside[c] / len(simple) - (degree[c] / 2 / len(simple)) ** 2 for c in degree)


def test_dense_groups_are_found_around_a_hub(spark):
    groups = [range(i, i + 8) for i in range(0, 64, 8)]
    edges = [(a, b) for g in groups for a in g for b in g if a < b]
    edges += [(g[0], 100) for g in groups] + [(b, a) for a, b in edges[:20]] + [(3, 3), (500, 500)]
    rows = spark.createDataFrame(edges, EDGES)
    found = communities(rows).collect()
    of = {r["node_id"]: r["community"] for r in found}
    assert len(found) == len(of) == 65 and 500 not in of
    assert all(len({of[v] for v in g}) == 1 for g in groups) and len({of[g[0]] for g in groups}) == 8
    for r in found:
        members = [v for v in of if of[v] == r["community"]]
        assert r["community"] == min(members) and r["size"] == len(members)
    again = communities(rows.orderBy(F.desc("dst"), "src").repartition(5)).collect()
    assert {r["node_id"]: r["community"] for r in again} == of
    assert modularity(rows, spark.createDataFrame(found)) == pytest.approx(quality(edges, of))
    assert communities(rows.where("false")).count() == 0
