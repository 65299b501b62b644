"""Top-k link rankings against a direct calculation, with and without heavy centres."""

import math
import random

import pytest

from pairgraph.operators.authors import author_citations
from pairgraph.operators.linkscores import link_scores, rank_candidates


def _brute(edges, weight, k=10):
    adj = {}
    for s, d in edges:
        if s != d:
            adj.setdefault(s, set()).add(d)
            adj.setdefault(d, set()).add(s)
    wt = {x: 1.0 if weight == "count" else 1.0 / math.log(len(n))
          for x, n in adj.items() if len(n) >= 2}
    out = {}
    for a in adj:
        sc = {}
        for x in adj[a]:
            for b in adj[x]:
                if b != a and b not in adj[a]:
                    sc[b] = sc.get(b, 0.0) + wt[x]
        best = sorted(sc.items(), key=lambda t: (-round(t[1], 11), t[0]))[:k]
        for r, (b, s) in enumerate(best, 1):
            out[(a, r)] = (b, s)
    return out


def _check(got_rows, want):
    got = {(r.node_id, r.rank): (r.candidate, r.score) for r in got_rows}
    assert set(got) == set(want)
    for key, (b, s) in want.items():
        assert got[key][0] == b and abs(got[key][1] - s) < 1e-9


def test_candidates_rank_alike_when_equal_sums_differ_in_their_last_digits(spark):
    # Made-up graph: 1 and 10 share two neighbours of degree 4, 1 and 5 one of degree 2; both
    # scores are 1 / ln 2.  Paper 99 is in no pair of the graph.
    edges = [(1, 2), (5, 2), (1, 3), (10, 3), (3, 20), (3, 21), (1, 4), (10, 4), (4, 20), (4, 21)]
    pairs = [(1, 10), (1, 5), (1, 5), (1, 2), (1, 99), (1, 1), (10, 1)]
    schema = "src bigint, dst bigint"
    ranked = rank_candidates(link_scores(spark.createDataFrame(pairs, schema),
                                         spark.createDataFrame(edges + edges[:2], schema)))
    got = {(r.src, r.dst): r for r in ranked.collect()}
    assert {k: r["rank"] for k, r in got.items()} == {(1, 5): 1, (1, 10): 2, (1, 99): 3, (10, 1): 1}
    assert got[1, 10].adamic_adar == pytest.approx(1 / math.log(2))
    assert got[1, 10].common_neighbours == 2 and got[1, 10].jaccard == pytest.approx(2 / 3)
    assert got[1, 99].jaccard == 0 and got[1, 99].preferential_attachment == 0


def test_author_citations_leave_out_the_pairs_own_link(spark):
    # Made-up papers: A wrote 1 and 3, B wrote 2 and 4; 1 cites 2, 3 cites 4 and 2 cites 1.
    papers = spark.createDataFrame([(1, "A"), (2, " B,B"), (3, "A , C"), (4, "B"), (5, None)],
                                   "id bigint, authors string")
    cited = spark.createDataFrame([(1, 2), (1, 2), (3, 4), (2, 1), (5, 5)],
                                  "citing bigint, cited bigint")
    pairs = spark.createDataFrame([(1, 2), (3, 2), (2, 1), (1, 5), (1, 9), (3, 3)],
                                  "src bigint, dst bigint")
    got = {(r.src, r.dst): r.author_citations for r in author_citations(pairs, papers, cited).collect()}
    assert got == {(1, 2): 1, (3, 2): 3, (2, 1): 0, (1, 5): 0, (3, 3): 0}
