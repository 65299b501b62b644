"""Attaching wide attributes to pairs, words as numbers, and common neighbours around hubs."""

from collections import Counter

import pytest

from pairgraph.operators import graph as G
from pairgraph.operators.features import word_codes
from pairgraph.operators.pairs import attach_endpoints, attach_wide_endpoints


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_wide_attributes_are_those_of_the_plain_joins(spark, how):
    nodes = spark.createDataFrame([(n, f"text {n}") for n in range(40)] + [(7, "again"), (None, "no id")],
                                  "id bigint, text string")
    pairs = spark.createDataFrame([(a % 43, a * 7 % 41, a) for a in range(150)] + [(None, 1, 0), (7, 7, 1), (7, 7, 1)],
                                  "src bigint, dst bigint, label int")
    wide = attach_wide_endpoints(pairs, nodes, ["text"], how, blocks=5)
    plain = attach_endpoints(pairs, nodes, ["text"], how).select(*wide.columns)
    assert Counter(map(tuple, wide.collect())) == Counter(map(tuple, plain.collect()))


def test_pairs_are_not_shuffled_with_their_attributes(spark):
    nodes = spark.range(50).selectExpr("id", "repeat('x', 100) AS text")
    pairs = spark.range(500).selectExpr("id % 50 AS src", "id * 7 % 50 AS dst", "1 AS label")
    # One exchange for the pairs and one for the papers at each end, none between the joins.
    assert _plan(attach_wide_endpoints(pairs, nodes, ["text"])).count("Exchange ") == 3


@pytest.mark.parametrize("bits", [1, 4, 31])
def test_equal_numbers_mean_equal_words(spark, bits):
    words = [f"word{n % 30}" for n in range(60)] + [""]
    profiles = spark.createDataFrame([(n, [w], None) for n, w in enumerate(words)],
                                     "id bigint, title_tok array<string>, journal_tok array<string>")
    rows = word_codes(profiles, bits).collect()
    codes = {(words[r.id], r.title_tok[0]) for r in rows}
    assert len(codes) == len({c for _, c in codes}) == len(set(words))
    assert all(isinstance(r.title_tok[0], int) and r.journal_tok is None for r in rows)


@pytest.mark.parametrize("longest", [0, 6, 1000])
def test_common_neighbours_with_and_without_hubs(spark, longest):
    edges = [(0, n) for n in range(1, 12)] + [(1, 2), (2, 1), (1, 3), (1, 3), (2, 3), (2, 3), (2, 3), (4, 4), (4, 5)]
    near = {}
    for a, b in edges:
        near.setdefault(a, Counter())[b] += 1
        near.setdefault(b, Counter())[a] += 1
    df = spark.createDataFrame([*edges, (1, 99)], "src bigint, dst bigint")
    counts = G.neighbour_counts(df.where("dst <> 99"))
    for mode in ("bag", "set"):
        got = {(r.src, r.dst): r.common_neighbours
               for r in G.neighbour_overlap(df, counts, mode, longest=longest).collect()}
        assert got == {(a, b): sum((near[a] & near.get(b, Counter())).values()) if mode == "bag"
                       else len(near[a].keys() & near.get(b, Counter()).keys()) for a, b in {*edges, (1, 99)}}
