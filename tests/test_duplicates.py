"""Records of one paper get one id, from papers that the test makes up."""

import random
from collections import defaultdict

from pairgraph.operators import duplicates as D

SCHEMA = "id long, pub_year int, title string, authors string, journal string, abstract string"


def some_papers(count, seed=3):
    pick = random.Random(seed)
    words = [f"word{i}" for i in range(300)]
    names = [f"N. Name{i}" for i in range(80)]
    return [(i, 2000 + pick.randrange(20), " ".join(pick.choices(words, k=7)), ", ".join(pick.sample(names, 3)),
             f"Journal {pick.randrange(9)}", " ".join(pick.choices(words, k=40))) for i in range(count)]


def test_records_of_one_paper_meet_and_others_do_not(spark):
    papers = some_papers(500)
    # A busy group of authors, whose papers of one year all meet.
    busy = [(1000 + p[0], 2010, p[2], "A. Busy, B. Busy", None, p[5]) for p in some_papers(300, seed=4)]
    shorter = [(5000 + i, y, t.upper().rsplit(" ", 1)[0], ",".join(reversed(a.split(", "))), None, None)
               for i, y, t, a, _, _ in (papers + busy)[::4]]
    copies = [(10_000 + i, *papers[1][1:]) for i in range(3000)]
    nothing = [(20_000, 2001, None, None, "Journal 1", None), (20_001, 2001, "", " , ", "Journal 1", " "),
               (20_002, None, None, None, None, None)]
    rows = spark.createDataFrame(papers + busy + shorter + copies + nothing, SCHEMA)
    found = {r["record_id"]: r["paper_id"] for r in D.resolve_papers(rows.repartition(5)).collect()}
    assert len(found) == rows.count()
    groups = defaultdict(set)
    for record, paper in found.items():
        groups[paper].add(record)
    assert all(paper == min(records) for paper, records in groups.items())
    expected = {p[0]: {p[0]} for p in papers + busy}
    for original, copy in zip((papers + busy)[::4], shorter):
        expected[original[0]].add(copy[0])
    expected[1] |= {c[0] for c in copies}
    expected |= {n[0]: {n[0]} for n in nothing}
    assert groups == expected


def test_large_blocks_are_divided(spark):
    rows = [(i, 2010, f"on a study of part{i}", "A. Busy", None, None) for i in range(2000)]
    records = D.normalised(spark.createDataFrame(rows, SCHEMA))
    sizes = D.blocks(records).groupBy("block").count().agg({"count": "max"}).first()[0]
    assert sizes <= 2 * D.BLOCK


def test_pairs_get_the_papers_ids(spark):
    ids = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "record_id long, paper_id long")
    pairs = spark.createDataFrame([(2, 3, 1), (2, 3, 1), (9, 2, 0)], "src long, dst long, label int")
    assert sorted(map(tuple, D.with_paper_ids(pairs, ids).collect())) == [(1, 3, 1), (1, 3, 1), (9, 1, 0)]


def test_no_papers(spark):
    assert D.resolve_papers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_match_probabilities_follow_the_counts():
    same = ("starts_alike", "same", "same", "same", "same")
    other = ("different", "same", "different", "different", "same")
    unknown = (None,) * 5
    p = D.match_probabilities([(same, 900), (other, 5000), (unknown, 10)])
    assert p[0] > 0.99 and p[1] < 0.01 and 0.05 < p[2] < 0.3
    assert D.match_probabilities([]) == []
