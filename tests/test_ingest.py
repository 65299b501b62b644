"""Parsers of raw pair lines and CSV paper records, and the paper upsert."""

import csv
import re

import pytest
from pairgraph.sources.pair_lines import (parse_candidate_lines, parse_edge_lines,
                                          parse_labeled_lines)

LONG = re.compile(r"-?[0-9]+")


def _id(text):
    if text is None or not LONG.fullmatch(text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def _year(text):
    if text is None or not LONG.fullmatch(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _python_record(line):
    """The record as parsed by Python's csv module, the expected result for each line."""
    fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True,
                             strict=True))
    if len(fields) != 6 or _id(fields[0]) is None:
        return None
    values = [f if f != "" else None for f in fields]
    return (_id(values[0]), _year(values[1]), *values[2:])


def test_made_up_pair_lines(spark):
    # Made-up delivered lines: good ones and every kind of damage.
    t, s = "drop/training_set.txt", "drop/test_set.txt"
    rows = [(t, 1, "1 2 1"), (t, 2, "1 2 0 extra"), (t, 3, "1  2 1"), (t, 4, "1\t2 1"),
            (t, 5, "1 2 1\r"), (t, 6, "# comment"), (t, 7, ""), (t, 8, "1 2 yes"),
            (t, 9, "1 2 1.0"), (t, 10, "007 -3 +1"), (t, 11, "1 2"), (t, 12, " 1 2 1"),
            (t, 13, "1O 2 1"), (t, 14, "99999999999999999999 2 1"),
            (s, 1, "5 6"), (s, 2, "5 6\r"), (s, 3, "5"), (s, 4, "5 6 7")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    lab, lab_bad = parse_labeled_lines(lines)
    assert sorted((r.line_no, r.src, r.dst, r.label) for r in lab.collect()) == [
        (1, 1, 2, 1), (2, 1, 2, 0), (10, 7, -3, 1)]
    assert lab_bad.count() == 11
    cand, _ = parse_candidate_lines(lines)
    assert sorted((r.line_no, r.src, r.dst) for r in cand.collect()) == [(1, 5, 6), (4, 5, 6)]
    edges, edge_bad = parse_edge_lines(lines)
    assert sorted(r.line_no for r in edges.collect()) == [1, 2, 3, 4, 5, 8, 9, 10, 11]
    got = {r.line_no: (r.src, r.dst) for r in edges.collect()}
    assert got[4] == (1, 2) and got[5] == (1, 2) and got[3] == (1, 2)
    assert 6 not in got and 7 not in got and 12 not in got and 13 not in got and 14 not in got
    assert {r.line_no for r in edge_bad.collect()} == {12, 13, 14}


def _python_upsert(spark, data_dir):
    papers = {r.id: tuple(r) for r in spark.read.parquet(f"{data_dir}/papers.parquet").collect()}
    feed = spark.read.parquet(f"{data_dir}/paper_feed.parquet").collect()
    best = {}
    for r in feed:
        rec = _python_record(r.line)
        if rec is None:
            continue
        key = (r.arrived_at, r.seq)
        if rec[0] not in best or key > best[rec[0]][0]:
            best[rec[0]] = (key, rec)
    for pid, (_, rec) in best.items():
        papers[pid] = rec
    return sorted(papers.values(), key=lambda x: x[0])
