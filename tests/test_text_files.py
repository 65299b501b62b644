"""Round trips through delivered text files: the node CSV and pair files."""

import os

from pyspark.sql import functions as F

from pairgraph.sources.tables import PAPERS
from pairgraph.sources.text_files import (read_candidate_pairs, read_edge_list,
                                          read_labeled_pairs, read_nodes_csv, write_nodes_csv)


def test_node_csv_round_trip(spark, data_root, tmp_path):
    papers = spark.read.schema(PAPERS).parquet(f"{data_root}/odd/papers.parquet")
    path = str(tmp_path / "nodes")
    write_nodes_csv(papers, path)
    back = read_nodes_csv(spark, path)
    # CSV cannot tell an empty string from a missing value: both read back as NULL.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else c
            for c, t in papers.dtypes]
    a, b = papers.select(norm), back.select(norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pair_files(spark, tmp_path):
    # Made-up training and test files, including a comment and a damaged line.
    d = tmp_path / "drop"
    os.makedirs(d)
    (d / "training_set.txt").write_text("1 2 1\n# header\n3 4 0\n5\t6 1\n7 8 x\n")
    (d / "test_set.txt").write_text("1 3\n2 4 9\nbad\n")
    lab, lab_bad = read_labeled_pairs(spark, str(d / "training_set.txt"))
    assert sorted((r.line_no, r.src, r.dst, r.label) for r in lab.collect()) == [
        (1, 1, 2, 1), (3, 3, 4, 0)]
    assert lab_bad.count() == 3
    cand, cand_bad = read_candidate_pairs(spark, str(d / "test_set.txt"))
    assert sorted((r.line_no, r.src, r.dst) for r in cand.collect()) == [(1, 1, 3), (2, 2, 4)]
    assert cand_bad.count() == 1
    edges, edge_bad = read_edge_list(spark, str(d / "training_set.txt"))
    assert sorted((r.src, r.dst) for r in edges.collect()) == [(1, 2), (3, 4), (5, 6), (7, 8)]
    assert edge_bad.count() == 0
