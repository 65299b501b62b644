"""Input profiling and node-table cleaning jobs over a folder of citation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairgraph.operators import clean as C
from pairgraph.operators import quality as Q
from pairgraph.operators.pairs import dangling_pairs as _dangling
from pairgraph.plans.common import tables


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the node, labelled-pair and candidate-pair tables."""
    papers, pairs, cands = tables(spark, data_dir, "papers", "labeled_pairs", "candidate_pairs")
    return Q.dataset_counts(nodes=papers, labeled_pairs=pairs, candidate_pairs=cands)


def pair_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, loops, unknown endpoints, reciprocal and conflicting pairs per pair table."""
    papers, pairs, cands = tables(spark, data_dir, "papers", "labeled_pairs", "candidate_pairs")
    return Q.pair_quality_report(pairs, cands, papers)


def dangling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pair rows with an endpoint that has no paper row."""
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    return _dangling(pairs, papers)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs labelled both as link and as no link."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    return Q.conflicting_labels(pairs)


def candidate_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs already labelled in either direction."""
    pairs, cands = tables(spark, data_dir, "labeled_pairs", "candidate_pairs")
    return Q.candidate_leakage(cands, pairs)


def drop_incomplete_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers with every field present."""
    papers, = tables(spark, data_dir, "papers")
    return C.drop_incomplete_papers(papers)


def limit_papers(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The n papers with the smallest ids."""
    papers, = tables(spark, data_dir, "papers")
    return C.limit_papers(papers, n)
