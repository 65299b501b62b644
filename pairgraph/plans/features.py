"""Runnable feature jobs over a folder of citation tables.

Each job takes a Spark session and the folder holding the tables (``papers.parquet``,
``labeled_pairs.parquet``, ...), builds its plan from the library operators and returns the
result as a DataFrame.  Jobs whose output is a stored table write it under ``output`` (by
default a new folder under the session's shared work root) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.operators import graph as G
from pairgraph.operators import text as TXT
from pairgraph.operators.clean import paper_text_defaults as _defaults
from pairgraph.operators.features import (
    FEATURES, OVERLAP_FEATURES, SIMILARITY_FEATURES, link_features as _link_features,
    paper_profiles, stored_profiles, text_pair_features)
from pairgraph.operators.pairs import dangling_pairs
from pairgraph.operators.pairs import pair_endpoint_attributes as _endpoint_attributes
from pairgraph.operators.pairs import time_distance as _time_distance
from pairgraph.plans.common import log, output_dir, stop_words, tables, write_table


def _known_rows(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Pair rows whose src and dst are both paper ids (two semi-joins; repeats kept)."""
    ids = papers.select("id")
    return (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                 .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
                 .select(*pairs.columns))


# -- node-level text ---------------------------------------------------------------------

def paper_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers with missing abstract, journal and authors falling back to the title."""
    papers, = tables(spark, data_dir, "papers")
    return _defaults(papers)


def paper_text_defaults_journal_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text defaults in journal-to-abstract mode: a non-empty journal becomes the abstract."""
    papers, = tables(spark, data_dir, "papers")
    return _defaults(papers, journal_mode="abstract")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each paper's four text fields, after the text defaults."""
    papers, = tables(spark, data_dir, "papers")
    return TXT.word_tokens(_defaults(papers))


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens with stop words removed, ignoring case."""
    papers, = tables(spark, data_dir, "papers")
    return TXT.filtered_tokens(TXT.word_tokens(_defaults(papers)), stop_words(spark, data_dir))


def word_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bigrams of the stop-word-filtered tokens of each field."""
    papers, = tables(spark, data_dir, "papers")
    filtered = TXT.filtered_tokens(TXT.word_tokens(_defaults(papers)),
                                   stop_words(spark, data_dir))
    return TXT.word_bigrams(filtered)


# -- pair-level pieces -------------------------------------------------------------------

def pair_endpoint_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with both papers' defaulted attributes."""
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    return _endpoint_attributes(pairs, _defaults(papers))


def time_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute publication-year gap of each labelled pair."""
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    return _time_distance(pairs, papers.select("id", "pub_year"))


def _text_features(spark, data_dir, overlap, similarity, with_stop_words=True):
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    words = stop_words(spark, data_dir) if with_stop_words else []
    profiles = stored_profiles(paper_profiles(_defaults(papers), words, overlap, similarity))
    feats = text_pair_features(pairs, profiles, overlap, similarity, time=False)
    names = OVERLAP_FEATURES if overlap else SIMILARITY_FEATURES
    return feats.select("src", "dst", "label", *names)


def token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared filtered words per field, counting repeats."""
    return _text_features(spark, data_dir, "bag", None)


def token_overlap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shared filtered words per field."""
    return _text_features(spark, data_dir, "set", None)


def token_overlap_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared words per field after lower-casing and trimming, counting repeats."""
    return _text_features(spark, data_dir, "normalized", None)


def char_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-multiset Jaccard similarity of the untokenized text, per field."""
    return _text_features(spark, data_dir, None, "bag", with_stop_words=False)


def char_jaccard_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-set Jaccard similarity of the untokenized text, per field."""
    return _text_features(spark, data_dir, None, "set", with_stop_words=False)


def char_bigram_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of character-bigram multisets, per field."""
    return _text_features(spark, data_dir, None, "bigram", with_stop_words=False)


# -- graph pieces on the labelled-pair graph ----------------------------------------------

def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's neighbour multiset in the labelled-pair graph, sorted."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    return G.neighbour_lists(G.pair_edges(pairs))


def pair_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with both endpoints' neighbour lists."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    return G.pair_neighbour_lists(pairs, G.pair_edges(pairs))


def _cn(spark, data_dir, mode, positive_only):
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    rows = _known_rows(pairs, papers)
    return G.common_neighbours(rows, G.pair_edges(pairs, positive_only), mode) \
        .select("src", "dst", "label", "common_neighbours")


def common_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common neighbours of each labelled pair, counting repeated edges."""
    return _cn(spark, data_dir, "bag", False)


def common_neighbours_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct common neighbours of each labelled pair."""
    return _cn(spark, data_dir, "set", False)


def common_neighbours_positive_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common neighbours on the graph of positive pairs only."""
    return _cn(spark, data_dir, "bag", True)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every vertex of the labelled-pair graph."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    return G.triangle_count(G.pair_edges(pairs))


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct triangles of the labelled-pair graph."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    return G.triangle_total(G.pair_edges(pairs))


# -- the feature table and its variants ----------------------------------------------------

def build_link_features(spark: SparkSession, data_dir: str, journal_mode: str = "journal",
                        graph: str = "pairs", mode: str = "bag") -> DataFrame:
    """The ten-feature table of the labelled pairs, as a lazy plan.

    ``graph``: 'pairs' (every labelled row is an edge), 'positive' (label-1 rows only) or
    'citations' (one edge per distinct citation event).  ``mode``: 'bag' or 'set'.
    """
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    if graph == "pairs":
        edges = G.pair_edges(pairs)
    elif graph == "positive":
        edges = G.pair_edges(pairs, positive_only=True)
    elif graph == "citations":
        events, = tables(spark, data_dir, "citation_events")
        edges = citation_edges(events)
    else:
        raise ValueError("graph must be 'pairs', 'positive' or 'citations'")
    return _link_features(papers, pairs, stop_words(spark, data_dir), edges,
                          overlap=mode, similarity=mode, neighbours=mode,
                          journal_mode=journal_mode)


def citation_edges(events: DataFrame) -> DataFrame:
    """One directed edge (citing, cited) per distinct event id; redeliveries count once.

    Each event keeps the endpoints of its earliest delivery.
    """
    first = F.min(F.struct("ingest_time", "citing", "cited")).alias("e")
    return events.groupBy("event_id").agg(first) \
        .select(F.col("e.citing").alias("src"), F.col("e.cited").alias("dst"))


def link_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build, report on and store the ten-feature table of the labelled pairs.

    Logs how many labelled rows are dropped for an unknown endpoint, writes the table under
    ``output`` and returns the stored table.
    """
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    dropped = dangling_pairs(pairs, papers).count()
    log.info("link_features: %d labelled pair rows dropped for an unknown endpoint", dropped)
    out = output_dir(spark, "link_features", output)
    return write_table(build_link_features(spark, data_dir), out + "/features")


def link_features_journal_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built in journal-to-abstract mode (a non-empty journal is replaced
    by the abstract), for comparison with feature tables made that way."""
    return build_link_features(spark, data_dir, journal_mode="abstract")


def link_features_positive_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with common neighbours from positive pairs only."""
    return build_link_features(spark, data_dir, graph="positive")


def link_features_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with common neighbours from the observed citation graph."""
    return build_link_features(spark, data_dir, graph="citations")


def link_features_set_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with set semantics for words, characters and neighbours."""
    return build_link_features(spark, data_dir, mode="set")


def link_features_with_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table plus the triangle counts of both endpoints."""
    pairs, = tables(spark, data_dir, "labeled_pairs")
    tri = G.triangle_count(G.pair_edges(pairs))
    feats = build_link_features(spark, data_dir)
    out = (feats
           .join(tri.select(F.col("node_id").alias("src"),
                            F.col("triangles").alias("triangles_count_from")), "src", "left")
           .join(tri.select(F.col("node_id").alias("dst"),
                            F.col("triangles").alias("triangles_count_to")), "dst", "left"))
    return out.select("src", "dst", "label", "triangles_count_from", "triangles_count_to",
                      *FEATURES)


def link_features_candidates(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """The ten features for the candidate pairs, on the labelled-pair graph; stored."""
    papers, pairs, cands = tables(spark, data_dir, "papers", "labeled_pairs", "candidate_pairs")
    feats = _link_features(papers, cands, stop_words(spark, data_dir), G.pair_edges(pairs))
    out = output_dir(spark, "link_features_candidates", output)
    return write_table(feats.select("src", "dst", *FEATURES), out + "/candidate_features")
