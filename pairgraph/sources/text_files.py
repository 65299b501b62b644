"""Readers for delivered text files: the headerless node CSV and the pair text files.

The node CSV has six positional columns and no header; it is read with the explicit
``PAPERS`` schema (never inferred).  Pair files are read as raw lines and parsed by
``pairgraph.sources.pair_lines``, so malformed lines are quarantined instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairgraph.sources import pair_lines as PL
from pairgraph.sources.tables import PAPERS


def read_nodes_csv(spark: SparkSession, path: str | list[str], multiline: bool = True,
                   **options: str) -> DataFrame:
    """Papers from headerless CSV: id, pub_year, title, authors, journal, abstract.

    Quoted fields may hold commas, newlines and doubled quotes; outer white space of a field
    is kept.  A malformed number becomes NULL (permissive mode); extra ``options`` are passed
    to the CSV reader.
    """
    reader = (spark.read.schema(PAPERS)
              .option("header", False)
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_nodes_csv(papers: DataFrame, path: str) -> None:
    """Write papers as headerless CSV readable by ``read_nodes_csv`` (new folder only)."""
    (papers.select("id", "pub_year", "title", "authors", "journal", "abstract").write
     .option("header", False).option("quote", '"').option("escape", '"')
     .option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))


def read_labeled_pairs(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) labelled pairs from training-set text files."""
    return PL.parse_labeled_lines(PL.read_pair_files(spark, paths))


def read_candidate_pairs(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) candidate pairs from test-set text files."""
    return PL.parse_candidate_lines(PL.read_pair_files(spark, paths))


def read_edge_list(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) edges: the first two ids of each line of training-set files."""
    return PL.parse_edge_lines(PL.read_pair_files(spark, paths))
