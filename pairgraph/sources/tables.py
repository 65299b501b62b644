"""Explicit schemas of the citation-network tables and a reader for a folder of them.

Every table is read with its declared schema, never inferred, so a job fails early on a
mismatched file and Parquet scans prune to the columns each job uses.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("abstract", T.StringType()),
])

LABELED_PAIRS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

CANDIDATE_PAIRS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

PAIR_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PAPER_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CITATION_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("citing", T.LongType()),
    T.StructField("cited", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "papers": PAPERS,
    "labeled_pairs": LABELED_PAIRS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "pair_lines": PAIR_LINES,
    "paper_feed": PAPER_FEED,
    "citation_events": CITATION_EVENTS,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a streaming source with its explicit schema.

    The path is given as a glob that matches only itself, so that a table stored as one file, as well as a folder that
    keeps receiving new files (also inside sub-folders, one per delivery), can be followed.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(re.sub(r".\Z", r"[\g<0>]", table_path(data_dir, name)))
