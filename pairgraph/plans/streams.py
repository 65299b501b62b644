"""Streaming jobs over a folder of citation tables, run to completion of the available input.

Each job follows its source table as a stream (``max_files_per_trigger`` bounds a micro-
batch when the table is a folder of files), processes everything available, stops, and
returns the stored result.  Passing the same ``output`` again resumes from the saved
progress: batches already applied are not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairgraph.plans.common import output_dir, tables
from pairgraph.sources.tables import stream_table
from pairgraph.streaming import citations as CS
from pairgraph.streaming import feeds as FS


def _citations(spark, data_dir, job, output, derived, max_files, with_pairs=False):
    store = CS.CitationStore(output_dir(spark, job, output))
    pairs = tables(spark, data_dir, "labeled_pairs")[0] if with_pairs else None
    CS.run(stream_table(spark, data_dir, "citation_events", max_files), store, derived, pairs)
    return store, pairs


def citation_stream_ingest(spark: SparkSession, data_dir: str, output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated accepted citation events; too-late rows quarantined."""
    store, _ = _citations(spark, data_dir, "citation_stream_ingest", output, (),
                          max_files_per_trigger)
    return CS.stored_events(spark, store)


def citation_stream_daily_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct accepted citations received per paper per UTC day; each day is stored once, when final."""
    store, _ = _citations(spark, data_dir, "citation_stream_daily_counts", output, ("daily",),
                          max_files_per_trigger)
    return CS.stored_daily_counts(spark, store).drop("final")


def citation_stream_neighbour_counts(spark: SparkSession, data_dir: str,
                                     output: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per paper: accepted citations received and made, and distinct citing papers."""
    store, _ = _citations(spark, data_dir, "citation_stream_neighbour_counts", output,
                          ("neighbours",), max_files_per_trigger)
    return CS.stored_neighbour_counts(spark, store)


def citation_stream_common_neighbours(spark: SparkSession, data_dir: str,
                                      output: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Common neighbours of every labelled pair in the streamed citation graph."""
    store, pairs = _citations(spark, data_dir, "citation_stream_common_neighbours", output,
                              ("common_neighbours",), max_files_per_trigger, with_pairs=True)
    return CS.stored_common_neighbours(spark, store, pairs)


def paper_feed_stream_upsert(spark: SparkSession, data_dir: str, output: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The papers table with the streamed feed applied (latest version per id), stored after each batch."""
    store = FS.FeedStore(output_dir(spark, "paper_feed_stream_upsert", output))
    papers, = tables(spark, data_dir, "papers")
    FS.run_paper_feed(stream_table(spark, data_dir, "paper_feed", max_files_per_trigger), store, papers)
    return FS.stored_papers(spark, store, papers)


def pair_lines_stream_ingest(spark: SparkSession, data_dir: str, output: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid delivered pair lines as training and test pairs; bad lines quarantined."""
    store = FS.FeedStore(output_dir(spark, "pair_lines_stream_ingest", output))
    FS.run_pair_lines(stream_table(spark, data_dir, "pair_lines", max_files_per_trigger), store)
    return FS.stored_pair_lines(spark, store)
