"""Streaming jobs give the same result for any batch cut and after a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairgraph.plans import streams
from pairgraph.streaming.citations import CitationStore, process_batch, stored_daily_counts

TABLES = ["papers", "labeled_pairs", "candidate_pairs", "stop_words"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_table(spark, src_dir, dst_dir, name, order, parts):
    """Copy a table into ``parts`` files in delivery order, written one after another."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(*order)))
    for k in range(1, parts + 1):
        (ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write
         .mode("errorifexists").parquet(f"{dst_dir}/{name}.parquet/part{k:03d}"))
    return [f"{dst_dir}/{name}.parquet/part{k:03d}" for k in range(1, parts + 1)]


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory):
    """sf0.01 with the stream tables cut into five delivery files each."""
    src = f"{data_root}/sf0.01"
    dst = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    _split_table(spark, src, dst, "citation_events", ["ingest_time", "event_id"], 5)
    _split_table(spark, src, dst, "paper_feed", ["seq"], 5)
    _split_table(spark, src, dst, "pair_lines", ["file", "line_no"], 5)
    return dst


JOBS = ["citation_stream_ingest", "citation_stream_daily_counts",
        "citation_stream_neighbour_counts", "citation_stream_common_neighbours",
        "paper_feed_stream_upsert", "pair_lines_stream_ingest"]


@pytest.mark.parametrize("name", JOBS)
def test_batch_cut_does_not_matter(spark, data_root, split_dir, name):
    job = getattr(streams, name)
    whole = _rows(job(spark, f"{data_root}/sf0.01"))
    one_file_per_batch = _rows(job(spark, split_dir, max_files_per_trigger=1))
    assert whole == one_file_per_batch


def test_restart_resumes_without_loss_or_duplicates(spark, data_root, split_dir, tmp_path):
    """Stop after part of the delivery, restart on the rest with the same output folder."""
    full_dir = f"{data_root}/sf0.01"
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for t in TABLES:
        os.symlink(f"{split_dir}/{t}.parquet", f"{partial}/{t}.parquet")
    os.makedirs(f"{partial}/citation_events.parquet")
    for k in (1, 2):
        os.symlink(f"{split_dir}/citation_events.parquet/part{k:03d}",
                   f"{partial}/citation_events.parquet/part{k:03d}")
    out = str(tmp_path / "out")
    streams.citation_stream_neighbour_counts(spark, partial, output=out, max_files_per_trigger=1)
    for k in (3, 4, 5):
        os.symlink(f"{split_dir}/citation_events.parquet/part{k:03d}",
                   f"{partial}/citation_events.parquet/part{k:03d}")
    resumed = _rows(streams.citation_stream_neighbour_counts(spark, partial, output=out,
                                                             max_files_per_trigger=1))
    assert resumed == _rows(streams.citation_stream_neighbour_counts(spark, full_dir))
    again = _rows(streams.citation_stream_neighbour_counts(spark, partial, output=out))
    assert again == resumed


def _events(spark, rows, path):
    """A delivery of events given as (id, hour of the event, hour of the delivery)."""
    hour = "timestamp_seconds(1767225600 + 3600 * {})"  # from 2026-01-01 on
    spark.createDataFrame(rows, "event_id long, event long, ingest long").selectExpr(
        "event_id", "event_id + 100 AS citing", "7L AS cited", f"{hour.format('event')} AS event_time",
        f"{hour.format('ingest')} AS ingest_time").coalesce(1).write.parquet(path)


def test_each_day_is_written_once_when_final(spark, tmp_path):
    table, out = str(tmp_path / "in/citation_events.parquet"), str(tmp_path / "out")
    store = CitationStore(out)

    def deliver(name, rows):
        _events(spark, rows, f"{table}/{name}")
        found = streams.citation_stream_daily_counts(spark, str(tmp_path / "in"), output=out)
        written = spark.read.parquet(store.final_days).orderBy("window_start").collect()
        return [r["citations"] for r in found.orderBy("window_start").collect()], [r["citations"] for r in written]

    # The first day ends at hour 24 and is final at hour 96.
    assert deliver("a", [(1, 1, 2), (2, 23, 24), (3, 30, 31)]) == ([2, 1], [])
    assert deliver("b", [(1, 1, 40), (4, 23, 95)]) == ([3, 1], [])
    assert deliver("c", [(5, 95, 96), (6, 20, 96)]) == ([3, 1, 1], [3])
    # Delivered against the order of the stream: kept apart, and the final day stays.
    assert deliver("d", [(7, 22, 90), (8, 47, 119)]) == ([3, 2, 1], [3])
    assert [r["event_id"] for r in spark.read.parquet(store.after_final).collect()] == [7]
    assert deliver("e", [(9, 300, 300)]) == ([3, 2, 1, 1], [3, 2, 1])
    assert streams.citation_stream_daily_counts(spark, str(tmp_path / "in"), output=out).count() == 4


def test_replayed_batch_writes_the_same_days(spark, tmp_path):
    _events(spark, [(1, 1, 2), (2, 200, 200)], str(tmp_path / "events"))
    store, batch = CitationStore(str(tmp_path / "out")), spark.read.parquet(str(tmp_path / "events"))
    for _ in range(2):
        process_batch(batch, 0, store, ("daily",))
    assert sorted((r["citations"], r["final"]) for r in stored_daily_counts(spark, store).collect()) == [
        (1, False), (1, True)]
