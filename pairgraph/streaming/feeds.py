"""Structured Streaming jobs for delivered files: the paper feed and raw pair-file lines.

Both parse each micro-batch with the batch parsers (``pairgraph.sources``) and append rejected
rows to a quarantine:

* paper feed: each batch is merged into the stored papers table, which keeps when each version
  arrived.  The latest ``arrived_at`` wins (ties: highest ``seq``), whatever batch it came in, so
  replays, duplicates and late arrivals of older versions change nothing.  A batch writes a new
  version of the table and notes it as finished, so readers never see half of one.  That rewrites
  the table once a batch: let batches be large.
* pair lines: each (file, line_no) is parsed into at most one row, kept once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.sources.pair_lines import parse_pair_lines
from pairgraph.sources.paper_csv import PAPER_FIELDS, latest_versions, parse_paper_records
from pairgraph.steps import finish, finished
from pairgraph.streaming.changelog import append_batch, read_log

VERSION_COLUMNS = [*PAPER_FIELDS, "arrived_at", "seq"]


class FeedStore:
    """Folder layout of one stream's stored tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.training = self.root + "/training_pairs"
        self.test = self.root + "/test_pairs"
        self.quarantine = self.root + "/quarantine"
        self.checkpoint = self.root + "/_checkpoint"


def _run(stream: DataFrame, store: FeedStore, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def merge_versions(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest version of each paper among both tables; rows that never arrived are the oldest."""
    new = arrived.select([F.col(c).alias(f"new_{c}") for c in VERSION_COLUMNS])
    both = current.join(new, F.col("id") == F.col("new_id"), "full")
    newer = F.col("new_id").isNotNull() & (F.col("id").isNull() | F.col("arrived_at").isNull() | (
        F.struct("new_arrived_at", "new_seq") > F.struct("arrived_at", "seq")))
    return both.select([F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in VERSION_COLUMNS])


def run_paper_feed(stream: DataFrame, store: FeedStore, papers: DataFrame) -> None:
    """Merge feed records into the stored papers table as they arrive; it starts as ``papers``."""
    first = papers.select(*PAPER_FIELDS).withColumns(
        {"arrived_at": F.lit(None).cast("timestamp"), "seq": F.lit(None).cast("long")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid, bad = parse_paper_records(batch)
        append_batch(bad, store.quarantine, batch_id)
        stored = finished(batch.sparkSession, store.root, "papers")
        finish(merge_versions(stored[1] if stored else first, latest_versions(valid)), store.root, "papers", batch_id)
        batch.unpersist()
    _run(stream, store, handle)


def stored_papers(spark: SparkSession, store: FeedStore, papers: DataFrame) -> DataFrame:
    """The papers table as of the last finished batch, or ``papers`` before the first."""
    stored = finished(spark, store.root, "papers")
    return (stored[1] if stored else papers).select(*PAPER_FIELDS)


def run_pair_lines(stream: DataFrame, store: FeedStore) -> None:
    """Parse training and test lines as they arrive into pair tables and a quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid, bad = parse_pair_lines(batch)
        valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
        append_batch(valid.where(F.col("kind") == "training").drop("kind"), store.training,
                     batch_id)
        append_batch(valid.where(F.col("kind") == "test").drop("kind", "label"), store.test,
                     batch_id)
        append_batch(bad, store.quarantine, batch_id)
        valid.unpersist()
        batch.unpersist()
    _run(stream, store, handle)


def stored_pair_lines(spark: SparkSession, store: FeedStore) -> DataFrame:
    """(file, line_no, kind, src, dst, label): one row per valid delivered line."""
    parts = []
    train = read_log(spark, store.training)
    if train is not None:
        parts.append(train.drop("batch_id").dropDuplicates(["file", "line_no"])
                     .select("file", "line_no", F.lit("training").alias("kind"), "src", "dst",
                             "label"))
    test = read_log(spark, store.test)
    if test is not None:
        parts.append(test.drop("batch_id").dropDuplicates(["file", "line_no"])
                     .select("file", "line_no", F.lit("test").alias("kind"), "src", "dst",
                             F.lit(None).cast("int").alias("label")))
    if not parts:
        return spark.createDataFrame(
            [], "file string, line_no bigint, kind string, src bigint, dst bigint, label int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
