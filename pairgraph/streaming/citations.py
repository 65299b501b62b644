"""Structured Streaming over citation events: exactly-once deduplicated ingest, too-late
quarantine, and incrementally maintained daily counts, per-paper counts and the
common-neighbour feature of labelled pairs.

The stream is processed in micro-batches (``foreachBatch``).  Each batch:

1. splits rows into accepted (``ingest_time - event_time`` at most the lateness bound) and
   too late (appended to the quarantine log);
2. keeps, per event id, the earliest accepted delivery of the batch and drops event ids that
   an earlier batch already stored (an anti-join against the stored events of the same
   event dates, which prunes to a few date partitions);
3. appends the new events to the events log and the requested derived changes:
   the counts of the days that became final, per-paper count deltas (with first-seen citing
   pairs for distinct citers), and recomputed common-neighbour values of the labelled pairs
   whose endpoints gained an edge.

A day is final once the stream has reached a row delivered so late that any further event of
that day would be rejected.  Its counts are then taken from the stored events of that day alone
and written once; they never change afterwards.

All logs are append-only batch changelogs (see ``changelog``), so a restart from the
query checkpoint neither loses nor double-counts a batch, and the result does not depend
on how the input is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.operators import graph as G
from pairgraph.streaming.changelog import append_batch, latest_per_key, read_before, read_log

LATENESS = "3 days"
DERIVED = ("daily", "neighbours", "common_neighbours")


def accepted_condition(lateness: str = LATENESS):
    """True for rows that arrived at most ``lateness`` after their event time."""
    return F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}")


class CitationStore:
    """Folder layout of one citation stream's stored tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.events = self.root + "/events"
        self.quarantine = self.root + "/too_late"
        self.final_days = self.root + "/final_days"
        self.after_final = self.root + "/after_final"
        self.reached = self.root + "/reached"
        self.neighbours = self.root + "/neighbour_counts"
        self.citer_pairs = self.root + "/citer_pairs"
        self.common_neighbours = self.root + "/common_neighbours"
        self.checkpoint = self.root + "/_checkpoint"


def _first_deliveries(accepted: DataFrame) -> DataFrame:
    first = F.min(F.struct("ingest_time", "citing", "cited", "event_time")).alias("f")
    return accepted.groupBy("event_id").agg(first).select(
        "event_id", F.col("f.citing").alias("citing"), F.col("f.cited").alias("cited"),
        F.col("f.event_time").alias("event_time"), F.col("f.ingest_time").alias("ingest_time"),
        F.to_date(F.col("f.event_time")).alias("event_date"))


def _with_day(events: DataFrame, lateness: str) -> DataFrame:
    """Events with the UTC day they fall on, and when in the stream that day is final."""
    day = F.window("event_time", "1 day")
    return (events.withColumns({"window_start": day.start, "window_end": day.end})
            .withColumn("final_at", F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {lateness}"))))


def _not_final_before(micros: int, lateness: str) -> Column:
    """Limits stored events to the folders of days that were open then, and one more for time zones."""
    return F.col("event_date") >= F.to_date(
        F.timestamp_micros(F.lit(micros)) - F.expr(f"INTERVAL {lateness}") - F.expr("INTERVAL 2 DAYS"))


def _count_days(events: DataFrame) -> DataFrame:
    return events.groupBy("cited", "window_start", "window_end").agg(F.count("*").alias("citations"))


def reached(spark: SparkSession, store: CitationStore, before: int | None = None) -> int | None:
    """The latest delivery time seen (in batches before the given one), in microseconds."""
    log = read_log(spark, store.reached) if before is None else read_before(spark, store.reached, before)
    return None if log is None else log.agg(F.max("micros")).first()[0]


def _finish_days(batch: DataFrame, new: DataFrame, batch_id: int, store: CitationStore, lateness: str) -> None:
    """Write the counts of the days that became final with this batch.

    Deliveries come in order.  Should a file be delivered after its days were final all the same,
    its events go to ``after_final`` and the written counts stay.
    """
    spark = batch.sparkSession
    since = reached(spark, store, batch_id)
    now = batch.agg(F.max(F.unix_micros("ingest_time"))).first()[0]
    if now is None:
        return
    if since is not None:
        now = max(now, since)
        append_batch(_with_day(new, lateness).where(F.col("final_at") <= since).select(new.columns),
                     store.after_final, batch_id)
    events = read_log(spark, store.events).where(F.col("batch_id") <= batch_id)
    if since is not None:
        events = events.where(_not_final_before(since, lateness))
    closed = F.col("final_at") <= now
    if since is not None:
        closed &= F.col("final_at") > since
    append_batch(_count_days(_with_day(events, lateness).where(closed)), store.final_days, batch_id)
    append_batch(spark.range(1).select(F.lit(now).cast("long").alias("micros")), store.reached, batch_id)


def process_batch(batch: DataFrame, batch_id: int, store: CitationStore,
                  derived: Iterable[str] = (), labeled_pairs: DataFrame | None = None,
                  lateness: str = LATENESS) -> None:
    """Apply one micro-batch of raw citation events to the store."""
    spark = batch.sparkSession
    derived = set(derived)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    ok = accepted_condition(lateness)
    append_batch(batch.where(~ok), store.quarantine, batch_id)

    first = _first_deliveries(batch.where(ok)).persist(StorageLevel.MEMORY_AND_DISK)
    low = first.agg(F.min("event_date")).first()[0]
    prior = read_before(spark, store.events, batch_id)
    new = first
    if prior is not None and low is not None:
        seen = prior.where(F.col("event_date") >= F.lit(low)).select("event_id", "event_date")
        new = first.join(seen, ["event_id", "event_date"], "left_anti")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    append_batch(new, store.events, batch_id, partition_by=["event_date"])

    if "daily" in derived:
        _finish_days(batch, new, batch_id, store, lateness)

    if "neighbours" in derived:
        pairs = new.select("cited", "citing").distinct()
        seen_pairs = read_before(spark, store.citer_pairs, batch_id)
        if seen_pairs is not None:
            pairs = pairs.join(seen_pairs.select("cited", "citing"), ["cited", "citing"],
                               "left_anti")
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
        append_batch(pairs, store.citer_pairs, batch_id)
        zero = F.lit(0).cast("bigint")
        cited_by = new.groupBy(F.col("cited").alias("paper_id")).agg(
            F.count(F.lit(1)).alias("cited_by")).select("paper_id", "cited_by",
                                                         zero.alias("cites"), zero.alias("citers"))
        cites = new.groupBy(F.col("citing").alias("paper_id")).agg(
            F.count(F.lit(1)).alias("cites")).select("paper_id", zero.alias("cited_by"), "cites",
                                                      zero.alias("citers"))
        citers = pairs.groupBy(F.col("cited").alias("paper_id")).agg(
            F.count(F.lit(1)).alias("citers")).select("paper_id", zero.alias("cited_by"),
                                                       zero.alias("cites"), "citers")
        append_batch(cited_by.unionByName(cites).unionByName(citers), store.neighbours, batch_id)
        pairs.unpersist()

    if "common_neighbours" in derived and labeled_pairs is not None:
        touched = new.select(F.col("citing").alias("v")) \
            .unionByName(new.select(F.col("cited").alias("v"))).distinct()
        targets = labeled_pairs.select("src", "dst").distinct()
        affected = (targets.join(touched.withColumnRenamed("v", "src"), "src", "left_semi")
                    .unionByName(targets.join(touched.withColumnRenamed("v", "dst"), "dst",
                                              "left_semi"))
                    .distinct())
        events = read_log(spark, store.events).where(F.col("batch_id") <= batch_id)
        edges = events.select(F.col("citing").alias("src"), F.col("cited").alias("dst"),
                              "event_id").dropDuplicates(["event_id"]).select("src", "dst")
        values = G.neighbour_overlap(affected, G.neighbour_counts(edges), "bag")
        append_batch(values, store.common_neighbours, batch_id)

    for df in (new, first, batch):
        df.unpersist()


def run(stream: DataFrame, store: CitationStore, derived: Iterable[str] = (),
        labeled_pairs: DataFrame | None = None, lateness: str = LATENESS) -> None:
    """Process everything available on ``stream`` and stop; resumes from the checkpoint."""
    derived = tuple(derived)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, store, derived,
                                                         labeled_pairs, lateness))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# -- reading the stored results -----------------------------------------------------------

def stored_events(spark: SparkSession, store: CitationStore) -> DataFrame:
    """One row per accepted event id: endpoints, event time and earliest accepted ingest."""
    log = read_log(spark, store.events)
    first = F.min(F.struct("ingest_time", "citing", "cited", "event_time")).alias("f")
    return log.groupBy("event_id").agg(first).select(
        "event_id", F.col("f.citing").alias("citing"), F.col("f.cited").alias("cited"),
        F.col("f.event_time").alias("event_time"), F.col("f.ingest_time").alias("ingest_time"))


def stored_daily_counts(spark: SparkSession, store: CitationStore, lateness: str = LATENESS) -> DataFrame:
    """(cited, window_start, window_end, citations, final): distinct accepted events per UTC day.

    Final days are as written; those still open are counted from their stored events.
    """
    until = reached(spark, store)
    events = read_log(spark, store.events)
    if until is None:
        return _count_days(_with_day(events, lateness)).withColumn("final", F.lit(False))
    still_open = _count_days(_with_day(events.where(_not_final_before(until, lateness)), lateness).where(F.col("final_at") > until))
    return (read_log(spark, store.final_days).drop("batch_id").withColumn("final", F.lit(True))
            .unionByName(still_open.withColumn("final", F.lit(False))))


def stored_neighbour_counts(spark: SparkSession, store: CitationStore) -> DataFrame:
    """(paper_id, cited_by, cites, distinct_citers) over the accepted events."""
    log = read_log(spark, store.neighbours)
    return log.groupBy("paper_id").agg(
        F.sum("cited_by").alias("cited_by"), F.sum("cites").alias("cites"),
        F.sum("citers").alias("distinct_citers"))


def stored_common_neighbours(spark: SparkSession, store: CitationStore,
                             labeled_pairs: DataFrame) -> DataFrame:
    """Current common-neighbour value of every distinct labelled (src, dst); 0 if never set."""
    targets = labeled_pairs.select("src", "dst").distinct()
    log = read_log(spark, store.common_neighbours)
    if log is None:
        return targets.withColumn("common_neighbours", F.lit(0).cast("bigint"))
    latest = latest_per_key(log, ["src", "dst"])
    return targets.join(latest, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("common_neighbours", F.lit(0).cast("bigint"))
        .alias("common_neighbours"))
