"""Append-only batch changelogs: how the streaming jobs store results exactly once.

Every micro-batch appends its rows to a Parquet table together with its ``batch_id``.  Rows
are never rewritten or deleted.  Spark's file commit makes each append all-or-nothing, and
the query's checkpoint records which batches are done; if a run stops after a batch was
appended but before it was recorded, the restarted query replays that batch and appends
the identical rows again under the same ``batch_id``.  Readers therefore drop exact
duplicates within a batch, which makes every batch count exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairgraph.steps import read_if_there


def append_batch(df: DataFrame, path: str, batch_id: int,
                 partition_by: Sequence[str] = ()) -> None:
    """Append the rows of one micro-batch, tagged with ``batch_id``, to the table at ``path``."""
    writer = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All logged rows with replayed copies removed, or None before the first batch."""
    df = read_if_there(spark, path)
    return None if df is None else df.distinct()


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Logged rows of batches before ``batch_id`` (what a replayed batch must not see)."""
    log = read_log(spark, path)
    return None if log is None else log.where(F.col("batch_id") < batch_id)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row of the highest batch that wrote it (without ``batch_id``)."""
    w = Window.partitionBy(*keys)
    cols = [c for c in log.columns if c != "batch_id"]
    return (log.withColumn("_last", F.max("batch_id").over(w))
               .where(F.col("batch_id") == F.col("_last")).select(*cols))
