"""Shared helpers of the runnable jobs: table loading, output folders and writing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pairgraph.functions.text import stop_word_list
from pairgraph.session import fresh_dir
from pairgraph.sources.tables import read_table

log = logging.getLogger("pairgraph")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables of ``data_dir`` with their explicit schemas."""
    return [read_table(spark, data_dir, n) for n in names]


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list of ``data_dir`` (a small, size-checked table)."""
    return stop_word_list(read_table(spark, data_dir, "stop_words"))


def output_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """The folder a job writes to: the one given, or a new one under the work root."""
    return given.rstrip("/") if given else fresh_dir(spark, job)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back from it.

    An existing ``path`` is an error: jobs never replace data they did not make.

    Returning the written table (instead of ``df``) cuts the lineage, so later actions on the
    result read the stored rows rather than recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
