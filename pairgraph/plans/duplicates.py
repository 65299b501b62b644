"""The job that gives the records of one paper one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairgraph.operators.duplicates import resolve_papers, with_paper_ids
from pairgraph.plans.common import output_dir, tables, write_table


def duplicate_papers(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                     output: str | None = None) -> DataFrame:
    """(record_id, paper_id) of every record, so that a paper's links aren't split between its records.

    ``records`` are the papers table unless given.  Stores the result under ``output``, and the
    labelled pairs with their ids replaced.
    """
    papers, pairs = tables(spark, data_dir, "papers", "labeled_pairs")
    out = output_dir(spark, "duplicate_papers", output)
    found = write_table(resolve_papers(papers if records is None else records), out + "/paper_ids")
    write_table(with_paper_ids(pairs, found), out + "/labeled_pairs")
    return found
