"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.llm import (decontamination, jaccard, jobs, language, line_dedup, piece_tokens)
from pairgraph.llm.columns import free_name
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    found = free_name(docs, "found")
    judged = docs.withColumn(found, language.identify(F.col("text"),
                                                      language.language_samples(docs)))
    return judged.where(F.col(found)["accepted"]).select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones."""
    return line_dedup.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, jobs.table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return piece_tokens.tokenize(docs, jobs.model())


STAGES = [
    ("language", known_language),
    ("line_dedup", new_passages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_dir(spark, f"corpus-{name}"))
    return docs
