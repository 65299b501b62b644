"""Corpus jobs: each applies one operator to the tables of a folder.

Every job takes (spark, data_dir) and returns one row for each document, page, conversation or
finding, as its docstring says.  Tables: ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text), ``conversations`` (conv_id,
turn, role, text).  The folder of tokenizer models is an argument or TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.llm import (byte_tokens, chat, decontamination, html_text, infill, jaccard, language,
                           lexical_search, licenses, line_dedup, packing, personal_data,
                           piece_tokens, quality)
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

TOKENIZER = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def model(tokenizer_dir: str | None = None) -> bytes:
    return piece_tokens.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                                TOKENIZER))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return line_dedup.without_repeats(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it there is."""
    return decontamination.contaminated(table(spark, data_dir, "documents"),
                                        table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = personal_data.find(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def count(kind: str) -> Column:
        held = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(held).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document, and whether decoding them gives its text again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    done = piece_tokens.tokenize(docs, model(tokenizer_dir), decoded="decoded")
    return done.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                       F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    judged = quality.judge(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "n_lines", "n_stop_words", "n_echo_words")])


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, and whether it is one as a whole."""
    return licenses.scan(table(spark, data_dir, "documents"), licenses.digests(spark))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    samples = language.language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.identify(F.col("text"), samples).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles and the near-duplicate component of every document."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from conversations with one row for each turn."""
    records = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    turns = chat.canonical_turns(records)
    return records.select("conv_id", chat.render(turns).alias("r")).select("conv_id", "r.*")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation."""
    done = formatted_conversations(rows)
    said = F.array_join(F.transform(chat.parse(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = done.select("conv_id", F.size(chat.parse(F.col("formatted"))).cast("long").alias("n_turns"),
                       said.alias("said"), F.char_length("formatted").cast("long").alias("chars"),
                       chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("chars").alias("formatted_chars"))


def token_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document, in pieces that fit into a training sequence."""
    ranks = piece_tokens.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                                 BYTE_RANKS))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_tokens.token_pieces(docs, ranks, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences, with its checksum."""
    pieces = token_pieces(spark, data_dir, tokenizer_dir)
    stored = write_table(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
                         fresh_dir(spark, "token-pieces"))
    return packing.pack(stored, SEQUENCE_TOKENS)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of its output and its restored text."""
    return infill.digests(table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of every benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
