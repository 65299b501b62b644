"""Benchmark items that leaked into training text.

Every document queries a BM25 index of the benchmark items.  Items are indexed in blocks, and
each term keeps its highest weight in each block.  As in block-max WAND, the sum of those maxima
over a document's terms bounds the score of every item in a block, so blocks that cannot reach
the threshold are skipped and only the others are scored.  An item is a hit if the document holds
``MIN_OVERLAP`` of its word sequences, for question and answer apart.  So only few of its words can
be missing; the threshold is the item's own score without the heaviest so many.  Scores thus only
save work: no hit depends on them, nor on the other items in the index.

Defined results: words are runs of letters and digits in lower case; items and documents without
words match nothing; repeated items and documents are all reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pairgraph.llm.columns import free_name

MIN_OVERLAP = 0.8
#: Words of each compared sequence; an item with fewer words is compared as a whole.
SEQUENCE = 5
ITEMS_PER_BLOCK = 16
#: Characters of items in one pass over the documents; more items take more passes.
PASS_CHARS = 32_000_000
K1, B = 1.2, 0.75

WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sequences(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SEQUENCE]) for i in range(max(1, len(words) - SEQUENCE + 1))}


def missing_words(part: list[str], held: set[tuple[str, ...]]) -> int:
    """How many different words a text can lack that holds ``MIN_OVERLAP`` of the sequences."""
    lacking = int(len(held) * (1 - MIN_OVERLAP) + 1e-9)
    # Each missing word takes a sequence with it; where sequences repeat, the last words may not.
    repeats = len(held) < len(part) - SEQUENCE + 1
    return lacking + (SEQUENCE - 1 if lacking and repeats else 0)


class Postings:
    """For each term, numbers (of items or blocks) and a weight for each, in flat arrays."""

    def __init__(self, numbers: list[np.ndarray], weights: list[np.ndarray]):
        self.size = np.array([len(n) for n in numbers], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.numbers = np.concatenate([*numbers, np.zeros(0, np.int64)])
        self.weights = np.concatenate([*weights, np.zeros(0)])

    def of(self, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and weights of all the terms, one after the other."""
        size = self.size[terms]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.start[terms] - ends + size, size)
        return self.numbers[at], self.weights[at]


class ItemIndex:
    """BM25 weights of benchmark items, with the highest weight of each term in each block."""

    def __init__(self, items: list[tuple]):
        """``items``: (id, question, answer); the answer may be None."""
        split = [(i, words_of(q), words_of(a)) for i, q, a in items]
        # Items of similar length and start share blocks, which keeps the bounds tight.
        split = sorted((x for x in split if x[1] or x[2]), key=lambda x: len(x[1]) + len(x[2]))
        self.ids = [i for i, _, _ in split]
        self.parts = [[sequences(part) for part in (q, a) if part] for _, q, a in split]
        missing = np.array([sum(missing_words(part, sequences(part)) for part in (q, a) if part)
                            for _, q, a in split], np.int64)
        texts = [q + a for _, q, a in split]
        mean = sum(map(len, texts)) / max(1, len(texts))
        found: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for n, words in enumerate(texts):
            for w in words:
                found[w][n] += 1
        self.blocks = -(-len(texts) // ITEMS_PER_BLOCK)
        self.terms: dict[str, int] = {w: t for t, w in enumerate(found)}
        items, weights, in_blocks, maxima = [], [], [], []
        for hits in found.values():
            n = np.fromiter(hits, np.int64, len(hits))
            tf = np.fromiter(hits.values(), float, len(hits))
            idf = np.log(1 + (len(texts) - len(n) + 0.5) / (len(n) + 0.5))
            length = np.array([len(texts[i]) for i in n])
            weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean))
            blocks, first = np.unique(n // ITEMS_PER_BLOCK, return_index=True)
            items.append(n)
            weights.append(weight)
            in_blocks.append(blocks)
            maxima.append(np.maximum.reduceat(weight, first))
        self.postings = Postings(items, weights)
        self.bounds = Postings(in_blocks, maxima)
        number, weight = self.postings.numbers.astype(np.int64), self.postings.weights
        order = np.lexsort((-weight, number))
        number, weight = number[order], weight[order]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        sure = rank >= missing[number]
        self.needed = np.bincount(number[sure], weight[sure], len(texts))
        starts = np.arange(0, len(texts), ITEMS_PER_BLOCK)
        self.block_needed = np.minimum.reduceat(self.needed, starts) if len(texts) else self.needed

    def retrieve(self, terms: list[int]) -> list[int]:
        """Every item whose score for a document with these terms reaches its threshold."""
        blocks, maxima = self.bounds.of(terms)
        opened = np.bincount(blocks, maxima, self.blocks) >= self.block_needed - 1e-9
        if not opened.any():
            return []
        items, weights = self.postings.of(terms)
        within = opened[items // ITEMS_PER_BLOCK]
        score = np.bincount(items[within], weights[within], len(self.ids))
        return np.flatnonzero(score >= self.needed - 1e-9).tolist()

    def search(self, text: str | None) -> Iterator[tuple]:
        """(item id, overlap) of each item that the text holds."""
        words = words_of(text)
        terms = [self.terms[w] for w in set(words) & self.terms.keys()]
        hits = self.retrieve(terms) if terms else []
        if not hits:
            return
        held = sequences(words)
        short = " " + " ".join(words) + " "
        for n in hits:
            shares = [sum(s in held if len(s) == SEQUENCE else f" {' '.join(s)} " in short
                          for s in part) / len(part) for part in self.parts[n]]
            if min(shares) >= MIN_OVERLAP:
                yield self.ids[n], min(shares)


def item_passes(items: DataFrame, item: str, question: str, answer: str | None) -> Iterator[list]:
    """The items in lists of at most ``PASS_CHARS`` characters (one item may be longer)."""
    rows = items.select(item, question, F.col(answer) if answer else F.lit(None))
    some, size = [], 0
    for row in rows.toLocalIterator():
        length = len(row[1] or "") + len(row[2] or "")
        if some and size + length > PASS_CHARS:
            yield some
            some, size = [], 0
        some.append(tuple(row))
        size += length
    yield some


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", question: str = "text",
                 answer: str | None = None) -> DataFrame:
    """One row (key, item, overlap) for each benchmark item that a document holds.

    Items are sent to the executors in passes of bounded size; each pass reads all documents.
    """
    schema = (f"key {docs.schema[key].dataType.simpleString()}, "
              f"item {items.schema[item].dataType.simpleString()}, overlap double")
    item_type = to_arrow_type(items.schema[item].dataType)
    found = None
    for some in item_passes(items, item, question, answer):
        shared = docs.sparkSession.sparkContext.broadcast(some)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                hits = [(k.as_py(), *hit) for k, t in zip(batch.column(0), batch.column(1))
                        for hit in index.search(t.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[0] for h in hits], batch.column(0).type),
                     pa.array([h[1] for h in hits], item_type),
                     pa.array([h[2] for h in hits], pa.float64())], ["key", "item", "overlap"])

        part = docs.select(key, text).mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "overlap")


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    A null key can't be looked up; such rows are judged by an own key made from their text.
    """
    row = free_name(docs, "row")
    marked = docs.withColumn(row, F.coalesce(F.col(key).cast("string"),
                                             F.concat(F.lit("text:"), F.xxhash64(text))))
    leaks = contaminated(marked.select(row, F.col(text).alias("text")), items, row)
    return marked.join(leaks.select(row).distinct(), row, "left_anti").select(docs.columns)
