"""The documents that rank highest for each query text, by an integer form of BM25.

Documents are kept as vectors over the terms of the queries.  Tasks index them in shards of
bounded size.  In a shard, the posting list of a term is clustered by the similarity of its
documents, and each block of a list has a summary: the highest weight that any of its documents
has in each coordinate, a term or a few terms that share one.  A query's product with a summary is
at least the score of every document in the block, so a block is skipped only if that bound is
below the query's tenth best score so far.
Lists whose terms can't lift a document to that score are not read at all.  Results are exact.

Scores: a term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for N documents with terms,
df of them holding this one.  A document with n terms where this one occurs tf times adds
``weight * (10**9 tf div (1000 tf + 8 m))`` with ``m = 25 + 75 n N div L``, L being the number of
terms of all documents.  Repeated terms of a query add it again.

Defined results: terms are runs of digits, letters A-Z in any case and characters outside ASCII;
null and empty texts have none, and queries without a scored document have no rows; equal scores
rank by key, null keys last; repeated documents and queries each count for themselves.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pairgraph.llm.decontamination import item_passes
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

#: Postings of one shard; a document with more makes a shard of its own.
SHARD_POSTINGS = 400_000
#: Documents of a posting list for each of its blocks, on average.
BLOCK_DOCS = 8
#: Coordinates of a summary.
COORDINATES = 512
#: Numbers in the sketches that documents are compared by.
SKETCH = 16
#: Documents scored in full to get first thresholds.
FIRST_DOCS = 256
#: Summaries are single-precision numbers; bounds are raised by more than their error.
ROUNDING = 1.0001

#: Bytes of terms in lower case; all others become spaces.  UTF-8 writes the rest above 127.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Queries:
    """Query texts as counts of numbered terms."""

    def __init__(self, rows: list[tuple]):
        """``rows``: (id, text) and anything more."""
        self.ids = [row[0] for row in rows]
        counts = [Counter(terms_of(row[1])) for row in rows]
        self.numbers = {t: n for n, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.numbers[t] for t in c], np.int64) for c in counts]
        self.counts = [np.array(list(c.values()), np.int64) for c in counts]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """Some documents, their posting lists and, once asked for, the blocks of a list."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int):
        """``sizes``: terms of each document (at least one); then all terms and their weights."""
        self.sizes, self.terms, self.weights = sizes, terms, weights
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        self.most[held] = np.maximum.reduceat(weights[order], self.lists[held])
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (vocabulary, SKETCH))
        sketch = np.add.reduceat(signs[terms] * weights[:, None].astype(np.float32), self.starts)
        self.sketch = sketch / (np.linalg.norm(sketch, axis=1, keepdims=True) + 1)
        self.highest = np.zeros((len(sizes), COORDINATES), np.float32)
        np.maximum.at(self.highest, (np.repeat(np.arange(len(sizes)), sizes), terms % COORDINATES),
                      weights.astype(np.float32))
        self.known: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a posting list by block, the size of each block, and its summary."""
        if term not in self.known:
            docs = self.holders[self.lists[term]:self.lists[term + 1]]
            block = np.argmax(self.sketch[docs] @ self.sketch[docs[::BLOCK_DOCS]].T, axis=1)
            docs = docs[np.argsort(block, kind="stable")]
            sizes = np.bincount(block)
            sizes = sizes[sizes > 0]
            summaries = np.maximum.reduceat(self.highest[docs], np.cumsum(sizes) - sizes, axis=0)
            self.known[term] = docs, sizes, summaries
        return self.known[term]

    def candidates(self, terms: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
        """The documents of all blocks whose bound reaches the score ``least``."""
        most = self.most[terms] * counts
        order = np.argsort(most)
        leading = terms[order][(np.cumsum(most[order]) >= least) & (most[order] > 0)]
        wanted = np.bincount(terms % COORDINATES, counts, COORDINATES).astype(np.float32)
        opened = np.zeros(len(self.sizes), bool)
        for term in leading.tolist():
            docs, sizes, summaries = self.blocks(term)
            opened[docs[np.repeat(summaries @ wanted * ROUNDING >= least, sizes)]] = True
        return np.flatnonzero(opened)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of ``docs`` for a query with ``wanted`` times each term."""
        if not len(docs):
            return np.zeros(0, np.int64)
        sizes = self.sizes[docs]
        at = gather(self.starts[docs], sizes)
        return np.add.reduceat(self.weights[at] * wanted[self.terms[at]], np.cumsum(sizes) - sizes)


class Search:
    """The best documents so far for every query, over one shard after the other."""

    def __init__(self, queries: Queries, most: int, key_type: pa.DataType):
        self.queries, self.most = queries, most
        self.least = np.ones(len(queries.ids), np.int64)
        self.schema = pa.schema([("query", pa.int64()), ("key", key_type), ("score", pa.int64())])
        self.best = self.schema.empty_table()

    def add(self, keys: pa.Array, shard: Shard) -> None:
        """Take in the documents of a shard."""
        found = [self.best]
        wanted = np.zeros(len(shard.most), np.int64)
        first = np.arange(min(FIRST_DOCS, len(keys)))
        for n, (terms, counts) in enumerate(zip(self.queries.terms, self.queries.counts)):
            wanted[terms] = counts
            least = self.least[n]
            if least == 1 and len(first) >= self.most:
                least = max(1, np.partition(shard.scores(first, wanted), -self.most)[-self.most])
            docs = shard.candidates(terms, counts, least)
            scores = shard.scores(docs, wanted)
            docs, scores = docs[scores >= least], scores[scores >= least]
            found.append(pa.table([np.full(len(docs), n), keys.take(pa.array(docs)), scores],
                                  schema=self.schema))
            wanted[terms] = 0
        every = pa.concat_tables(found).sort_by([("query", "ascending"), ("score", "descending"),
                                                 ("key", "ascending")])
        query = every["query"].to_numpy()
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = every.filter(pa.array(rank < self.most)).combine_chunks()
        last = np.flatnonzero(rank == self.most - 1)
        self.least[query[last]] = every["score"].to_numpy()[last]


def vectors(docs: DataFrame, queries, key: str, text: str) -> DataFrame:
    """(key, n, terms, counts): each document's number of terms, and its counts of query terms."""
    key_type = to_arrow_type(docs.schema[key].dataType)
    ints = pa.list_(pa.int32())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = queries.value.numbers
        for batch in batches:
            sizes, terms, counts = [], [], []
            for t in batch.column(1):
                words = terms_of(t.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(list(held.keys()))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, ints),
                 pa.array(counts, ints)], ["key", "n", "terms", "counts"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, n long, terms array<int>, counts array<int>"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, schema)


def best_of_tasks(held: DataFrame, queries, most: int) -> DataFrame:
    """(query, key, score): the best documents of each task for every query."""
    facts = held.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    docs, all_terms = facts[0], facts[1] or 0
    rows = held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(queries.value.numbers), np.int64)
    for term, df in rows:
        weight[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))
    key_type = to_arrow_type(held.schema["key"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(queries.value, most, key_type)
        for some in shards(batches):
            counts = some["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            terms = some["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            sizes = np.array([len(t) for t in some["terms"]], np.int64)
            # Python's integers, since 75 n N can pass 64 bits.
            length = np.array([25 + 75 * n * docs // all_terms for n in some["n"].to_pylist()], np.int64)
            weights = weight[terms] * (10**9 * counts // (1000 * counts + 8 * np.repeat(length, sizes)))
            best.add(some["key"].combine_chunks(), Shard(sizes, terms, weights, len(weight)))
        yield from best.best.to_batches()

    schema = f"query long, key {held.schema['key'].dataType.simpleString()}, score long"
    return held.where(F.size("terms") > 0).mapInArrow(search, schema)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of at most ``SHARD_POSTINGS`` terms."""
    some, size = [], 0
    for batch in batches:
        ends = np.cumsum([len(t) for t in batch.column("terms")])
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SHARD_POSTINGS - size, "right")))
            some.append(batch.slice(at, end - at))
            size += int(ends[end - 1] - before)
            if end < len(ends):
                yield pa.Table.from_batches(some)
                some, size = [], 0
            at = end
    if some:
        yield pa.Table.from_batches(some)


def search(docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text",
           item: str = "item_id", question: str = "text") -> DataFrame:
    """(item, rank, key, score) of the ``most`` best documents for each row of ``items``.

    Queries go to the executors in passes of bounded size; each pass reads all documents.
    """
    spark = docs.sparkSession
    item_type = items.schema[item].dataType
    found = None
    for number, rows in enumerate(item_passes(items, item, question, None)):
        queries = spark.sparkContext.broadcast(Queries(rows))
        held = write_table(vectors(docs, queries, key, text), fresh_dir(spark, "term-vectors"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = (best_of_tasks(held, queries, most).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= most))
        ids = spark.createDataFrame(list(enumerate(queries.value.ids)), f"query long, item {item_type.simpleString()}")
        part = ranked.join(ids, "query").select(F.col("item").alias(item), "rank",
                                                F.col("key").alias(key), "score")
        found = part if found is None else found.unionAll(part)
    return found
