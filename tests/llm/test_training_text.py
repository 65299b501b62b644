"""Packing, fill-in-the-middle and ranked search, against direct computations on made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairgraph.llm import byte_tokens, infill, lexical_search, packing, piece_tokens

SCHEMA = "doc_id long, text string, n int, piece string, offset string, _part long, key string, number int"
WORDS = [f"w{i}" for i in range(40)]
LONG = " ".join(f"word{i % 997}, É{i}" for i in range(20_000))


def table(spark, texts):
    """Documents whose further columns clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", "y", 2, "z", 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_token_pieces_equal_the_tokenizer_library(spark, ranks):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(1, "It's one\n\n  text, 123 élan."), (2, ""), (3, None), (4, LONG), (5, " \n" * 30_000 + "end"),
             (6, "a" * 50_000), (7, "end" + "\t" * 20_000), (8, "made up <|endoftext|> mark"), (9, "\x1c\x85 x")]
    rows = byte_tokens.token_pieces(table(spark, texts), ranks, 100).collect()
    for key, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids + [byte_tokens.END]
        found = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["tokens"] for r in found), "<u4").tolist() == ids
        assert [r["length"] for r in found[1:]] == [100] * (len(found) - 1) and found[0]["length"] <= 100
        assert [r["start"] for r in found] == np.cumsum([0] + [r["length"] for r in found])[:-1].tolist()


def sequence_rows(packed):
    found = {}
    for r in packed.where("sequence_id is not null").collect():
        found.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    return [sorted(f) for f in found.values()]


@pytest.mark.parametrize("seed, most", [(1, 100), (2, 40), (3, 9)])
def test_packing_leaves_no_gaps_and_few_sequences(spark, monkeypatch, seed, most):
    monkeypatch.setattr(packing, "PART_ROWS", 100)
    rng = random.Random(seed)
    sizes = [rng.choice([rng.randint(1, most), 7]) for _ in range(1000)]
    pieces = spark.createDataFrame([(i // 2, n, 0) for i, n in enumerate(sizes)], "id long, length long, _rank int")
    found = sequence_rows(packing.pack(pieces, 100))
    assert sorted(n for f in found for _, n in f) == sorted(sizes)
    for pieces_in in found:
        ends = np.cumsum([n for _, n in pieces_in])
        assert [o for o, _ in pieces_in] == [0, *ends[:-1]] and ends[-1] <= 100
    # Best fit, one piece after the other from long to short, as plain code.
    rooms = []
    for n in sorted(sizes, reverse=True):
        fit = [r for r in rooms if r >= n]
        if fit:
            rooms.remove(min(fit))
        rooms.append(min(fit, default=100) - n)
    assert len(found) <= len(rooms)


def test_packing_of_odd_lengths(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (3, 101), (4, 100), (4, 100), (5, 1)], "id int, length int")
    found = packing.pack(rows, 100).collect()
    assert len(found) == 6 and sum(r["sequence_id"] is None for r in found) == 3
    assert len({r["sequence_id"] for r in found} - {None}) == 3
    assert packing.pack(rows.where("false"), 100).count() == 0


def test_training_sequences(spark, ranks):
    pieces = byte_tokens.token_pieces(table(spark, [(i, " ".join(WORDS[:i])) for i in range(40)]), ranks, 64)
    made = packing.sequences(packing.pack(pieces, 64)).collect()
    written = Counter(zlib.crc32(r["tokens"]) for r in pieces.collect())
    cut = [r["tokens"][a * 4:b * 4] for r in made for a, b in zip(r["starts"], [*r["starts"][1:], None])
           if b] + [r["tokens"][r["starts"][-1] * 4:] for r in made]
    assert Counter(map(zlib.crc32, cut)) == written and all(len(r["tokens"]) <= 256 for r in made)


def infilled(key, text):
    """(n, form, prefix_chars, middle_chars, output), cut and joined directly."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_the_middle(spark):
    rng = random.Random(5)
    texts = [(i, "".join(rng.choices("ab <PSM>É\n😀x", k=rng.randint(0, 30)))) for i in range(300)]
    texts += [(400, LONG), (401, "a" * 100_000), (402, "mark <P> made up"), (403, None), (404, ""),
              (None, "no key"), (405, "twice, twice"), (405, "twice, twice")]
    docs = table(spark, texts)
    expected = Counter((k, *infilled(k, t or "")) for k, t in texts)
    outputs = infill.transform(docs)
    assert Counter(map(tuple, outputs.collect())) == expected
    back = outputs.select(infill.restore(F.col("output"), F.col("form"))).collect()
    assert Counter(r[0] for r in back) == Counter(t or "" for _, t in texts)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    digests = Counter((k, *infilled(k, t or "")[:4], sha(infilled(k, t or "")[4]), sha(t or "")) for k, t in texts)
    assert Counter(map(tuple, infill.digests(docs).collect())) == digests
    assert infill.digests(docs.where("false")).count() == infill.transform(docs.where("false")).count() == 0


def ranked(docs, items, most):
    """The best documents by scoring every document for every item."""
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                  re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(key, terms(text)) for key, text in docs]
    n_docs = sum(1 for _, c in held if c)
    all_terms = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for key, counts in held:
            m = 25 + 75 * sum(counts.values()) * n_docs // all_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t, times in terms(text).items() if t in counts)
            if score > 0:
                scores.append((-score, key is None, key))
        found += [(item, rank + 1, key, -score)
                  for rank, (score, _, key) in enumerate(sorted(scores)[:most])]
    return Counter(found)


@pytest.mark.parametrize("shard", [150, 1_000_000])
def test_ranked_search(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical_search, "COORDINATES", 16)
    monkeypatch.setattr(lexical_search, "FIRST_DOCS", 12)
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(WORDS, range(1, 41), k=rng.randint(1, 40)))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)]
    docs += [(600, None), (601, ""), (602, "!?"), (603, LONG), (604, "É é Wort_wort W1"), (None, "w1 w2"), (7, docs[7][1])]
    items = [(1, docs[7][1]), (2, None), (3, "unheard"), (4, "w1 w1 W2"), (5, "é, wort"), (5, "w3"), (6, LONG)]
    found = lexical_search.search(table(spark, docs), spark.createDataFrame(items, "item_id int, text string"))
    assert Counter(map(tuple, found.collect())) == ranked(docs, items, 10)


def test_ranked_search_of_empty_tables(spark):
    docs, items = table(spark, [(1, "w1")]), spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
