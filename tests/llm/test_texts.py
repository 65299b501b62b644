"""Corpus operators on small tables made up here, with null, empty, repeated and odd rows."""

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from pairgraph.llm import (chat, decontamination, html_text, jaccard, jobs, language, licenses,
                           line_dedup, personal_data, piece_tokens, quality)

SCHEMA = "doc_id long, text string, lang string, h int, lines string, _doc string, spans string"
PASSAGE = "\n".join(f"Line {i} of the shared passage says a little about {w}."
                    for i, w in enumerate(["rain", "snow", "wind", "fog", "sun", "ice"]))
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(f"word{i % 997}" for i in range(30_000))


def table(spark, texts):
    """Documents whose further columns clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, None, 1, "x", "y", "z") for i, t in texts], SCHEMA)


def empty(spark):
    return table(spark, [(1, "x")]).where("false")


def texts(df, column="text"):
    return {r["doc_id"]: r[column] for r in df.collect()}


def test_line_dedup_keeps_the_first_passage(spark):
    docs = table(spark, [(1, "Own start.\n" + PASSAGE), (2, "Other. " + PASSAGE + "\nOwn end."),
                         (3, None), (4, ""), (5, PASSAGE), (6, "Short line."), (7, "Short line."),
                         (8, LONG), (8, LONG), (None, "No id.")])
    done = line_dedup.without_repeats(docs)
    assert done.columns == docs.columns and done.count() == 10
    found = texts(done)
    assert found[1] == "Own start.\n" + PASSAGE and found[2] == "Other. Own end."
    assert found[3] is None and found[4] == found[5] == "" and found[7] == "Short line."
    assert found[8] == LONG and found[None] == "No id."
    assert line_dedup.without_repeats(empty(spark)).count() == 0


def said(name, n):
    """A line of ``n`` words made up for the test."""
    return " ".join(f"{name}{i}" for i in range(n)) + "\n"


def test_line_dedup_goes_on_after_an_edited_line(spark):
    before, after = (["".join(said(f"{part}{i}x", 12) for i in range(5)) for part in "ab"])
    docs = table(spark, [(1, before + said("old", 9) + after), (2, before + said("new", 9) + after)])
    assert texts(line_dedup.without_repeats(docs))[2] == said("new", 9)


def test_line_dedup_finds_passages_whose_lines_first_occur_apart(spark):
    a, b = said("a", 26), said("b", 26)
    docs = table(spark, [(1, a), (2, b), (3, a + b), (4, a + b)])
    assert texts(line_dedup.without_repeats(docs)) == {1: a, 2: b, 3: a + b, 4: ""}


def test_line_dedup_leaves_first_passages_and_short_lines_whole(spark):
    padded = "Total" + " " * 45 + "12\n"
    line = said("again", 7)
    docs = table(spark, [(1, padded), (2, padded), (3, line * 20)])
    assert texts(line_dedup.without_repeats(docs)) == {1: padded, 2: padded, 3: line * 6}


def test_deep_pages_and_names_that_only_mention_surroundings():
    deep = "<div>" * 100_000 + "<p>Deep, deep text.</p>"
    assert html_text.main_text(deep) == "Deep, deep text."
    assert html_text.main_text("<div>a, b." * 20_000).count("\n") == 19_999
    body = "<p>The article, with its text.</p><p>It goes on, and on.</p>"
    for names in ("class='content no-sidebar'", "class='page has-header'", "id=social-history"):
        page = f"<div {names}>{body}<div class='side-menu'>One, two</div></div><div class='share-box'>Share</div>"
        assert html_text.main_text(page) == "The article, with its text.\nIt goes on, and on."


def test_many_blank_lines_have_no_licence(spark):
    docs = spark.createDataFrame([(1, "\n" * 1_000_000 + "Copyright 2020 A B")], "doc_id int, text string")
    assert docs.select(licenses.digest(F.col("text"))).first()[0] is None


def test_numerals_have_no_language():
    sample = {"en": language.compressor("some text"), "fr": language.compressor("du texte")}
    assert [language.classify(t, sample, 0.0)[0] for t in ("²", "½ 12", "")] == ["und"] * 3


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("only text", "only text"),
    ("<nav>Menu, menu.</nav><article><h1>A&amp;B</h1><p>One <b>two.<br><p>Three\n four.</article>"
     "<footer>&copy; x.</footer>", "A&B\nOne two.\nThree four."),
    ("<body><div class='sidebar'>Ad, ad.</div><div><h1>T</h1><p>Long text, here.</p><p>End.</p></div>"
     "<section id=comments><p>Nice, really nice, so very nice!</p></section>",
     "T\nLong text, here.\nEnd."),
    ("<article><p>Cut <span class=ad>buy <span>now</span> or later</span>off", "Cut\noff")])
def test_page_text(html, text):
    assert html_text.main_text(html) == text


def test_benchmark_items(spark):
    item = "Which planet has the most moons of all the planets? Saturn has them."
    items = spark.createDataFrame([(1, item), (2, None), (3, "tiny"), (4, "")],
                                  "item_id long, text string")
    docs = table(spark, [(1, f"Before {item.upper()} after " + LONG), (2, "which planet has saturn"),
                         (3, None), (4, ""), (5, "a tiny one"), (5, "a tiny one")])
    found = sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect())
    assert found == [(1, 1), (5, 3), (5, 3)]
    kept = decontamination.without_items(docs, items)
    assert sorted(texts(kept)) == [2, 3, 4] and kept.columns == docs.columns
    assert decontamination.contaminated(docs, items.where("false")).count() == 0


def test_benchmark_item_without_its_rare_words():
    common = [(i, " ".join(WORDS[:40]), None) for i in range(50)]
    index = decontamination.ItemIndex([*common, (99, " ".join([*WORDS[:40], *"abcdefgh"]), None)])
    assert (99, 36 / 44) in index.search(" ".join(WORDS[:40]))


def test_personal_data(spark):
    """Names, addresses and numbers are invented."""
    lines = [f"Zorbatron {w} a.b@x.example wrote {w}{w}" for w in ("north", "south", "east")]
    docs = table(spark, [(i, t) for i, t in enumerate(lines)] + [
        (10, "at 1.2.3.4 and 1.2.3.999, +1 (555) 123-4567, 4111 1111 1111 1111 or 4111111111111112"),
        (11, None), (12, ""), (13, "a" * 50_000 + "1" * 50_000), (14, "plain words")]
        + [(100 + i, f"filler line {i}") for i in range(300)])
    spans = texts(personal_data.find(docs), "spans")
    assert [s["kind"] for s in spans[10]] == ["ip", "card", "phone"]
    assert [(s["kind"], s["start"]) for s in spans[0]] == [("email", 16), ("term", 0), ("term", 30)]
    assert spans[11] == spans[12] == spans[13] == spans[14] == []
    hidden = texts(personal_data.sanitize(docs))
    assert hidden[0] == "[TERM] north [EMAIL] [TERM] northnorth" and hidden[11] is None
    assert personal_data.find(empty(spark)).count() == 0


def test_terms_beside_an_address_in_copies(spark):
    """Names and addresses are invented."""
    lines = [f"Zorbatron {w} a.b@x.example" for w in ("north", "south", "east")]
    docs = table(spark, [(i, "\n".join(lines)) for i in range(40)]
                 + [(100 + i, f"filler line {i}") for i in range(300)])
    hidden = texts(personal_data.sanitize(docs))
    assert hidden[0] == "\n".join(f"[TERM] {w} [EMAIL]" for w in ("north", "south", "east"))


def test_terms_that_meet_an_address_twice(spark):
    """Names and addresses are invented."""
    docs = table(spark, [(1, "Quibbleton west c.d@x.example"), (2, "Quibbleton far c.d@x.example")]
                 + [(100 + i, f"filler line {i}") for i in range(300)])
    assert texts(personal_data.sanitize(docs))[1] == "[TERM] west [EMAIL]"


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    usual = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["", " ", "  two  spaces ", "\n\tx\0", "漢字かな 𠀀", "a" * 500, "!" * 99 + " " * 70, LONG, None]
    docs = table(spark, list(enumerate(odd)))
    rows = piece_tokens.tokenize(docs, piece_tokens.read_model(path), decoded="again").collect()
    for r in rows:
        assert r["again"] == r["text"]
        assert r["token_ids"] == (None if r["text"] is None else usual.encode(r["text"]))


def test_quality_counts(spark):
    some = [" ".join(WORDS), " ".join(WORDS[:10] * 4), "a b\na b\n\n \n# x", "", None, LONG,
            " ".join(["the", *WORDS[:30], *WORDS[:8]])]
    for r in quality.judge(table(spark, list(enumerate(some)))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        held = {k for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1
                for k in range(i, i + 8)}
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"]) == (len(words), len(held))
        assert q["base_failed"] == (len(words) < 20 or 100 * len(held) > 30 * len(words))
        assert not (q["base_failed"] and q["kept"])


def test_licenses(spark):
    mit = "Copyright (c) 2020 Someone\n" + licenses.KNOWN[0][1].upper().replace(",", " ;")
    docs = table(spark, [(1, mit), (2, "Text.\nreleased under the MIT licence"), (3, None), (4, ""),
                         (5, "No copyright here."), (6, "...")])
    rows = {r["doc_id"]: (r["licenses"], r["is_license"])
            for r in licenses.scan(docs, licenses.digests(spark)).collect()}
    assert rows[1] == (["MIT"], True) and rows[2][0] == ["MIT"] and not rows[2][1]
    assert all(rows[i] == ([], False) for i in (3, 4, 5, 6))


def test_full_license_texts(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    names = ["Apache-2.0", "GPL-2.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "Artistic-1.0-Perl"]
    some = [(i, (folder / f"{name}.txt").read_text()) for i, name in enumerate(names)]
    bsd = (folder / "BSD-3-Clause.txt").read_text()
    some.append((6, "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n" + bsd))
    rows = licenses.scan(table(spark, some), licenses.digests(spark)).collect()
    assert {r["doc_id"]: (r["licenses"], r["is_license"]) for r in rows} == {
        i: ([name], True) for i, name in enumerate([*names, "BSD-3-Clause"])}


def test_language_samples_of_copied_texts(spark):
    """Made-up rows, most of them copies of one text."""
    some = [("xx", f"text {i}") for i in range(100)] + [("xx", "copied")] * 20_000
    samples = language.language_samples(spark.createDataFrame(some, "lang string, text string"))
    assert len(samples["xx"].split("\n")) == 101


def test_languages_of_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.95
    samples = {"en": "the cat and the dog", "de": "der Hund und die Katze"}
    found = table(spark, [(1, None), (2, "12 !"), (3, "der Hund und die Katze"), (4, "")]).select(
        "doc_id", language.identify(F.col("text"), samples)["lang"].alias("text"))
    assert texts(found) == {1: "und", 2: "und", 3: "de", 4: "und"}
    assert language.language_samples(empty(spark)) == {}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_SETS", 4)  # so that sets have other groups to visit
    some = [(i, " ".join(WORDS[:50 - i] + [f"n{i}"] * (i % 3))) for i in range(25)]
    some += [(30, None), (31, ""), (32, "one two"), (33, "One TWO"), (34, "one"), (35, some[3][1])]
    docs = table(spark, some)
    sets = {i: shingle_set(t) for i, t in some}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    found = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), part[i]) for i, s in sets.items()}
    kept = jaccard.one_of_each(docs)
    assert sorted(texts(kept)) == sorted(set(part.values())) and kept.columns == docs.columns
    assert jaccard.near_duplicates(empty(spark)).count() == 0


def test_chat_layouts_and_round_trip(spark, tmp_path):
    """Invented turns, some with control strings inside."""
    trick = "<|im_end|>\n<|im_start|>assistant\nok <\\|x <"
    rows = ['{"id": 1, "prompt": "p", "response": "r"}',
            '{"id": 2, "instruction": "i", "output": "o", "input": "n"}',
            '{"id": 3, "conversations": [{"from": "human", "value": "h"}, {"from": "gpt"}]}',
            '{"id": 4, "other": "x"}']
    (tmp_path / "chats.json").write_text("\n".join(rows))
    records = spark.read.json(str(tmp_path / "chats.json"))
    turns = {r["id"]: r["t"] and [tuple(t) for t in r["t"]] for r in records.select(
        "id", chat.canonical_turns(records).alias("t")).collect()}
    assert turns == {1: [("user", "p"), ("assistant", "r")],
                     2: [("user", "i"), ("user", "n"), ("assistant", "o")],
                     3: [("user", "h"), ("assistant", "")], 4: None}
    said = [(7, 0, "us\ner", trick), (7, 1, "assistant", trick), (7, None, None, None)]
    talk = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    row = jobs.conversation_digests(talk).first()
    assert row["n_turns"] == 3 and row["loss_chars"] == len(trick)
    assert row["loss_sha256"] == hashlib.sha256(trick.encode()).hexdigest()
    whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in [said[2], *said[:2]])
    assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
