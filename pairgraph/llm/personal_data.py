"""Personal data in documents, and the terms around it that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Hiding those alone
may not be enough: a name or reference that mostly occurs beside one address reveals it.  The
corpus tells how strongly.  For an entity e and a term t near it, the pointwise mutual information
log(p(e, t) / (p(e) p(t))) is the part of e's own information, -log p(e), that t discloses.  Terms
that disclose ``DISCLOSURE`` of it or more are hidden as well, wherever they stand near e.

Probabilities are shares of the corpus's different lines: one that copies of a document repeat
counts once, for a pair as for a term.  One meeting of e and t may be chance and is taken off their
number, so a single one tells nothing, two tell much, and many lose little.

Defined results: a null text counts as empty; rows that repeat id and text get the same spans; a
failed candidate (part over 255, wrong checksum or number of digits) is dropped without a retry.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgraph.llm.columns import free_name
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that are looked at.
NEAR_WORDS = 10
#: Meetings of an entity and a term that are put down to chance.
CHANCE = 1
DISCLOSURE = 0.8

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
TERM = re.compile(r"[^\W_]{3,}")

SPANS = "array<struct<kind: string, start: int, end: int>>"
FOUND = (f"struct<spans: {SPANS}, near: array<struct<entity: string, line: long, whole: long, "
         "terms: array<struct<term: string, start: int, end: int>>>>>")
SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
NEAR_TYPE = pa.struct([("entity", pa.string()), ("line", pa.int64()),
                       ("whole", pa.int64()), ("terms", pa.list_(
    pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for from each @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255
               for p in found.split("."))


def is_card(found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(found: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", found)) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card),
                                 ("phone", PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The terms of the same line near each entity, outside all entities."""
    found, whole = [], {}
    taken = sorted((a, b) for _, a, b in spans)
    for kind, start, end in spans:
        opens, closes = text.rfind("\n", 0, start) + 1, text.find("\n", end)
        if opens not in whole:
            whole[opens] = stable_hash(text[opens:closes if closes >= 0 else len(text)].lower())
        here = whole[opens]
        # Words are at most this far away; a line may be very long.
        opens = max(opens, start - 40 * NEAR_WORDS)
        closes = min(len(text) if closes < 0 else closes, end + 40 * NEAR_WORDS)
        before = list(TERM.finditer(text, opens, start))[-NEAR_WORDS:]
        after = list(TERM.finditer(text, end, closes))[:NEAR_WORDS]
        near = [b for b in taken if b[1] > opens and b[0] < closes]
        terms = [m for m in before + after if not any(m.start() < b and m.end() > a for a, b in near)]
        line = " ".join(m[0] for m in terms).lower()
        found.append({"entity": f"{kind}:{text[start:end].lower()}", "line": stable_hash(line), "whole": here,
                      "terms": [{"term": m[0].lower(), "start": m.start(), "end": m.end()}
                                for m in terms]})
    return found


def stable_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The spans and surroundings of each text."""
    for texts in batches:
        spans, near = [], []
        for text in texts.to_pylist():
            found = pattern_spans(text or "")
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            near.append(surroundings(text, found) if found else [])
        yield pa.StructArray.from_arrays([pa.array(spans, pa.list_(SPAN_TYPE)),
                                          pa.array(near, pa.list_(NEAR_TYPE))], ["spans", "near"])


def disclosing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(entity, term) pairs whose term discloses the entity.

    ``near``: (entity, line, whole, term) of every surrounding, with hashes of the terms in it and
    of the whole line; ``texts``: the corpus, one text column.
    """
    # An entity that a line repeats meets its terms once there.
    lines = (near.groupBy("entity", "term", "whole").agg(F.min("line").alias("line"))
             .select("entity", "line", "term").distinct())
    pairs = (lines.groupBy("entity", "term").agg(F.count("*").alias("together"))
             .where(F.col("together") > CHANCE))
    entities = lines.select("entity", "line").distinct().groupBy("entity").agg(
        F.count("*").alias("entity_lines"))
    corpus = texts.toDF("text").select(F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    n = F.lit(corpus.select(F.xxhash64("line")).distinct().count()).cast("double")

    def disclosed(term_lines: Column) -> Column:
        shared = F.log((F.col("together") - CHANCE) * n / (F.col("entity_lines") * term_lines))
        return shared >= DISCLOSURE * F.log(n / F.col("entity_lines"))

    # A term stands in at least the lines that have it near an entity.  What is too frequent even
    # so is left out before the corpus is counted.
    known = near.select("whole", "term").distinct().groupBy("term").agg(F.count("*").alias("known"))
    pairs = write_table(pairs.join(entities, "entity").join(known, "term")
                        .where(disclosed(F.col("known"))), fresh_dir(near.sparkSession, "terms"))
    words = corpus.select(F.xxhash64("line").alias("line"), F.explode(
        F.array_distinct(F.split("line", r"[^\p{L}\p{N}]+"))).alias("term"))
    terms = (words.join(pairs.select("term").distinct(), "term").distinct()
             .groupBy("term").agg(F.count("*").alias("term_lines")))
    return (pairs.join(terms, "term").where(disclosed(F.col("term_lines")))
            .select("entity", "term"))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row, spans) for each row: all personal data and disclosing terms, in order of kind.

    ``row`` is a hash of key and text, by which ``sanitize`` finds the text again.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    detected = F.arrow_udf(detect, FOUND).asNondeterministic()
    found = write_table(docs.select(F.col(key).alias("key"), row.alias("row"),
                                    detected(F.col(text)).alias("found")).select("key", "row", "found.*"),
                        fresh_dir(docs.sparkSession, "personal-data"))
    near = found.select("row", F.inline("near")).select("row", "entity", "line", "whole",
                                                         F.inline("terms"))
    telling = disclosing_terms(near.select("entity", "line", "whole", "term"), docs.select(text))
    more = near.join(telling, ["entity", "term"]).groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("more"))
    spans = F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))
    return found.join(more, "row", "left").select(F.col("key").alias(key), "row",
                                                  spans.alias("spans"))


def hide(text: str | None, spans: list[dict] | None) -> str | None:
    """The text with the kind of each span in its place; of overlapping spans the first counts."""
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def sanitize(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised to their kind."""
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    found = find(docs, key, text).where(F.size("spans") > 0).select(
        F.col("row").alias(row), F.col("spans").alias(spans)).distinct()

    @F.pandas_udf("string")
    def hidden(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([hide(t, s) for t, s in zip(texts, found)], dtype=object)

    marked = docs.withColumn(row, F.xxhash64(F.col(key), F.col(text)))
    return (marked.join(found, row, "left")
            .withColumn(text, hidden(F.col(text), F.col(spans))).select(docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
