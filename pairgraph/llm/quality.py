"""Rule-based quality verdicts on documents, as one projection of built-in functions.

``text_measures`` counts what the rules need in each text; ``RULES`` is the table of ratios
and their allowed ranges; ``verdict`` compiles that table into one boolean expression.

Defined results: a null text counts as one without words; a ratio with denominator zero is
null and passes its rule; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgraph.llm.columns import let

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_SHARE = 30  # per cent of the words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with was as are be by at this from or "
    "le la les de des du et un une est que qui dans en pour sur pas au avec par "
    "der die das und in den von zu mit ist des für auf im ein eine nicht als sich auch "
    "el los las que y del se por con una para su al lo como más es no"
).split()


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures and the range that a good text keeps to."""

    name: str
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("echoed_word_share", "n_echo_words", "n_words", 0.0, 0.2),
)


def window_hashes(words: Column) -> Column:
    """A hash for each window of eight words, built from hashes of two and then four."""
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))
    return let(joined(words, 1), lambda two: let(joined(two, 2), lambda four: joined(four, 4)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which the number of
    distinct hashes shows.  In the others, sorting brings equal windows together; the starts
    of the repeated ones, in order, then tell how many words they cover.
    """
    def starts(windows: Column) -> Column:
        def repeated(w: Column, i: Column) -> Column:
            before = F.get(windows, i - 1)["h"] == w["h"]
            after = F.get(windows, i + 1)["h"] == w["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["at"]))

    def covered(at: Column) -> Column:
        size = F.lit(WINDOW_WORDS)
        gaps = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, size), size))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, g: n + g)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"),
                                                                        i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                      F.lit(0).cast("long")).otherwise(let(let(placed, starts), covered))

    return let(window_hashes(words), count)


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules compare, for one text column."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column) -> Column:
        return let(lines, lambda line: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", "")))
            .cast("long").alias("n_symbols"),
            F.size(line).cast("long").alias("n_lines"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))
            .cast("long").alias("n_stop_words"),
            F.size(F.filter(w, lambda x, i: F.get(w, i - 1) == x)).cast("long")
            .alias("n_echo_words")))

    return let(words, measures)


def base_failed(m: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])


def verdict(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True if every rule's ratio lies in its range: the rule table as one expression."""
    kept = F.lit(True)
    for rule in rules:
        ratio = m[rule.part] / F.nullif(m[rule.whole], F.lit(0))
        kept = kept & F.coalesce(ratio.between(rule.low, rule.high), F.lit(True))
    return kept


def judge(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed`` and ``kept``.

    A column of that name in ``docs`` is replaced.
    """
    measured = docs.withColumn(name, text_measures(F.col(text)))
    m = F.col(name)
    return measured.withColumn(name, m.withField("base_failed", base_failed(m)).withField(
        "kept", ~base_failed(m) & verdict(m)))
