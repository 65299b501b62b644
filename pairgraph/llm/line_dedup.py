"""Removal of passages that repeat earlier ones, by hashes of the least passages that count.

A text is read as lines, which also end after a sentence, so that a passage is found in whatever
paragraph it stands; blank lines belong to the line before them.  From each line on, as many lines
as hold ``MIN_WORDS`` words are hashed together, and so are those that end with it.  A run of lines
with that many words consists of such passages, so it repeats an earlier text exactly if each of
them does.  Every passage that occurred before is deleted, wherever that was; what several earlier
texts hold in part is thus found as well.  The first occurrence stays.

Documents are ordered by their key, and places in a text by position.

Defined results: a null text stays null; a text that only repeats earlier ones becomes empty and
its row stays; rows that repeat both key and text count as one document and stay alike; short
lines such as headings are never deleted by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgraph.llm.columns import free_name, let
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

#: Words from which on a repeated run is deleted.
MIN_WORDS = 40
#: Lines and words are counted in one number, lines * ONE_LINE + words.
ONE_LINE = 128

#: After a line break, or after a space that follows the end of a sentence, unless the rest is blank.
LINE_END = r"(?:(?<=\n)|(?<=\p{L}[.!?] ))(?=[ \t\r\x0b\f]*+[^ \t\n\r\x0b\f])"
BLANK = " \t\n\r\x0b\f"


def lines_of(text: Column) -> Column:
    """The lines of a text with what separates them: joined, they are the text."""
    return F.split(text, LINE_END)


def line_values(text: Column) -> Column:
    """Two arrays for the lines of a text: a hash of what each says, and about how many words."""
    def values(said: Column) -> Column:
        spaces = F.transform(said, lambda s: F.when(s.contains("  "), F.regexp_replace(s, " +", " ")).otherwise(s))
        words = F.transform(spaces, lambda s: (F.length(s) - F.length(F.replace(s, F.lit(" ")))
                                               + F.when(s != "", 1).otherwise(0)))
        return F.struct(F.transform(said, lambda s: F.xxhash64(s)).alias("h"), words.alias("w"))
    return let(F.transform(lines_of(text), lambda line: F.btrim(line, F.lit(BLANK))), values)


def least_passages(h: Column, w: Column) -> Column:
    """(start, end, g) of the passages that hold ``MIN_WORDS`` words, but not without their first
    line or not without their last; ``g`` is a hash of what they say."""
    def counted(words: Column) -> Column:
        """For each line, the lines from it on that are needed, and their words."""
        # Only the first line of a text can be blank, so one more line than words is enough.
        return F.transform(words, lambda _, i: F.aggregate(
            F.slice(words, i + 1, MIN_WORDS + 1), F.lit(0),
            lambda n, x: F.when(n.bitwiseAND(ONE_LINE - 1) < MIN_WORDS, n + x + ONE_LINE).otherwise(n)))

    def passage(start: Column, n: Column) -> Column:
        return F.struct(start.alias("start"), (start + n).alias("end"),
                        F.xxhash64(F.slice(h, start + 1, n)).alias("g"))

    def both(words: Column, back: Column) -> Column:
        ahead = F.transform(counted(words), lambda n, i: F.when(
            n.bitwiseAND(ONE_LINE - 1) >= MIN_WORDS, passage(i, F.shiftright(n, 7))))
        # Those that would do without their last line only; the others are among the first.
        behind = F.transform(counted(back), lambda n, i: F.when(
            n.bitwiseAND(ONE_LINE - 1) - F.get(back, i) >= MIN_WORDS,
            passage(F.size(back) - i - F.shiftright(n, 7), F.shiftright(n, 7))))
        return F.filter(F.concat(ahead, behind), lambda p: p.isNotNull())

    least = F.transform(w, lambda x: F.least(x, F.lit(MIN_WORDS)))
    return let(least, lambda words: let(F.reverse(words), lambda back: both(words, back)))


def repeated_passages(found: DataFrame) -> DataFrame:
    """(doc, start, end) of each least passage that occurs earlier, from (doc, passages).

    In one text a repeat starts after the end of the first; what overlaps it belongs to it.
    """
    places = found.select("doc", F.inline("passages"))
    firsts = (places.groupBy("g").agg(F.min(F.struct("doc", "start", "end")).alias("first"),
                                      F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, so that both sides of the join are plain exchanges, whose hot keys Spark can split.
    firsts = write_table(firsts, fresh_dir(found.sparkSession, "first-places"))
    later = (F.col("doc") > F.col("first.doc")) | (
        (F.col("doc") == F.col("first.doc")) & (F.col("start") >= F.col("first.end")))
    return places.join(firsts, "g").where(later).select("doc", "start", "end")


def lines_within(passages: Column) -> Column:
    """The numbers of the lines in sorted passages, of which none ends before the one before it."""
    def added(p: Column, i: Column) -> Column:
        start = F.greatest(p["start"], F.when(i > 0, F.get(passages, i - 1)["end"]))
        return F.when(start < p["end"], F.sequence(start, p["end"] - 1)).otherwise(
            F.array().cast("array<int>"))
    return F.flatten(F.transform(passages, added))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated passages, with all columns; only ``text`` changes."""
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))
    lines = docs.where(F.col(text).isNotNull()).select(
        doc.alias("doc"), line_values(F.col(text)).alias("v")).select("doc", "v.*").distinct()
    found = write_table(lines.select("doc", least_passages(F.col("h"), F.col("w")).alias("passages")),
                        fresh_dir(docs.sparkSession, "passages"))
    row, gone = free_name(docs, "doc"), free_name(docs, "gone")
    runs = (repeated_passages(found).groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
            .select(F.col("doc").alias(row), lines_within(F.col("passages")).alias(gone)))
    marked = docs.withColumn(row, doc).join(runs, row, "left")
    kept = let(lines_of(F.col(text)), lambda said: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(said) - 1), F.col(gone)), lambda i: F.get(said, i)), ""))
    return marked.withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept)).select(
        docs.columns)
