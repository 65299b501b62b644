"""Language identification by compression.

A language is represented by a sample of its text used as a raw-content zstandard dictionary.
A text is compressed once with every dictionary; the language whose dictionary gives the
smallest output wins, because it holds the most of the text's words and endings.

Defined results: a text that is null or has no letter is ``und`` with score 0 and is rejected;
ties go to the language first in alphabetical order and have score 0; without any labelled
text every document is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Passages sampled per language, and characters of each: together at most 50,000 characters.
PASSAGES = 200
PASSAGE_CHARS = 250
#: Documents whose two best languages differ by less than this share are rejected.
MIN_MARGIN = 0.01
#: Texts are compressed in blocks of this many bytes, so a long text keeps using the dictionary.
BLOCK_BYTES = 4096
LEVEL = 5

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = "lang string, score double, accepted boolean"


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     passages: int = PASSAGES, chars: int = PASSAGE_CHARS) -> dict[str, str]:
    """Up to ``passages`` passages of ``chars`` characters for each language of ``labelled``.

    The sample is chosen by a hash of the text, the same on every run.  Only languages and
    their bounded samples reach the driver.  Rows without text or language are left out.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    distinct = known.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    # Four times the wanted share of the distinct texts, so that chance does not leave the sample short.
    share = F.create_map([F.lit(x) for lang_size in sizes.items() for x in
                          (lang_size[0], min(1.0, 4 * passages / lang_size[1]))])
    rank = F.xxhash64("text")
    start = F.pmod(rank, F.greatest(F.lit(1), F.char_length("text") - chars)) + 1
    chosen = (known.where(F.pmod(rank, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
              .select("lang", rank.alias("rank"),
                      F.col("text").substr(start.cast("int"), F.lit(chars)).alias("passage"))
              .distinct())
    order = Window.partitionBy("lang").orderBy("rank", "passage")
    rows = (chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= passages)
            .orderBy("lang", "n").collect())
    return {name: "\n".join(r["passage"] for r in rows if r["lang"] == name)
            for name in sorted({r["lang"] for r in rows})}


def letters(text: str) -> str:
    """The text in lower case with one space for anything between its words."""
    return NOT_LETTERS.sub(" ", text.lower())


def compressor(sample: str) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(letters(sample).encode("utf-8", "replace"),
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor],
             min_margin: float) -> tuple[str, float, bool]:
    """The best language of one text, its lead over the second, and whether that suffices."""
    words = letters(text or "")
    # Numerals such as a half or a Roman eight are word characters, but no letters.
    if not compressors or not any(map(str.isalpha, words)):
        return UNKNOWN, 0.0, False
    data = words.encode("utf-8", "replace")
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), name)
                   for name, c in compressors.items())
    lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], lead, lead >= min_margin


def identify(text: Column, samples: dict[str, str], min_margin: float = MIN_MARGIN) -> Column:
    """A struct (lang, score, accepted) for each text, from the samples of each language."""

    @F.pandas_udf(RESULT)
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {name: compressor(sample) for name, sample in samples.items()}
        for texts in batches:
            yield pd.DataFrame([classify(t, compressors, min_margin) for t in texts],
                               columns=["lang", "score", "accepted"])

    # Marked so that a filter on the result does not make Spark compress every text twice.
    return best.asNondeterministic()(text)
