"""Per-paper text preparation: tokens, stop-word filtering and n-grams.

Text is prepared once per paper, before any pair is joined, so a paper that takes part in
many pairs is tokenized once rather than once per pair.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.functions import similarity as S
from pairgraph.functions import text as TX

# The four text fields compared between papers, with the prefix their pair features use.
TEXT_FIELDS = ("title", "authors", "journal", "abstract")
FEATURE_PREFIX = {"title": "titles", "authors": "authors", "journal": "journal",
                  "abstract": "abstract"}


def word_tokens(defaulted: DataFrame) -> DataFrame:
    """Split title, journal and abstract at white-space runs and authors at commas."""
    return defaulted.select(
        "id",
        TX.split_words("title").alias("title_tokens"),
        TX.split_authors("authors").alias("authors_tokens"),
        TX.split_words("journal").alias("journal_tokens"),
        TX.split_words("abstract").alias("abstract_tokens"),
    )


def filtered_tokens(tokens: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Remove stop words (case-insensitively) from each paper's four token lists."""
    words = list(stop_words)
    return tokens.select(
        "id", *[TX.remove_stop_words(f"{f}_tokens", words).alias(f"{f}_words")
                for f in TEXT_FIELDS])


def word_bigrams(filtered: DataFrame, n: int = 2) -> DataFrame:
    """Adjacent filtered tokens joined by one space, per field."""
    return filtered.select(
        "id", *[TX.word_ngrams(f"{f}_words", n).alias(f"{f}_bigrams") for f in TEXT_FIELDS])


def char_bigrams(text: str) -> "F.Column":
    """Array of the k-1 bigrams of adjacent code points of a k-code-point string; [] if k < 2.

    Built by pairing the code-point array with itself shifted by one, which is linear in the
    text (indexing a UTF-8 string by code point position would be quadratic).
    """
    def pairs(cps):
        n = F.size(cps)
        return F.zip_with(F.slice(cps, 1, F.greatest(n - 1, F.lit(1))),
                          F.slice(cps, 2, F.greatest(n - 1, F.lit(1))),
                          lambda a, b: F.concat(a, b))
    grams = S.let(S.code_points(text), pairs)
    return F.when(F.length(text) >= 2, grams).otherwise(F.array().cast("array<string>"))
