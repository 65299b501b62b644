"""Column expressions for splitting, filtering and n-gramming paper text.

All are built-in Spark expressions, so they run inside whole-stage code generation (or as
JVM higher-order functions) with no Python worker in the row path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
# Java's \s is exactly this set when no Unicode flag is given.
WHITESPACE_RUN = r"\s+"

# Stop-word lists are tiny and fixed; a list above this size is a mistake, not a stop list,
# and is refused rather than shipped to every task as a literal.
MAX_STOP_WORDS = 100_000


def split_words(c: Column | str) -> Column:
    """Split text at every maximal run of ASCII white space, keeping case and punctuation.

    Outer white space gives an empty-string token at that end, '' gives [''], NULL stays NULL.
    """
    return F.split(F.col(c) if isinstance(c, str) else c, WHITESPACE_RUN, -1)


def split_authors(c: Column | str) -> Column:
    """Split an author list at every comma, without trimming and keeping empty pieces."""
    return F.split(F.col(c) if isinstance(c, str) else c, ",", -1)


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Return the stop words of a one-column table as a sorted list, after a size check."""
    words = stop_words.select(column).where(F.col(column).isNotNull()).distinct()
    n = words.count()
    if n > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table has {n} words; at most {MAX_STOP_WORDS} allowed")
    return sorted(r[0] for r in words.collect())


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop every token whose lower-case form is a stop word; kept tokens keep their case.

    The comparison lower-cases by Unicode rules with no locale tailoring.  A NULL array stays
    NULL and '' is kept (it is not a stop word).
    """
    stop = sorted(set(words))
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    if not stop:
        return arr
    return F.filter(arr, lambda t: ~F.lower(t).isin(stop))


def word_ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Join every ``n`` adjacent tokens with one space; fewer than ``n`` tokens give []."""
    if n < 1:
        raise ValueError("n must be positive")
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    count = F.size(arr) - F.lit(n - 1)
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda i: F.array_join(F.slice(arr, i, n), " "),
    )
    return F.when(arr.isNull(), F.lit(None)).when(count < 1, F.array().cast("array<string>")) \
        .otherwise(grams)


def normalize_tokens(tokens: Column | str) -> Column:
    """Lower-case and trim every token, dropping tokens that become empty."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    cleaned = F.transform(arr, lambda t: F.regexp_replace(F.lower(t), r"^\s+|\s+\z", ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))
