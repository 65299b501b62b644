"""Column expressions for preparing a paper's text once and comparing two papers per pair.

Per-paper preparation (count maps, occurrence tags, code points) runs once per paper; the
pair expressions only combine two prepared values, so the per-pair cost is linear in the
two profiles.  Word overlaps use occurrence tags and the built-in hash-based
``array_intersect``; character overlaps use ``map_zip_with`` over small count maps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separates a token from its occurrence number in an occurrence tag.  The number is the text
# after the last separator and holds only digits, so (token, number) -> tag is one-to-one
# whatever characters the token holds.
TAG_SEPARATOR = "\u0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark re-evaluates an outer expression each time a lambda body mentions it (common
    sub-expressions are not shared into higher-order functions), so per-element code that
    needs a computed array or string must receive it as a variable.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def multiset_overlap(tags_a: Column | str, tags_b: Column | str) -> Column:
    """Multiset intersection size of two token lists given as occurrence tags.

    A token that occurs k times is tagged ``token␀1 … token␀k``, so the plain set
    intersection of two tag arrays holds min(count_a, count_b) tags of every token.  0 when
    either side is NULL.
    """
    a, b = _col(tags_a), _col(tags_b)
    return F.when(a.isNull() | b.isNull(), F.lit(0)) \
        .otherwise(F.size(F.array_intersect(a, b))).cast("int")


def set_overlap(tokens_a: Column | str, tokens_b: Column | str) -> Column:
    """Number of distinct tokens present in both arrays; 0 when either is NULL."""
    a, b = _col(tokens_a), _col(tokens_b)
    return F.when(a.isNull() | b.isNull(), F.lit(0)) \
        .otherwise(F.size(F.array_intersect(a, b))).cast("int")


def code_points(text: Column | str) -> Column:
    """The text as an array of one-code-point strings (surrogate pairs stay whole)."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def char_count_map(text: Column | str) -> Column:
    """map<code point, count> of a string; NULL for NULL.

    Each distinct character is counted by how much the string shrinks when it is removed,
    which runs as native string scans instead of a per-character lambda.
    """
    return let(_col(text), lambda s: F.map_from_entries(F.transform(
        F.array_distinct(code_points(s)),
        lambda ch: F.struct(F.ascii(ch).alias("key"),
                            (F.length(s) - F.length(F.replace(s, ch, F.lit("")))).alias("value")),
    )))


def bigram_count_map(bigrams: Column | str) -> Column:
    """map<bigram, count> of an array of two-character strings, each as one number; NULL for NULL."""
    counts = item_count_map(bigrams)
    return F.map_from_arrays(
        F.transform(F.map_keys(counts),
                    lambda g: F.shiftleft(F.ascii(g).cast("bigint"), 21) + F.ascii(F.substring(g, 2, 1))),
        F.transform(F.map_values(counts), lambda n: n.cast("int")))


def item_count_map(items: Column | str) -> Column:
    """map<item, count> of an array, NULL for NULL; one sort and linear passes, no shuffle.

    The array is sorted; a value starts a run where it differs from its predecessor; each
    run's count is the distance from its start to the next start.
    """
    def count_runs(arr: Column) -> Column:
        n = F.size(arr)
        prev = F.concat(F.array(F.lit(None).cast("string")),
                        F.slice(arr, 1, F.greatest(n - 1, F.lit(0))))
        is_start = F.zip_with(arr, prev, lambda x, p: p.isNull() | (x != p))
        entries = F.filter(
            F.arrays_zip(arr.alias("item"), is_start.alias("start"),
                         F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("pos")),
            lambda e: e["start"] & e["item"].isNotNull())
        empty = F.create_map().cast("map<string,bigint>")
        return F.when(n == 0, empty).otherwise(let(entries, lambda ent: let(
            F.transform(ent, lambda e: e["pos"]),
            lambda starts: F.map_from_arrays(
                F.transform(ent, lambda e: e["item"]),
                F.zip_with(starts,
                           F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))),
                                    F.array(n + 1)),
                           lambda a, b: (b - a).cast("bigint"))))))
    sorted_items = F.array_sort(_col(items))
    return F.when(sorted_items.isNull(), F.lit(None)).otherwise(let(sorted_items, count_runs))


def occurrence_tags(counts: Column | str) -> Column:
    """Occurrence tags of a count map: item k times gives item␀1 ... item␀k."""
    return F.flatten(F.transform(
        F.map_entries(_col(counts)),
        lambda e: F.transform(F.sequence(F.lit(1), F.greatest(e["value"], F.lit(1))),
                              lambda k: F.concat(e["key"], F.lit(TAG_SEPARATOR),
                                                 k.cast("string")))))


def map_overlap(counts_a: Column | str, counts_b: Column | str) -> Column:
    """Sum over keys of the smaller count in two count maps (missing key = 0)."""
    a, b = _col(counts_a), _col(counts_b)
    mins = F.map_zip_with(
        a, b, lambda k, x, y: F.least(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))))
    return F.aggregate(F.map_values(mins), F.lit(0).cast("bigint"),
                       lambda acc, v: acc + v.cast("bigint"))


def bag_jaccard(counts_a: Column | str, counts_b: Column | str,
                size_a: Column | str, size_b: Column | str) -> Column:
    """m / (a + b - m) for two count maps of total sizes a and b; 0.0 if either is empty/NULL."""
    a, b = _col(size_a), _col(size_b)
    ratio = let(map_overlap(counts_a, counts_b), lambda m: m / (a + b - m))
    return F.when((a > 0) & (b > 0), ratio).otherwise(F.lit(0.0)).cast("double")


def set_jaccard(keys_a: Column | str, keys_b: Column | str) -> Column:
    """|A ∩ B| / |A ∪ B| of two arrays of distinct items; 0.0 if either is empty or NULL."""
    a, b = _col(keys_a), _col(keys_b)
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(a) > 0) & (F.size(b) > 0),
                  inter / union).otherwise(F.lit(0.0)).cast("double")
