"""The pair feature table: text overlaps, year gap, character similarities, common neighbours.

``link_features`` composes one lazy plan:

1. per paper (once): text defaults, tokens, stop-word filtering, and compact count profiles
   of words and characters (``paper_profiles``);
2. per distinct pair: the src and dst profiles are attached block by block, and built-in
   expressions compare them (``text_pair_features``);
3. per distinct pair: common neighbours in the pair graph (``pairgraph.operators.graph``),
   joined back on (src, dst) so a pair listed k times gives k rows.

No Python runs per row; the only values brought to the driver are the small stop-word list and
the few words whose hashes collide.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.functions import similarity as S
from pairgraph.functions import text as TX
from pairgraph.operators import graph as G
from pairgraph.operators.clean import paper_text_defaults
from pairgraph.operators.pairs import attach_wide_endpoints
from pairgraph.operators.text import FEATURE_PREFIX, TEXT_FIELDS, char_bigrams
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

# Feature columns in vector order (index 0 to 9).
FEATURES = [
    "titles_intersection", "authors_intersection", "journal_intersection",
    "abstract_intersection", "time_dist", "titles_jaccard", "authors_jaccard",
    "journal_jaccard", "abstract_jaccard", "common_neighbours",
]
OVERLAP_FEATURES = [f"{FEATURE_PREFIX[f]}_intersection" for f in TEXT_FIELDS]
SIMILARITY_FEATURES = [f"{FEATURE_PREFIX[f]}_jaccard" for f in TEXT_FIELDS]

OVERLAP_MODES = ("bag", "set", "normalized")
SIMILARITY_MODES = ("bag", "set", "bigram")

# Words with colliding hashes are listed in the query; with more of them, words stay strings.
MAX_COLLISIONS = 10_000


def _token_array(field: str, stop_words: list[str], normalize: bool):
    split = TX.split_authors(field) if field == "authors" else TX.split_words(field)
    words = TX.remove_stop_words(split, stop_words)
    return TX.normalize_tokens(words) if normalize else words


def paper_profiles(defaulted: DataFrame, stop_words: Iterable[str] | None,
                   overlap: str | None = "bag", similarity: str | None = "bag") -> DataFrame:
    """One row per paper with everything its pair features need.

    Columns: id, pub_year, and per text field ``<f>_tok`` (word profile: occurrence tags, see
    ``similarity.multiset_overlap``, or the plain words for ``overlap='set'``), ``<f>_chr``
    (character profile: a count map, or the distinct code points for ``similarity='set'``)
    and ``<f>_len`` (profile size).  All are narrow projections of the node table: word
    counts come from sorting each array and measuring its runs, character counts from
    native string scans.
    """
    if overlap is not None and overlap not in OVERLAP_MODES:
        raise ValueError(f"overlap must be one of {OVERLAP_MODES}")
    if similarity is not None and similarity not in SIMILARITY_MODES:
        raise ValueError(f"similarity must be one of {SIMILARITY_MODES}")
    words = list(stop_words or [])
    cols = [F.col("id"), F.col("pub_year")]
    for f in TEXT_FIELDS:
        if overlap == "set":
            cols.append(F.array_distinct(_token_array(f, words, False)).alias(f"{f}_tok"))
        elif overlap is not None:
            tokens = _token_array(f, words, overlap == "normalized")
            cols.append(S.occurrence_tags(S.item_count_map(tokens)).alias(f"{f}_tok"))
        if similarity == "bag":
            cols += [S.char_count_map(f).alias(f"{f}_chr"), F.length(f).alias(f"{f}_len")]
        elif similarity == "set":
            cols.append(F.transform(F.array_distinct(S.code_points(f)), lambda ch: F.ascii(ch)).alias(f"{f}_chr"))
        elif similarity == "bigram":
            grams = char_bigrams(f)
            cols += [S.bigram_count_map(grams).alias(f"{f}_chr"), F.size(grams).alias(f"{f}_len")]
    return defaulted.select(*cols)


def word_codes(profiles: DataFrame, bits: int = 31) -> DataFrame:
    """``profiles`` with each word of the word profiles as a 32-bit number instead of a string.

    The number is the word's hash of ``bits`` bits.  Words that share a hash get negative numbers
    of their own instead, so equal numbers always mean equal words.
    """
    columns = [c for c in profiles.columns if c.endswith("_tok")]
    if not columns:
        return profiles

    def code(word):
        return F.hash(word).bitwiseAND((1 << bits) - 1)

    words = profiles.select(F.explode(F.array(*columns)).alias("words")).select(F.explode("words").alias("word"))
    shared = (words.distinct().groupBy(code("word").alias("code")).agg(F.collect_list("word").alias("words"))
              .where(F.size("words") > 1).limit(MAX_COLLISIONS + 1).collect())
    if len(shared) > MAX_COLLISIONS:
        return profiles
    if not shared:
        return profiles.withColumns({c: F.transform(c, code) for c in columns})
    codes = [r["code"] for r in shared]
    own = F.create_map(*[F.lit(v) for n, word in enumerate(sorted(w for r in shared for w in r["words"]), 1)
                         for v in (word, -n)])
    return profiles.withColumns({c: F.transform(c, lambda w: F.when(
        code(w).isin(codes), F.element_at(own, w)).otherwise(code(w))) for c in columns})


def stored_profiles(profiles: DataFrame) -> DataFrame:
    """Compute the paper profiles once, with words as numbers, and keep them in the work folder.

    Both endpoint joins read the profiles; without this the tokenizing would run once per
    join.  The table is node-sized, not pair-sized.
    """
    return write_table(word_codes(profiles), fresh_dir(profiles.sparkSession, "paper-profiles"))


def text_pair_features(rows: DataFrame, profiles: DataFrame, overlap: str | None = "bag",
                       similarity: str | None = "bag", time: bool = True) -> DataFrame:
    """Attach both papers' profiles to each row and compare them; unknown endpoints drop.

    Adds the four ``*_intersection`` columns (if ``overlap``), ``time_dist`` (if ``time``)
    and the four ``*_jaccard`` columns (if ``similarity``), keeping the columns of ``rows``.
    Every feature is symmetric, so the comparison runs once per unordered distinct pair
    (repeated and reciprocal rows share it) and is joined back onto the rows.
    """
    prof_cols = [c for c in profiles.columns if c != "id"]
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    unordered = rows.select(lo.alias("src"), hi.alias("dst")).distinct()
    joined = attach_wide_endpoints(unordered, profiles, prof_cols)
    out = {}
    for f in TEXT_FIELDS:
        a, b = F.col(f"{f}_tok_from"), F.col(f"{f}_tok_to")
        if overlap == "set":
            out[f"{FEATURE_PREFIX[f]}_intersection"] = S.set_overlap(a, b)
        elif overlap is not None:
            out[f"{FEATURE_PREFIX[f]}_intersection"] = S.multiset_overlap(a, b)
    if time:
        out["time_dist"] = F.abs(F.col("pub_year_from") - F.col("pub_year_to")).cast("int")
    for f in TEXT_FIELDS:
        a, b = F.col(f"{f}_chr_from"), F.col(f"{f}_chr_to")
        if similarity == "set":
            out[f"{FEATURE_PREFIX[f]}_jaccard"] = S.set_jaccard(a, b)
        elif similarity is not None:
            out[f"{FEATURE_PREFIX[f]}_jaccard"] = S.bag_jaccard(
                a, b, F.col(f"{f}_len_from"), F.col(f"{f}_len_to"))
    per_pair = joined.select(F.col("src").alias("_lo"), F.col("dst").alias("_hi"),
                             *[v.alias(k) for k, v in out.items()])
    keyed = rows.withColumns({"_lo": lo, "_hi": hi})
    return keyed.join(per_pair, ["_lo", "_hi"]).select(*rows.columns, *out.keys())


def link_features(papers: DataFrame, rows: DataFrame, stop_words: Iterable[str],
                  edges: DataFrame | None = None, overlap: str = "bag",
                  similarity: str = "bag", neighbours: str = "bag",
                  journal_mode: str = "journal") -> DataFrame:
    """The ten-feature table for every pair row whose endpoints are both papers.

    ``rows`` has src, dst and any other columns (such as label), which are kept.  ``edges``
    is the graph for common neighbours (default: ``rows`` itself, every row an edge).
    ``overlap``/``similarity``/``neighbours`` choose multiset or set semantics.
    """
    defaulted = paper_text_defaults(papers, journal_mode=journal_mode)
    profiles = stored_profiles(paper_profiles(defaulted, stop_words, overlap, similarity))
    text = text_pair_features(rows, profiles, overlap, similarity)
    graph_edges = edges if edges is not None else rows.select("src", "dst")
    cn = G.neighbour_overlap(rows, G.neighbour_counts(graph_edges), neighbours)
    out = text.join(cn, ["src", "dst"], "left").withColumn(
        "common_neighbours", F.coalesce("common_neighbours", F.lit(0).cast("bigint")))
    keep = [c for c in rows.columns]
    return out.select(*keep, *FEATURES)
