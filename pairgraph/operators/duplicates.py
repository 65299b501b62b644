"""Records of the same paper under different ids, found by record linkage.

1. Records that say the same in every field are one at once, so thousands of copies cost one row.
2. Two records are compared if they meet in a block: same authors and year, same start of the title
   and year, or same start of the abstract.  A block above ``BLOCK`` records is divided by further
   words of the title, so no common value pairs up all its records.
3. Each comparison is a pattern of levels, one for each field.  How much each level speaks for a
   match is learned from the counts of the patterns, without labels, by expectation-maximisation
   (the model of Fellegi and Sunter).  There are at most a few hundred patterns, however many pairs.
4. Pairs that match with ``MATCH`` probability or more are joined to components.

Missing fields speak neither for nor against a match.  Ids are no evidence.  Records without title,
authors and abstract stay alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgraph.operators.components import components
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

#: Records that a block may hold before it is divided.
BLOCK = 50
MATCH = 0.9
ABSTRACT_START = 12
#: For each field: its levels, with the share of matches and of other pairs assumed at first.
LEVELS = {
    "title": {"starts_alike": (0.85, 0.05), "similar": (0.1, 0.05), "different": (0.05, 0.9)},
    "authors": {"same": (0.85, 0.3), "some": (0.1, 0.2), "different": (0.05, 0.5)},
    "abstract": {"same": (0.8, 0.01), "starts_alike": (0.1, 0.01), "different": (0.1, 0.98)},
    "journal": {"same": (0.9, 0.2), "different": (0.1, 0.8)},
    "pub_year": {"same": (0.9, 0.5), "near": (0.07, 0.1), "different": (0.03, 0.4)},
}
#: Weight of the assumed shares, in pairs; small tables lean on them.
ASSUMED = 20.0
ROUNDS = 200


def normalised(papers: DataFrame) -> DataFrame:
    """(id, title, authors, abstract, journal, pub_year, same): words and names in lower case.

    Empty fields are null.  ``same`` is a hash of all fields, null where nothing identifies a paper.
    """
    def words(name: str) -> Column:
        found = F.filter(F.split(F.lower(name), r"\s+"), lambda w: w != "")
        return F.when(F.size(found) > 0, found)

    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split(F.lower("authors"), ","), F.trim), lambda n: n != "")))
    rows = papers.select("id", words("title").alias("title"), F.when(F.size(names) > 0, names).alias("authors"),
                         words("abstract").alias("abstract"),
                         F.array_join(words("journal"), " ").alias("journal"), "pub_year")
    known = F.coalesce("title", "authors", "abstract").isNotNull()
    # Where a field ends counts too, and so does which one is missing.
    said = F.to_json(F.struct("title", "authors", "abstract", "journal", "pub_year"), {"ignoreNullFields": "false"})
    return rows.withColumn("same", F.when(known, F.sha2(said, 256)))


def block_keys() -> dict[str, list[Column]]:
    """For each way to meet: the key of a block, then what divides it while it is too large."""
    def start(field: str, n: int) -> Column:
        return F.when(F.size(field) >= n, F.slice(field, 1, n))

    title = [F.get(F.col("title"), i) for i in range(4)]
    return {
        "authors": [F.when(F.col("authors").isNotNull() & F.col("pub_year").isNotNull(),
                           F.xxhash64("authors", "pub_year")), *title],
        "title": [F.when(start("title", 2).isNotNull() & F.col("pub_year").isNotNull(),
                         F.xxhash64(start("title", 2), "pub_year")), *title[2:], F.col("authors")],
        "abstract": [F.when(start("abstract", ABSTRACT_START).isNotNull(),
                            F.xxhash64(start("abstract", ABSTRACT_START))), *title],
    }


def blocks(records: DataFrame) -> DataFrame:
    """(block, id): the blocks that each record is compared in, none much above ``BLOCK`` records.

    What all divisions leave too large, records alike in all of these, is dealt out by a hash of the
    whole record.  Each division is stored, so that the next one reads only what it has to divide.
    """
    spark, keys = records.sparkSession, block_keys()
    ways = F.array([F.when(first.isNotNull(), F.struct(
        F.xxhash64(F.lit(way), first).alias("block"),
        F.array([F.xxhash64(F.lit(i), m) for i, m in enumerate(more)]).alias("more")))
        for way, (first, *more) in keys.items()])
    rows = write_table(records.select("id", "same", F.explode(ways).alias("way")).where("way IS NOT NULL")
                       .select("id", "same", "way.*"), fresh_dir(spark, "open-blocks"))
    small = []
    for depth in range(max(map(len, keys.values())) + 1):
        sizes = rows.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
        sized = write_table(rows.join(sizes, "block", "left"), fresh_dir(spark, "sized-blocks"))
        small.append(sized.where("n IS NULL").select("block", "id"))
        large = sized.where("n IS NOT NULL")
        if large.isEmpty():
            break
        rows = large.select("id", "same", F.xxhash64("block", F.get("more", F.lit(depth))).alias("block"), "more")
    else:
        dealt = F.pmod(F.xxhash64("same"), F.ceil(F.col("n") / BLOCK))
        small.append(large.select(F.xxhash64("block", dealt).alias("block"), "id"))
    return reduce(DataFrame.unionAll, small)


def compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` of records (a, b) with the level of each field, null where one is missing."""
    def ends(field: str) -> tuple[Column, Column]:
        return F.col(f"a.{field}"), F.col(f"b.{field}")

    def known(field: str, level: Column) -> Column:
        a, b = ends(field)
        return F.when(a.isNotNull() & b.isNotNull(), level).alias(field)

    def overlap(field: str) -> Column:
        a, b = ends(field)
        return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))

    def begins_alike(field: str, least: int) -> Column:
        """The shorter one is how the longer one begins."""
        a, b = ends(field)
        n = F.least(F.size(a), F.size(b))
        return (a == b) | ((n >= least) & (F.slice(a, F.lit(1), n) == F.slice(b, F.lit(1), n)))

    year = F.abs(F.col("a.pub_year") - F.col("b.pub_year"))
    return pairs.select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"),
        known("title", F.when(begins_alike("title", 2), "starts_alike").when(overlap("title") >= 0.6, "similar")
              .otherwise("different")),
        known("authors", F.when(F.col("a.authors") == F.col("b.authors"), "same")
              .when(F.arrays_overlap("a.authors", "b.authors"), "some").otherwise("different")),
        known("abstract", F.when(F.col("a.abstract") == F.col("b.abstract"), "same")
              .when(begins_alike("abstract", ABSTRACT_START), "starts_alike").otherwise("different")),
        known("journal", F.when(F.col("a.journal") == F.col("b.journal"), "same").otherwise("different")),
        known("pub_year", F.when(year == 0, "same").when(year == 1, "near").otherwise("different")))


def match_probabilities(patterns: list[tuple[tuple[str | None, ...], int]]) -> list[float]:
    """The probability of a match for each (levels in the order of ``LEVELS``, number of pairs)."""
    counts = np.array([n for _, n in patterns], dtype=float)
    fields = list(LEVELS)
    has = [np.array([[levels[i] == name for name in LEVELS[f]] for levels, _ in patterns], dtype=float)
           .reshape(-1, len(LEVELS[f])) for i, f in enumerate(fields)]
    assumed = [np.array(list(LEVELS[f].values())).T for f in fields]
    shares, prior = assumed, 0.5
    match = np.zeros(len(patterns))
    for _ in range(ROUNDS):
        odds = np.log(prior / (1 - prior)) + sum(h @ (np.log(s[0]) - np.log(s[1])) for h, s in zip(has, shares))
        before, match = match, 1 / (1 + np.exp(-odds))
        if np.abs(match - before).max(initial=0) < 1e-9:
            break
        prior = (counts @ match + ASSUMED / 2) / (counts.sum() + ASSUMED)
        shares = []
        for h, start in zip(has, assumed):
            seen = np.array([(counts * match) @ h, (counts * (1 - match)) @ h]) + ASSUMED * start
            shares.append(seen / seen.sum(axis=1, keepdims=True))
    return match.tolist()


def matching_pairs(records: DataFrame) -> DataFrame:
    """(a, b, probability) of the records taken for the same paper, from distinct ``normalised`` rows."""
    spark = records.sparkSession
    member = write_table(blocks(records), fresh_dir(spark, "record-blocks"))
    met = (member.alias("x").join(member.alias("y"), "block").where("x.id < y.id")
           .select(F.col("x.id").alias("a_id"), F.col("y.id").alias("b_id")).distinct())
    sides = [records.select(F.col("id").alias(f"{s}_id"), F.struct(*records.columns).alias(s)) for s in "ab"]
    pairs = write_table(compared(met.join(sides[0], "a_id").join(sides[1], "b_id")), fresh_dir(spark, "compared-records"))
    fields = list(LEVELS)
    # One row for each combination of levels, at most 4 * 4 * 4 * 3 * 4.
    patterns = [(tuple(r[f] for f in fields), r["n"]) for r in pairs.groupBy(fields).agg(F.count("*").alias("n"))
                .orderBy(fields).collect()]
    known = [(*levels, p) for (levels, _), p in zip(patterns, match_probabilities(patterns)) if p >= MATCH]
    schema = ", ".join(f"_{f} string" for f in fields) + ", probability double"
    alike = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in fields]
    return pairs.join(spark.createDataFrame(known, schema), alike).select("a", "b", "probability")


def resolve_papers(papers: DataFrame) -> DataFrame:
    """(record_id, paper_id) for every row of ``papers``; a paper is named by its least record."""
    spark = papers.sparkSession
    rows = write_table(normalised(papers), fresh_dir(spark, "records"))
    alone = F.coalesce("same", F.concat(F.lit("id "), F.col("id").cast("string")))
    firsts = rows.groupBy(alone.alias("key")).agg(F.min("id").alias("first"))
    of = write_table(rows.select("id", alone.alias("key")).join(firsts, "key").select("id", "first"),
                     fresh_dir(spark, "equal-records"))
    distinct = write_table(rows.where("same IS NOT NULL").join(of.where("id = first").select("id"), "id", "left_semi"),
                           fresh_dir(spark, "distinct-records"))
    joined = components(matching_pairs(distinct).select("a", "b")).select(F.col("id").alias("first"), "component")
    return of.join(joined, "first", "left").select(
        F.col("id").alias("record_id"), F.coalesce("component", "first").alias("paper_id"))


def with_paper_ids(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """``pairs`` with src and dst replaced by their paper_id; ids without a record stay."""
    found = pairs
    for end in ("src", "dst"):
        ids = papers.select(F.col("record_id").alias(end), F.col("paper_id").alias("_paper"))
        found = found.join(ids, end, "left").withColumn(end, F.coalesce("_paper", end)).drop("_paper")
    return found.select(pairs.columns)
