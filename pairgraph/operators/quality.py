"""Profiles of the input tables before feature work: counts, repeats, loops, conflicts.

Every statistic is an aggregate over the pair table (with map-side partial aggregation) or a
join against the distinct pair set, so the cost is linear in the pair rows and a hub paper
only makes one key of a pre-aggregated shuffle larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_counts(**named_tables: DataFrame) -> DataFrame:
    """One row per table: (dataset, row_count), counting every row."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "row_count")
             for name, df in named_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_labels(pairs: DataFrame) -> DataFrame:
    """Ordered pairs labelled both 1 and 0, with the number of rows of each label."""
    counts = pairs.groupBy("src", "dst").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("label") == 0, 1)).alias("negatives"))
    return counts.where((F.col("positives") > 0) & (F.col("negatives") > 0))


def candidate_leakage(candidates: DataFrame, labeled: DataFrame) -> DataFrame:
    """Distinct candidate pairs already labelled in the same or the reverse direction.

    The labelled side is reduced to one row per ordered pair with its label set before
    joining, so a heavily repeated labelled pair does not multiply the join.
    """
    labels = labeled.groupBy("src", "dst").agg(F.collect_set("label").alias("lab"))
    cands = candidates.select("src", "dst").distinct()
    same = labels.select("src", "dst", F.col("lab").alias("same_lab"))
    rev = labels.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                        F.col("lab").alias("rev_lab"))
    joined = cands.join(same, ["src", "dst"], "left").join(rev, ["src", "dst"], "left")
    both = F.array_union(F.coalesce("same_lab", F.array().cast("array<int>")),
                         F.coalesce("rev_lab", F.array().cast("array<int>")))
    return joined.where(F.col("same_lab").isNotNull() | F.col("rev_lab").isNotNull()).select(
        "src", "dst",
        F.col("same_lab").isNotNull().alias("same_direction"),
        F.col("rev_lab").isNotNull().alias("reverse_direction"),
        F.array_sort(both).alias("labels"))


def pair_quality(pairs: DataFrame, papers: DataFrame, dataset: str,
                 label: str | None = "label") -> DataFrame:
    """One profile row of a pair table; see ``pair_quality_report`` for the columns."""
    ids = papers.select(F.col("id").alias("_id"))
    whole = pairs.columns
    flagged = (pairs
               .join(ids.withColumnRenamed("_id", "src").withColumn("_s", F.lit(1)), "src", "left")
               .join(ids.withColumnRenamed("_id", "dst").withColumn("_d", F.lit(1)), "dst", "left"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
        F.count(F.when(F.col("_s").isNull() | F.col("_d").isNull(), 1))
        .alias("unknown_endpoint_rows"))
    distinct_rows = pairs.select(*whole).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_pair = pairs.groupBy("src", "dst").agg(
        *([((F.max(label) != F.min(label)).cast("int") + 1).alias("n_labels")] if label
          else [F.lit(1).alias("n_labels")]))
    rev = per_pair.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                          F.lit(1).alias("_rev"))
    pair_stats = per_pair.join(rev, ["src", "dst"], "left").agg(
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.count(F.when((F.col("src") != F.col("dst")) & F.col("_rev").isNotNull(), 1))
        .alias("reciprocal_pairs"),
        F.count(F.when(F.col("n_labels") > 1, 1)).alias("conflicting_pairs"))
    # Three one-row aggregates, stacked with NULLs in each other's columns and folded into
    # one row (no join, so no cross product even of single rows).
    cols = ["rows", "self_loops", "unknown_endpoint_rows", "distinct_rows", "distinct_pairs",
            "reciprocal_pairs", "conflicting_pairs"]

    def widen(df):
        return df.select(*[F.col(c).cast("bigint") if c in df.columns
                           else F.lit(None).cast("bigint").alias(c) for c in cols])
    folded = widen(totals).unionByName(widen(distinct_rows)).unionByName(widen(pair_stats)) \
        .agg(*[F.max(c).alias(c) for c in cols])
    return folded.select(
        F.lit(dataset).alias("dataset"), "rows", "distinct_pairs",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "self_loops", "unknown_endpoint_rows", "reciprocal_pairs",
        (F.col("conflicting_pairs") if label else F.lit(0).cast("bigint"))
        .alias("conflicting_pairs"))


def pair_quality_report(labeled: DataFrame, candidates: DataFrame,
                        papers: DataFrame) -> DataFrame:
    """Repeats, self-loops, unknown endpoints, reciprocal and conflicting pairs per table."""
    return pair_quality(labeled, papers, "labeled_pairs", "label").unionByName(
        pair_quality(candidates, papers, "candidate_pairs", None))
