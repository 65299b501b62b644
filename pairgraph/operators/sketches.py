"""Neighbour counts and a sampled triangle total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_neighbours(edges: DataFrame) -> DataFrame:
    """(node_id, distinct_neighbours) over the undirected links of ``edges`` (src, dst).

    Distinct (vertex, neighbour) rows are counted, which costs one small row for each link and
    gathers no hub's neighbours.  A self-link counts the vertex itself.
    """
    both = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("nbr")) \
        .unionByName(edges.select(F.col("dst").alias("node_id"), F.col("src").alias("nbr")))
    return both.distinct().groupBy("node_id").agg(
        F.count(F.lit(1)).alias("distinct_neighbours"))


def approx_triangle_total(edges: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """One row (triangles, exact_edges): an estimate of the number of distinct triangles.

    Edges of the undirected simple graph are sampled by a seeded hash with probability
    ``fraction``; for each sampled edge the exact number of triangles through it is found by
    intersecting its endpoints' neighbour sets (lower-degree endpoint expanded), and the sum
    divided by 3 * ``fraction`` is an unbiased estimate of the total.  Work is about
    ``fraction`` of the exact count's; the result is reproducible for a given seed.
    """
    from pairgraph.operators import graph as G
    simple = G.simple_edges(edges)
    keep = (F.abs(F.xxhash64(F.lit(seed), "a", "b")) % 1_000_000) < int(fraction * 1_000_000)
    sample = simple.where(keep).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    counts = (simple.select(F.col("a").alias("node_id"), F.col("b").alias("nbr"))
              .unionByName(simple.select(F.col("b").alias("node_id"), F.col("a").alias("nbr")))
              .withColumn("mult", F.lit(1).cast("bigint")))
    per_edge = G.neighbour_overlap(sample, counts, "set", "t") \
        .select(F.col("src").alias("a"), F.col("dst").alias("b"), "t")
    # One aggregation over all edges: the exact edge count and the sampled triangle sum.
    totals = simple.join(per_edge, ["a", "b"], "left").agg(
        F.count(F.lit(1)).alias("exact_edges"), F.coalesce(F.sum("t"), F.lit(0)).alias("s"))
    return totals.select(
        F.round(F.col("s") / F.lit(3.0 * fraction)).cast("bigint").alias("triangles"),
        F.col("exact_edges").cast("bigint"))
