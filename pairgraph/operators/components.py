"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir


def toward_least(edges: DataFrame) -> DataFrame:
    """Join each vertex's neighbours to the least of them, first over all, then the lesser ones."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.where("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b"))).where("a > b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for each vertex with an edge (a, b); the component is its least vertex.

    Rounds alternate between stars around larger and smaller neighbours until nothing changes,
    which takes about the logarithm of the longest path.  Each round is written to the session's
    shared folder, so a lost executor costs no more than that round.
    """
    spark = edges.sparkSession
    print_of = [F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1_000_003)]
    before = None
    at = write_table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(),
                     fresh_dir(spark, "edges"))
    while (now := tuple(at.agg(*print_of).first())) != before:
        before = now
        at = write_table(toward_least(at), fresh_dir(spark, "edges"))
    stars = at.toDF("id", "component")
    return stars.union(stars.select("component", "component").distinct())
