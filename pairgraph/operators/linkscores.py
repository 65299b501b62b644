"""Unsupervised link scores of given paper pairs, from the neighbourhoods they share.

The work is bound to the pairs asked for: each expands only its endpoint with fewer neighbours
and looks those up at the other one, so no step lists the pairs around a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairgraph.operators.linkrank import simple_graph
from pairgraph.operators.ranking import rank_in_group
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

#: Scores that differ by less than this share of them are equal.
TIE = 1e-9


def link_scores(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Five neighbourhood scores for each distinct unlinked (src, dst) of ``pairs``.

    ``edges`` (src, dst) are read as an undirected graph without loops or repeats.  Pairs of a
    paper with itself are left out; papers outside the graph have no neighbours.
    """
    adj = simple_graph(edges)
    degree = adj.groupBy("v").agg(F.count("*").alias("deg"))
    wanted = pairs.where("src <> dst").select("src", "dst").distinct().join(
        adj.toDF("src", "dst"), ["src", "dst"], "left_anti")
    none = F.lit(0).cast("long")
    # Scores don't depend on the direction, so (a, b) and (b, a) are scored once.
    both = (wanted.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct()
            .join(degree.toDF("a", "deg_a"), "a", "left").join(degree.toDF("b", "deg_b"), "b", "left")
            .select("a", "b", F.coalesce("deg_a", none).alias("deg_a"),
                    F.coalesce("deg_b", none).alias("deg_b")))
    fewer = F.col("deg_a") <= F.col("deg_b")
    shared = (both.where("deg_a > 0 AND deg_b > 0")
              .select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("few"),
                      F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("many"))
              .join(adj.toDF("few", "x"), "few").join(adj.toDF("many", "x"), ["many", "x"])
              .join(degree.toDF("x", "deg"), "x")
              .groupBy("a", "b").agg(F.count("*").alias("common"),
                                     F.sum(1 / F.log("deg")).alias("adamic_adar"),
                                     F.sum(1 / F.col("deg")).alias("resource_allocation")))
    common = F.coalesce("common", none)
    union = F.col("deg_a") + F.col("deg_b") - common
    scored = both.join(shared, ["a", "b"], "left").select(
        "a", "b", common.alias("common_neighbours"),
        F.when(union > 0, common / union).otherwise(0.0).alias("jaccard"),
        F.coalesce("adamic_adar", F.lit(0.0)).alias("adamic_adar"),
        F.coalesce("resource_allocation", F.lit(0.0)).alias("resource_allocation"),
        (F.col("deg_a") * F.col("deg_b")).alias("preferential_attachment"))
    return (wanted.withColumns({"a": F.least("src", "dst"), "b": F.greatest("src", "dst")})
            .join(scored, ["a", "b"]).drop("a", "b"))


def rank_candidates(scored: DataFrame, by: str = "adamic_adar") -> DataFrame:
    """``scored`` with each src's ``rank`` by falling score; equal scores go by dst.

    Sums of the same terms can differ in their last digits, so the distinct scores of a paper
    are first put in classes: a class ends where the next score is lower by more than ``TIE``.
    """
    # Stored, because a sum made anew may end in other digits and would miss its class.
    scored = write_table(scored, fresh_dir(scored.sparkSession, "link-scores"))
    falling = Window.partitionBy("src").orderBy(F.desc(by))
    classes = (scored.select("src", by).distinct()
               .withColumn("above", F.lag(by).over(falling))
               .withColumn("tie", F.sum(F.when(F.col(by) < F.col("above") * (1 - TIE), 1)
                                        .otherwise(0)).over(falling)).drop("above"))
    return rank_in_group(scored.join(classes, ["src", by]), "src", ["tie", "dst"]).drop("tie")
