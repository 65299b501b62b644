"""Communities of a graph, found by raising its modularity (the Louvain method, in parallel).

Every vertex starts alone and moves to the neighbouring community that raises modularity most.  All
vertices choose at once, but only a hashed half of them moves in a round, because two neighbours
that both move would swap places for ever.  When few still move, each community becomes one vertex
of a smaller graph and the rounds start again, until no move helps.

Weights and degrees are whole numbers and ties go to the least community, so the result is the same
for any order and partitioning of the rows.  Every round is stored; none needs a vertex's neighbours
in one place, so hubs are like other vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.operators.graph import simple_edges
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

ROUNDS = 12
#: Rounds end when no more than this share of the vertices moved.
FEW = 0.005
LEVELS = 20


def moved(links: DataFrame, vertices: DataFrame, total: int, number: int) -> DataFrame:
    """``vertices`` after one round: (id, degree, community, moved)."""
    home = vertices.select("id", "degree", F.col("community").alias("home"))
    sizes = vertices.groupBy("community").agg(F.sum("degree").alias("size"))
    near = (links.where("src <> dst")
            .join(home.select(F.col("id").alias("dst"), F.col("home").alias("community")), "dst")
            .select(F.col("src").alias("id"), "community", "weight")
            .unionAll(vertices.select("id", "community", F.lit(0).cast("long"))))
    options = near.groupBy("id", "community").agg(F.sum("weight").alias("weight")).join(home, "id").join(
        sizes, "community")
    stays = F.col("community") == F.col("home")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * others.cast("double") / total
    best = (options.withColumn("gain", gain).groupBy("id", "degree", "home")
            .agg(F.max(F.struct("gain", (-F.col("community")).alias("to"))).alias("best"),
                 F.max(F.when(stays, F.col("gain"))).alias("stay")))
    may_move = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(2)) == 0
    moves = may_move & (F.col("best.gain") > F.col("stay") + 1e-9)
    return best.select("id", "degree", F.when(moves, -F.col("best.to")).otherwise(F.col("home")).alias("community"),
                       moves.alias("moved"))


def merged(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """The links between communities; those inside one link it to itself."""
    of = vertices.select("id", "community")
    return (links.join(of.toDF("src", "a"), "src").join(of.toDF("dst", "b"), "dst")
            .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")))


def communities(edges: DataFrame) -> DataFrame:
    """(node_id, community, size) of every vertex with an edge to another, from edges (src, dst).

    Direction, repeats and self-loops don't matter.  A community is named by its least vertex.
    """
    spark = edges.sparkSession
    simple = simple_edges(edges)
    links = write_table(simple.unionAll(simple.select("b", "a")).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).cast("long").alias("weight")),
        fresh_dir(spark, "community-links"))
    total = links.count()
    found = links.select(F.col("src").alias("node_id"), F.col("src").alias("community")).distinct()
    for level in range(LEVELS):
        vertices = links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")).withColumn(
            "community", F.col("id"))
        any_moved = False
        for number in range(ROUNDS):
            vertices = write_table(moved(links, vertices, total, level * ROUNDS + number),
                                   fresh_dir(spark, "community-round"))
            count, moves = vertices.agg(F.count("*"), F.count_if(F.col("moved"))).first()
            any_moved |= moves > 0
            if moves <= FEW * count and number % 2:
                break
        if not any_moved:
            break
        found = write_table(found.join(vertices.select(F.col("id").alias("community"), F.col("community").alias("next")),
                                       "community").select("node_id", F.col("next").alias("community")),
                            fresh_dir(spark, "community-members"))
        links = write_table(merged(links, vertices), fresh_dir(spark, "community-links"))
    named = found.groupBy("community").agg(F.min("node_id").alias("least"), F.count("*").alias("size"))
    return found.join(named, "community").select("node_id", F.col("least").alias("community"), "size")


def modularity(edges: DataFrame, members: DataFrame) -> float:
    """How much denser than by chance the edges are inside the communities of (node_id, community)."""
    simple = simple_edges(edges)
    of = members.select("node_id", "community")
    ends = simple.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select("ca", "cb")
    count = ends.count()
    inside = ends.select(F.col("ca").alias("c"), (F.col("ca") == F.col("cb")).cast("int").alias("inside")).unionAll(
        ends.select("cb", F.lit(0)))
    part = F.sum("inside") / count - (F.count("*") / (2 * count)) ** 2
    return inside.groupBy("c").agg(part.alias("q")).agg(F.sum("q")).first()[0] or 0.0
