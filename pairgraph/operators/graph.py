"""Graph structure from pair tables: neighbour multisets, common neighbours and triangles.

The graph is kept in long form, one row per (vertex, neighbour) with its multiplicity.  Pairs
whose endpoints both have few neighbours compare two short lists, which are attached block by
block.  A pair with a hub expands the neighbours of its lower-degree endpoint and looks each
one up among the other endpoint's neighbours with an equi-join on (vertex, neighbour), so a hub's
neighbours are never put in one row or expanded against its own pairs, and no step enumerates all
pairs inside a vertex's neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.operators.pairs import attach_wide_endpoints

#: Vertices with more neighbours than this, repeats included, are hubs.
LONGEST_LIST = 1000


def pair_edges(pairs: DataFrame, positive_only: bool = False, label: str = "label") -> DataFrame:
    """Directed edges (src, dst), one per pair row, repeats and self-loops kept."""
    rows = pairs.where(F.col(label) == 1) if positive_only else pairs
    return rows.select("src", "dst")


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """(node_id, nbr, mult): how many times ``nbr`` is in ``node_id``'s neighbour multiset.

    Every edge (v, w) adds w to v and v to w; a self-loop (v, v) therefore adds v twice.
    Counted with partial aggregation, so a hub's many edges are pre-summed on every task.
    """
    both = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("nbr")) \
        .unionByName(edges.select(F.col("dst").alias("node_id"), F.col("src").alias("nbr")))
    return both.groupBy("node_id", "nbr").agg(F.count(F.lit(1)).alias("mult"))


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """One row per vertex: its neighbour multiset as an ascending array, and its length."""
    counts = neighbour_counts(edges)
    return counts.groupBy("node_id").agg(
        F.sort_array(F.flatten(F.collect_list(
            F.array_repeat(F.col("nbr"), F.col("mult").cast("int"))))).alias("neighbours"),
        F.sum("mult").alias("degree"))


def pair_neighbour_lists(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair rows with ``neighbours_from`` / ``neighbours_to`` from ``neighbour_lists``."""
    lists = neighbour_lists(edges).select("node_id", "neighbours")
    return attach_wide_endpoints(pairs, lists, ["neighbours"], "left", key="node_id")


def neighbour_overlap(pairs: DataFrame, counts: DataFrame, mode: str = "bag",
                      out: str = "common_neighbours", longest: int = LONGEST_LIST) -> DataFrame:
    """Common neighbours of each distinct (src, dst) in ``pairs``.

    ``counts`` is a (node_id, nbr, mult) table.  ``bag`` sums min(mult_src, mult_dst) over
    shared neighbours; ``set`` counts the shared neighbours.  Pairs with no shared neighbour
    (or an endpoint outside the graph) get 0.  One output row per distinct (src, dst).
    Vertices with more than ``longest`` neighbours are looked up instead of listed.
    """
    if mode not in ("bag", "set"):
        raise ValueError("mode must be 'bag' or 'set'")
    distinct_pairs = pairs.select("src", "dst").distinct()
    degree = counts.groupBy("node_id").agg(F.sum("mult").alias("deg"))
    hubs = degree.where(F.col("deg") > longest).select("node_id", F.lit(True).alias("hub"))
    marked = (distinct_pairs.join(hubs.toDF("src", "hub_s"), "src", "left")
              .join(hubs.toDF("dst", "hub_d"), "dst", "left"))
    with_hub = F.coalesce("hub_s", "hub_d", F.lit(False))
    listed = _listed_overlap(marked.where(~with_hub).select("src", "dst"),
                             counts.join(hubs, "node_id", "left_anti"), mode, out)
    looked_up = _looked_up_overlap(marked.where(with_hub).select("src", "dst"), counts, degree, mode, out)
    return distinct_pairs.join(listed.unionByName(looked_up), ["src", "dst"], "left") \
        .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))


def _listed_overlap(pairs: DataFrame, counts: DataFrame, mode: str, out: str) -> DataFrame:
    """Common neighbours of distinct pairs whose neighbours in ``counts`` fit in one row."""
    # A neighbour listed k times adds itself once and, in 'bag' mode, the tags 2 to k.
    lists = counts.groupBy("node_id").agg(
        F.collect_list("nbr").alias("nbrs"),
        F.collect_list(F.when(F.col("mult") > 1, F.struct("nbr", "mult"))).alias("repeated"))
    tags = F.flatten(F.transform("repeated", lambda r: F.transform(
        F.sequence(F.lit(2), r["mult"].cast("int")), lambda k: F.struct(r["nbr"].alias("nbr"), k.alias("k")))))
    lists = lists.select("node_id", "nbrs", *([tags.alias("again")] if mode == "bag" else []))
    both = attach_wide_endpoints(pairs, lists, lists.columns[1:], key="node_id")
    value = F.size(F.array_intersect("nbrs_from", "nbrs_to"))
    if mode == "bag":
        value += F.size(F.array_intersect("again_from", "again_to"))
    return both.select("src", "dst", value.cast("bigint").alias(out))


def _looked_up_overlap(pairs: DataFrame, counts: DataFrame, degree: DataFrame, mode: str, out: str) -> DataFrame:
    """Common neighbours of distinct pairs with any number of neighbours; none: no row."""
    oriented = (pairs
                .join(degree.select(F.col("node_id").alias("src"), F.col("deg").alias("deg_s")),
                      "src")
                .join(degree.select(F.col("node_id").alias("dst"), F.col("deg").alias("deg_d")),
                      "dst"))
    # Expand the endpoint with fewer neighbours; look the neighbours up on the other one.
    expand_src = F.col("deg_s") <= F.col("deg_d")
    oriented = oriented.select(
        "src", "dst",
        F.when(expand_src, F.col("src")).otherwise(F.col("dst")).alias("e"),
        F.when(expand_src, F.col("dst")).otherwise(F.col("src")).alias("o"))
    expanded = oriented.join(
        counts.select(F.col("node_id").alias("e"), "nbr", F.col("mult").alias("m_e")), "e")
    shared = expanded.join(
        counts.select(F.col("node_id").alias("o"), "nbr", F.col("mult").alias("m_o")),
        ["o", "nbr"])
    value = F.sum(F.least("m_e", "m_o")) if mode == "bag" else F.count(F.lit(1))
    return shared.groupBy("src", "dst").agg(value.cast("bigint").alias(out))


def common_neighbours(rows: DataFrame, edges: DataFrame, mode: str = "bag",
                      out: str = "common_neighbours") -> DataFrame:
    """Add the common-neighbour count in graph ``edges`` to every (src, dst) row.

    Computed once per distinct pair and joined back, so a pair listed k times gives k rows.
    """
    overlap = neighbour_overlap(rows, neighbour_counts(edges), mode, out)
    return rows.join(overlap, ["src", "dst"], "left") \
        .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple graph: distinct (a, b) with a < b; self-loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def _edge_triangles(simple: DataFrame) -> DataFrame:
    """(a, b, t): the number of triangles through each undirected edge {a, b}."""
    counts = (simple.select(F.col("a").alias("node_id"), F.col("b").alias("nbr"))
              .unionByName(simple.select(F.col("b").alias("node_id"), F.col("a").alias("nbr")))
              .withColumn("mult", F.lit(1).cast("bigint")))
    pairs = simple.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return neighbour_overlap(pairs, counts, "set", "t") \
        .select(F.col("src").alias("a"), F.col("dst").alias("b"), "t")


def triangle_count(edges: DataFrame) -> DataFrame:
    """Triangles containing each vertex of ``edges``, ignoring direction, repeats, loops.

    Every id seen as src or dst gets a row (0 when in no triangle).  A vertex lies on two
    edges of each of its triangles, so it is the sum of its edges' triangle counts over two.
    """
    per_edge = _edge_triangles(simple_edges(edges))
    per_vertex = (per_edge.select(F.col("a").alias("node_id"), "t")
                  .unionByName(per_edge.select(F.col("b").alias("node_id"), "t"))
                  .groupBy("node_id").agg((F.sum("t") / 2).cast("bigint").alias("triangles")))
    vertices = edges.select(F.col("src").alias("node_id")) \
        .unionByName(edges.select(F.col("dst").alias("node_id"))).distinct()
    return vertices.join(per_vertex, "node_id", "left") \
        .select("node_id", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row: the number of distinct triangles (sum over edges of their count, over 3)."""
    per_edge = _edge_triangles(simple_edges(edges))
    return per_edge.agg((F.coalesce(F.sum("t"), F.lit(0)) / 3).cast("bigint").alias("triangles"))
