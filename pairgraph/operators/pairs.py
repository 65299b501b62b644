"""Attaching paper attributes to pair rows, and pair rows that cannot get them.

A pair row is (src, dst, ...).  Attributes of the src paper get the suffix ``_from`` and
those of the dst paper ``_to``.  Narrow attributes are attached by plain equi-joins on the paper
id; adaptive execution turns them into broadcasts when the measured node side is small and
splits the hub papers' skewed partitions when it is not.  Wide attributes, such as texts and
lists, are attached block by block, so that they are never shuffled once for every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks that the papers are dealt to when wide attributes are attached.
BLOCKS = 12


def project_endpoint(nodes: DataFrame, cols: Sequence[str], suffix: str,
                     key: str = "id", as_key: str | None = None) -> DataFrame:
    """Select ``key`` and ``cols`` of the node table, renaming the columns with ``suffix``."""
    return nodes.select(F.col(key).alias(as_key or key),
                        *[F.col(c).alias(c + suffix) for c in cols])


def attach_endpoints(pairs: DataFrame, nodes: DataFrame, cols: Sequence[str],
                     how: str = "inner", key: str = "id") -> DataFrame:
    """Add ``<col>_from`` for the src paper and ``<col>_to`` for the dst paper.

    ``how='inner'`` drops pairs with an unknown endpoint; ``'left'`` keeps them with NULLs.
    Node ids must be unique, so every pair row yields at most one output row.
    """
    src_side = project_endpoint(nodes, cols, "_from", key, "src")
    dst_side = project_endpoint(nodes, cols, "_to", key, "dst")
    return pairs.join(src_side, "src", how).join(dst_side, "dst", how)


def _cell(block_a: Column, block_b: Column) -> Column:
    """Number of the unordered pair of two blocks, from 0 without gaps."""
    low, high = F.least(block_a, block_b), F.greatest(block_a, block_b)
    return (F.shiftright(high * (high + 1), 1) + low).cast("int")


def attach_wide_endpoints(pairs: DataFrame, nodes: DataFrame, cols: Sequence[str],
                          how: str = "inner", key: str = "id", blocks: int = BLOCKS) -> DataFrame:
    """The rows of ``attach_endpoints``, for attributes much wider than a pair row.

    Papers are dealt to ``blocks`` blocks, and there is one partition for every two blocks.  It
    gets the pairs between them and the papers of both, so that both joins run in place: a paper
    is sent ``blocks`` times, however many pairs it has, and a pair row travels without attributes.
    """
    def block(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")

    cells = blocks * (blocks + 1) // 2
    dealt = pairs.withColumn("_cell", _cell(block("src"), block("dst"))).repartitionById(cells, "_cell")
    copies = (nodes.select(key, *cols)
              .withColumn("_cell", F.explode(F.array(*[_cell(F.lit(b), block(key)) for b in range(blocks)])))
              .repartitionById(cells, "_cell"))

    def side(end: str, suffix: str) -> DataFrame:
        return copies.select("_cell", F.col(key).alias(end), *[F.col(c).alias(c + suffix) for c in cols])

    # The second join builds a hash table of papers, as a sort would spill the widened pairs.
    return (dealt.join(side("src", "_from").hint("merge"), ["_cell", "src"], how)
            .join(side("dst", "_to").hint("shuffle_hash"), ["_cell", "dst"], how)
            .select(*pairs.columns, *[c + "_from" for c in cols], *[c + "_to" for c in cols]))


def pair_endpoint_attributes(pairs: DataFrame, defaulted: DataFrame) -> DataFrame:
    """Labelled pairs with both papers' defaulted attributes, unknown endpoints dropped."""
    cols = ["pub_year", "title", "authors", "journal", "abstract"]
    out = attach_wide_endpoints(pairs, defaulted, cols)
    return out.select("src", "dst", "label",
                      *[F.col(c + s) for c in cols for s in ("_from", "_to")])


def time_distance(pairs: DataFrame, nodes: DataFrame, year: str = "pub_year") -> DataFrame:
    """Absolute year gap of each pair whose endpoints both exist; NULL when a year is NULL."""
    out = attach_endpoints(pairs, nodes, [year])
    gap = F.abs(F.col(f"{year}_from") - F.col(f"{year}_to")).cast("int")
    return out.select(*pairs.columns, gap.alias("time_dist"))


def dangling_pairs(pairs: DataFrame, nodes: DataFrame, key: str = "id") -> DataFrame:
    """Pair rows with an endpoint missing from ``nodes``; ``missing`` is src, dst or both.

    Two left-anti style lookups expressed as left joins against the distinct id column, so
    repeated pair rows stay repeated.
    """
    ids = nodes.select(F.col(key).alias("_id")).distinct()
    flagged = (pairs
               .join(ids.withColumnRenamed("_id", "src").withColumn("_src_ok", F.lit(True)),
                     "src", "left")
               .join(ids.withColumnRenamed("_id", "dst").withColumn("_dst_ok", F.lit(True)),
                     "dst", "left"))
    src_missing = F.col("_src_ok").isNull()
    dst_missing = F.col("_dst_ok").isNull()
    missing = (F.when(src_missing & dst_missing, "both")
               .when(src_missing, "src").when(dst_missing, "dst"))
    cols = [c for c in pairs.columns]
    return flagged.where(src_missing | dst_missing) \
        .select(*cols, missing.alias("missing"))
