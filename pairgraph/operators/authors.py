"""How often the authors of one paper have cited the authors of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\r\x0b\f"


def author_names(authors: Column) -> Column:
    """The distinct names between commas, without outer white space; [] for NULL."""
    names = F.transform(F.split(authors, ","), lambda name: F.btrim(name, F.lit(BLANK)))
    return F.coalesce(F.array_distinct(F.filter(names, lambda name: name != "")),
                      F.array().cast("array<string>"))


def author_citations(pairs: DataFrame, papers: DataFrame, citations: DataFrame) -> DataFrame:
    """``pairs`` whose src and dst are papers, with ``author_citations``.

    That is the number of citations from a paper by an author of src to a paper by an author of
    dst, added up over all pairs of such authors.  Citations are counted once per (author, author)
    for the whole corpus and looked up.  What src and dst cite of each other is then taken off,
    so that a pair's own link does not show: src citing dst counts once for each two of their
    authors, and dst citing src for each two of the authors they share.
    """
    names = papers.select("id", author_names(F.col("authors")).alias("names"))
    cited = citations.where("citing <> cited").select("citing", "cited").distinct()
    counts = (cited.join(names.toDF("citing", "x"), "citing").join(names.toDF("cited", "y"), "cited")
              .select(F.explode("x").alias("x"), "y").select("x", F.explode("y").alias("y"))
              .groupBy("x", "y").agg(F.count("*").alias("n")))
    known = (pairs.select("src", "dst").distinct()
             .join(names.toDF("src", "x"), "src").join(names.toDF("dst", "y"), "dst"))
    total = (known.select("src", "dst", F.explode("x").alias("x"), "y")
             .select("src", "dst", "x", F.explode("y").alias("y")).join(counts, ["x", "y"])
             .groupBy("src", "dst").agg(F.sum("n").alias("total")))
    there = cited.select(F.col("citing").alias("src"), F.col("cited").alias("dst"),
                         F.lit(1).alias("there"))
    back = there.toDF("dst", "src", "back")
    both = F.size(F.array_intersect("x", "y"))
    own = (F.coalesce("there", F.lit(0)) * F.size("x") * F.size("y")
           + F.coalesce("back", F.lit(0)) * both * both)
    counted = (known.join(total, ["src", "dst"], "left").join(there, ["src", "dst"], "left")
               .join(back, ["src", "dst"], "left")
               .select("src", "dst", (F.coalesce("total", F.lit(0)) - own).cast("long")
                       .alias("author_citations")))
    return pairs.join(counted, ["src", "dst"]).select(*pairs.columns, "author_citations")
