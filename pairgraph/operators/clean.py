"""Node-table cleaning: text defaults, dropping incomplete papers, and a reproducible cap.

All are narrow projections or filters over the papers table (no shuffle), except the cap,
which is a global top-n by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAPER_COLUMNS = ["id", "pub_year", "title", "authors", "journal", "abstract"]


def fill_missing_text(papers: DataFrame, cols=("authors", "journal", "abstract"),
                      value: str = "") -> DataFrame:
    """Replace NULL in the given text columns with ``value``; other columns are untouched."""
    return papers.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def paper_text_defaults(papers: DataFrame, fallback: str = "title",
                        journal_mode: str = "journal") -> DataFrame:
    """Fill missing paper text so every pair feature has something to compare.

    NULL authors, journal and abstract become ''; then an abstract, journal or author list
    that is exactly '' becomes the title (which may itself be NULL).  White space alone is
    not empty.  With ``journal_mode='abstract'`` a non-empty journal is replaced by the
    (already defaulted) abstract, so feature tables made that way can be rebuilt exactly.
    """
    if journal_mode not in ("journal", "abstract"):
        raise ValueError("journal_mode must be 'journal' or 'abstract'")
    filled = fill_missing_text(papers)
    fb = F.col(fallback)
    abstract = F.when(F.col("abstract") == "", fb).otherwise(F.col("abstract"))
    kept_journal = F.col("journal") if journal_mode == "journal" else abstract
    journal = F.when(F.col("journal") == "", fb).otherwise(kept_journal)
    authors = F.when(F.col("authors") == "", fb).otherwise(F.col("authors"))
    return filled.select(
        "id", "pub_year", "title",
        authors.alias("authors"), journal.alias("journal"), abstract.alias("abstract"),
    )


def drop_incomplete_papers(papers: DataFrame) -> DataFrame:
    """Keep papers with no NULL field; empty strings count as present."""
    return papers.na.drop(how="any", subset=PAPER_COLUMNS)


def limit_papers(papers: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` papers with the smallest ids (all if fewer).

    Ordering by the unique id makes the choice reproducible; Spark plans this as a
    distributed top-n (each task keeps its n smallest, then one merge of n per task).
    """
    return papers.orderBy("id").limit(n)
