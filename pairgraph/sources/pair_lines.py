"""Parsers for delivered pair files: training lines 'SRC DST LABEL', test lines 'SRC DST',
and the training file read as a plain edge list.

Each parser takes a DataFrame of raw lines (``file``, ``line_no``, ``line``), as produced by
``read_pair_files`` or the ``pair_lines`` table, and returns ``(valid, quarantine)``: typed
rows and the rejected lines with a reason.  Validation is a built-in regular-expression and
cast check per row, so a bad line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgraph.functions.ids import parse_long, parse_small_int

TRAINING_SUFFIX = "training_set.txt"
TEST_SUFFIX = "test_set.txt"


def read_pair_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as raw lines (file, line_no, line), numbering lines from 1 per file.

    Line numbers come from a window per file ordered by the read position, so a file's lines
    are numbered in one task; use the parser functions below on the result.
    """
    from pyspark.sql.window import Window
    raw = (spark.read.text(paths, wholetext=False)
           .select(F.input_file_name().alias("file"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_pos")))
    w = Window.partitionBy("file").orderBy("_pos")
    return raw.select("file", F.row_number().over(w).cast("bigint").alias("line_no"), "line")


def _fields(line: Column) -> Column:
    return F.split(line, " ", -1)


def _quarantine(df: DataFrame, reason: Column) -> DataFrame:
    return df.where(reason.isNotNull()).select("file", "line_no", "line", reason.alias("reason"))


def parse_labeled_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines split at single spaces: at least three fields, two ids and a 0/1 label.

    Later fields are ignored.  Tabs, carriage returns, comments and blank lines fail the
    id or label checks and go to the quarantine.
    """
    rows = lines.where(F.col("file").endswith(TRAINING_SUFFIX)).withColumn(
        "_f", _fields(F.col("line")))
    src = parse_long(F.get(F.col("_f"), 0))
    dst = parse_long(F.get(F.col("_f"), 1))
    label = parse_small_int(F.get(F.col("_f"), 2), signed=True)
    parsed = rows.select("file", "line_no", "line", F.size("_f").alias("_n"),
                         src.alias("src"), dst.alias("dst"), label.alias("label"))
    reason = (F.when(F.col("_n") < 3, "too few fields")
              .when(F.col("src").isNull(), "bad src id")
              .when(F.col("dst").isNull(), "bad dst id")
              .when(~F.col("label").isin(0, 1) | F.col("label").isNull(), "bad label"))
    valid = parsed.where(reason.isNull()).select("file", "line_no", "src", "dst",
                                                 F.col("label").cast("int"))
    return valid, _quarantine(parsed, reason)


def parse_candidate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test lines split at single spaces: at least two fields, both ids; the rest ignored."""
    rows = lines.where(F.col("file").endswith(TEST_SUFFIX)).withColumn(
        "_f", _fields(F.col("line")))
    parsed = rows.select("file", "line_no", "line", F.size("_f").alias("_n"),
                         parse_long(F.get(F.col("_f"), 0)).alias("src"),
                         parse_long(F.get(F.col("_f"), 1)).alias("dst"))
    reason = (F.when(F.col("_n") < 2, "too few fields")
              .when(F.col("src").isNull(), "bad src id")
              .when(F.col("dst").isNull(), "bad dst id"))
    valid = parsed.where(reason.isNull()).select("file", "line_no", "src", "dst")
    return valid, _quarantine(parsed, reason)


def parse_edge_lines(lines: DataFrame, suffix: str = TRAINING_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """A pair file read as an edge list: the first two white-space-separated ids per line.

    Empty lines and lines starting with '#' are skipped without a quarantine row.  Trailing
    white space adds no field; leading white space makes an empty (invalid) first field.
    """
    rows = lines.where(F.col("file").endswith(suffix)) \
        .where((F.col("line") != "") & ~F.col("line").startswith("#"))
    fields = F.split(F.regexp_replace("line", r"\s+\z", ""), r"\s+", -1)
    parsed = rows.withColumn("_f", fields).select(
        "file", "line_no", "line", F.size("_f").alias("_n"),
        parse_long(F.get(F.col("_f"), 0)).alias("src"),
        parse_long(F.get(F.col("_f"), 1)).alias("dst"))
    reason = (F.when(F.col("_n") < 2, "too few fields")
              .when(F.col("src").isNull(), "bad src id")
              .when(F.col("dst").isNull(), "bad dst id"))
    valid = parsed.where(reason.isNull()).select("file", "line_no", "src", "dst")
    return valid, _quarantine(parsed, reason)


def parse_pair_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test lines together: (file, line_no, kind, src, dst, label)."""
    train, bad_train = parse_labeled_lines(lines)
    test, bad_test = parse_candidate_lines(lines)
    valid = train.select("file", "line_no", F.lit("training").alias("kind"), "src", "dst",
                         "label").unionByName(
        test.select("file", "line_no", F.lit("test").alias("kind"), "src", "dst",
                    F.lit(None).cast("int").alias("label")))
    return valid, bad_train.unionByName(bad_test)
