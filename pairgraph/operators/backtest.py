"""How well link scores foretell which pairs get linked: the area under the ROC curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairgraph.operators.linkscores import TIE
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

#: Buckets for each power of e; they part the scores so that no task sorts all of them.
BUCKETS = 1000
#: The bucket of scores of 0, below that of any other double.
ZERO = -1000 * BUCKETS


def score_auc(scored: DataFrame, measures: list[str]) -> DataFrame:
    """(measure, pairs, positives, auc) from pairs with a ``positive`` flag and their scores.

    ``auc`` is the share of (positive, other) combinations in which the positive scores higher.
    Scores that differ by less than ``TIE`` of them are equal and count half.  It is NULL without
    both kinds.  Scores are not negative.
    """
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("score"))
                               for m in measures]))
    hit = F.col("positive").cast("long")
    bucket = F.when(F.col("score") > 0, F.floor(F.log("score") * BUCKETS)).otherwise(ZERO)
    # Stored, because a sum made anew may end in other digits.
    counts = write_table(scored.select("positive", each.alias("m")).select("positive", "m.*")
                         .groupBy("measure", "score").agg(F.sum(hit).alias("pos"), F.sum(1 - hit).alias("neg"))
                         .withColumn("bucket", bucket), fresh_dir(scored.sparkSession, "score-counts"))

    # A score that equals the largest of the bucket below belongs there.
    rising = Window.partitionBy("measure").orderBy("bucket")
    below = (counts.groupBy("measure", "bucket").agg(F.max("score").alias("top"))
             .select("measure", "bucket", F.lag("top").over(rising).alias("top"),
                     F.lag("bucket").over(rising).alias("lower")))
    tied = (F.col("top") > 0) & (F.col("score") * (1 - TIE) <= F.col("top"))
    placed = counts.join(below, ["measure", "bucket"]).withColumn(
        "bucket", F.when(tied, F.col("lower")).otherwise(F.col("bucket")))

    inside = Window.partitionBy("measure", "bucket").orderBy("score")
    higher = F.col("score") * (1 - TIE) > F.lag("score").over(inside)
    classes = (placed.withColumn("new", F.when(higher, 1).otherwise(0))
               .withColumn("tie", F.sum("new").over(inside))
               .groupBy("measure", "bucket", "tie").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    before = F.sum("neg").over(Window.partitionBy("measure", "bucket").orderBy("tie")) - F.col("neg")
    wins = (classes.withColumn("before", before).groupBy("measure", "bucket")
            .agg(F.sum(F.col("pos").cast("double") * (F.col("before") + F.col("neg") / 2)).alias("wins"),
                 F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    lower = F.sum("neg").over(rising) - F.col("neg")
    won = (wins.withColumn("lower", lower).groupBy("measure")
           .agg(F.sum(F.col("wins") + F.col("pos").cast("double") * F.col("lower")).alias("wins")))

    one = F.col("measure") == measures[0]
    totals = counts.agg(F.coalesce(F.sum(F.when(one, F.col("pos") + F.col("neg"))), F.lit(0)).alias("pairs"),
                        F.coalesce(F.sum(F.when(one, F.col("pos"))), F.lit(0)).alias("positives"))
    combinations = F.col("positives").cast("double") * (F.col("pairs") - F.col("positives"))
    return (totals.select(F.explode(F.array(*map(F.lit, measures))).alias("measure"), "pairs", "positives")
            .join(won, "measure", "left")
            .select("measure", "pairs", "positives",
                    F.when(combinations > 0, F.col("wins") / combinations).alias("auc")))
