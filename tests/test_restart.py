"""Stopped runs, very long records and very large counts."""

import pytest
from pyspark.sql import functions as F
from pairgraph.operators.sketches import distinct_neighbours


def test_few_neighbours_on_many_rows(spark):
    edges = spark.range(5000).select(F.lit(1).cast("long").alias("src"),
                                     (F.col("id") % 50 + 2).alias("dst"))
    found = {r[0]: r[1] for r in distinct_neighbours(edges).collect()}
    assert found[1] == 50 and found[2] == 1
