"""The backtest of link scores against direct calculation."""

import math

import pytest

from pairgraph.operators.backtest import score_auc


def auc(scores):
    """``scores``: (positive, score) of each pair."""
    won = [0.5 if math.isclose(p, n, rel_tol=1e-9) else float(p > n)
           for hit, p in scores if hit for other, n in scores if not other]
    return sum(won) / len(won) if won else None


def test_equal_scores_count_half_on_either_side_of_a_bucket(spark):
    edge = math.exp(0.5)  # a bucket starts here
    some = [(True, edge * (1 + 1e-14)), (False, edge * (1 - 1e-14)), (True, 0.0), (False, 0.0),
            (False, 3.0), (True, 7.5), (True, 3.0), (False, 1e-7)]
    row = score_auc(spark.createDataFrame(some, "positive boolean, s double"), ["s"]).first()
    assert (row["pairs"], row["positives"]) == (8, 4) and row["auc"] == pytest.approx(auc(some))
    none = score_auc(spark.createDataFrame([], "positive boolean, s double"), ["s"]).collect()
    assert [tuple(r) for r in none] == [("s", 0, 0, None)]
