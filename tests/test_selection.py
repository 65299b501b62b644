"""Chi-squared scores, feature ranking, quantiles and the classifier, against direct
calculations over the stored feature table."""

import math
from collections import Counter

import pytest

from pairgraph.functions.stats import chi_square_sf, wilson_hilferty_z
from pairgraph.plans.features import build_link_features


def test_chi_square_tail_known_values():
    assert math.isclose(chi_square_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_sf(10.0, 5), 0.0752352461, rel_tol=1e-8)
    assert math.isclose(chi_square_sf(100.0, 100), 0.4811916845, rel_tol=1e-8)
    assert chi_square_sf(0.0, 3) == 1.0 and chi_square_sf(5.0, 0) == 1.0
    assert wilson_hilferty_z(5.0, 0) == 0.0


@pytest.fixture(scope="module")
def table(spark, data_root):
    return build_link_features(spark, f"{data_root}/sf0.01").cache()


def _python_chi(rows, col):
    cells = Counter((r[col], r["label"]) for r in rows if r[col] is not None)
    n = sum(cells.values())
    row_tot, col_tot = Counter(), Counter()
    for (v, lab), o in cells.items():
        row_tot[v] += o
        col_tot[lab] += o
    chi = 0.0
    for v in row_tot:
        for lab in col_tot:
            e = row_tot[v] * col_tot[lab] / n
            chi += (cells.get((v, lab), 0) - e) ** 2 / e
    return chi, (len(row_tot) - 1) * (len(col_tot) - 1)
