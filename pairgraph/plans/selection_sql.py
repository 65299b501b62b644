"""Plain-SQL statements of what the jobs in ``selection.py`` return (where SQL can say it).

Run on DuckDB over the same tables by the tests.  The chi-squared p-values and the
approximate quantiles have no plain-SQL statement and are tested against direct
calculations instead.
"""

from __future__ import annotations

from pairgraph.operators.features import FEATURES
from pairgraph.plans.features_sql import LINK_FEATURES_CANDIDATES_SQL, LINK_FEATURES_SQL

SPLIT_TRAIN_TEST_SQL = """
SELECT src, dst, label,
  CASE WHEN CAST(('0x' || substr(md5('42:' || src || ':' || dst), 1, 8)) AS UBIGINT) % 100 < 70
       THEN 'train' ELSE 'test' END AS part
FROM labeled_pairs
WHERE src IN (SELECT id FROM papers) AND dst IN (SELECT id FROM papers)"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH lf AS ({LINK_FEATURES_SQL})
SELECT src, dst, label, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)}] AS features
FROM lf WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}"""

FEATURE_MEANS_BY_LABEL_SQL = f"""
WITH lf AS ({LINK_FEATURES_SQL}),
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, label, CAST({c} AS DOUBLE) AS v FROM lf" for c in FEATURES)})
SELECT feature, label, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM long WHERE v IS NOT NULL GROUP BY feature, label"""

FEATURE_SHIFT_REPORT_SQL = f"""
WITH lf AS ({LINK_FEATURES_SQL}), cf AS ({LINK_FEATURES_CANDIDATES_SQL}),
names AS ({" UNION ALL ".join(f"SELECT {i} AS feature_index, '{c}' AS feature" for i, c in enumerate(FEATURES))}),
long AS ({" UNION ALL ".join(
    f"SELECT {i} AS i, CAST({c} AS DOUBLE) AS v, {a} AS a, {1 - a} AS b FROM {t}"
    for i, c in enumerate(FEATURES) for t, a in (("lf", 1), ("cf", 0)))}),
counts AS (SELECT i, round(v, 11) AS r, min(v) AS v, sum(a) AS a, sum(b) AS b FROM long WHERE v IS NOT NULL GROUP BY ALL),
apart AS (SELECT i, v, abs(sum(a) OVER up / sum(a) OVER every - sum(b) OVER up / sum(b) OVER every) AS d FROM counts
          WINDOW up AS (PARTITION BY i ORDER BY r), every AS (PARTITION BY i)),
most AS (SELECT i, max(d) AS shift FROM apart GROUP BY i)
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature,
  CAST((SELECT coalesce(sum(a), 0) FROM counts WHERE i = feature_index) AS BIGINT) AS labeled_rows,
  CAST((SELECT coalesce(sum(b), 0) FROM counts WHERE i = feature_index) AS BIGINT) AS candidate_rows,
  shift, (SELECT min(v) FROM apart WHERE apart.i = feature_index AND d >= shift - 1e-12) AS at_value
FROM names LEFT JOIN most ON i = feature_index"""
