"""Plain-SQL statements of what the profiling and cleaning jobs in ``quality.py`` return.

Run on DuckDB over the same tables (registered as views) by the tests, as an independent
statement of each job's result.
"""

from __future__ import annotations


DATASET_COUNTS_SQL = """
SELECT 'nodes' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM papers
UNION ALL SELECT 'labeled_pairs', CAST(count(*) AS BIGINT) FROM labeled_pairs
UNION ALL SELECT 'candidate_pairs', CAST(count(*) AS BIGINT) FROM candidate_pairs"""


def _quality(table: str, dataset: str, conflicts: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset,
  (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM {table})) AS distinct_pairs,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
    AS repeated_rows,
  (SELECT count(*) FROM {table} WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM {table} WHERE src NOT IN (SELECT id FROM papers)
                                   OR dst NOT IN (SELECT id FROM papers)) AS unknown_endpoint_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM {table}) p
   WHERE p.src <> p.dst AND EXISTS (SELECT 1 FROM {table} q WHERE q.src = p.dst AND q.dst = p.src))
    AS reciprocal_pairs,
  {conflicts} AS conflicting_pairs"""


PAIR_QUALITY_REPORT_SQL = (
    _quality("labeled_pairs", "labeled_pairs",
             "(SELECT count(*) FROM (SELECT src, dst FROM labeled_pairs GROUP BY src, dst "
             "HAVING count(DISTINCT label) > 1))")
    + "\nUNION ALL\n"
    + _quality("candidate_pairs", "candidate_pairs", "CAST(0 AS BIGINT)"))

CONFLICTING_LABELS_SQL = """
SELECT src, dst, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM labeled_pairs GROUP BY src, dst
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0"""

CANDIDATE_LEAKAGE_SQL = """
WITH c AS (SELECT DISTINCT src, dst FROM candidate_pairs),
m AS (
  SELECT c.src, c.dst, 's' AS dir, l.label FROM c JOIN labeled_pairs l ON l.src = c.src AND l.dst = c.dst
  UNION ALL
  SELECT c.src, c.dst, 'r', l.label FROM c JOIN labeled_pairs l ON l.src = c.dst AND l.dst = c.src)
SELECT src, dst, bool_or(dir = 's') AS same_direction, bool_or(dir = 'r') AS reverse_direction,
       list_sort(list(DISTINCT label)) AS labels
FROM m GROUP BY src, dst"""

DROP_INCOMPLETE_PAPERS_SQL = """
SELECT * FROM papers
WHERE id IS NOT NULL AND pub_year IS NOT NULL AND title IS NOT NULL AND authors IS NOT NULL
  AND journal IS NOT NULL AND abstract IS NOT NULL"""

LIMIT_PAPERS_SQL = "SELECT * FROM papers ORDER BY id LIMIT 500"
