"""Plain-SQL statements of what the pair-line ingestion jobs in ``ingest.py`` return.

Run on DuckDB over the same tables (registered as views) by the tests, as an independent
statement of each job's valid rows.
"""

from __future__ import annotations

# One ASCII white-space character as a regular-expression class.
_WS = r"[ \t\n\r\f\v]"

LABELED_PAIR_INGEST_SQL = """
WITH l AS (SELECT file, line_no, string_split(line, ' ') AS f FROM pair_lines
           WHERE suffix(file, 'training_set.txt'))
SELECT file, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst,
       CAST(f[3] AS INTEGER) AS label
FROM l
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IN (0, 1)"""

CANDIDATE_PAIR_INGEST_SQL = """
WITH l AS (SELECT file, line_no, string_split(line, ' ') AS f FROM pair_lines
           WHERE suffix(file, 'test_set.txt'))
SELECT file, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst
FROM l
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""

EDGE_LIST_INGEST_SQL = f"""
WITH l AS (
  SELECT file, line_no,
         regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') AS f
  FROM pair_lines
  WHERE suffix(file, 'training_set.txt') AND line <> '' AND NOT starts_with(line, '#'))
SELECT file, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst
FROM l
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""
