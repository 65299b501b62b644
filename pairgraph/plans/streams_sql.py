"""Plain-SQL statements of the final results of the streaming jobs in ``streams.py``.

A streaming job's result must not depend on how its input was cut into batches, so each
statement describes the result over the whole table at once.  Run on DuckDB by the tests.
"""

from __future__ import annotations

from pairgraph.plans.ingest_sql import CANDIDATE_PAIR_INGEST_SQL, LABELED_PAIR_INGEST_SQL

ACCEPTED_EVENTS = """
SELECT event_id, arg_min(citing, ingest_time) AS citing, arg_min(cited, ingest_time) AS cited,
       arg_min(event_time, ingest_time) AS event_time, min(ingest_time) AS ingest_time
FROM citation_events
WHERE ingest_time <= event_time + INTERVAL 3 DAYS
GROUP BY event_id"""

CITATION_STREAM_INGEST_SQL = ACCEPTED_EVENTS

CITATION_STREAM_DAILY_COUNTS_SQL = f"""
WITH e AS ({ACCEPTED_EVENTS})
SELECT cited, time_bucket(INTERVAL 1 DAY, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         AS window_start,
       time_bucket(INTERVAL 1 DAY, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL 1 DAY AS window_end,
       count(*) AS citations
FROM e GROUP BY ALL"""

CITATION_STREAM_NEIGHBOUR_COUNTS_SQL = f"""
WITH e AS ({ACCEPTED_EVENTS}),
ids AS (SELECT citing AS paper_id FROM e UNION SELECT cited FROM e)
SELECT ids.paper_id,
  (SELECT count(*) FROM e WHERE e.cited = ids.paper_id) AS cited_by,
  (SELECT count(*) FROM e WHERE e.citing = ids.paper_id) AS cites,
  (SELECT count(DISTINCT citing) FROM e WHERE e.cited = ids.paper_id) AS distinct_citers
FROM ids"""

CITATION_STREAM_COMMON_NEIGHBOURS_SQL = f"""
WITH e AS ({ACCEPTED_EVENTS}),
nb AS (SELECT v, x, count(*) AS n FROM (
         SELECT citing AS v, cited AS x FROM e UNION ALL SELECT cited, citing FROM e)
       GROUP BY ALL),
p AS (SELECT DISTINCT src, dst FROM labeled_pairs),
cn AS (SELECT p.src, p.dst, sum(least(a.n, b.n)) AS cn
       FROM p JOIN nb a ON a.v = p.src JOIN nb b ON b.v = p.dst AND b.x = a.x GROUP BY ALL)
SELECT p.src, p.dst, CAST(coalesce(cn.cn, 0) AS BIGINT) AS common_neighbours
FROM p LEFT JOIN cn ON cn.src = p.src AND cn.dst = p.dst"""

PAIR_LINES_STREAM_INGEST_SQL = f"""
SELECT file, line_no, 'training' AS kind, src, dst, label FROM ({LABELED_PAIR_INGEST_SQL})
UNION ALL
SELECT file, line_no, 'test' AS kind, src, dst, CAST(NULL AS INTEGER) AS label
FROM ({CANDIDATE_PAIR_INGEST_SQL})"""
