"""Plain-SQL statements of what the graph jobs in ``graph.py`` return, run on DuckDB by the tests."""

from __future__ import annotations

SIMPLE_GRAPH = """
SELECT DISTINCT v, x FROM (
  SELECT src AS v, dst AS x FROM labeled_pairs WHERE label = 1 AND src <> dst
  UNION ALL SELECT dst, src FROM labeled_pairs WHERE label = 1 AND src <> dst)"""

CANDIDATE_LINK_RANKING_SQL = f"""
WITH g AS ({SIMPLE_GRAPH}),
d AS (SELECT v, count(*) AS n FROM g GROUP BY v),
p AS (SELECT DISTINCT src, dst FROM candidate_pairs WHERE src <> dst
      AND (src, dst) NOT IN (SELECT (v, x) FROM g)),
s AS (SELECT p.src, p.dst, count(*) AS cn, sum(1 / ln(d.n)) AS aa, sum(1 / d.n) AS ra
      FROM p JOIN g a ON a.v = p.src JOIN g b ON b.v = p.dst AND b.x = a.x JOIN d ON d.v = a.x
      GROUP BY ALL),
r AS (SELECT p.src, p.dst, coalesce(cn, 0) AS cn, coalesce(aa, 0) AS aa, coalesce(ra, 0) AS ra,
             coalesce(ds.n, 0) AS ns, coalesce(dd.n, 0) AS nd
      FROM p LEFT JOIN s USING (src, dst) LEFT JOIN d ds ON ds.v = p.src
      LEFT JOIN d dd ON dd.v = p.dst)
SELECT src, dst,
  row_number() OVER (PARTITION BY src ORDER BY round(aa, 10) DESC, dst) AS rank,
  CAST(cn AS BIGINT) AS common_neighbours,
  CASE WHEN ns + nd = 0 THEN 0 ELSE cn / (ns + nd - cn) END AS jaccard,
  CAST(aa AS DOUBLE) AS adamic_adar, CAST(ra AS DOUBLE) AS resource_allocation,
  CAST(ns * nd AS BIGINT) AS preferential_attachment
FROM r"""

TWO_HOP_CANDIDATES_SQL = f"""
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, common_neighbours
FROM ({CANDIDATE_LINK_RANKING_SQL}) WHERE common_neighbours > 0"""

NEIGHBOUR_TABLE_SQL = """
SELECT node_id, nbr, count(*) AS mult FROM (
  SELECT src AS node_id, dst AS nbr FROM labeled_pairs
  UNION ALL SELECT dst, src FROM labeled_pairs) GROUP BY ALL"""

AUTHOR_CITATION_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT id, trim(name, E' \\t\\n\\r\\x0b\\f') AS name
           FROM (SELECT id, unnest(string_split(authors, ',')) AS name FROM papers)
           WHERE trim(name, E' \\t\\n\\r\\x0b\\f') <> ''),
c AS (SELECT DISTINCT citing, cited FROM citation_events WHERE citing <> cited),
ac AS (SELECT x.name AS x, y.name AS y, citing, cited
       FROM c JOIN a x ON x.id = citing JOIN a y ON y.id = cited),
p AS (SELECT DISTINCT src, dst FROM labeled_pairs),
n AS (SELECT p.src, p.dst, count(*) AS n
      FROM p JOIN a x ON x.id = p.src JOIN a y ON y.id = p.dst
      JOIN ac ON ac.x = x.name AND ac.y = y.name
      WHERE NOT (citing = p.src AND cited = p.dst) AND NOT (citing = p.dst AND cited = p.src)
      GROUP BY ALL)
SELECT l.src, l.dst, l.label, coalesce(n.n, 0) AS author_citations
FROM labeled_pairs l LEFT JOIN n USING (src, dst)
WHERE l.src IN (SELECT id FROM papers) AND l.dst IN (SELECT id FROM papers)"""
