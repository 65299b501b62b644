"""Plain-SQL statements of what the feature jobs in ``features.py`` return.

They are written independently of the Spark plans (long-form unnest and grouped counts
instead of count maps, a straightforward join instead of the degree-oriented expansion) and
run on DuckDB over the same tables registered as views, so the tests can compare the two.
"""

from __future__ import annotations

# ASCII white space as a regular-expression class (RE2 spells vertical tab \v).
_WS = r"[ \t\n\r\f\v]+"

DEFAULTED_PAPERS = """
SELECT id, pub_year, title,
       CASE WHEN coalesce(authors, '') = '' THEN title ELSE authors END AS authors,
       CASE WHEN coalesce(journal, '') = '' THEN title ELSE journal END AS journal,
       CASE WHEN coalesce(abstract, '') = '' THEN title ELSE abstract END AS abstract
FROM papers"""

DEFAULTED_PAPERS_JOURNAL_BUG = """
SELECT id, pub_year, title,
       CASE WHEN coalesce(authors, '') = '' THEN title ELSE authors END AS authors,
       CASE WHEN coalesce(journal, '') = '' THEN title
            ELSE CASE WHEN coalesce(abstract, '') = '' THEN title ELSE abstract END
       END AS journal,
       CASE WHEN coalesce(abstract, '') = '' THEN title ELSE abstract END AS abstract
FROM papers"""

_TOKENS = f"""
SELECT id, f, t FROM (
  SELECT id, 'title' AS f, unnest(regexp_split_to_array(title, '{_WS}')) AS t
    FROM d WHERE title IS NOT NULL
  UNION ALL SELECT id, 'authors', unnest(string_split(authors, ','))
    FROM d WHERE authors IS NOT NULL
  UNION ALL SELECT id, 'journal', unnest(regexp_split_to_array(journal, '{_WS}'))
    FROM d WHERE journal IS NOT NULL
  UNION ALL SELECT id, 'abstract', unnest(regexp_split_to_array(abstract, '{_WS}'))
    FROM d WHERE abstract IS NOT NULL
) WHERE lower(t) NOT IN (SELECT word FROM stop_words)"""

_CHARS = """
SELECT id, f, c, count(*) AS n FROM (
  SELECT id, 'title' AS f, unnest(regexp_extract_all(title, '(?s).')) AS c FROM d
  UNION ALL SELECT id, 'authors', unnest(regexp_extract_all(authors, '(?s).')) FROM d
  UNION ALL SELECT id, 'journal', unnest(regexp_extract_all(journal, '(?s).')) FROM d
  UNION ALL SELECT id, 'abstract', unnest(regexp_extract_all(abstract, '(?s).')) FROM d
) GROUP BY ALL"""

_PAIR_ROWS = """
SELECT lp.src, lp.dst, lp.label FROM labeled_pairs lp
WHERE lp.src IN (SELECT id FROM papers) AND lp.dst IN (SELECT id FROM papers)"""

_OVERLAP_BAG = """
SELECT p.src, p.dst, a.f, sum(least(a.n, b.n)) AS v
FROM (SELECT DISTINCT src, dst FROM rows_) p
JOIN tc a ON a.id = p.src JOIN tc b ON b.id = p.dst AND b.f = a.f AND b.t = a.t
GROUP BY ALL"""

_JACCARD_BAG = """
SELECT p.src, p.dst, la.f,
       CASE WHEN la.len > 0 AND lb.len > 0
            THEN coalesce(m.m, 0) / (la.len + lb.len - coalesce(m.m, 0)) ELSE 0.0 END AS v
FROM (SELECT DISTINCT src, dst FROM rows_) p
JOIN lens la ON la.id = p.src JOIN lens lb ON lb.id = p.dst AND lb.f = la.f
LEFT JOIN (SELECT p.src, p.dst, a.f, sum(least(a.n, b.n)) AS m
           FROM (SELECT DISTINCT src, dst FROM rows_) p
           JOIN ch a ON a.id = p.src JOIN ch b ON b.id = p.dst AND b.f = a.f AND b.c = a.c
           GROUP BY ALL) m ON m.src = p.src AND m.dst = p.dst AND m.f = la.f"""

_LENS = """
SELECT d.id, f.f, coalesce(sum(ch.n), 0) AS len
FROM d CROSS JOIN (VALUES ('title'), ('authors'), ('journal'), ('abstract')) f(f)
LEFT JOIN ch ON ch.id = d.id AND ch.f = f.f
GROUP BY ALL"""

_NEIGHBOURS = """
SELECT v, x, count(*) AS n FROM (
  SELECT src AS v, dst AS x FROM edges UNION ALL SELECT dst, src FROM edges) GROUP BY ALL"""

_CN_BAG = """
SELECT p.src, p.dst, sum(least(a.n, b.n)) AS cn
FROM (SELECT DISTINCT src, dst FROM rows_) p
JOIN nb a ON a.v = p.src JOIN nb b ON b.v = p.dst AND b.x = a.x
GROUP BY ALL"""


def _features_sql(defaulted: str, edges: str, set_mode: bool = False,
                  rows: str = _PAIR_ROWS, label: bool = True) -> str:
    one = "1" if set_mode else "count(*)"
    return f"""
WITH d AS ({defaulted}),
rows_ AS ({rows}),
tok AS ({_TOKENS}),
tc AS (SELECT id, f, t, {one} AS n FROM tok GROUP BY ALL),
ov AS ({_OVERLAP_BAG}),
ch AS (SELECT id, f, c, {"1" if set_mode else "n"} AS n FROM ({_CHARS})),
lens AS ({_LENS}),
jc AS ({_JACCARD_BAG}),
edges AS ({edges}),
nb AS (SELECT v, x, {"1" if set_mode else "n"} AS n FROM ({_NEIGHBOURS})),
cn AS ({_CN_BAG}),
ovw AS (SELECT src, dst,
          CAST(coalesce(max(v) FILTER (WHERE f = 'title'), 0) AS INTEGER) AS ti,
          CAST(coalesce(max(v) FILTER (WHERE f = 'authors'), 0) AS INTEGER) AS au,
          CAST(coalesce(max(v) FILTER (WHERE f = 'journal'), 0) AS INTEGER) AS jo,
          CAST(coalesce(max(v) FILTER (WHERE f = 'abstract'), 0) AS INTEGER) AS ab
        FROM ov GROUP BY ALL),
jcw AS (SELECT src, dst,
          max(v) FILTER (WHERE f = 'title') AS ti,
          max(v) FILTER (WHERE f = 'authors') AS au,
          max(v) FILTER (WHERE f = 'journal') AS jo,
          max(v) FILTER (WHERE f = 'abstract') AS ab
        FROM jc GROUP BY ALL)
SELECT r.src, r.dst, {"r.label," if label else ""}
       coalesce(o.ti, 0) AS titles_intersection, coalesce(o.au, 0) AS authors_intersection,
       coalesce(o.jo, 0) AS journal_intersection, coalesce(o.ab, 0) AS abstract_intersection,
       CAST(abs(s.pub_year - t.pub_year) AS INTEGER) AS time_dist,
       j.ti AS titles_jaccard, j.au AS authors_jaccard,
       j.jo AS journal_jaccard, j.ab AS abstract_jaccard,
       CAST(coalesce(c.cn, 0) AS BIGINT) AS common_neighbours
FROM rows_ r
JOIN d s ON s.id = r.src JOIN d t ON t.id = r.dst
LEFT JOIN ovw o ON o.src = r.src AND o.dst = r.dst
LEFT JOIN jcw j ON j.src = r.src AND j.dst = r.dst
LEFT JOIN cn c ON c.src = r.src AND c.dst = r.dst"""


# All labelled rows are edges of the pair graph.
LINK_FEATURES_SQL = _features_sql(DEFAULTED_PAPERS, "SELECT src, dst FROM labeled_pairs")

LINK_FEATURES_JOURNAL_BUG_SQL = _features_sql(
    DEFAULTED_PAPERS_JOURNAL_BUG, "SELECT src, dst FROM labeled_pairs")

LINK_FEATURES_POSITIVE_GRAPH_SQL = _features_sql(
    DEFAULTED_PAPERS, "SELECT src, dst FROM labeled_pairs WHERE label = 1")

LINK_FEATURES_SET_MODE_SQL = _features_sql(
    DEFAULTED_PAPERS, "SELECT src, dst FROM labeled_pairs", set_mode=True)

LINK_FEATURES_CANDIDATES_SQL = _features_sql(
    DEFAULTED_PAPERS, "SELECT src, dst FROM labeled_pairs",
    rows="SELECT src, dst FROM candidate_pairs "
         "WHERE src IN (SELECT id FROM papers) AND dst IN (SELECT id FROM papers)",
    label=False)

LINK_FEATURES_CITATION_GRAPH_SQL = _features_sql(
    DEFAULTED_PAPERS,
    "SELECT arg_min(citing, ingest_time) AS src, arg_min(cited, ingest_time) AS dst "
    "FROM citation_events GROUP BY event_id")

PAPER_TEXT_DEFAULTS_SQL = DEFAULTED_PAPERS
PAPER_TEXT_DEFAULTS_JOURNAL_BUG_SQL = DEFAULTED_PAPERS_JOURNAL_BUG

TIME_DISTANCE_SQL = f"""
WITH rows_ AS ({_PAIR_ROWS})
SELECT r.src, r.dst, r.label, CAST(abs(s.pub_year - t.pub_year) AS INTEGER) AS time_dist
FROM rows_ r JOIN papers s ON s.id = r.src JOIN papers t ON t.id = r.dst"""

TOKEN_OVERLAP_SQL = f"""
WITH d AS ({DEFAULTED_PAPERS}), rows_ AS ({_PAIR_ROWS}), tok AS ({_TOKENS}),
tc AS (SELECT id, f, t, count(*) AS n FROM tok GROUP BY ALL), ov AS ({_OVERLAP_BAG})
SELECT r.src, r.dst, r.label,
  CAST(coalesce((SELECT v FROM ov WHERE ov.src = r.src AND ov.dst = r.dst AND f = 'title'), 0)
       AS INTEGER) AS titles_intersection,
  CAST(coalesce((SELECT v FROM ov WHERE ov.src = r.src AND ov.dst = r.dst AND f = 'authors'), 0)
       AS INTEGER) AS authors_intersection,
  CAST(coalesce((SELECT v FROM ov WHERE ov.src = r.src AND ov.dst = r.dst AND f = 'journal'), 0)
       AS INTEGER) AS journal_intersection,
  CAST(coalesce((SELECT v FROM ov WHERE ov.src = r.src AND ov.dst = r.dst AND f = 'abstract'), 0)
       AS INTEGER) AS abstract_intersection
FROM rows_ r"""

TOKEN_OVERLAP_SET_SQL = TOKEN_OVERLAP_SQL.replace(
    "tc AS (SELECT id, f, t, count(*) AS n FROM tok GROUP BY ALL)",
    "tc AS (SELECT id, f, t, 1 AS n FROM tok GROUP BY ALL)")

CHAR_JACCARD_SQL = f"""
WITH d AS ({DEFAULTED_PAPERS}), rows_ AS ({_PAIR_ROWS}), ch AS ({_CHARS}),
lens AS ({_LENS}), jc AS ({_JACCARD_BAG})
SELECT r.src, r.dst, r.label,
  (SELECT v FROM jc WHERE jc.src = r.src AND jc.dst = r.dst AND f = 'title') AS titles_jaccard,
  (SELECT v FROM jc WHERE jc.src = r.src AND jc.dst = r.dst AND f = 'authors') AS authors_jaccard,
  (SELECT v FROM jc WHERE jc.src = r.src AND jc.dst = r.dst AND f = 'journal') AS journal_jaccard,
  (SELECT v FROM jc WHERE jc.src = r.src AND jc.dst = r.dst AND f = 'abstract') AS abstract_jaccard
FROM rows_ r"""

CHAR_JACCARD_SET_SQL = CHAR_JACCARD_SQL.replace(
    f"ch AS ({_CHARS})", f"ch AS (SELECT id, f, c, 1 AS n FROM ({_CHARS}))")

COMMON_NEIGHBOURS_SQL = f"""
WITH rows_ AS ({_PAIR_ROWS}), edges AS (SELECT src, dst FROM labeled_pairs),
nb AS ({_NEIGHBOURS}), cn AS ({_CN_BAG})
SELECT r.src, r.dst, r.label, CAST(coalesce(c.cn, 0) AS BIGINT) AS common_neighbours
FROM rows_ r LEFT JOIN cn c ON c.src = r.src AND c.dst = r.dst"""

COMMON_NEIGHBOURS_SET_SQL = COMMON_NEIGHBOURS_SQL.replace(
    f"nb AS ({_NEIGHBOURS})", f"nb AS (SELECT v, x, 1 AS n FROM ({_NEIGHBOURS}))")

COMMON_NEIGHBOURS_POSITIVE_EDGES_SQL = COMMON_NEIGHBOURS_SQL.replace(
    "edges AS (SELECT src, dst FROM labeled_pairs)",
    "edges AS (SELECT src, dst FROM labeled_pairs WHERE label = 1)")

_SIMPLE = """
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
FROM labeled_pairs WHERE src <> dst"""

TRIANGLE_TOTAL_SQL = f"""
WITH e AS ({_SIMPLE})
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM e e1 JOIN e e2 ON e2.a = e1.b JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b"""

TRIANGLE_COUNT_SQL = f"""
WITH e AS ({_SIMPLE}),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z
      FROM e e1 JOIN e e2 ON e2.a = e1.b JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
v AS (SELECT src AS node_id FROM labeled_pairs UNION SELECT dst FROM labeled_pairs),
c AS (SELECT node_id, count(*) AS n FROM (
        SELECT x AS node_id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
      GROUP BY ALL)
SELECT v.node_id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM v LEFT JOIN c ON c.node_id = v.node_id"""

NEIGHBOUR_LISTS_SQL = """
WITH e AS (SELECT src AS v, dst AS x FROM labeled_pairs
           UNION ALL SELECT dst, src FROM labeled_pairs)
SELECT v AS node_id, list_sort(list(x)) AS neighbours, CAST(count(*) AS BIGINT) AS degree
FROM e GROUP BY v"""

DANGLING_PAIRS_SQL = """
SELECT src, dst, label,
  CASE WHEN src NOT IN (SELECT id FROM papers) AND dst NOT IN (SELECT id FROM papers) THEN 'both'
       WHEN src NOT IN (SELECT id FROM papers) THEN 'src' ELSE 'dst' END AS missing
FROM labeled_pairs
WHERE src NOT IN (SELECT id FROM papers) OR dst NOT IN (SELECT id FROM papers)"""


LINK_FEATURES_WITH_TRIANGLES_SQL = f"""
WITH lf AS ({LINK_FEATURES_SQL}), tri AS ({TRIANGLE_COUNT_SQL})
SELECT lf.src, lf.dst, lf.label, a.triangles AS triangles_count_from,
       b.triangles AS triangles_count_to,
       titles_intersection, authors_intersection, journal_intersection, abstract_intersection,
       time_dist, titles_jaccard, authors_jaccard, journal_jaccard, abstract_jaccard,
       common_neighbours
FROM lf JOIN tri a ON a.node_id = lf.src JOIN tri b ON b.node_id = lf.dst"""

PAIR_ENDPOINT_ATTRIBUTES_SQL = f"""
WITH d AS ({DEFAULTED_PAPERS})
SELECT r.src, r.dst, r.label, s.pub_year AS pub_year_from, t.pub_year AS pub_year_to,
       s.title AS title_from, t.title AS title_to, s.authors AS authors_from,
       t.authors AS authors_to, s.journal AS journal_from, t.journal AS journal_to,
       s.abstract AS abstract_from, t.abstract AS abstract_to
FROM labeled_pairs r JOIN d s ON s.id = r.src JOIN d t ON t.id = r.dst"""

WORD_TOKENS_SQL = f"""
WITH d AS ({DEFAULTED_PAPERS})
SELECT id, regexp_split_to_array(title, '{_WS}') AS title_tokens,
       string_split(authors, ',') AS authors_tokens,
       regexp_split_to_array(journal, '{_WS}') AS journal_tokens,
       regexp_split_to_array(abstract, '{_WS}') AS abstract_tokens
FROM d"""

FILTERED_TOKENS_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL}), s AS (SELECT list(word) AS sw FROM stop_words)
SELECT id,
  list_filter(title_tokens, lambda t: NOT list_contains(s.sw, lower(t))) AS title_words,
  list_filter(authors_tokens, lambda t: NOT list_contains(s.sw, lower(t))) AS authors_words,
  list_filter(journal_tokens, lambda t: NOT list_contains(s.sw, lower(t))) AS journal_words,
  list_filter(abstract_tokens, lambda t: NOT list_contains(s.sw, lower(t))) AS abstract_words
FROM w, s"""


def _bigrams(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE list_transform(range(1, len({col})), "
            f"lambda i: {col}[i] || ' ' || {col}[i + 1]) END")


WORD_BIGRAMS_SQL = f"""
WITH f AS ({FILTERED_TOKENS_SQL})
SELECT id, {_bigrams("title_words")} AS title_bigrams,
       {_bigrams("authors_words")} AS authors_bigrams,
       {_bigrams("journal_words")} AS journal_bigrams,
       {_bigrams("abstract_words")} AS abstract_bigrams
FROM f"""

PAIR_NEIGHBOUR_LISTS_SQL = f"""
WITH nl AS ({NEIGHBOUR_LISTS_SQL})
SELECT r.src, r.dst, r.label, a.neighbours AS neighbours_from, b.neighbours AS neighbours_to
FROM labeled_pairs r JOIN nl a ON a.node_id = r.src JOIN nl b ON b.node_id = r.dst"""

TOKEN_OVERLAP_NORMALIZED_SQL = TOKEN_OVERLAP_SQL.replace(
    f"tok AS ({_TOKENS})",
    "tok AS (SELECT id, f, t FROM (SELECT id, f, "
    "regexp_replace(lower(t), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS t "
    f"FROM ({_TOKENS})) WHERE t <> '')")

_BIGRAMS = """
SELECT id, f, c, count(*) AS n FROM (
  SELECT id, f, substring(s, i, 2) AS c
  FROM (SELECT id, f, s, unnest(range(1, length(s))) AS i FROM (
    SELECT id, 'title' AS f, title AS s FROM d UNION ALL SELECT id, 'authors', authors FROM d
    UNION ALL SELECT id, 'journal', journal FROM d
    UNION ALL SELECT id, 'abstract', abstract FROM d) WHERE length(s) >= 2))
GROUP BY ALL"""

CHAR_BIGRAM_JACCARD_SQL = CHAR_JACCARD_SQL.replace(f"ch AS ({_CHARS})", f"ch AS ({_BIGRAMS})")
