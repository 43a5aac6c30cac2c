"""Plain SQL statements of what the cluster queries return, for DuckDB over the
input tables registered as views under their own names. Components are
computed by a recursive reachability closure, which suits small inputs."""

from __future__ import annotations

from tessera.plans.articles_sql import ARTICLE_CTES, int_text, name_key


def _closure(nodes: str, edges: str) -> str:
    return f"""
    sym AS (SELECT src AS u, dst AS v FROM ({edges}) UNION SELECT dst, src FROM ({edges})),
    reach(node, other) AS (
      SELECT node, node FROM ({nodes})
      UNION
      SELECT r.node, s.v FROM reach r JOIN sym s ON r.other = s.u)"""


_J_NODES = """
  SELECT 'K:' || journal_title_key AS node FROM journals WHERE journal_title_key IS NOT NULL
  UNION SELECT src FROM jedges UNION SELECT dst FROM jedges"""

JOURNAL_CLUSTERS_SQL = ARTICLE_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
jedges AS (
  SELECT 'K:' || journal_title_key AS src, 'I:' || i AS dst
  FROM (SELECT journal_title_key, unnest([issn_1, issn_2, issn_3]) AS i FROM journals
        WHERE journal_title_key IS NOT NULL) WHERE i IS NOT NULL
  UNION ALL
  SELECT 'I:' || issn, 'K:' || journal_title_key FROM corpus
  WHERE issn IS NOT NULL AND issn <> '' AND journal_title_key IS NOT NULL AND journal_title_key <> ''),
""" + _closure(_J_NODES, "SELECT * FROM jedges").lstrip().replace("sym AS", "sym AS", 1) + """
SELECT node, min(other) AS cluster FROM reach GROUP BY node"""

_A_BASE = f"""
  SELECT entry_id, lower(replace(doi, 'https://doi.org/', '')) AS d, {name_key('title')} AS t,
         {int_text('year')} AS y FROM bib_entries"""

ARTICLE_CLUSTERS_SQL = f"""
WITH RECURSIVE base AS ({_A_BASE}),
aedges AS (
  SELECT 'E' || CAST(entry_id AS VARCHAR) AS src, 'D:' || d AS dst FROM base WHERE d IS NOT NULL AND d <> ''
  UNION ALL
  SELECT 'E' || CAST(entry_id AS VARCHAR), 'T:' || t || ':' || CAST(y AS VARCHAR) FROM base
  WHERE t IS NOT NULL AND y IS NOT NULL),
{_closure("SELECT DISTINCT 'E' || CAST(entry_id AS VARCHAR) AS node FROM bib_entries", "SELECT * FROM aedges")}
SELECT CAST(substr(node, 2) AS BIGINT) AS entry_id,
       min(CASE WHEN other LIKE 'E%' THEN TRY_CAST(substr(other, 2) AS BIGINT) END) AS cluster
FROM reach WHERE node LIKE 'E%' GROUP BY node"""
