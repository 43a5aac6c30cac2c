"""Plain SQL statements of merged works and journal name suggestions, for DuckDB over
the input tables registered as views under their own names."""

from __future__ import annotations

from tessera.plans.articles_sql import ARTICLE_CTES, UNMATCHED_JOURNAL_NAMES_SQL, conformed_select, name_key
from tessera.plans.clusters_sql import ARTICLE_CLUSTERS_SQL

_FIELDS = ["author", "title", "keywords", "abstract", "year", "type_publication", "doi", "issn", "isbn", "journal", "url"]
_RANKED = """(SELECT *, CASE publisher WHEN 'acm' THEN 0 WHEN 'ieee' THEN 1 WHEN 'science_direct' THEN 2 ELSE 3 END AS place,
                     publisher AS own_publisher FROM bib_entries)"""
_CONFORMED = conformed_select(_RANKED).replace("SELECT", "SELECT entry_id, own_publisher, place,", 1).split("WHERE publisher IN")[0]
_FIRST = ", ".join(f"first({f} ORDER BY place, entry_id) FILTER (WHERE CAST({f} AS VARCHAR) <> '') AS {f}" for f in _FIELDS)

MERGED_ARTICLES_SQL = ARTICLE_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
clusters AS ({ARTICLE_CLUSTERS_SQL}),
works AS (SELECT cluster AS work_id, count(DISTINCT entry_id) AS entries, count(DISTINCT own_publisher) AS publishers, {_FIRST}
          FROM ({_CONFORMED}) JOIN clusters USING (entry_id) GROUP BY cluster),
keyed AS (SELECT *, {name_key('journal')} AS name_key FROM works),
pairs AS (SELECT k.*, j.title AS j_title, j.scimago_value, j.jcs_value, coalesce(k.issn IN (j.issn_1, j.issn_2, j.issn_3), false) AS by_issn
          FROM keyed k LEFT JOIN journals j ON k.issn IN (j.issn_1, j.issn_2, j.issn_3) OR k.name_key = j.journal_title_key)
SELECT work_id, entries, publishers, {', '.join(f if f != 'journal' else 'coalesce(journal, j_title) AS journal' for f in _FIELDS)}, scimago_value, jcs_value
FROM pairs QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY by_issn DESC, coalesce(journal, j_title) NULLS LAST,
                                      scimago_value NULLS LAST, jcs_value NULLS LAST) = 1"""

JOURNAL_NAME_SUGGESTIONS_SQL = f"""
WITH names AS ({UNMATCHED_JOURNAL_NAMES_SQL}),
titles AS ({ARTICLE_CTES} SELECT DISTINCT title, {name_key('strip_accents(title)')} AS key FROM journals),
near AS (SELECT n.*, t.title, levenshtein({name_key('strip_accents(sample_journal)')}, t.key) AS d FROM names n, titles t)
SELECT n.*, s.title AS suggested_title, CAST(s.d AS INTEGER) AS distance FROM names n LEFT JOIN (
  SELECT journal_title_key, title, d FROM near WHERE d <= 2
  QUALIFY row_number() OVER (PARTITION BY journal_title_key ORDER BY d, title) = 1) s USING (journal_title_key)"""
