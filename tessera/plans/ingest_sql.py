"""Plain SQL statements of what the file-level queries return, for DuckDB over
the input tables registered as views under their own names."""

from __future__ import annotations

DUPLICATE_FILES_SQL = """
SELECT file_id, file_name, min(file_id) OVER (PARTITION BY body) AS first_file_id,
       count(*) OVER (PARTITION BY body) AS copies
FROM bib_files QUALIFY count(*) OVER (PARTITION BY body) >= 2"""

_COUNTS = """
WITH split AS (SELECT body, string_split_regex(body, '\\r\\n|\\r|\\n') AS s FROM bib_files),
lines AS (
  SELECT unnest(CASE WHEN body = '' THEN []::VARCHAR[]
                     WHEN regexp_matches(body, '[\\r\\n]$') THEN list_slice(s, 1, len(s) - 1)
                     ELSE s END) AS line FROM split),
counts AS (SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
           GROUP BY word)
"""

WORD_COUNT_SQL = _COUNTS + "SELECT word, count FROM counts"

TOP_WORDS_SQL = _COUNTS + "SELECT word, count FROM counts ORDER BY count DESC, word ASC LIMIT 10"


def _upload_duplicates_sql() -> str:
    from tessera.plans.articles_sql import ARTICLE_CTES, int_text, name_key

    return ARTICLE_CTES + f""",
ups AS (
  SELECT DISTINCT entry_id, title, {int_text('year')} AS year, doi,
         lower(replace(doi, 'https://doi.org/', '')) AS d, {name_key('title')} AS tk
  FROM bib_entries WHERE publisher = 'upload'),
ed AS (SELECT lower(replace(doi, 'https://doi.org/', '')) AS d, count(*) AS n FROM enriched
       WHERE doi IS NOT NULL AND lower(replace(doi, 'https://doi.org/', '')) <> '' GROUP BY 1),
et AS (SELECT {name_key('title')} AS tk, year, count(*) AS n FROM enriched
       WHERE {name_key('title')} IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT u.entry_id, u.title, u.year, u.doi, coalesce(ed.n, 0) AS by_doi, coalesce(et.n, 0) AS by_title_year
FROM ups u LEFT JOIN ed ON u.d = ed.d LEFT JOIN et ON u.tk = et.tk AND u.year = et.year
WHERE coalesce(ed.n, 0) > 0 OR coalesce(et.n, 0) > 0"""


UPLOAD_DUPLICATES_SQL = _upload_duplicates_sql()
