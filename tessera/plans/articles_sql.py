"""Plain SQL statements of what the article queries return, written for DuckDB
over the input tables registered as views under their own names.

They state the result directly (an OR join, a window ranking), independent of
how the Spark plans compute it, and serve as test oracles.
"""

from __future__ import annotations

_WS = "[ \\t\\n\\v\\f\\r]"


def blank_null(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^{_WS}*$') THEN NULL ELSE {x} END"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def name_key(x: str) -> str:
    return f"nullif(upper(regexp_replace(replace({x}, '&', 'AND'), '[^A-Za-z0-9]', '', 'g')), '')"


def int_text(x: str) -> str:
    s = strip_ws(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


def decimal_text(x: str) -> str:
    s = f"replace({strip_ws(x)}, ',', '.')"
    pattern = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST({s} AS DOUBLE) END"


EXPORT_SOURCES = {"acm": "acm", "ieee": "ieee", "science_direct": "science direct"}


def conformed_select(table: str = "bib_entries", sources: dict[str, str] = EXPORT_SOURCES) -> str:
    b = blank_null
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in sources.items())
    codes = ", ".join(f"'{k}'" for k in sources)
    return f"""
    SELECT {b('author')} AS author, {b('title')} AS title, {b('keywords')} AS keywords,
           {b('abstract')} AS abstract, {int_text('year')} AS year,
           lower(entry_type) AS type_publication,
           replace({b('doi')}, 'https://doi.org/', '') AS doi,
           replace({b('issn')}, '-', '') AS issn,
           CASE WHEN publisher <> 'ieee' THEN {b('isbn')} END AS isbn,
           {b('journal')} AS journal,
           CASE WHEN publisher <> 'ieee' THEN {b('url')} END AS url,
           CASE publisher {cases} END AS source
    FROM {table} WHERE publisher IN ({codes})"""


_SCIMAGO = f"""
    SELECT sourceid, title, issn_journal, {name_key('title')} AS journal_title_key,
           {decimal_text('sjr')} AS scimago_value,
           string_split(issn_journal, ',')[1] AS issn_1,
           string_split(issn_journal, ',')[2] AS issn_2,
           string_split(issn_journal, ',')[3] AS issn_3
    FROM (SELECT *, CASE WHEN replace(issn, ' ', '') <> '-' THEN replace(issn, ' ', '') END AS issn_journal
          FROM scimago_rank)"""

_JCR = f"""
    SELECT full_journal_title AS title, {name_key('full_journal_title')} AS journal_title_key,
           {decimal_text('journal_impact_factor')} AS jcs_value
    FROM jcr_rank"""

_JOURNALS = f"""
    SELECT DISTINCT coalesce(s.title, j.title) AS title, s.issn_journal,
           coalesce(s.journal_title_key, j.journal_title_key) AS journal_title_key,
           s.scimago_value, j.jcs_value, upper({strip_ws('coalesce(s.title, j.title)')}) AS upper_title,
           s.issn_1, s.issn_2, s.issn_3
    FROM sc s FULL OUTER JOIN jc j ON s.journal_title_key = j.journal_title_key"""

_CORPUS = f"SELECT DISTINCT *, {name_key('journal')} AS journal_title_key FROM ({conformed_select()})"


def _matches(corpus: str, strict: bool = False) -> str:
    guard = ""
    if strict:
        guard = "a.issn IS NOT NULL AND a.journal_title_key IS NOT NULL AND "
    issn_hit = "(a.issn <> '' AND a.issn IN (j.issn_1, j.issn_2, j.issn_3))"
    key_hit = "(a.journal_title_key <> '' AND a.journal_title_key = j.journal_title_key)"
    return f"""
    SELECT a.*, j.title AS j_title, j.journal_title_key AS j_journal_title_key,
           j.scimago_value AS j_scimago_value, j.jcs_value AS j_jcs_value,
           CASE WHEN j._hit IS NULL THEN 'none' WHEN coalesce({issn_hit}, false) THEN 'issn'
                ELSE 'name' END AS match_kind
    FROM {corpus} a LEFT JOIN (SELECT *, 1 AS _hit FROM journals) j
      ON {guard}({issn_hit} OR {key_hit})"""


_ENRICHED_COLS = ("author, title, keywords, abstract, year, type_publication, doi, issn, journal, "
                  "source, scimago_value, jcs_value, url")


def _enriched(matches: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in _ENRICHED_COLS.split(", ") if c not in ("title", "year"))
    return f"""
    SELECT {_ENRICHED_COLS} FROM (
      SELECT *, row_number() OVER (
        PARTITION BY title, year
        ORDER BY CASE source WHEN 'acm' THEN 0 WHEN 'ieee' THEN 1 WHEN 'science direct' THEN 2 ELSE 3 END,
                 CASE match_kind WHEN 'issn' THEN 0 WHEN 'name' THEN 1 ELSE 2 END, {order}) AS _rn
      FROM (SELECT author, title, keywords, abstract, year, type_publication, doi, issn,
                   coalesce(journal, j_title) AS journal, source, j_scimago_value AS scimago_value,
                   j_jcs_value AS jcs_value, url, match_kind FROM {matches})
    ) WHERE _rn = 1"""


ARTICLE_CTES = f"""
WITH sc AS ({_SCIMAGO}),
jc AS ({_JCR}),
journals AS ({_JOURNALS}),
corpus AS ({_CORPUS}),
matches AS ({_matches('corpus')}),
matches_strict AS ({_matches('corpus', strict=True)}),
enriched AS ({_enriched('matches')}),
enriched_strict AS ({_enriched('matches_strict')})
"""

CONFORM_ARTICLES_SQL = conformed_select()
ARTICLE_CORPUS_SQL = _CORPUS
CONFORM_SCIMAGO_SQL = _SCIMAGO
CONFORM_JCR_SQL = _JCR
JOURNAL_DIMENSION_SQL = ARTICLE_CTES + "SELECT * FROM journals"
JOURNAL_DIMENSION_ONE_PER_KEY_SQL = ARTICLE_CTES + """
SELECT title, issn_journal, journal_title_key, scimago_value, jcs_value, upper_title, issn_1, issn_2, issn_3
FROM (SELECT *, row_number() OVER (PARTITION BY journal_title_key ORDER BY
        title NULLS FIRST, issn_journal NULLS FIRST, issn_1 NULLS FIRST, issn_2 NULLS FIRST,
        issn_3 NULLS FIRST, scimago_value NULLS FIRST, jcs_value NULLS FIRST, upper_title NULLS FIRST) AS _rn
      FROM journals) WHERE _rn = 1"""
ARTICLE_JOURNAL_MATCHES_SQL = ARTICLE_CTES + "SELECT * FROM matches"
ENRICHED_ARTICLES_SQL = ARTICLE_CTES + "SELECT * FROM enriched"
ENRICHED_ARTICLES_STRICT_SQL = ARTICLE_CTES + "SELECT * FROM enriched_strict"

JOURNAL_MATCH_COUNTS_SQL = ARTICLE_CTES + """
SELECT CAST(n AS INTEGER) AS n_journals, count(*) AS articles FROM (
  SELECT count(*) FILTER (WHERE match_kind <> 'none') AS n FROM matches
  GROUP BY author, title, keywords, abstract, year, type_publication, doi, issn, isbn, journal, url, source
) GROUP BY n"""

SOURCE_OVERLAP_SQL = ARTICLE_CTES + """
SELECT CAST(n AS INTEGER) AS n_sources, count(*) AS pairs FROM (
  SELECT count(DISTINCT source) AS n FROM corpus GROUP BY title, year
) GROUP BY n"""

ARTICLES_PER_JOURNAL_YEAR_SQL = ARTICLE_CTES + f"""
SELECT {name_key('journal')} AS journal_title_key, year, count(*) AS articles,
       count(*) FILTER (WHERE scimago_value IS NOT NULL OR jcs_value IS NOT NULL) AS scored
FROM enriched WHERE {name_key('journal')} IS NOT NULL GROUP BY 1, 2"""

UNMATCHED_JOURNAL_NAMES_SQL = ARTICLE_CTES + """
SELECT journal_title_key, count(*) AS articles, min(journal) AS sample_journal
FROM matches WHERE match_kind = 'none' AND journal_title_key IS NOT NULL GROUP BY 1"""

SCORE_COVERAGE_BY_SOURCE_SQL = ARTICLE_CTES + """
SELECT source, count(*) AS articles, count(scimago_value) AS with_scimago, count(jcs_value) AS with_jcs,
       count(*) FILTER (WHERE scimago_value IS NOT NULL OR jcs_value IS NOT NULL) AS with_any
FROM enriched GROUP BY source"""

AUTHOR_ARTICLE_COUNTS_SQL = ARTICLE_CTES + f"""
SELECT name, count(*) AS articles FROM (
  SELECT DISTINCT _id, {strip_ws('piece')} AS name FROM (
    SELECT row_number() OVER () AS _id, unnest(string_split(author, ' and ')) AS piece
    FROM enriched WHERE author IS NOT NULL)
) WHERE name <> '' GROUP BY name"""

FILTERED_ARTICLES_SQL = ARTICLE_CTES + "SELECT * FROM enriched"

EXPORT_CSV_SQL = ARTICLE_CTES + "SELECT " + ", ".join(
    f"nullif(regexp_replace({c}, '[\\n\\r\\t]+', ' ', 'g'), '') AS {c}"
    if c not in ("year", "scimago_value", "jcs_value") else c
    for c in _ENRICHED_COLS.split(", ")) + " FROM enriched"
