"""Plain SQL statements of what the feed and search queries return, for DuckDB
over the input tables registered as views under their own names."""

from __future__ import annotations

from tessera.plans.articles_sql import ARTICLE_CTES, _matches, conformed_select, decimal_text, int_text


def _array(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'ARRAY' THEN CAST({expr} AS JSON[]) END"


def _joined(arr: str, field: str | None) -> str:
    item = "json_extract_string(x, '$.%s')" % field if field else "json_extract_string(x, '$')"
    return f"coalesce(array_to_string(list_filter(list_transform({_array(arr)}, lambda x: {item}), lambda y: y IS NOT NULL), ', '), '')"


def _readable(feed: str, pages: str) -> str:
    return (f"SELECT * FROM {pages} WHERE feed = '{feed}' AND http_status = 200 "
            f"AND json_valid(body) AND json_type(body) = 'OBJECT'")


def flatten_ieee_sql(pages: str = "api_pages") -> str:
    return f"""
    SELECT page_id, {_joined("json_extract(a, '$.authors.authors')", 'full_name')} AS author,
           json_extract_string(a, '$.title') AS title,
           {_joined("json_extract(a, '$.index_terms.ieee_terms.terms')", None)} AS keywords,
           json_extract_string(a, '$.abstract') AS abstract,
           {int_text("json_extract_string(a, '$.publication_year')")} AS year,
           json_extract_string(a, '$.content_type') AS type_publication,
           json_extract_string(a, '$.doi') AS doi, json_extract_string(a, '$.issn') AS issn,
           json_extract_string(a, '$.publisher') AS journal, json_extract_string(a, '$.html_url') AS url,
           'ieee API' AS source
    FROM (SELECT page_id, unnest({_array("json_extract(body, '$.articles')")}) AS a FROM ({_readable('ieee', pages)}))"""


def flatten_sd_sql(pages: str = "api_pages") -> str:
    return f"""
    SELECT page_id, {_joined("json_extract(r, '$.authors')", 'name')} AS author,
           json_extract_string(r, '$.title') AS title, NULL::VARCHAR AS keywords, NULL::VARCHAR AS abstract,
           {int_text("substr(json_extract_string(r, '$.publicationDate'), 1, 4)")} AS year,
           NULL::VARCHAR AS type_publication, json_extract_string(r, '$.doi') AS doi, NULL::VARCHAR AS issn,
           json_extract_string(r, '$.sourceTitle') AS journal, json_extract_string(r, '$.uri') AS url,
           'science direct API' AS source
    FROM (SELECT page_id, unnest({_array("json_extract(body, '$.results')")}) AS r
          FROM ({_readable('science_direct', pages)}))"""


FLATTEN_IEEE_PAGES_SQL = flatten_ieee_sql()
FLATTEN_SD_PAGES_SQL = flatten_sd_sql()

PAGED_FEED_ERRORS_SQL = """
SELECT page_id, feed, query_terms, page_no, http_status,
       CASE WHEN http_status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM api_pages
WHERE http_status <> 200 OR NOT (json_valid(body) AND json_type(body) = 'OBJECT')"""

ENRICHED_API_ARTICLES_SQL = ARTICLE_CTES + f""",
feedrows AS (
  SELECT author, title, keywords, abstract, year, type_publication, doi, replace(issn, '-', '') AS issn,
         journal, source,
         nullif(upper(regexp_replace(replace(journal, '&', 'AND'), '[^A-Za-z0-9]', '', 'g')), '')
           AS journal_title_key
  FROM ({FLATTEN_IEEE_PAGES_SQL} UNION ALL {FLATTEN_SD_PAGES_SQL})),
feedmatches AS ({_matches('feedrows')})
SELECT DISTINCT author, title, keywords, abstract, year, type_publication, doi, issn,
       coalesce(journal, j_title) AS journal, source, j_scimago_value AS scimago_value,
       j_jcs_value AS jcs_value
FROM feedmatches"""

_UPLOADS = f"""
  SELECT DISTINCT author, title, keywords, abstract, year, type_publication, doi, issn, journal, source,
         NULL::DOUBLE AS scimago_value, NULL::DOUBLE AS jcs_value, url
  FROM ({conformed_select('bib_entries', {'upload': 'via post request in /articles'})})"""


def _like(col: str) -> str:
    return f"(r.{col} IS NULL OR (c.{col} IS NOT NULL AND lower(c.{col}) LIKE lower(r.{col})))"


_CONDITION = " AND ".join(
    [_like(c) for c in ("author", "title", "keywords", "abstract", "type_publication", "doi")]
    + [f"(r.year IS NULL OR coalesce(c.year = {int_text('r.year')}, false))",
       f"(r.jcs_value IS NULL OR coalesce(c.jcs_value = {decimal_text('r.jcs_value')}, false))",
       f"(r.scimago_value IS NULL OR coalesce(c.scimago_value = {decimal_text('r.scimago_value')}, false))"])

SEARCH_CTES = ARTICLE_CTES + f""",
uploads AS ({_UPLOADS}),
cands AS (SELECT * FROM enriched UNION ALL SELECT * FROM uploads),
db AS (SELECT DISTINCT r.request_id, c.* FROM search_requests r JOIN cands c ON {_CONDITION}),
latest AS (SELECT * FROM api_pages QUALIFY row_number() OVER (
             PARTITION BY feed, query_terms, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
ieee_rows AS ({flatten_ieee_sql('latest')}),
sd_rows AS ({flatten_sd_sql('latest')}),
fed AS (
  SELECT request_id, 'database' AS origin, * EXCLUDE (request_id) FROM db
  UNION ALL
  SELECT r.request_id, 'ieee', f.author, f.title, f.keywords, f.abstract, f.year, f.type_publication, f.doi,
         f.issn, f.journal, f.source, NULL::DOUBLE, NULL::DOUBLE, f.url
  FROM ieee_rows f JOIN latest p USING (page_id)
  JOIN search_requests r ON p.query_terms = r.iee_api_query_terms
   AND p.page_no < coalesce(r.iee_api_page_quantity, 1)
  UNION ALL
  SELECT r.request_id, 'science_direct', f.author, f.title, f.keywords, f.abstract, f.year,
         f.type_publication, f.doi, f.issn, f.journal, f.source, NULL::DOUBLE, NULL::DOUBLE, f.url
  FROM sd_rows f JOIN latest p USING (page_id)
  JOIN search_requests r ON p.query_terms = r.science_direct_query_terms
   AND p.page_no < coalesce(r.science_direct_page_quantity, 1))
"""

ARTICLE_SEARCH_SQL = SEARCH_CTES + "SELECT * FROM db"
FEDERATED_SEARCH_SQL = SEARCH_CTES + "SELECT * FROM fed"

LOGGED_REQUEST_SPLIT_SQL = """
SELECT request_id, metadata_id,
       coalesce(metadata_id IN (SELECT metadata_id FROM search_log WHERE metadata_id IS NOT NULL), false)
         AS is_logged
FROM search_requests"""

SEARCH_TERM_POPULARITY_SQL = """
WITH items AS (
  SELECT 'ieee' AS feed, list_distinct(list_filter(list_transform(string_split(iee_api_query_terms, ','),
           lambda t: trim(t, ' ')), lambda t: t <> '')) AS terms, ieee_api_total AS results, database_total AS db
  FROM search_log WHERE iee_api_query_terms IS NOT NULL
  UNION ALL
  SELECT 'science_direct', list_distinct(list_filter(list_transform(string_split(science_direct_query_terms, ','),
           lambda t: trim(t, ' ')), lambda t: t <> '')), science_direct_api, database_total
  FROM search_log WHERE science_direct_query_terms IS NOT NULL)
SELECT feed, term, count(*) AS searches, CAST(sum(results) AS BIGINT) AS feed_results,
       CAST(sum(db) AS BIGINT) AS database_results
FROM (SELECT feed, unnest(terms) AS term, results, db FROM items) GROUP BY feed, term"""
