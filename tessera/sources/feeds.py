"""Publisher search feeds: fetch result pages into a raw page table, and
flatten stored pages into article rows.

Pages are stored raw (feed, terms, page number, status, body) before any
flattening, so a bad page is kept for reporting instead of failing a job.
Flattening is native JSON parsing and array explosion.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import ship_by_value
from tessera.functions import int_text, join_field, join_strings, year_prefix

IEEE = "ieee"
SCIENCE_DIRECT = "science_direct"
# Result-page sizes of the two services: page n starts at record n * size.
PAGE_SIZE = {IEEE: 200, SCIENCE_DIRECT: 100}

IEEE_BODY = (
    "articles array<struct<title string, abstract string, publication_year string, content_type string, "
    "doi string, issn string, publisher string, html_url string, "
    "authors struct<authors array<struct<full_name string>>>, "
    "index_terms struct<ieee_terms struct<terms array<string>>>>>"
)
SD_BODY = (
    "results array<struct<title string, doi string, sourceTitle string, uri string, "
    "publicationDate string, authors array<struct<name string>>>>"
)
PAGES_HELD = 100
PAGE_SCHEMA = "feed string, query_terms string, page_no int, http_status int, body string"
# Standard JSON only: no single-quoted strings or NaN/Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    return single_object(body, "_any variant").isNotNull()


def single_object(text: Column, schema: str) -> Column:
    """The JSON object in a text as a struct; NULL if the text holds anything else before, after or instead.

    Spark's parser stops at the end of the first value. Inside an array, text
    after the object is an error, and a second object a second item.
    """
    items = objects(text, schema)
    return F.when((F.size(items) == 1) & F.ltrim(text).startswith("{"), items[0])


def objects(text: Column, schema: str) -> Column:
    """The JSON objects in a text, as :func:`single_object` reads them."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", JSON_OPTIONS)


def with_single_object(rows: DataFrame, text: Column, schema: str, name: str) -> DataFrame:
    """``rows`` with :func:`single_object` of a text as column ``name``.

    Spark parses again for every field that is read from a parsed column. Rows of a
    generator are computed once, so many fields cost one parse.
    """
    found = F.filter(F.array(objects(text, schema)), lambda items: (F.size(items) == 1) & F.ltrim(text).startswith("{"))
    return rows.select("*", F.explode_outer(found).alias(name)).withColumn(name, F.col(name)[0])


def readable_pages(pages: DataFrame, feed: str) -> DataFrame:
    return pages.where((F.col("feed") == feed) & (F.col("http_status") == 200) & is_json_object(F.col("body")))


def flatten_ieee(pages: DataFrame) -> DataFrame:
    """One article row per item of each readable IEEE page's ``articles`` array."""
    items = readable_pages(pages, IEEE).select(
        "page_id", F.explode(F.from_json("body", IEEE_BODY, JSON_OPTIONS)["articles"]).alias("a"))
    a = F.col("a")
    return items.select(
        "page_id",
        join_field(a["authors"]["authors"], "full_name").alias("author"),
        a["title"].alias("title"),
        join_strings(a["index_terms"]["ieee_terms"]["terms"]).alias("keywords"),
        a["abstract"].alias("abstract"),
        int_text(a["publication_year"]).alias("year"),
        a["content_type"].alias("type_publication"),
        a["doi"].alias("doi"),
        a["issn"].alias("issn"),
        a["publisher"].alias("journal"),
        a["html_url"].alias("url"),
        F.lit("ieee API").alias("source"),
    )


def flatten_science_direct(pages: DataFrame) -> DataFrame:
    """One article row per item of each readable ScienceDirect page's ``results`` array."""
    items = readable_pages(pages, SCIENCE_DIRECT).select(
        "page_id", F.explode(F.from_json("body", SD_BODY, JSON_OPTIONS)["results"]).alias("r"))
    r = F.col("r")
    null = F.lit(None).cast("string")
    return items.select(
        "page_id",
        join_field(r["authors"], "name").alias("author"),
        r["title"].alias("title"),
        null.alias("keywords"),
        null.alias("abstract"),
        year_prefix(r["publicationDate"]).alias("year"),
        null.alias("type_publication"),
        r["doi"].alias("doi"),
        null.alias("issn"),
        r["sourceTitle"].alias("journal"),
        r["uri"].alias("url"),
        F.lit("science direct API").alias("source"),
    )


def page_errors(pages: DataFrame) -> DataFrame:
    """Pages that yield no articles because of an error status or an unreadable body."""
    bad_status = F.col("http_status") != 200
    reason = F.when(bad_status, F.lit("status")).when(~is_json_object(F.col("body")), F.lit("body"))
    return pages.select("page_id", "feed", "query_terms", "page_no", "http_status",
                        reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One page per (feed, terms, page number): the latest fetch, ties to the larger page id."""
    best = F.max(F.struct("fetched_at", "page_id")).alias("_b")
    latest = pages.groupBy("feed", "query_terms", "page_no").agg(best).select(
        F.col("_b.page_id").alias("page_id"))
    return pages.join(latest, "page_id", "left_semi")


def page_requests(spark: SparkSession, feed: str, terms: list[str], pages: int = 1) -> DataFrame:
    """The request table for pages 0..pages-1 of a query: (feed, query_terms, page_no, offset)."""
    joined = ", ".join(terms)
    return spark.range(pages).select(
        F.lit(feed).alias("feed"), F.lit(joined).alias("query_terms"), F.col("id").cast("int").alias("page_no"),
        (F.col("id") * PAGE_SIZE[feed]).alias("start_record"))


def fetch_pages(requests: DataFrame, fetch: Callable[[str, str, int, int], tuple[int, str]],
                max_parallel: int = 4) -> DataFrame:
    """Fetch each requested page with ``fetch(feed, terms, page_no, start_record) -> (status, body)``.

    Runs in at most ``max_parallel`` tasks, which bounds the request rate.
    A retried task simply fetches again, so ``fetch`` must be safe to repeat.
    Any non-200 status is stored, not raised, and reported by ``page_errors``.
    """
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pages are large, so only a few are held at a time.
        for b in (batch[at:at + PAGES_HELD] for batch in batches for at in range(0, len(batch), PAGES_HELD)):
            got = [fetch(f, t, int(p), int(s)) for f, t, p, s in
                   zip(b.feed, b.query_terms, b.page_no, b.start_record)]
            yield pd.DataFrame({
                "feed": b.feed, "query_terms": b.query_terms, "page_no": b.page_no.astype("int32"),
                "http_status": [g[0] for g in got], "body": [g[1] for g in got],
            }).astype({"http_status": "int32"})

    return requests.repartition(max_parallel).mapInPandas(run, PAGE_SCHEMA)
