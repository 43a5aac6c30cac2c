"""Reports over the article corpus, the journal matches and the enriched
articles: key quality, publisher overlap, per-journal counts, score coverage,
author counts, approximate distinct counts and quantiles, and filtering.

All are grouped aggregations with map-side partial aggregation, so a hot
group (one journal or one author holding a large share of rows) is reduced
per input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table
from tessera.functions import decimal_text, name_key, strip_whitespace
from tessera.operators.filters import FilterSpec, filter_spec
from tessera.plans import articles as A


def _corpus_and_journals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    e, s, j = A._inputs(spark, tables_dir)
    return A.corpus_from_entries(e), A.journals_from_rankings(s, j)


def journal_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many articles match 0, 1, 2, ... journals."""
    corpus, journals = _corpus_and_journals(spark, tables_dir)
    found = A.match_journals(corpus, journals, explode=False)
    n = F.when(F.col("matches").isNull(), 0).otherwise(F.size("matches")).cast("int")
    return found.groupBy(n.alias("n_journals")).agg(F.count(F.lit(1)).alias("articles"))


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many (title, year) pairs are listed by 1, 2 or 3 publishers."""
    articles = A.conform_entries(read_table(spark, tables_dir, "bib_entries"))
    per_pair = (articles.select("title", "year", "source").distinct()
                .groupBy("title", "year").agg(F.count(F.lit(1)).cast("int").alias("n_sources")))
    return per_pair.groupBy("n_sources").agg(F.count(F.lit(1)).alias("pairs"))


def articles_per_journal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched articles, and those with any score, per journal key and year."""
    enriched = A.enriched_articles_frame(spark, tables_dir)
    keyed = enriched.withColumn("journal_title_key", name_key("journal")).where(
        F.col("journal_title_key").isNotNull())
    scored = F.col("scimago_value").isNotNull() | F.col("jcs_value").isNotNull()
    return keyed.groupBy("journal_title_key", "year").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(scored).alias("scored"))


def unmatched_journal_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article journal keys that find no ranked journal, with a sample spelling."""
    corpus, journals = _corpus_and_journals(spark, tables_dir)
    found = A.match_journals(corpus, journals, explode=False)
    misses = found.where(F.col("matches").isNull() & F.col("journal_title_key").isNotNull())
    return misses.groupBy("journal_title_key").agg(
        F.count(F.lit(1)).alias("articles"), F.min("journal").alias("sample_journal"))


def score_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, enriched articles and how many got each score."""
    enriched = A.enriched_articles_frame(spark, tables_dir)
    s, j = F.col("scimago_value").isNotNull(), F.col("jcs_value").isNotNull()
    return enriched.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(s).alias("with_scimago"),
        F.count_if(j).alias("with_jcs"),
        F.count_if(s | j).alias("with_any"),
    )


def author_names(author_col: str = "author") -> F.Column:
    """The distinct author names of a BibTeX author list split at ' and '."""
    pieces = F.transform(F.split(F.col(author_col), " and ", -1), lambda p: strip_whitespace(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def author_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched articles per listed author name (a name listed twice counts once)."""
    enriched = A.enriched_articles_frame(spark, tables_dir)
    names = enriched.where(F.col("author").isNotNull()).select(F.explode(author_names()).alias("name"))
    return names.groupBy("name").agg(F.count(F.lit(1)).alias("articles"))


def approx_distinct_titles_by_journal(spark: SparkSession, tables_dir: str,
                                      relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per journal key.

    The sketch is merged across partitions, so memory per group is fixed
    whatever the number of titles (about 3 KB at the default 2% relative
    standard deviation, which keeps 99% of estimates within 10%).
    """
    enriched = A.enriched_articles_frame(spark, tables_dir)
    keyed = enriched.withColumn("journal_title_key", name_key("journal")).where(
        F.col("journal_title_key").isNotNull())
    return keyed.groupBy("journal_title_key").agg(
        F.approx_count_distinct("title", rsd=relative_sd).cast("double").alias("titles"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of SCImago scores per year (Greenwald-Khanna sketches)."""
    enriched = A.enriched_articles_frame(spark, tables_dir)
    rows = enriched.where(F.col("year").isNotNull() & F.col("scimago_value").isNotNull())
    q = F.percentile_approx("scimago_value", [0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year", "n", F.col("_q")[0].alias("sjr_median"), F.col("_q")[1].alias("sjr_p90"))


def journal_score_changes(spark: SparkSession, tables_dir: str, old_release: int = 2023, new_release: int = 2024) -> DataFrame:
    """Per journal name key, both rankings' scores in two releases and how they changed.

    Of several journals with one key the highest score counts. Meant for reviewing a
    release before articles are enriched with it.
    """
    parts = [read_table(spark, tables_dir, table).select(
        "release_year", F.lit(ranking).alias("ranking"), F.col(title).alias("title"),
        name_key(title).alias("journal_title_key"), decimal_text(score).alias("score"))
        for ranking, table, title, score in (("scimago", "scimago_snapshots", "title", "sjr"),
                                             ("jcs", "jcr_snapshots", "full_journal_title", "journal_impact_factor"))]
    old, new = F.col("release_year") == old_release, F.col("release_year") == new_release
    scores = [F.max(F.when(release & (F.col("ranking") == ranking), F.col("score"))).alias(f"{ranking}_{name}")
              for ranking in ("scimago", "jcs") for name, release in (("old", old), ("new", new))]
    found = parts[0].unionByName(parts[1]).where((old | new) & F.col("journal_title_key").isNotNull()).groupBy("journal_title_key").agg(
        F.coalesce(F.min(F.when(new, F.col("title"))), F.min(F.when(old, F.col("title")))).alias("title"),
        F.bool_or(old).alias("in_old"), F.bool_or(new).alias("in_new"), *scores)
    return found.select(
        "journal_title_key", "title", "in_old", "in_new", "scimago_old", "scimago_new",
        (F.col("scimago_new") - F.col("scimago_old")).alias("scimago_change"), "jcs_old", "jcs_new",
        (F.col("jcs_new") - F.col("jcs_old")).alias("jcs_change"))


def filtered_articles(spark: SparkSession, tables_dir: str, spec: FilterSpec | None = None) -> DataFrame:
    """Enriched articles narrowed by a filter specification, applied after deduplication; all of them without one."""
    return filter_spec(A.enriched_articles_frame(spark, tables_dir), spec)
