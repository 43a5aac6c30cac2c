"""Article enrichment: conform publisher exports, build the journal table from
two rankings, pair articles with journals by ISSN or name key, and keep one
scored row per (title, year).

Plan shape: only articles with an ISSN or a journal name take part in the join with
the journals; Spark broadcasts the journal lookups or shuffles, by their size. The
final one-row-per-(title, year) step shuffles every article, and pre-aggregates
map-side so a hot title cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, spread_narrow_input
from tessera.functions import (
    blank_to_null,
    decimal_text,
    doi_normalize,
    int_text,
    issn_items,
    issn_normalize,
    name_key,
    sentinel_to_null,
    upper_trim,
)
from tessera.operators.joins import any_key_join, outer_key_join
from tessera.operators.relational import first_per_key, rank_of
from tessera.operators.upsert import INSERT, UPDATE
from tessera.sinks.stored import current_output, replace_output, stored_table

# Publisher codes of the export tables and the source label each gets.
PUBLISHER_SOURCES = {"acm": "acm", "ieee": "ieee", "science_direct": "science direct"}
SOURCE_ORDER = ["acm", "ieee", "science direct"]
MATCH_ORDER = ["issn", "name", "none"]

ENRICHED_COLUMNS = [
    "author", "title", "keywords", "abstract", "year", "type_publication",
    "doi", "issn", "journal", "source", "scimago_value", "jcs_value", "url",
]
JOURNAL_COLUMNS = [
    "title", "issn_journal", "journal_title_key", "scimago_value", "jcs_value",
    "upper_title", "issn_1", "issn_2", "issn_3",
]
ENRICHED_SCHEMA = (
    "author string, title string, keywords string, abstract string, year int, "
    "type_publication string, doi string, issn string, journal string, source string, "
    "scimago_value double, jcs_value double, url string"
)


def _text(name: str) -> Column:
    return blank_to_null(F.col(name))


def conform_entries(entries: DataFrame, publishers: dict[str, str] = PUBLISHER_SOURCES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map parsed BibTeX entries of ``publishers`` to the article schema, after the columns in ``keep``.

    Blank text becomes NULL; ISSN loses its hyphens and DOI its resolver
    prefix; year is read as an integer; the type is lower-cased. IEEE
    exports carry no usable url or isbn, so those are NULL for ieee rows.
    """
    pub = F.col("publisher")
    source = F.lit(None).cast("string")
    for code, label in reversed(list(publishers.items())):
        source = F.when(pub == F.lit(code), F.lit(label)).otherwise(source)
    is_ieee = pub == F.lit("ieee")
    return entries.where(pub.isin(list(publishers))).select(
        *keep,
        _text("author").alias("author"),
        _text("title").alias("title"),
        _text("keywords").alias("keywords"),
        _text("abstract").alias("abstract"),
        int_text("year").alias("year"),
        F.lower("entry_type").alias("type_publication"),
        doi_normalize(_text("doi")).alias("doi"),
        issn_normalize(_text("issn")).alias("issn"),
        F.when(~is_ieee, _text("isbn")).alias("isbn"),
        _text("journal").alias("journal"),
        F.when(~is_ieee, _text("url")).alias("url"),
        source.alias("source"),
    )


def with_journal_key(articles: DataFrame) -> DataFrame:
    """Add the name key of the article's journal."""
    return articles.withColumn("journal_title_key", name_key("journal"))


def corpus_from_entries(entries: DataFrame) -> DataFrame:
    """Distinct conformed articles with their journal name key."""
    return with_journal_key(conform_entries(entries).distinct())


# Header names of the ranking CSV exports and the table columns they fill.
SCIMAGO_CSV_COLUMNS = {"Sourceid": "sourceid", "Rank": "rank_pos", "Title": "title", "Type": "journal_type",
                       "Issn": "issn", "SJR": "sjr", "H index": "h_index", "Country": "country"}
JCR_CSV_COLUMNS = {"Rank": "rank_pos", "Full Journal Title": "full_journal_title", "Total Cites": "total_cites",
                   "Journal Impact Factor": "journal_impact_factor", "Eigenfactor Score": "eigenfactor_score"}


def read_ranking_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """A ';'-separated ranking export with a header, as a table with the ranking's column names.

    Every value is read as text (scores keep their decimal commas for the
    conform step); header names missing from a file give NULL columns.
    """
    from tessera.sources.files import csv_scan

    raw = csv_scan(spark, path, sep=";", header=True)
    return raw.select(*[(F.col(f"`{h}`") if h in raw.columns else F.lit(None).cast("string")).alias(c)
                        for h, c in columns.items()])


def conform_scimago_frame(rank: DataFrame) -> DataFrame:
    """SCImago rows reduced to title, numeric score, name key and up to three ISSNs."""
    issn_list = sentinel_to_null(F.replace(F.col("issn"), F.lit(" "), F.lit("")), "-")
    i1, i2, i3 = issn_items(issn_list, 3)
    return rank.select(
        "sourceid",
        "title",
        issn_list.alias("issn_journal"),
        name_key("title").alias("journal_title_key"),
        decimal_text("sjr").alias("scimago_value"),
        i1.alias("issn_1"),
        i2.alias("issn_2"),
        i3.alias("issn_3"),
    )


def conform_jcr_frame(rank: DataFrame) -> DataFrame:
    """JCR rows reduced to title, numeric impact factor and name key."""
    return rank.select(
        F.col("full_journal_title").alias("title"),
        name_key("full_journal_title").alias("journal_title_key"),
        decimal_text("journal_impact_factor").alias("jcs_value"),
    )


def journal_dimension_frame(scimago: DataFrame, jcr: DataFrame) -> DataFrame:
    """Both rankings merged into one distinct journal table keyed by name key."""
    s = scimago.alias("s")
    j = jcr.alias("j")
    joined = outer_key_join(s, j, "journal_title_key")
    title = F.coalesce(F.col("s.title"), F.col("j.title"))
    return joined.select(
        title.alias("title"),
        F.col("s.issn_journal").alias("issn_journal"),
        F.coalesce(F.col("s.journal_title_key"), F.col("j.journal_title_key")).alias("journal_title_key"),
        F.col("s.scimago_value").alias("scimago_value"),
        F.col("j.jcs_value").alias("jcs_value"),
        upper_trim(title).alias("upper_title"),
        F.col("s.issn_1").alias("issn_1"),
        F.col("s.issn_2").alias("issn_2"),
        F.col("s.issn_3").alias("issn_3"),
    ).distinct()


def one_journal_per_key(journals: DataFrame) -> DataFrame:
    """Keep the least journal row per name key (NULL keys form one group)."""
    order = ["title", "issn_journal", "issn_1", "issn_2", "issn_3", "scimago_value", "jcs_value", "upper_title"]
    out = journals.groupBy("journal_title_key").agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_m")
    )
    return out.select("journal_title_key", "_m.*").select(*JOURNAL_COLUMNS)


def journals_from_rankings(scimago_rank: DataFrame, jcr_rank: DataFrame) -> DataFrame:
    return journal_dimension_frame(conform_scimago_frame(scimago_rank), conform_jcr_frame(jcr_rank))


def match_journals(articles: DataFrame, journals: DataFrame, strict: bool = False,
                   explode: bool = True) -> DataFrame:
    """Pair each article with every journal sharing an ISSN or the name key.

    ``match_kind`` is 'issn' when the ISSN finds the journal, else 'name';
    unpaired articles appear once with kind 'none'. With ``strict``, only
    articles having both an ISSN and a name key may pair.
    """
    payload = journals.select(*JOURNAL_COLUMNS)
    guard = None
    if strict:
        guard = F.col("issn").isNotNull() & F.col("journal_title_key").isNotNull()
    matched = any_key_join(
        articles,
        payload,
        probes=[
            (F.col("issn"), ["issn_1", "issn_2", "issn_3"], "issn"),
            (F.col("journal_title_key"), ["journal_title_key"], "name"),
        ],
        guard=guard,
        explode=explode,
    )
    if not explode:
        return matched
    return matched.drop("j_issn_journal", "j_upper_title", "j_issn_1", "j_issn_2", "j_issn_3")


def enrich_matches(matches: DataFrame) -> DataFrame:
    """Scores from the matched journal, then the first row per (title, year).

    The survivor is the least by source (acm, ieee, science direct), match
    kind (issn, name, none), then every output column ascending with NULLs
    last: a total order, so the result does not depend on input order.
    """
    scored = matches.select(
        "author", "title", "keywords", "abstract", "year", "type_publication", "doi", "issn",
        F.coalesce(F.col("journal"), F.col("j_title")).alias("journal"),
        "source",
        F.col("j_scimago_value").alias("scimago_value"),
        F.col("j_jcs_value").alias("jcs_value"),
        "url",
        "match_kind",
    )
    order = [rank_of("source", SOURCE_ORDER), rank_of("match_kind", MATCH_ORDER)]
    rest = [c for c in ENRICHED_COLUMNS if c not in ("title", "year")]
    return first_per_key(scored, ["title", "year"], order, rest).select(*ENRICHED_COLUMNS)


def enrich_articles(entries: DataFrame, scimago_rank: DataFrame, jcr_rank: DataFrame,
                    strict: bool = False) -> DataFrame:
    """The whole enrichment from parsed entries and both rankings.

    The corpus ``distinct`` is skipped here: identical article rows give
    identical candidates, and the one-row-per-(title, year) step keeps one.
    """
    articles = with_journal_key(conform_entries(entries))
    journals = journals_from_rankings(scimago_rank, jcr_rank)
    return enrich_matches(match_journals(articles, journals, strict=strict))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written rows.

    An existing folder is refused unless the caller passes ``mode="overwrite"``.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


# -- queries over a folder of tables ------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spread_narrow_input(read_table(spark, tables_dir, "bib_entries")),
        read_table(spark, tables_dir, "scimago_rank"),
        read_table(spark, tables_dir, "jcr_rank"),
    )


def conform_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export entry mapped to the common article schema (repeats kept)."""
    return conform_entries(read_table(spark, tables_dir, "bib_entries"))


def article_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct conformed articles of all export publishers, with the journal name key."""
    return corpus_from_entries(read_table(spark, tables_dir, "bib_entries"))


def conform_scimago(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_scimago_frame(read_table(spark, tables_dir, "scimago_rank"))


def conform_jcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_jcr_frame(read_table(spark, tables_dir, "jcr_rank"))


def journal_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, s, j = _inputs(spark, tables_dir)
    return journals_from_rankings(s, j)


def journal_dimension_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_journal_per_key(journal_dimension(spark, tables_dir))


def article_journal_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, s, j = _inputs(spark, tables_dir)
    return match_journals(corpus_from_entries(e), journals_from_rankings(s, j))


def enriched_articles_frame(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The enriched articles as a lazy DataFrame (nothing written)."""
    e, s, j = _inputs(spark, tables_dir)
    return enrich_articles(e, s, j, strict=strict)


def enriched_articles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Flagship job: enrich, replace the stored articles at ``target`` with the result, return it."""
    return replace_output(enriched_articles_frame(spark, tables_dir), target or stored_table(spark, "enriched_articles"))


def refresh_articles(current: DataFrame, target: str) -> DataFrame:
    """Bring the stored articles at ``target`` up to ``current`` and return what changed.

    One row per (title, year) that the stored table lacked (action INSERT) or held with
    another value (UPDATE); NULL equals NULL. A second run with the same articles
    returns nothing.
    """
    spark = current.sparkSession
    stored = current_output(spark, target).select(F.struct(*ENRICHED_COLUMNS).alias("old"))
    new = replace_output(current.select(*ENRICHED_COLUMNS), target)
    same = F.col("title").eqNullSafe(F.col("old.title")) & F.col("year").eqNullSafe(F.col("old.year"))
    action = F.when(F.col("old").isNull(), INSERT).when(~F.col("old").eqNullSafe(F.struct(*ENRICHED_COLUMNS)), UPDATE)
    return new.join(stored, same, "left").select(action.alias("action"), *ENRICHED_COLUMNS).where("action IS NOT NULL")


def enriched_articles_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant where only articles with both an ISSN and a journal name may match."""
    return enriched_articles_frame(spark, tables_dir, strict=True)
