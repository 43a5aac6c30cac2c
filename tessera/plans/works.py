"""One complete record per work, merged from all entries that describe it.

Publishers export different fields of the same article. Keeping one whole entry loses
what only the others hold, so every field is taken on its own from the best entry that
has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_dir, spread_narrow_input
from tessera.operators.relational import first_per_key, rank_of
from tessera.plans import articles as A
from tessera.plans.clusters import cluster_entries

PUBLISHER_ORDER = ["acm", "ieee", "science_direct"]
FIELDS = ["author", "title", "keywords", "abstract", "year", "type_publication", "doi", "issn", "isbn", "journal", "url"]


def merge_works(entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of ``clusters`` (entry_id, cluster), each field from the first entry that has it.

    Entries are taken by publisher (acm, ieee, science_direct, then others), then
    entry_id. Empty values count as missing. Every field is a grouped minimum of its own,
    so all are found in one aggregation, and a work with many entries shrinks before the
    shuffle. ``entries`` may repeat an entry; a repeated one counts once.
    """
    grouped = F.when(F.col("publisher").isin(PUBLISHER_ORDER), F.col("publisher")).otherwise("other")
    named = entries.withColumn("_publisher", F.col("publisher")).withColumn("publisher", grouped)
    rows = A.conform_entries(named, {p: p for p in [*PUBLISHER_ORDER, "other"]}, keep=("entry_id", "_publisher")).join(clusters, "entry_id")

    def first(field: str) -> F.Column:
        value = F.col(field)
        place = F.struct(rank_of("_publisher", PUBLISHER_ORDER), "entry_id", value.alias("value"))
        return F.min(F.when(value.cast("string") != "", place))["value"].alias(field)

    merged = rows.groupBy(F.col("cluster").alias("work_id")).agg(
        F.size(F.collect_set("_publisher")).cast("bigint").alias("publishers"), *(first(field) for field in FIELDS))
    sizes = clusters.groupBy(F.col("cluster").alias("work_id")).agg(F.count("*").alias("entries"))
    return merged.join(sizes, "work_id").select("work_id", "entries", "publishers", *FIELDS)


def score_works(works: DataFrame, journals: DataFrame) -> DataFrame:
    """Add the scores of the first journal that shares a work's ISSN or journal name, and its title where the work has none."""
    pairs = A.match_journals(A.with_journal_key(works), journals).select(
        *(c for c in works.columns if c != "journal"), F.coalesce("journal", "j_title").alias("journal"),
        F.col("j_scimago_value").alias("scimago_value"), F.col("j_jcs_value").alias("jcs_value"), "match_kind")
    best = first_per_key(pairs, ["work_id"], [rank_of("match_kind", A.MATCH_ORDER)], ["journal", "scimago_value", "jcs_value"])
    return best.select(*works.columns, "scimago_value", "jcs_value")


def merged_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work of the exports and uploads with all that is known about it, and its journal's scores."""
    entries = spread_narrow_input(read_table(spark, tables_dir, "bib_entries"))
    folder = run_dir(spark, "works")
    cluster_entries(entries).write.parquet(folder)
    journals = A.journals_from_rankings(read_table(spark, tables_dir, "scimago_rank"), read_table(spark, tables_dir, "jcr_rank"))
    return score_works(merge_works(entries, spark.read.parquet(folder)), journals)
