"""Identity clusters: journals linked by names and ISSNs, and entries of the
same work linked across publishers by DOI or by title key and year.

Entries sharing a DOI or a (title key, year) are linked through one hub node
per shared value, never by pairing all entries of the group, so a value
shared by a large share of the rows adds only one edge per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table
from tessera.functions import doi_normalize, int_text, name_key
from tessera.operators.graph import connected_components
from tessera.plans import articles as A

# Offset that maps signed 64-bit ids onto non-negative numbers, so their
# 20-digit text sorts in numeric order.
_ID_OFFSET = 9223372036854775808


def _id_node(c: Column) -> Column:
    """Entry id as a node text that sorts numerically and before every key node."""
    shifted = (c.cast("decimal(20,0)") + F.lit(str(_ID_OFFSET)).cast("decimal(20,0)")).cast("string")
    return F.concat(F.lit("A:"), F.lpad(shifted, 20, "0"))


def _node_id(c: Column) -> Column:
    return (F.substring(c, 3, 20).cast("decimal(20,0)") - F.lit(str(_ID_OFFSET)).cast("decimal(20,0)")).cast("bigint")


def journal_graph(journals: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes 'K:'+name key and 'I:'+ISSN; edges from rankings and from articles."""
    key = F.concat(F.lit("K:"), F.col("journal_title_key"))
    keyed = journals.where(F.col("journal_title_key").isNotNull())
    j_edges = keyed.select(key.alias("src"), F.explode(F.array("issn_1", "issn_2", "issn_3")).alias("i")).where(
        F.col("i").isNotNull()).select("src", F.concat(F.lit("I:"), F.col("i")).alias("dst"))
    ok = (F.col("issn").isNotNull() & (F.col("issn") != "") & F.col("journal_title_key").isNotNull()
          & (F.col("journal_title_key") != ""))
    a_edges = corpus.where(ok).select(F.concat(F.lit("I:"), F.col("issn")).alias("src"), key.alias("dst"))
    edges = j_edges.unionByName(a_edges)
    nodes = (keyed.select(key.alias("node"))
             .unionByName(edges.select(F.col("src").alias("node")))
             .unionByName(edges.select(F.col("dst").alias("node"))))
    return nodes, edges


def journal_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journal name key and ISSN with the least node of its identity cluster."""
    e, s, j = A._inputs(spark, tables_dir)
    nodes, edges = journal_graph(A.journals_from_rankings(s, j), A.with_journal_key(A.conform_entries(e))
                                 .select("issn", "journal_title_key").distinct())
    return connected_components(nodes, edges)


def article_graph(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entry nodes linked to a DOI hub and to a (title key, year) hub."""
    doi = F.lower(doi_normalize(F.col("doi")))
    tkey, year = name_key("title"), int_text("year")
    base = entries.select(_id_node(F.col("entry_id")).alias("node"), doi.alias("d"), tkey.alias("t"),
                          year.alias("y"))
    doi_edges = base.where(F.col("d").isNotNull() & (F.col("d") != "")).select(
        F.col("node").alias("src"), F.concat(F.lit("D:"), F.col("d")).alias("dst"))
    title_edges = base.where(F.col("t").isNotNull() & F.col("y").isNotNull()).select(
        F.col("node").alias("src"),
        F.concat(F.lit("T:"), F.col("t"), F.lit(":"), F.col("y").cast("string")).alias("dst"))
    return base.select("node"), doi_edges.unionByName(title_edges)


def cluster_entries(entries: DataFrame) -> DataFrame:
    """Each distinct entry id with the least entry id of the work it belongs to."""
    nodes, edges = article_graph(entries)
    labels = connected_components(nodes, edges)
    return labels.select(_node_id(F.col("node")).alias("entry_id"), _node_id(F.col("cluster")).alias("cluster"))


def article_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The works that the entries of all publishers and uploads belong to."""
    return cluster_entries(read_table(spark, tables_dir, "bib_entries"))
