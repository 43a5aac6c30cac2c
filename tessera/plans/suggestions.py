"""Suggestions for journal names that match no ranked journal: the closest spelling.

Comparing every name with every title would take their product. Two texts that differ
by at most ``d`` edits have a piece in common: of ``d + 1`` pieces of one, an edit can
change only one each, so at least one stands unchanged in the other, moved by ``d``
characters at most. Names and titles are therefore joined on such pieces, and only
texts that share one are compared.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tessera.functions import name_key
from tessera.plans import articles as A
from tessera.plans.article_reports import unmatched_journal_names

MAX_DISTANCE = 2


@arrow_udf(StringType())
def _decomposed(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFD", t) for t in texts.to_pylist()], pa.string())


def folded_key(text: Column) -> Column:
    """The name key of a text whose accented letters count as plain ones. The key has no place for the accents."""
    return name_key(_decomposed(text))


def _with_pieces(rows: DataFrame, max_distance: int) -> DataFrame:
    """``rows`` (with ``size``) once for each piece of a text of that size: its number, start and length."""
    n = max_distance + 1
    return (rows.selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
            .selectExpr("*", f"piece * size div {n} AS start", f"(piece + 1) * size div {n} - piece * size div {n} AS length"))


def nearest_keys(names: DataFrame, titles: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each of ``names`` (name) the nearest of ``titles`` (key, title), at most ``max_distance`` edits away.

    Returns name, distance and title; of equally near titles the least. Names without a
    title near enough are missing. Keys shorter than the number of pieces have empty
    pieces, which only names of about their length share.
    """
    d = max_distance
    pieces = _with_pieces(titles.selectExpr("key", "title", "length(key) AS size"), d).selectExpr(
        "key", "title", "size", "piece", "substring(key, int(start + 1), int(length)) AS text")
    sizes = names.distinct().selectExpr("name", f"explode(sequence(greatest(length(name) - {d}, 1), length(name) + {d})) AS size")
    asked = (_with_pieces(sizes, d).where(f"greatest(start - {d}, 0) <= least(start + {d}, length(name) - length)")
             .selectExpr("name", "size", "piece", "length", f"explode(sequence(greatest(start - {d}, 0), least(start + {d}, length(name) - length))) AS at")
             .selectExpr("name", "size", "piece", "substring(name, int(at + 1), int(length)) AS text").distinct())
    near = asked.join(pieces, ["size", "piece", "text"]).select("name", "title", F.levenshtein("name", "key", d).alias("distance")).where("distance >= 0")
    return near.groupBy("name").agg(F.min(F.struct("distance", "title")).alias("best")).select("name", "best.*")


def suggest_titles(names: DataFrame, journals: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add the closest journal title to ``names`` (with ``sample_journal``): ``suggested_title`` and ``distance``, NULL if none is near."""
    titles = journals.select("title").distinct().select(folded_key(F.col("title")).alias("key"), "title").where("key IS NOT NULL")
    titles = titles.groupBy("key").agg(F.min("title").alias("title"))
    folded = names.withColumn("name", folded_key(F.col("sample_journal")))
    near = nearest_keys(folded.where("name IS NOT NULL").select("name"), titles, max_distance)
    return folded.join(near, "name", "left").select(*names.columns, F.col("title").alias("suggested_title"), "distance")


def journal_name_suggestions(spark: SparkSession, tables_dir: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each article journal name that matches no ranked journal, the ranked title with the closest spelling."""
    return suggest_titles(unmatched_journal_names(spark, tables_dir), A.journal_dimension(spark, tables_dir), max_distance)
