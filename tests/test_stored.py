"""Outputs that live between runs, lookup tables that change between runs, and the
reports on stored data."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tessera.operators.joins import SALTS, any_key_join
from tessera.operators.rows import row_apply
from tessera.plans import article_reports, articles, ingest
from tessera.sinks.stored import appended_rows, current_output, replace_output
from tessera.sources.bibtex import parse_bibtex
from tessera.sources.feeds import is_json_object

from .conftest import data_dir, normalise


def test_enriched_articles_are_replaced(spark, tmp_path):
    target = str(tmp_path / "articles")
    first = articles.enriched_articles(spark, data_dir("sf0.001"), target).count()
    again = articles.enriched_articles(spark, data_dir("sf0.001"), target)
    assert current_output(spark, target).count() == again.count() == first


def test_refresh_returns_what_changed(spark, tmp_path):
    target = str(tmp_path / "articles")
    before = articles.enriched_articles(spark, data_dir("sf0.001"), target)
    changed = before.where("year IS NULL OR year <> 2001").withColumn(
        "url", F.when(F.col("year") == 2002, F.lit("new")).otherwise(F.col("url")))
    extra = before.where("year = 2003").withColumn("title", F.concat(F.lit("new "), F.coalesce("title", F.lit(""))))
    current = changed.unionByName(extra)
    actions = {r["action"]: r["count"] for r in articles.refresh_articles(current, target).groupBy("action").count().collect()}
    assert actions == {"INSERT": extra.count(), "UPDATE": before.where("year = 2002").count()}
    assert normalise(current_output(spark, target).collect()) == normalise(current.collect())
    assert articles.refresh_articles(current, target).count() == 0


def test_an_empty_version_replaces_the_old_one(spark, tmp_path):
    target = str(tmp_path / "table")
    replace_output(spark.range(3), target)
    replace_output(spark.range(0), target)
    # A version that was never finished doesn't count.
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version={2 ** 62}")
    assert current_output(spark, target).count() == 0
    with pytest.raises(FileNotFoundError):
        current_output(spark, str(tmp_path / "missing"))


def test_uploads_are_appended(spark, tmp_path):
    target = str(tmp_path / "uploads")
    first = ingest.ingest_uploads(spark, data_dir("sf0.001"), target).count()
    assert ingest.ingest_uploads(spark, data_dir("sf0.001"), target).count() == first
    assert appended_rows(spark, target).count() == 2 * first


def test_hot_key_spreads(spark):
    """Rows of one key get all salts, so a shuffled join deals them to several tasks."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left = spark.range(400).select("id", F.lit("k").alias("key"))
    right = spark.createDataFrame([("k", "t")], "name string, title string")
    joined = any_key_join(left, right, [(F.col("key"), ["name"], "name")])
    tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined.count() == 400 and joined.where("j_title = 't'").count() == 400
    assert SALTS >= tasks > 1


def test_rows_without_a_key_are_not_moved(spark):
    """Rows that can't pair stay in the partition they came in, also when the join is shuffled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = spark.range(0, 400, 1, 4).select("id", F.when(F.col("id") % 2 == 0, "k").alias("key"))
    right = spark.createDataFrame([("k", "t")], "name string, title string")
    joined = any_key_join(left, right, [(F.col("key"), ["name"], "name")]).select("*", F.spark_partition_id().alias("p"))
    alone = [(r.p, r.id // 100) for r in joined.where("match_kind = 'none'").collect()]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(alone) == 200 and len(set(alone)) == len({p for p, _ in alone}) == 4
    assert joined.where("j_title = 't'").count() == 200


@pytest.mark.parametrize("body, valid", [('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1} more', False), ('{"a": 1} {"b": 2}', False),
                                         ('{"a": 1}, {"b": 2}', False), ("{'a': 1}", False), ("[1]", False), ("", False), (None, False)])
def test_only_single_json_objects_are_read(spark, body, valid):
    frame = spark.createDataFrame([(body,)], "body string")
    assert frame.select(is_json_object(F.col("body"))).first()[0] is valid


def test_cut_off_header_does_not_swallow_the_next_entry():
    entries = parse_bibtex("@article{bad\n@book{ok2, title = {T}}")
    assert [(e[1], e[2], e[4] is None) for e in entries] == [("article", None, False), ("book", "ok2", True)]


def test_row_functions_get_integers_and_none(spark):
    frame = spark.createDataFrame([(30,), (None,)], "n int")
    got = [r["seen"] for r in row_apply(frame, "seen", lambda row: repr(row["n"]), "string").collect()]
    assert got == ["30", "None"]


def test_match_counts_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    counts = article_reports.journal_match_counts(spark, data_dir("sf0.001")).collect()
    spark.conf.unset("spark.sql.ansi.enabled")
    assert min(r["n_journals"] for r in counts) == 0


def test_score_changes_swap_with_the_releases(spark):
    forth = article_reports.journal_score_changes(spark, data_dir("sf0.001"), 2023, 2024)
    back = article_reports.journal_score_changes(spark, data_dir("sf0.001"), 2024, 2023)
    columns = ["journal_title_key", "in_old", "in_new", "scimago_old", "scimago_new", "scimago_change", "jcs_change"]
    swapped = back.select("journal_title_key", "in_new", "in_old", "scimago_new", "scimago_old", -F.col("scimago_change"), -F.col("jcs_change"))
    assert forth.where("scimago_change <> 0").count() > 0
    assert normalise(forth.select(*columns).collect()) == normalise(swapped.collect())


def test_entries_become_columns_and_errors_are_counted(spark, tmp_path):
    files = [(1, "a.bib", "@article{k, title={T}, note={n}}\n@book{cut", "upload"), (2, "b.bib", "@misc{m, year=2001}", "upload")]
    spark.createDataFrame(files, "file_id long, file_name string, body string, publisher string").write.parquet(str(tmp_path / "bib_files.parquet"))
    columns = ingest.entries_to_columns(spark, str(tmp_path))
    assert {"title", "note", "year"} <= set(columns.columns)
    assert {(r["title"], r["note"], r["year"]) for r in columns.collect()} >= {("T", "n", None), (None, None, "2001")}
    errors = ingest.bib_parse_errors(spark, str(tmp_path)).collect()
    assert [(r["file_id"], r["entries"], r["errors"]) for r in errors] == [(1, 2, 1)]
