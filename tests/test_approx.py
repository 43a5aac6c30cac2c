"""Approximate reports stay within their allowed error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import name_key
from tessera.plans import article_reports as R
from tessera.plans.articles import enriched_articles_frame

from .conftest import data_dir


def test_distinct_titles_within_error(spark):
    folder = data_dir("sf0.01")
    approx = {r.journal_title_key: r.titles for r in R.approx_distinct_titles_by_journal(spark, folder).collect()}
    exact = {r.k: r.n for r in enriched_articles_frame(spark, folder).withColumn("k", name_key("journal"))
             .where(F.col("k").isNotNull()).groupBy("k").agg(F.count_distinct("title").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - n) / n if n else approx[k] for k, n in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)


def test_score_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = enriched_articles_frame(spark, folder).where(F.col("year").isNotNull() & F.col("scimago_value").isNotNull())
    values: dict[int, list[float]] = {}
    for r in rows.select("year", "scimago_value").collect():
        values.setdefault(r.year, []).append(r.scimago_value)
    for r in R.approx_score_quantiles(spark, folder).collect():
        vs = sorted(values[r.year])
        assert r.n == len(vs)
        for q, got in ((0.5, r.sjr_median), (0.9, r.sjr_p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(k - q * len(vs)) <= 0.01 * len(vs) + 1 for k in range(ranks[0], ranks[-1] + 1))
