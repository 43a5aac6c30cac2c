"""Physical-plan properties of the main jobs: joins, shuffles, pruning, no Python."""

from __future__ import annotations

from tessera.plans import articles

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return not any(k in plan for k in ("EvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"))


def test_flagship_scan_is_pruned_and_filtered(spark):
    df = articles.enriched_articles_frame(spark, data_dir("sf0.001"))
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = [line for line in formatted.splitlines() if "ReadSchema" in line and "publisher" in line][0]
    assert "booktitle" not in scan and "ingested_at" not in scan and "cite_key" not in scan
    assert "PushedFilters: [In(publisher" in formatted
    assert "NestedLoopJoin" not in plan_of(df) and no_python(plan_of(df))
