"""Merged works and journal name suggestions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import suggestions, works, works_sql

from .conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_equal_sql(spark, folder):
    con = duck(data_dir(folder))
    assert_same_rows(works.merged_articles(spark, data_dir(folder)), con, works_sql.MERGED_ARTICLES_SQL)
    assert_same_rows(suggestions.journal_name_suggestions(spark, data_dir(folder)), con, works_sql.JOURNAL_NAME_SUGGESTIONS_SQL)


def test_each_field_has_its_own_source(spark):
    # Made-up entries of one work.
    names = ["entry_id", "publisher", "entry_type", *(f for f in works.FIELDS if f != "type_publication")]
    rows = [{"entry_id": 4, "publisher": "acm", "title": "T", "year": "n.d.", "journal": " "},
            {"entry_id": 2, "publisher": "upload", "title": "t", "abstract": "from the upload", "year": "2001", "url": "u"},
            {"entry_id": 3, "publisher": "ieee", "author": "I", "year": "1999", "url": "never used", "journal": "J"},
            {"entry_id": 1, "publisher": "science_direct", "author": "S", "keywords": "k", "url": "s"}]
    full = [tuple({"entry_type": "article", **row}.get(n) for n in names) for row in [*rows, rows[0]]]
    entries = spark.createDataFrame(full, ", ".join(f"{n} {'long' if n == 'entry_id' else 'string'}" for n in names))
    clusters = spark.createDataFrame([(i, 1) for i in range(1, 5)], "entry_id long, cluster long")
    row = works.merge_works(entries, clusters).first().asDict()
    assert {k: v for k, v in row.items() if v is not None} == {
        "work_id": 1, "entries": 4, "publishers": 4, "author": "I", "title": "T", "keywords": "k", "abstract": "from the upload",
        "year": 1999, "type_publication": "article", "journal": "J", "url": "s"}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_nearest_keys_equal_brute_force(spark, most):
    rnd = random.Random(most)
    words = ["".join(rnd.choice("AB") for _ in range(rnd.randint(1, 9))) for _ in range(160)]
    names, titles = sorted(set(words[:80])), sorted(set(words[80:]))
    got = suggestions.nearest_keys(spark.createDataFrame([(n,) for n in names], "name string"),
                                   spark.createDataFrame([(t, t.lower()) for t in titles], "key string, title string"), most)
    want = {n: min((distance(n, t), t.lower()) for t in titles) for n in names}
    assert {r["name"]: (r["distance"], r["title"]) for r in got.collect()} == {n: best for n, best in want.items() if best[0] <= most}


def test_accents_do_not_count(spark):
    names = spark.createDataFrame([("Revista de Física",), ("REVISTA  de fisyca.",), ("Elsewhere",), ("***",)], "sample_journal string")
    journals = spark.createDataFrame([("Revista de Fisica",), ("Revista de Quimica",)], "title string")
    got = {r[0]: (r["suggested_title"], r["distance"]) for r in suggestions.suggest_titles(names, journals).collect()}
    assert got == {"Revista de Física": ("Revista de Fisica", 0), "REVISTA  de fisyca.": ("Revista de Fisica", 1), "Elsewhere": (None, None), "***": (None, None)}


def test_suggestions_need_no_nested_loop(spark):
    rows = spark.range(5).select(F.col("id").cast("string").alias("name"), F.col("id").cast("string").alias("key"), F.lit("t").alias("title"))
    plan = suggestions.nearest_keys(rows.select("name"), rows.select("key", "title"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
