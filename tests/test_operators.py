"""Generic table operators on small tables built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import joins, relational as R


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "Ana", 30, "b"), (2, "ana maria", None, "a"), (3, None, 41, "a"), (3, None, 41, "a"), (4, "Ção", 7, None)],
        "id int, name string, age int, grp string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_equi_join_matches_sql(spark, people, how):
    other = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z"), (9, "w")], "id int, name string")
    got = joins.equi_join(people, other, ["id"], ["id"], how)
    assert "name_x" in got.columns and "name_y" in got.columns
    people.createOrReplaceTempView("p")
    other.createOrReplaceTempView("o")
    key = "coalesce(p.id, o.id)" if how in ("right", "outer") else "p.id"
    want = people.sparkSession.sql(
        f"SELECT {key} AS id, p.name AS name_x, p.age, p.grp, o.name AS name_y "
        f"FROM p {'FULL OUTER' if how == 'outer' else how.upper()} JOIN o ON p.id = o.id")
    assert rows(got) == rows(want)


def test_null_safe_join(spark):
    a = spark.createDataFrame([(None, 1)], "k int, v int")
    b = spark.createDataFrame([(None, 2)], "k int, w int")
    assert joins.equi_join(a, b, ["k"], ["k"]).count() == 0
    assert joins.equi_join(a, b, ["k"], ["k"], null_safe=True).count() == 1


def test_existence_split(spark):
    req = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "request_id int, mid string")
    log = spark.createDataFrame([("a",), ("a",), (None,)], "mid string")
    assert {r.request_id: r.is_known for r in joins.existence_split(req, log, "mid").collect()} == {
        1: True, 2: False, 3: False, 4: True}


def test_dedup_variants(people):
    assert R.distinct_rows(people).count() == 4
    first = R.first_per_key(people, ["grp"], [*R.nulls_last("name"), F.col("id")])
    assert {r.grp: r.id for r in first.collect()} == {"a": 2, "b": 1, None: 4}
    anyone = R.any_per_key(people, ["grp"])
    assert {r.grp: r.id for r in anyone.collect()} == {"a": 2, "b": 1, None: 4}


def test_counts_unions_and_top(spark, people):
    assert {r.grp: r["count"] for r in R.count_by_key(people, "grp").collect()} == {"a": 3, "b": 1, None: 1}
    c = R.counts_by_value(people, "grp", ["a", "b", "c"], ["n_a", "n_b", "n_c"]).first()
    assert (c.n_a, c.n_b, c.n_c) == (3, 1, 0)
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    assert rows(R.union_by_name([a, b])) == [(1, "x"), (2, "y")]
    assert R.union_by_name([a, spark.createDataFrame([(5,)], "k int")]).where("v IS NULL").count() == 1
    assert rows(R.union_distinct([a, a])) == [(1, "x")]
    assert R.union_by_position([a, a]).count() == 2
    top = R.top_rows(people, 2, [F.col("age").desc_nulls_last(), F.col("id")])
    assert [r.id for r in top.collect()] == [3, 3]


def test_chain_and_sql(spark, people):
    out = R.transform_chain(people, (R.select_columns, ["id", "age"]), (R.rename_columns, {"age": "years"}),
                            (R.constant_column, "flag", "int", 1), (R.cast_column, "years", "string"))
    assert out.columns == ["id", "years", "flag"] and dict(out.dtypes)["years"] == "string"
    assert R.cast_column(people.withColumn("t", F.lit("x")), "t", "int", strict=False).where("t IS NULL").count() == 5
    got = R.sql_over_frames(spark, "SELECT count(*) AS n FROM {t} WHERE age > 10", t=people).first().n
    assert got == 3


def test_row_apply_with_a_lambda(spark, people):
    from tessera.operators.rows import row_apply

    out = row_apply(people, "label", lambda r: f"{r['id']}:{(r['name'] or '?').upper()}", "string")
    assert sorted(r.label for r in out.collect()) == ["1:ANA", "2:ANA MARIA", "3:?", "3:?", "4:ÇÃO"]


def test_lookup_join_drops_unknown_keys(spark, people):
    groups = spark.createDataFrame([("a", "first"), ("b", "second")], "grp string, label string")
    got = sorted((r.id, r.label) for r in joins.lookup_join(people, groups, "grp").collect())
    assert got == [(1, "second"), (2, "first"), (3, "first"), (3, "first")]
