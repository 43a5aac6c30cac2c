"""Stream jobs that keep one row per key: any order and division of the messages gives the same table."""

from __future__ import annotations

import os
from tessera.plans import transactions_sql
from tessera.sinks.keyed import keep_best, read_keyed
from tessera.streaming import ledger

from .conftest import assert_same_rows, data_dir, duck


def test_queries_equal_sql(spark):
    for folder in ("sf0.001", "odd"):
        con = duck(data_dir(folder))
        assert_same_rows(ledger.transaction_ledger(spark, data_dir(folder)), con, transactions_sql.TRANSACTION_LEDGER_SQL)
        assert_same_rows(ledger.account_balances(spark, data_dir(folder)), con, transactions_sql.ACCOUNT_BALANCES_SQL)


SCHEMA = "k long, at int, v string, day string"


def files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_rows_move_and_other_files_stay(spark, tmp_path):
    def send(number: int, rows: list[tuple]) -> None:
        keep_best(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/t", ["k"], ["at"], f"{tmp_path}/s{number}", partition_by=("day",), buckets=8)

    send(0, [(k, 5, "first", "a") for k in range(40)] + [(None, 1, "no key", "a")])
    before = files(tmp_path / "t")
    send(1, [(3, 4, "earlier", "b"), (4, 9, "later", "b"), (50, 1, "new", None)])
    rows = {r["k"]: (r["v"], r["day"]) for r in read_keyed(spark, f"{tmp_path}/t", SCHEMA, ["k"]).collect()}
    assert rows == {k: ("first", "a") for k in range(40)} | {3: ("earlier", "b"), 50: ("new", None)}
    after = files(tmp_path / "t")
    gone = {os.path.dirname(f) for f in before if f not in after}
    assert len(gone) == 1 and len(before) > 4  # only the partition that lost a row was rewritten


def test_interrupted_exchange_is_finished(spark, tmp_path):
    args = (["k"], ["at"], f"{tmp_path}/s")
    keep_best(spark.createDataFrame([(1, 1, "x", "a"), (2, 1, "y", "a")], SCHEMA), f"{tmp_path}/t", *args, buckets=1)
    # As if the first attempt had stopped after removing old files: the table is gone, its new contents are staged.
    keep_best(spark.createDataFrame([(1, 1, "x", "a")], SCHEMA), f"{tmp_path}/u", *args, buckets=1)
    assert read_keyed(spark, f"{tmp_path}/u", SCHEMA, ["k"]).count() == 2
