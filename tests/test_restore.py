"""Restoring the source tables.  All rows here are made up."""

from __future__ import annotations

import json

import pytest

from changelake.plans import restore
from changelake.workspace import run_folder
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_matches(restore.restore_source_tables_job(spark, root), root, restore.RESTORE_SOURCE_TABLES_SQL)


def test_rows_without_their_parent_are_left_out_with_the_reason(spark):
    def log(*changes):
        rows = [(k, op, json.dumps(row) if op != "d" else None, json.dumps(row) if op == "d" else None, ms) for k, (op, ms, row) in enumerate(changes)]
        return spark.createDataFrame(rows, "seq long, op string, after string, before string, source_ts_ms long")

    logs = {
        "customers": log(("c", 1, {"customer_id": 1, "date_of_birth": -1}), ("c", 1, {"customer_id": 2}), ("d", 2, {"customer_id": 2}), ("d", 9, {"customer_id": 1})),
        "accounts": log(("c", 1, {"account_id": 10, "customer_id": 1, "balance": 0.1}), ("c", 1, {"account_id": 20, "customer_id": 2}), ("c", 1, {"account_id": 30})),
        "transactions": log(("c", 1, {"transaction_id": 100, "account_id": 10}), ("c", 1, {"transaction_id": 200, "account_id": 20}), ("c", 6, {"transaction_id": 300, "account_id": 10})),
    }
    tables, orphans = restore.restore_tables(spark, logs, 5, run_folder(spark, "test"))
    assert [[r[0] for r in t.collect()] for t in tables.values()] == [[1], [10], [100]]
    assert str(tables["customers"].first().date_of_birth) == "1969-12-31" and str(tables["accounts"].first().balance) == "0.10"
    assert {(r.table_name, r.row_id, r.reason) for r in orphans.collect()} == {
        ("accounts", 20, "customer_id is not among the restored customers"),
        ("accounts", 30, "customer_id is not among the restored customers"),
        ("transactions", 200, "account_id is not among the restored accounts"),
    }
