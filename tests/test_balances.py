"""Live customer balances.  All accounts here are made up."""

from __future__ import annotations

import json

import pytest

from changelake.streaming import balances
from changelake.workspace import run_folder
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_matches(balances.stream_customer_balances_job(spark, root), root, balances.STREAM_CUSTOMER_BALANCES_SQL)


def test_moves_deletes_late_changes_and_retries(spark, monkeypatch):
    folder, prefix = run_folder(spark, "test"), "moving"
    image = lambda account, customer, balance, currency="USD": json.dumps({"account_id": account, "customer_id": customer, "balance": balance, "currency": currency})

    def batch(*rows):
        columns = "seq long, op string, after string, before string, source_ts_ms long"
        return spark.createDataFrame([(seq, op, after, before, ms) for seq, op, after, before, ms in rows], columns)

    def apply(rows, stop=False):
        with monkeypatch.context() as patch:
            if stop:  # before the last table is brought up to date
                kept = balances.upsert_partitioned
                patch.setattr(balances, "upsert_partitioned", lambda s, name, *a: 1 / 0 if name.endswith("_accounts") else kept(s, name, *a))
                with pytest.raises(ZeroDivisionError):
                    balances.apply_account_changes(spark, rows, prefix, folder, width=2)
            else:
                balances.apply_account_changes(spark, rows, prefix, folder, width=2)
        return {(r.customer_id, r.currency): (r.accounts, str(r.total_balance)) for r in balances.current_totals(spark, prefix).collect()}

    first = batch((1, "c", image(1, 7, 0.1), None, 10), (2, "c", image(2, 7, 0.2), None, 10), (3, "c", image(3, None, None), None, 10))
    assert apply(first) == {(7, "USD"): (2, "0.30"), (None, "USD"): (1, "0.00")}
    moved = batch((4, "u", image(1, 9, 5), None, 20), (5, "u", image(2, 7, 1, "EUR"), None, 20), (6, "d", None, image(3, None, None), 20))
    after = {(9, "USD"): (1, "5.00"), (7, "EUR"): (1, "1.00")}
    assert apply(moved, stop=True) == after
    assert apply(moved) == after == apply(moved) == apply(first)
    assert apply(batch((7, "u", image(1, 7, 3), None, 15))) == after
    assert apply(batch((8, "u", image(1, 7, 3), None, 30))) == {(7, "USD"): (1, "3.00"), (7, "EUR"): (1, "1.00")}
