"""Hand-built change logs for the ranking, delete, history and
high-water-mark rules.  All rows are made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changelake.operators.history import scd2_apply, scd2_init
from changelake.operators.joins import upsert_partitioned
from changelake.operators.latest import change_order
from changelake.plans.marts import fact_increment, fct_transactions
from changelake.plans.staging import stg_accounts, stg_transactions, transaction_events
from changelake.operators.quality import check_unique
from changelake.workspace import run_folder

RAW = "seq bigint, op string, after string, before string, source_ts_ms bigint, ingested_at string"
LANDED = "2026-01-31T00:00:00+00:00"


def account(i: int, balance: float, customer: int = 100) -> str:
    return json.dumps({"account_id": i, "customer_id": customer, "account_type": "CHECKING",
                       "account_status": "ACTIVE", "balance": balance, "currency": "USD"})


def account_log(spark, extra=()):
    rows = [
        (1, "r", account(1, 100), None, 1000),
        (2, "u", account(1, 150), account(1, 100), 2000),
        (3, "u", account(1, 175), account(1, 150), 3000),
        (4, "c", account(2, 50), None, 1000),
        (5, "d", None, account(2, 50), 2500),
        (6, "c", account(3, 10), None, 2000),
        (7, "u", account(3, 20), account(3, 10), 2000),
        (8, None, account(4, 5), None, 2000),
        (9, "u", account(1, 120), account(1, 150), 1500),
        *extra,
    ]
    return spark.createDataFrame([(*r, LANDED) for r in rows], RAW)


def balances(df):
    return {r.account_id: r.balance for r in df.collect()}


def test_last_write_wins_with_ties_and_late_rows(spark):
    assert balances(stg_accounts(account_log(spark))) == {1: 175.0, 2: 50.0, 3: 20.0}


def test_deletes_applied(spark):
    assert balances(stg_accounts(account_log(spark), deletes="apply")) == {1: 175.0, 3: 20.0}


def test_null_change_time_wins(spark):
    log = account_log(spark, [(10, "u", account(1, 999), None, None)])
    assert balances(stg_accounts(log))[1] == 999.0


def test_repeated_rows_and_input_order_do_not_matter(spark):
    log = account_log(spark)
    shuffled = log.unionByName(log).orderBy(F.rand(7)).repartition(5)
    assert sorted(map(tuple, stg_accounts(shuffled).collect())) == sorted(map(tuple, stg_accounts(log).collect()))


def test_sampled_history_at_two_cuts(spark):
    log = account_log(spark)

    def at(cut):
        return stg_accounts(log.where(F.col("source_ts_ms") <= cut))

    hist = scd2_apply(scd2_init(at(1000), "last_updated_at"), at(3000), "account_id", "last_updated_at")
    again = scd2_apply(hist, at(3000), "account_id", "last_updated_at")

    def versions(df):
        return sorted(
            (r.account_id, r.balance, str(r.valid_from), str(r.valid_to)) for r in df.collect()
        )

    assert versions(hist) == [
        (1, 100.0, "1970-01-01 00:00:01", "1970-01-01 00:00:03"),
        (1, 175.0, "1970-01-01 00:00:03", "None"),
        (2, 50.0, "1970-01-01 00:00:01", "None"),
        (3, 20.0, "1970-01-01 00:00:02", "None"),
    ]
    assert versions(again) == versions(hist)


def txn(i: int, acct: int, status: str) -> str:
    return json.dumps({"transaction_id": i, "account_id": acct, "transaction_type": "PAYMENT",
                       "amount": 1.5, "merchant": "m", "status": status, "transaction_ts": 1000000})


def test_incremental_fact_two_batches(spark):
    accounts1 = spark.createDataFrame(
        [(s, "r", account(i, 1.0, 100 + i), None, 500, LANDED) for s, i in ((1, 1), (2, 2), (3, 3))], RAW
    )
    accounts2 = accounts1.unionByName(spark.createDataFrame([(4, "c", account(9, 1.0, 109), None, 2500, LANDED)], RAW))
    batch1 = spark.createDataFrame(
        [(1, "c", txn(10, 1, "PENDING"), None, 1000, LANDED), (2, "c", txn(11, 9, "COMPLETED"), None, 2000, LANDED)],
        RAW,
    )
    batch2 = spark.createDataFrame(
        [
            (3, "c", txn(12, 1, "COMPLETED"), None, 2000, LANDED),
            (4, "c", txn(13, 2, "COMPLETED"), None, 1500, LANDED),
            (5, "u", txn(10, 1, "COMPLETED"), txn(10, 1, "PENDING"), 3000, LANDED),
            (6, "c", txn(14, 3, "COMPLETED"), None, 3000, LANDED),
            (7, "c", txn(14, 3, "COMPLETED"), None, 3000, LANDED),
        ],
        RAW,
    )

    def run(lookback_ms, version):
        folder = run_folder(spark, "edge")
        name = f"edge_fact_{folder.rsplit('/', 1)[-1][:12]}"
        cols = ["transaction_id", "account_id", "customer_id", "status", "ingested_at", "seq", "source_ts_ms"]
        first = fact_increment(transaction_events(batch1), stg_accounts(accounts1), None).select(*cols)
        target = upsert_partitioned(spark, name, first, "transaction_id", 1 << 10, folder)
        inc = fact_increment(transaction_events(batch2), stg_accounts(accounts2), target, lookback_ms).select(*cols)
        out = upsert_partitioned(spark, name, inc, "transaction_id", 1 << 10, folder, version)
        return {r.transaction_id: (r.status, r.customer_id) for r in out.collect()}

    strict = run(None, None)
    assert strict == {10: ("COMPLETED", 101), 11: ("COMPLETED", None), 14: ("COMPLETED", 103)}
    assert sorted(run(1000, change_order())) == [10, 11, 12, 13, 14]

    whole = batch1.unionByName(batch2)
    full = fct_transactions(stg_transactions(whole), stg_accounts(accounts2))
    assert full.count() == 7
    assert sorted(r.transaction_id for r in check_unique(full, "transaction_id").collect()) == [10, 14]


def test_partitioned_table_from_an_empty_batch(spark):
    folder = run_folder(spark, "edge")
    name = f"edge_empty_{folder.rsplit('/', 1)[-1][:12]}"
    schema = "k bigint, v string, source_ts_ms bigint, seq bigint"
    empty = spark.createDataFrame([], schema)
    assert upsert_partitioned(spark, name, empty, "k", 10, folder).count() == 0
    one = spark.createDataFrame([(1, "a", 1, 1), (None, "n", 1, 2)], schema)
    assert upsert_partitioned(spark, name, one, "k", 10, folder, change_order()).count() == 2
    newer = spark.createDataFrame([(1, "b", 2, 3)], schema)
    rows = {r.k: r.v for r in upsert_partitioned(spark, name, newer, "k", 10, folder, change_order()).collect()}
    assert rows == {1: "b", None: "n"}
