"""Named raw tables, views over them, and refreshes that read only what moved."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changelake.plans.staging import publish_staging, stg_accounts
from changelake.sources.raw import append_raw, raw_table
from changelake.streaming import loading, refresh
from changelake.streaming.loading import LoadPaths, load_raw, name_batches
from tests.test_recovery import land, record

RAW = "seq long, op string, after string, before string, source_ts_ms long, ingested_at string"


def test_views_show_new_raw_rows_at_once(spark, scratch):
    def add(table: str, *rows: tuple[int, int, dict]) -> None:
        images = [(seq, "c", json.dumps({f"{table[:-1]}_id": key, **image}), None, seq, None) for seq, key, image in rows]
        append_raw(spark, f"view_{table}_raw", spark.createDataFrame(images, RAW), f"{scratch}/{table}")

    for table in ("customers", "accounts", "transactions"):
        add(table, (1, 1, {"balance": 5}))
    views = publish_staging(spark, "view_")
    count = lambda: [spark.table(v).count() for v in views]
    assert count() == [1, 1, 1]
    add("accounts", (2, 1, {"balance": 7}), (3, 2, {"balance": 1}))
    add("transactions", (2, 1, {}))
    assert count() == [1, 2, 2]
    assert {(r.account_id, r.balance) for r in spark.table("view_stg_accounts").collect()} == {(1, 7.0), (2, 1.0)}
    assert publish_staging(spark, "view_") == views and count() == [1, 2, 2]


def load_paths(scratch: str) -> LoadPaths:
    return LoadPaths(f"{scratch}/bronze", *(f"{scratch}/{x}" for x in ("raw", "quarantine", "reports", "checkpoint")))


def test_loaded_rows_have_names(spark, scratch):
    paths = load_paths(scratch)
    land(spark, paths.bronze, "accounts", [record("accounts", 1, 1, customer_id=7), "{bad"])
    load_raw(spark, paths, prefix="named_")
    names = ("customers", "accounts", "transactions")
    count = lambda prefix: [raw_table(spark, t, prefix).count() for t in names]
    assert count("named_") == [0, 1, 0]
    land(spark, paths.bronze, "accounts", [record("accounts", 1, 2, customer_id=8)])
    land(spark, paths.bronze, "transactions", [record("transactions", 1, 2)])
    load_raw(spark, paths, prefix="named_")
    load_raw(spark, paths, prefix="named_")
    assert count("named_") == [0, 2, 1]
    assert stg_accounts(raw_table(spark, "accounts", "named_"), order=refresh.load_order()).first().customer_id == 8
    name_batches(spark, paths.raw, "again_")  # as in a new catalog
    assert count("again_") == [0, 2, 1]


def test_only_moved_accounts_are_looked_up_in_the_fact(spark, scratch, monkeypatch):
    paths, warehouse, looked_up = load_paths(scratch), f"{scratch}/warehouse", []
    original = refresh.moved_accounts
    monkeypatch.setattr(refresh, "moved_accounts", lambda *args: looked_up.append(original(*args)) or looked_up[-1])

    def run(table: str, *lines: str) -> dict[int, int | None]:
        land(spark, paths.bronze, table, list(lines))
        fact, _ = refresh.refresh_marts(spark, paths, warehouse, "moves_")
        return {r.transaction_id: r.customer_id for r in fact.collect()}

    width = refresh.FACT_BUCKET_WIDTH
    sales = [record("transactions", k * width, 1, account_id=1 + k % 3, amount=1.5) for k in range(6)]
    assert run("transactions", *sales) == dict.fromkeys(range(0, 6 * width, width))
    assert run("accounts", *[record("accounts", k, 2, customer_id=10 * k) for k in (1, 2)]) == {k * width: [10, 20, None][k % 3] for k in range(6)}
    assert run("accounts", record("accounts", 1, 3, customer_id=10, balance=99)) == {k * width: [10, 20, None][k % 3] for k in range(6)}
    assert run("accounts", record("accounts", 2, 4, customer_id=21)) == {k * width: [10, 21, None][k % 3] for k in range(6)}
    assert run("transactions", record("transactions", 9 * width, 5, account_id=2)) == {k * width: [10, 21, None][k % 3] if k < 9 else 21 for k in (*range(6), 9)}
    assert run("accounts", record("accounts", 2, 6, customer_id=None))[9 * width] is None
    moved = [{r.account_id: sorted(r.ranges) for r in found.collect()} for found in looked_up]
    assert moved == [{1: [0, 3], 2: [1, 4]}, {}, {2: [1, 4]}, {}, {2: [1, 4, 9]}]


def test_repeated_json_keys_count_whatever_ran_before(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    raw = spark.createDataFrame([(1, "c", '{"account_id":1,"account_id":2}', None, 1, None)], RAW)
    assert stg_accounts(raw).select(F.max("account_id")).first()[0] == 2


def test_new_files_are_looked_up_in_one_task_a_core(spark, scratch, monkeypatch):
    paths, tasks, original = load_paths(scratch), [], loading.load_batch
    monkeypatch.setattr(loading, "load_batch", lambda *args: tasks.append(spark.conf.get(loading.LOOK_UP_TASKS)) or original(*args))
    before = spark.conf.get(loading.LOOK_UP_TASKS)
    land(spark, paths.bronze, "accounts", [record("accounts", 1, 1)])
    loading.load_raw(spark, paths)
    assert tasks == [str(spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(loading.LOOK_UP_TASKS) == before
