"""Restarts, strict JSON, merge ties and the key-range writer, each against
rows written by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changelake.functions import parse_json_text
from changelake.operators.joins import RepeatedKeys, merge_upsert, upsert_partitioned
from changelake.operators.latest import change_order
from changelake.operators.quality import assign_ids
from changelake.plans.staging import stg_transactions
from changelake.sources.tables import materialize_table
from changelake.streaming import refresh
from changelake.streaming.loading import LoadPaths


def record(table: str, key: int, ts: int, **image) -> str:
    return json.dumps({"op": "c", "after": {f"{table[:-1]}_id": key, **image}, "before": None, "source_ts_ms": ts, "ingested_at": "2026-02-01T00:00:00+00:00"})


def land(spark, root: str, table: str, lines: list[str]) -> None:
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{root}/table={table}/dt=2026-02-01")


@pytest.mark.parametrize("stop", ["merged_batch", "enrich_left", "mart_checks"])
def test_refresh_resumes_after_a_stop(spark, scratch, monkeypatch, stop):
    bronze, prefix = f"{scratch}/bronze", f"stop_{stop}_"
    paths = LoadPaths(bronze, *(f"{scratch}/{x}" for x in ("raw", "quarantine", "reports", "checkpoint")))
    land(spark, bronze, "customers", [record("customers", 7, 1, first_name="A", last_name="B", email="e")])
    land(spark, bronze, "accounts", [record("accounts", 1, 1, customer_id=7)])
    land(spark, bronze, "transactions", [record("transactions", k << 24, 2, account_id=1, amount=1.5) for k in range(21)])
    with monkeypatch.context() as patch:
        def fail(*_args, **_named):
            raise RuntimeError("stopped")

        patch.setattr(refresh, stop, fail)
        with pytest.raises(RuntimeError):
            refresh.refresh_marts(spark, paths, f"{scratch}/warehouse", prefix)
    fact, _ = refresh.refresh_marts(spark, paths, f"{scratch}/warehouse", prefix)
    assert {(r.transaction_id, r.customer_id) for r in fact.collect()} == {(k << 24, 7) for k in range(21)}


def test_json_text_is_one_whole_value(spark):
    cases = {'{"op":"c"}': True, '{"op":"c"}{"op":"u"}': False, '{"op":"c"} junk': False, '{"a":1,"a":2}': True, '{"a":1},{"b":2}': False,
             "[1]": True, " 5 ": True, "null": True, "": False, "{bad": False, '{"a":1}]': False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_json_text("t").isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases


def test_numeric_times_are_microseconds(spark):
    image = '{"transaction_id":%d,"transaction_ts":%s}'
    times = {1: "-5", 2: "1.77e15", 3: '"-5"', 4: '"1770000000000000"', 5: "true"}
    raw = spark.createDataFrame([(k, "c", image % (k, v), None, 1, None) for k, v in times.items()],
                                "seq long, op string, after string, before string, source_ts_ms long, ingested_at string")
    found = {r[0]: r[1] for r in stg_transactions(raw).select("transaction_id", F.col("transaction_ts").cast("string")).collect()}
    assert found == {1: "1969-12-31 23:59:59.999995", 2: "2026-02-02 02:40:00", 3: None, 4: "2026-02-02 02:40:00", 5: None}


def test_equal_versions_keep_the_stored_row(spark):
    schema = "k long, v string, source_ts_ms long, seq long"
    stored = spark.createDataFrame([(1, "old", 5, 5), (2, "old", 5, 5)], schema)
    new = spark.createDataFrame([(1, "new", 5, 5), (2, "new", 6, 1)], schema)
    assert {r.k: r.v for r in merge_upsert(stored, new, "k", change_order()).collect()} == {1: "old", 2: "new"}
    assert {r.k: r.v for r in merge_upsert(stored, new, "k", change_order(), equal_replaces=True).collect()} == {1: "new", 2: "new"}


def test_repeated_source_keys_are_refused(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    table = upsert_partitioned(spark, "refused_merge", rows((1, "a")), "k", 10, scratch)
    with pytest.raises(RepeatedKeys, match="2"):
        upsert_partitioned(spark, "refused_merge", rows((1, "b"), (2, "x"), (2, "y")), "k", 10, scratch)
    assert [(r.k, r.v) for r in table.collect()] == [(1, "a")]


def test_one_file_for_each_touched_range(spark, scratch):
    rows = spark.range(0, 2000, 1, 8).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    table = upsert_partitioned(spark, "ranged_files", rows, "k", 100, scratch)
    assert table.count() == 2000
    assert len(table.inputFiles()) == 20


def test_ids_stay_dense_with_more_columns(spark):
    rows = spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    found = assign_ids(rows, spark.range(10).withColumnRenamed("id", "old"), "old", ["id"], partitions=16)
    low, high, different = found.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first()
    assert (low, high, different) == (10, 300_009, 300_000)


def test_a_new_column_shows_under_the_table_name(spark, scratch):
    materialize_table(spark, spark.sql("select 1L as k"), "grown_table", scratch)
    materialize_table(spark, spark.sql("select 1L as k, 'x' as more"), "grown_table", scratch)
    assert spark.table("grown_table").select("more").first()[0] == "x"
