"""Messages, bronze lines, capture and ledger jobs."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from changelake.plans import landing as ld
from changelake.plans import ledger as lg
from changelake.sources import bronze, messages
from changelake.streaming.loading import LoadPaths, load_raw, raw_rows
from tests.oracle import assert_matches, duck

CASES = [
    (ld.decode_messages_job, ld.DECODE_MESSAGES_SQL, ()),
    (ld.drop_tombstones_job, ld.DROP_TOMBSTONES_SQL, ()),
    (ld.unwrap_envelope_job, ld.UNWRAP_ENVELOPE_SQL, ()),
    (ld.route_by_topic_job, ld.ROUTE_BY_TOPIC_SQL, ()),
    (ld.to_bronze_records_job, ld.TO_BRONZE_RECORDS_SQL, ()),
    (ld.quarantine_report_job, ld.QUARANTINE_REPORT_SQL, ()),
    (ld.split_malformed_job, ld.SPLIT_MALFORMED_SQL, ()),
    (ld.load_report_job, ld.LOAD_REPORT_SQL, ()),
    (ld.write_bronze_job, ld.WRITE_BRONZE_SQL, ()),
    (ld.bronze_round_trip_job, ld.BRONZE_ROUND_TRIP_SQL, ()),
    (ld.bronze_file_lag_job, ld.BRONZE_FILE_LAG_SQL, ()),
    (lg.apply_balance_deltas_job, lg.APPLY_BALANCE_DELTAS_SQL, ()),
    (lg.post_ledger_job, lg.POST_LEDGER_SQL, ()),
    (lg.scan_source_tables_job, lg.SCAN_SOURCE_TABLES_SQL, ()),
    (lg.write_source_table_job, lg.WRITE_SOURCE_TABLE_SQL, ()),
]


@pytest.mark.parametrize("job,sql,js", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql, js):
    assert_matches(job(spark, sf), sf, sql, js)


@pytest.mark.parametrize("job,sql,js", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_dir, job, sql, js):
    root = f"{data_dir}/odd"
    assert_matches(job(spark, root), root, sql, js)


def test_bounded_files_cap(spark, sf):
    out = {(r.table, r.dt): r for r in ld.write_bounded_files_job(spark, sf).collect()}
    want = {(r["table"], r["dt"]): r["records"] for r in duck(sf, ld.WRITE_BRONZE_SQL).to_pylist()}
    assert {k: v.records for k, v in out.items()} == want
    assert all(v.max_file_records <= 500 for v in out.values())


def test_wrapped_and_bare_envelopes_agree(spark):
    # Made-up messages for the test: one change bare, wrapped, and broken forms.
    env = {"op": "u", "before": {"account_id": 7}, "after": {"account_id": 7, "x": 1}, "ts_ms": 5}
    values = [
        json.dumps(env), json.dumps({"schema": None, "payload": env}), None, "", " null ", "{bad",
        "[1]", '{"payload":null}', "{}",
    ]
    rows = [("corebank.public.accounts", b"k", None if v is None else v.encode(), 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, key binary, value binary, partition int, offset bigint")
    recs = {r.offset: r for r in messages.to_bronze_records(df).collect()}
    assert set(recs) == {0, 1, 8}
    assert (recs[0].op, recs[0].after, recs[0].source_ts_ms) == (recs[1].op, recs[1].after, recs[1].source_ts_ms)
    assert recs[8].op is None and recs[8].after is None
    rep = messages.quarantine_report(df).collect()[0]
    assert (rep.messages, rep.tombstones, rep.malformed, rep.empty_objects, rep.landed) == (9, 3, 3, 1, 3)


def test_lines_are_numbered_across_blocks(spark, scratch):
    # Made-up lines for the test; blocks of 1,000 bytes cut the larger files many times.
    files = {
        "t/dt=d/f.jsonl": '{"a":1}\n\n{bad\n', "t/dt=d/g.jsonl": "x", "table=t/dt=d/blank.jsonl": "\n", "table=t/dt=d/empty.jsonl": "",
        "t/dt=d/returns.jsonl": "a\rb\r\nc\n", "t/dt=d/large.jsonl": "".join(f"{k % 7 * 'é'}{k}\n" for k in range(3000)),
        "u/dt=d/large.jsonl": "y" * 5000 + "\n" + "\n" * 2500 + "end",
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", newline="") as f:
            f.write(text)
    want = sorted((path, n, line) for path, text in files.items() for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    paths = LoadPaths(scratch, *(f"{scratch}-{x}" for x in ("raw", "quarantine", "reports", "checkpoint")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        assert sorted(map(tuple, bronze.read_landed_lines(spark, scratch).collect())) == want
        part = bronze.read_bronze_partition(spark, scratch, "u", "d")
        assert sorted(map(tuple, part.collect())) == [row for row in want if row[0].startswith("u/")]
        load_raw(spark, paths)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    loaded = [(r.path, r.line_no) for r in raw_rows(spark, paths.raw).collect()]
    rejected = [(r.path, r.line_no) for r in spark.read.parquet(paths.quarantine).collect()]
    assert loaded == [("t/dt=d/f.jsonl", 1)]
    assert sorted(loaded + rejected) == [row[:2] for row in want]


def test_snapshot_events_round_trip(spark, sf):
    rows = {r.customer_id: r for r in spark.read.parquet(f"{sf}/customer_rows.parquet").collect()}
    events = ld.snapshot_to_changes_job(spark, sf).collect()
    assert len(events) == len(rows)
    for e in events:
        img = json.loads(e.after)
        src = rows[e.customer_id]
        assert e.op == "r" and e.before is None and e.source_ts_ms == ld.SNAPSHOT_TS_MS
        assert len(img) == 12 and img["first_name"] == src.first_name and img["phone"] == src.phone
        if src.date_of_birth is not None:
            assert img["date_of_birth"] == (src.date_of_birth - __import__("datetime").date(1970, 1, 1)).days


def test_diff_to_changes_brute_force(spark, sf):
    accounts = {r.account_id: r for r in spark.read.parquet(f"{sf}/account_rows.parquet").collect()}
    postings = {r.seq: r for r in spark.read.parquet(f"{sf}/postings.parquet").collect()}
    delta: dict[int, Decimal] = {}
    for p in postings.values():
        delta[p.account_id] = delta.get(p.account_id, Decimal(0)) + p.delta
    changed = {k for k in accounts if k in delta and delta[k] != 0}
    moved_time = {
        k for k in accounts if any(p.account_id == k and p.ts is not None and (accounts[k].updated_at is None or p.ts > accounts[k].updated_at) for p in postings.values())
    }
    events = ld.diff_to_changes_job(spark, sf).collect()
    assert {e.op for e in events} <= {"u"}
    assert {e.account_id for e in events} == changed | moved_time
    for e in events:
        after = json.loads(e.after)
        assert Decimal(str(after["balance"])) == accounts[e.account_id].balance + delta.get(e.account_id, 0)


def test_encoded_messages_decode_back(spark, sf):
    out = ld.encode_change_messages_job(spark, sf).collect()
    rows = {r.account_id: r for r in spark.read.parquet(f"{sf}/account_rows.parquet").collect()}
    assert len(out) == len(rows)
    for m in out:
        key = json.loads(m.key)
        value = json.loads(m.value)
        assert m.topic == "corebank.public.accounts"
        assert set(value) == {"op", "before", "after", "ts_ms"} and value["before"] is None
        src = rows[key["account_id"]]
        assert value["after"]["currency"] == src.currency
        assert value["after"]["balance"] == float(src.balance)


def test_source_table_written_in_batches_of_1000(spark, data_dir, scratch):
    from changelake.sources.jdbc import write_source_table

    rows = spark.read.parquet(f"{data_dir}/sf0.1/transaction_rows.parquet")
    target = f"{scratch}/transactions"
    write_source_table(rows.repartition(3), "transactions", 1000, path=target)
    files = spark.read.parquet(target).groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == rows.count()
    assert max(f["count"] for f in files) <= 1000
