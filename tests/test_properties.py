"""Properties: idempotent merges, well-formed history, and change events
that replay to the table they were taken from."""

from __future__ import annotations

import json
from decimal import Decimal
from pyspark.sql import functions as F

from changelake.operators.joins import merge_upsert
from changelake.operators.latest import change_order
from changelake.operators.ledger import apply_balance_deltas
from changelake.plans.staging import stg_accounts
from changelake.sources.capture import diff_to_changes


def test_version_merge_is_idempotent(spark, sf):
    raw = spark.read.parquet(f"{sf}/accounts_raw.parquet")
    early = stg_accounts(raw.where("seq % 2 = 0")).withColumn("source_ts_ms", F.lit(1)).withColumn("seq", F.lit(1))
    late = stg_accounts(raw).withColumn("source_ts_ms", F.lit(2)).withColumn("seq", F.lit(2))
    once = merge_upsert(early, late, "account_id", change_order())
    twice = merge_upsert(once, late, "account_id", change_order())
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == once.select("account_id").distinct().count()


def test_diff_events_replay_to_the_new_table(spark, sf):
    old = spark.read.parquet(f"{sf}/account_rows.parquet")
    new = apply_balance_deltas(old, spark.read.parquet(f"{sf}/postings.parquet"))
    events = diff_to_changes(old, new, "account_id", 1).collect()
    table = {r.account_id: {"balance": r.balance, "updated_at": r.updated_at} for r in old.collect()}
    for e in events:
        if e.op == "d":
            table.pop(e.account_id)
        else:
            after = json.loads(e.after, parse_float=Decimal)
            table[e.account_id] = {"balance": after["balance"], "updated_at": after["updated_at"]}
    want = {r.account_id: r.balance for r in new.collect()}
    assert {k: Decimal(str(v["balance"])) for k, v in table.items()} == want


def test_latest_per_key_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from changelake.operators.latest import latest_per_key

    events = st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 5))),
        min_size=1, max_size=40,
    )

    @settings(max_examples=12, deadline=None)
    @given(events, st.integers(0, 3))
    def check(rows, copies):
        data = [(k, ts, seq) for seq, (k, ts) in enumerate(rows)]
        data += data[:copies]
        df = spark.createDataFrame(data, "k bigint, source_ts_ms bigint, seq bigint")
        got = {(r.k, r.seq) for r in latest_per_key(df, "k").collect()}
        want = set()
        for key in {d[0] for d in data}:
            mine = [d for d in data if d[0] == key]
            best = max(mine, key=lambda d: (d[1] is None, d[1] if d[1] is not None else 0, d[2]))
            want.add((key, best[2]))
        assert got == want

    check()
