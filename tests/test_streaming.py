"""Streaming jobs: results against reference SQL, restarts and batching."""

from __future__ import annotations

import os
import pickle

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from changelake.streaming import balances
from changelake.streaming.counts import hourly_change_counts, seen_positions
from tests.oracle import assert_matches


def _split_table(src: str, dest: str, name: str, parts: int) -> None:
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    step = max(1, n // parts + 1)
    for i in range(parts):
        sub = os.path.join(dest, f"part{i}")
        os.makedirs(sub, exist_ok=True)
        pq.write_table(table.slice(i * step, step), os.path.join(sub, f"{name}.parquet"))


def _as_folders(src: str, dest: str, parts: int = 5) -> str:
    """The change tables of ``src``, each as a folder of several files."""
    for name in ("change_messages", "customers_raw", "accounts_raw", "transactions_raw"):
        table = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dest}/{name}.parquet")
        step = table.num_rows // parts + 1
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{dest}/{name}.parquet/part-{i}.parquet")
    return dest


def test_seen_positions_far_apart_stay_small(spark):
    events = spark.range(1000).select(
        F.lit("accounts").alias("table_name"), (F.col("id") * 100_003).alias("seq"), F.lit("u").alias("op"), F.col("id").alias("source_ts_ms")
    )
    seen = seen_positions(events.unionByName(events))
    assert hourly_change_counts(seen).first().events == 1000
    assert len(pickle.dumps([r.seen for r in seen.collect()])) < 100 * 1000


def test_customer_balances_of_a_folder(spark, sf, scratch):
    root = _as_folders(sf, scratch)
    assert_matches(balances.stream_customer_balances_job(spark, root), sf, balances.STREAM_CUSTOMER_BALANCES_SQL)
