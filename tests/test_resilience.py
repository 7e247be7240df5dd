"""Failures part-way through: published tables stay readable and a crashed
load resumes without losing or repeating rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changelake.sources.tables import materialize_table
from changelake.streaming import loading
from changelake.workspace import run_folder


def test_failed_rebuild_keeps_the_old_version(spark):
    folder = run_folder(spark, "resilience")
    name = f"published_{folder.rsplit('/', 1)[-1][:12]}"
    materialize_table(spark, spark.range(5).toDF("id"), name, folder)
    broken = spark.range(5).toDF("id").withColumn("x", F.assert_true(F.col("id") < 3))
    with pytest.raises(Exception):
        materialize_table(spark, broken, name, folder)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2, 3, 4]


def _write_files(root: str) -> None:
    # Made-up bronze files for the test, in both folder layouts.
    files = {
        "accounts/dt=2026-01-31/a_1.jsonl": ['{"op":"r","after":{"account_id":1},"source_ts_ms":1}', "", "{bad"],
        "table=accounts/dt=2026-02-01/part-1.json": ['{"op":"u","after":{"account_id":1},"source_ts_ms":2}'],
        "table=transactions/dt=2026-02-01/part-2.json": ['{"op":"c","after":{"transaction_id":5},"source_ts_ms":3}'],
    }
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("".join(line + "\n" for line in lines))


def test_crashed_load_resumes_without_duplicates(spark, scratch, monkeypatch):
    bronze = os.path.join(scratch, "bronze")
    _write_files(bronze)
    paths = loading.LoadPaths(bronze, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/rep", f"{scratch}/ck")
    real = loading.load_batch

    def crash_after_raw(new_lines, batch_id, p):
        lines = loading.numbered_batch(loading.lines.in_order(new_lines).persist())
        loading.bronze.records_from_lines(lines).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).partitionBy("table").parquet(f"{p.raw}/batch={batch_id}")
        raise RuntimeError("lost the executor")

    monkeypatch.setattr(loading, "load_batch", crash_after_raw)
    with pytest.raises(Exception):
        loading.load_raw(spark, paths, max_files_per_trigger=2)
    monkeypatch.setattr(loading, "load_batch", real)
    loading.load_raw(spark, paths, max_files_per_trigger=2)
    loading.load_raw(spark, paths)
    rows = loading.raw_rows(spark, paths.raw).collect()
    assert sorted((r.path, r.line_no) for r in rows) == [
        ("accounts/dt=2026-01-31/a_1.jsonl", 1),
        ("table=accounts/dt=2026-02-01/part-1.json", 1),
        ("table=transactions/dt=2026-02-01/part-2.json", 1),
    ]
    rejected = spark.read.parquet(paths.quarantine).collect()
    assert sorted((r.line_no, r.reason) for r in rejected) == [(2, "empty"), (3, "invalid_json")]
