"""History jobs against reference SQL, plus hand-built SCD2 and as-of cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changelake.operators.history import as_of_join, scd2_apply, scd2_apply_partitioned, scd2_init
from tests.oracle import assert_matches


def test_scd2_rerun_changes_nothing(spark):
    schema = "k bigint, v string, upd string"
    first = spark.createDataFrame(
        [(1, "a", "2026-01-01 00:00:00"), (2, "b", "2026-01-01 00:00:00")], schema
    ).selectExpr("k", "v", "CAST(upd AS timestamp_ntz) AS upd")
    second = spark.createDataFrame(
        [(1, "a2", "2026-01-02 00:00:00"), (2, "b2", "2026-01-01 00:00:00"), (3, "c", "2026-01-03 00:00:00")],
        schema,
    ).selectExpr("k", "v", "CAST(upd AS timestamp_ntz) AS upd")
    hist = scd2_apply(scd2_init(first, "upd"), second, "k", "upd")
    again = scd2_apply(hist, second, "k", "upd")
    rows = sorted((r.k, r.v, str(r.valid_from), str(r.valid_to)) for r in hist.collect())
    assert rows == sorted([
        (1, "a", "2026-01-01 00:00:00", "2026-01-02 00:00:00"),
        (1, "a2", "2026-01-02 00:00:00", "None"),
        (2, "b", "2026-01-01 00:00:00", "None"),
        (3, "c", "2026-01-03 00:00:00", "None"),
    ])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist.collect()))


def test_as_of_join_matches_brute_force(spark):
    left = spark.createDataFrame(
        [(i, i % 3 if i % 17 else None, (i * 37) % 500 if i % 11 else None) for i in range(200)],
        "id bigint, k bigint, t bigint",
    )
    right = spark.createDataFrame(
        [(j % 3 if j % 13 else None, (j * 53) % 480, f"v{j}") for j in range(60)], "k bigint, rt bigint, val string"
    ).dropDuplicates(["k", "rt"])
    got = {r.id: r._match for r in as_of_join(left, right, "k", "t", "rt", "val", bucket_us=40).collect()}
    rr = [(r.k, r.rt, r.val) for r in right.collect()]
    for r in left.collect():
        cands = [x for x in rr if r.k is not None and x[0] == r.k and r.t is not None and x[1] <= r.t]
        want = max(cands, key=lambda x: x[1])[2] if cands else None
        assert got[r.id] == want, (r, got[r.id], want)


def test_history_reads_only_the_key_ranges_of_the_batch(spark, scratch):
    def apply(*rows: tuple[int, str]) -> None:
        current = spark.createDataFrame(rows, "k bigint, at string").select("k", F.col("at").cast("timestamp_ntz").alias("at"))
        scd2_apply_partitioned(spark, "ranged_history", current, "k", "at", 10, scratch)

    apply((1, "2026-01-01"), (11, "2026-01-01"), (None, "2026-01-01"))
    # Not a Parquet file, so that reading the range of key 11 would fail.
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part.parquet", "w") as f:
        f.write("broken for the test")
    whole = spark.sql("DESCRIBE TABLE EXTENDED ranged_history PARTITION (_bucket=1)").where("col_name = 'Location'").first().data_type
    spark.sql(f"ALTER TABLE ranged_history PARTITION (_bucket=1) SET LOCATION '{scratch}/broken'")
    apply((1, "2026-01-02"), (2, "2026-01-02"), (None, "2026-01-02"))
    spark.sql(f"ALTER TABLE ranged_history PARTITION (_bucket=1) SET LOCATION '{whole}'")
    versions = [(r.k, r.valid_from.day, r.valid_to and r.valid_to.day) for r in spark.table("ranged_history").collect()]
    assert sorted(versions, key=str) == sorted([(1, 1, 2), (1, 2, None), (2, 2, None), (11, 1, None), (None, 1, 2), (None, 2, None)], key=str)
