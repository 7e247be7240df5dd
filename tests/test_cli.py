"""The command line, run in-process on the test session."""

from __future__ import annotations

from changelake.__main__ import main
from changelake.sources.jdbc import range_predicates, scan_source_table, split_query


def test_checks_command_reports_failures(spark, sf):
    # The source data holds accounts of unknown customers, so a check fails.
    assert main(["checks", "--raw", sf]) == 1


def test_history_command_twice(spark, sf, scratch):
    assert main(["history", "--raw", sf, "--out", f"{scratch}/hist"]) == 0
    assert main(["history", "--raw", sf, "--out", f"{scratch}/hist"]) == 0


def test_land_then_refresh(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    assert main(["land", "--messages", root, "--out", f"{scratch}/land"]) == 0
    code = main(["refresh", "--bronze", f"{scratch}/land/bronze", "--out", f"{scratch}/marts"])
    assert code in (0, 1)
    fact = spark.table("fct_transactions_current")
    assert fact.count() == fact.select("transaction_id").distinct().count()


def test_source_scan_is_split_evenly_and_reads_each_row_once(spark, scratch):
    # Made-up ids for the test: two dense runs far apart, a repeated id and nulls.
    ids = [*range(1, 1001), *range(10**12, 10**12 + 1000), *[5] * 20, None, None]
    spark.createDataFrame([(i,) for i in ids], "id long").createOrReplaceTempView("far_ids")
    for parts in (1, 2, 7):
        starts = [r.k for r in spark.sql(split_query("far_ids", "id", parts)).collect()]
        sizes = [spark.table("far_ids").where(p).count() for p in range_predicates("id", starts)]
        assert len(sizes) == parts and sum(sizes) == len(ids)
        assert max(sizes) - min(sizes) <= 25
    assert range_predicates("id", []) == range_predicates("id", [5, 5]) == ["1 = 1"]


def test_parquet_source_is_read_without_a_shuffle(spark, sf):
    path = f"{sf}/account_rows.parquet"
    scanned = scan_source_table(spark, "accounts", "account_id", 7, path=path)
    assert "Exchange" not in scanned._jdf.queryExecution().toString()
    assert scanned.count() == spark.read.parquet(path).count()
