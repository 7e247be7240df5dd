"""Checks and contracts against their reference SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from changelake.operators.quality import assign_ids
from changelake.plans import quality as qj
from tests.oracle import assert_matches

CASES = [
    (qj.check_unique_job, qj.CHECK_UNIQUE_SQL),
    (qj.check_not_null_job, qj.CHECK_NOT_NULL_SQL),
    (qj.check_relationships_job, qj.CHECK_RELATIONSHIPS_SQL),
    (qj.check_accepted_values_job, qj.CHECK_ACCEPTED_VALUES_SQL),
    (qj.check_type_bounds_job, qj.CHECK_TYPE_BOUNDS_SQL),
    (qj.apply_defaults_job, qj.APPLY_DEFAULTS_SQL),
    (qj.assign_ids_job, qj.ASSIGN_IDS_SQL),
    (qj.run_checks_job, qj.RUN_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_matches(job(spark, root), root, sql)


def test_enforce_contract_job_splits_all_rows(spark, sf):
    out = qj.enforce_contract_job(spark, sf)
    rows = spark.read.parquet(f"{sf}/account_rows.parquet")
    assert out.count() == rows.count()
    assert out.where("valid").where("size(reasons) > 0").count() == 0
    assert out.where("not valid").where("size(reasons) = 0").count() == 0


def test_assign_ids_dense_across_partitions(spark):
    new = spark.range(0, 1000).selectExpr("id AS old_id", "(1000 - id) AS ts")
    existing = spark.createDataFrame([(5,), (41,)], "k bigint")
    got = assign_ids(new, existing, "k", ["ts", "old_id"], partitions=7).collect()
    by_old = {r.old_id: r.new_id for r in got}
    assert sorted(by_old.values()) == list(range(42, 1042))
    assert by_old[999] == 42 and by_old[0] == 1041


def test_enforce_contract_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    accounts = spark.read.parquet(f"{root}/account_rows.parquet").collect()
    customers = {r.customer_id for r in spark.read.parquet(f"{root}/customer_rows.parquet").collect()}
    counts: dict[int, int] = {}
    for a in accounts:
        counts[a.account_id] = counts.get(a.account_id, 0) + 1
    want = []
    for a in accounts:
        reasons = []
        if counts[a.account_id] > 1:
            reasons.append("account_id_duplicate")
        for col in ("customer_id", "account_type", "account_status", "balance", "currency", "opened_at", "updated_at"):
            if getattr(a, col) is None:
                reasons.append(f"{col}_null")
        if a.customer_id is not None and a.customer_id not in customers:
            reasons.append("customer_id_missing_parent")
        if a.account_type is not None and a.account_type not in ("CHECKING", "SAVINGS", "CREDIT"):
            reasons.append("account_type_invalid")
        if a.account_status is not None and a.account_status not in ("ACTIVE", "CLOSED", "FROZEN"):
            reasons.append("account_status_invalid")
        if a.balance is not None and abs(a.balance) >= 10**12:
            reasons.append("balance_out_of_range")
        if a.currency is not None and len(a.currency) > 3:
            reasons.append("currency_too_long")
        for col, limit in (("account_type", 20), ("account_status", 20)):
            if getattr(a, col) is not None and len(getattr(a, col)) > limit:
                reasons.append(f"{col}_too_long")
        want.append((a.account_id, not reasons, tuple(sorted(reasons))))
    got = [(r.account_id, r.valid, tuple(r.reasons)) for r in qj.enforce_contract_job(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
