"""Reports against reference SQL; approximate reports against exact answers
within their stated error bounds."""

from __future__ import annotations

import pytest

from changelake.plans import reports as r
from tests.oracle import assert_matches, duck

CASES = [
    (r.capture_lag_by_table_day_job, r.CAPTURE_LAG_BY_TABLE_DAY_SQL),
    (r.late_change_report_job, r.LATE_CHANGE_REPORT_SQL),
    (r.null_change_time_report_job, r.NULL_CHANGE_TIME_REPORT_SQL),
    (r.replayed_events_job, r.REPLAYED_EVENTS_SQL),
    (r.key_churn_top_job, r.KEY_CHURN_TOP_SQL),
    (r.mark_miss_report_job, r.MARK_MISS_REPORT_SQL),
    (r.tie_report_job, r.TIE_REPORT_SQL),
    (r.schema_drift_fields_job, r.SCHEMA_DRIFT_FIELDS_SQL),
    (r.field_change_counts_job, r.FIELD_CHANGE_COUNTS_SQL),
    (r.status_transition_counts_job, r.STATUS_TRANSITION_COUNTS_SQL),
    (r.daily_transaction_summary_job, r.DAILY_TRANSACTION_SUMMARY_SQL),
    (r.customer_summary_job, r.CUSTOMER_SUMMARY_SQL),
    (r.orphan_transactions_by_day_job, r.ORPHAN_TRANSACTIONS_BY_DAY_SQL),
    (r.pending_transaction_aging_job, r.PENDING_TRANSACTION_AGING_SQL),
    (r.reconcile_log_with_source_job, r.RECONCILE_LOG_WITH_SOURCE_SQL),
    (r.top_accounts_by_volume_job, r.TOP_ACCOUNTS_BY_VOLUME_SQL),
    (r.settlement_latency_by_day_job, r.SETTLEMENT_LATENCY_BY_DAY_SQL),
    (r.deleted_but_current_job, r.DELETED_BUT_CURRENT_SQL),
    (r.account_statements_job, r.ACCOUNT_STATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_matches(job(spark, root), root, sql)


def test_approx_distinct_keys_within_five_percent(spark, sf):
    exact = duck(sf, f"""
        SELECT table_name, CAST(epoch_ms(source_ts_ms) AS DATE) AS day, count(DISTINCT entity_id) AS n
        FROM ({r.LOG_SQL}) WHERE source_ts_ms IS NOT NULL AND entity_id IS NOT NULL GROUP BY 1, 2
    """).to_pylist()
    got = {(x.table_name, x.day): x.distinct_keys for x in r.approx_distinct_keys_per_day_job(spark, sf).collect()}
    assert len(got) == len(exact)
    for row in exact:
        est = got[(row["table_name"], row["day"])]
        assert abs(est - row["n"]) <= 0.05 * row["n"], (row, est)


def test_approx_quantiles_rank_error(spark, sf):
    amounts = duck(sf, f"SELECT transaction_type, amount FROM ({r.CURRENT_TXNS_SQL}) "
                       "WHERE amount IS NOT NULL AND transaction_type IS NOT NULL").to_pylist()
    groups: dict[str, list[float]] = {}
    for a in amounts:
        groups.setdefault(a["transaction_type"], []).append(a["amount"])
    got = r.approx_amount_quantiles_job(spark, sf).collect()
    assert {g.transaction_type for g in got} == set(groups)
    for g in got:
        vals = sorted(groups[g.transaction_type])
        n = len(vals)
        for qv, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            assert lo - 0.01 * n <= qv * n <= hi + 0.01 * n, (g.transaction_type, qv, est)


def test_approx_top_merchants_bounds(spark, sf):
    counts = duck(sf, f"SELECT merchant, count(*) AS n FROM ({r.CURRENT_TXNS_SQL}) "
                      "WHERE merchant IS NOT NULL GROUP BY 1 ORDER BY n DESC").to_pylist()
    total = sum(c["n"] for c in counts)
    true = {c["merchant"]: c["n"] for c in counts}
    got = r.approx_top_merchants_job(spark, sf).collect()
    assert len(got) == min(10, len(true))
    for g in got:
        assert abs(g.transactions - true[g.merchant]) <= 0.001 * total
    tenth = counts[min(9, len(counts) - 1)]["n"]
    must = {m for m, n in true.items() if n > tenth + 0.002 * total}
    assert must <= {g.merchant for g in got}
