"""Staging, marts and the incremental fact against their reference SQL."""

from __future__ import annotations

import pytest

from changelake.plans import models as m
from tests.oracle import assert_matches

CASES = [
    (m.stg_customers_job, m.STG_CUSTOMERS_SQL),
    (m.stg_accounts_job, m.STG_ACCOUNTS_SQL),
    (m.stg_transactions_job, m.STG_TRANSACTIONS_SQL),
    (m.current_accounts_with_deletes_job, m.CURRENT_ACCOUNTS_WITH_DELETES_SQL),
    (m.dim_customers_job, m.DIM_CUSTOMERS_SQL),
    (m.dim_accounts_job, m.DIM_ACCOUNTS_SQL),
    (m.fct_transactions_job, m.FCT_TRANSACTIONS_SQL),
    (m.fct_transactions_incremental_job, m.FCT_TRANSACTIONS_INCREMENTAL_SQL),
    (m.fct_repair_customer_ids_job, m.FCT_REPAIR_CUSTOMER_IDS_SQL),
    (m.fct_incremental_lookback_job, m.FCT_INCREMENTAL_LOOKBACK_SQL),
    (m.high_water_mark_job, m.HIGH_WATER_MARK_SQL),
    (m.filter_after_mark_job, m.FILTER_AFTER_MARK_SQL),
    (m.latest_per_key_job, m.LATEST_PER_KEY_SQL),
    (m.drop_delete_events_job, m.DROP_DELETE_EVENTS_SQL),
    (m.flatten_image_job, m.FLATTEN_IMAGE_SQL),
    (m.enrich_left_job, m.ENRICH_LEFT_SQL),
    (m.merge_upsert_job, m.MERGE_UPSERT_SQL),
    (m.merge_conflicts_job, m.MERGE_CONFLICTS_SQL),
    (m.audit_incremental_fact_job, m.AUDIT_INCREMENTAL_FACT_SQL),
    (m.materialize_table_job, m.MATERIALIZE_TABLE_SQL),
    (m.epoch_ms_to_timestamp_job, m.EPOCH_MS_TO_TIMESTAMP_SQL),
    (m.parse_wire_timestamp_job, m.PARSE_WIRE_TIMESTAMP_SQL),
    (m.full_name_job, m.FULL_NAME_SQL),
    (m.landing_stamp_job, m.LANDING_STAMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_matches(job(spark, root), root, sql)


def test_rerun_of_the_second_run_changes_nothing(spark, sf):
    once = m._incremental_fact(spark, sf, rerun=False)
    twice = m._incremental_fact(spark, sf, rerun=True)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
