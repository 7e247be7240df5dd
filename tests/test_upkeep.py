"""Erasing and archiving in raw change logs.  All persons here are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changelake.operators.history import scd2_apply_partitioned
from changelake.plans import upkeep
from changelake.plans.entities import CUSTOMERS
from changelake.plans.staging import stg_customers
from changelake.sources.raw import append_raw
from changelake.sources.tables import materialize_table
from changelake.workspace import run_folder
from tests.oracle import assert_matches

CASES = [
    (upkeep.erase_deleted_customers_job, upkeep.ERASE_DELETED_CUSTOMERS_SQL),
    (upkeep.archive_change_log_job, upkeep.ARCHIVE_CHANGE_LOG_SQL),
]
COLUMNS = "seq long, op string, after string, before string, source_ts_ms long, ingested_at string"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, tables):
    assert_matches(job(spark, f"{data_dir}/{tables}"), f"{data_dir}/{tables}", sql)


def image(key, name, **more):
    return json.dumps({"customer_id": key, "first_name": name, "email": f"{name}@example.com", "city": "Here", "score": 1.50, **more})


def log_of(spark, rows, name, folder):
    held = [(k, op, after, before, ms, f"2026-02-0{day}T00:00:00+00:00") for k, (op, after, before, ms, day) in enumerate(rows)]
    materialize_table(spark, spark.createDataFrame(held, COLUMNS), name, folder)
    return name


CHANGES = [
    ("c", image(1, "ann"), None, 10, 1),
    ("u", image(1, "anna"), image(1, "ann"), 20, 2),
    ("d", None, image(1, "anna"), 30, 3),
    ("c", image(2, "bob"), None, 10, 1),
    ("u", image(2, "bobby"), image(1, "anna"), 20, 2),
    (None, image(1, "annie"), None, 5, 1),
    ("c", "{not json", None, 5, 1),
]


def test_erasure_reaches_log_dimension_and_history(spark):
    folder = run_folder(spark, "test")
    log = log_of(spark, CHANGES, "erased_log", folder)
    current = stg_customers(spark.table(log))
    materialize_table(spark, current, "erased_dim", folder)
    scd2_apply_partitioned(spark, "erased_history", current.where("customer_id is not null"), "customer_id", "last_updated_at", 1, folder)
    tables = ["erased_dim", "erased_history"]
    assert upkeep.erase_deleted_customers(spark, log, tables, folder) == [*tables, log]
    for name in tables:
        assert {(r.customer_id, r.first_name, r.city) for r in spark.table(name).where("customer_id is not null").collect()} == {(1, None, "Here"), (2, "bobby", "Here")}
    rows = {r.seq: r for r in spark.table(log).collect()}
    assert len(rows) == len(CHANGES) and not any("ann" in str(r) for r in rows.values())
    assert json.loads(rows[0].after) == {"customer_id": 1, "first_name": None, "email": None, "city": "Here", "score": 1.5}
    assert rows[3].after == CHANGES[3][1] and rows[4].after == CHANGES[4][1] and rows[6].after == "{not json"
    assert upkeep.erase_deleted_customers(spark, log, tables, folder) == []


def test_a_stopped_archive_run_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    folder = run_folder(spark, "test")
    log = log_of(spark, CHANGES, "archived_log", folder)
    cut = 1_770_163_200_000_000  # 2026-02-04
    seqs = lambda rows: sorted(r.seq for r in rows.collect())
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.archive_superseded(spark, log, CUSTOMERS, cut, folder)
    assert seqs(spark.table(log)) == [0, 1, 2, 3, 4, 5, 6] and seqs(upkeep.archived_rows(spark, log)) == []
    before = sorted(map(str, stg_customers(spark.table(log)).collect()))
    assert upkeep.archive_superseded(spark, log, CUSTOMERS, cut, folder)
    assert seqs(spark.table(log)) == [1, 2, 4, 6] and seqs(upkeep.archived_rows(spark, log)) == [0, 3, 5]
    assert sorted(map(str, stg_customers(spark.table(log)).collect())) == before
    assert not upkeep.archive_superseded(spark, log, CUSTOMERS, cut, folder)
    more = spark.createDataFrame([(7, "u", image(2, "rob"), None, 40, "2026-02-03T00:00:00+00:00")], COLUMNS)
    more.write.insertInto(log)
    assert upkeep.archive_superseded(spark, log, CUSTOMERS, cut, folder)
    assert seqs(spark.table(log)) == [1, 2, 6, 7] and seqs(upkeep.archived_rows(spark, log)) == [0, 3, 4, 5]
    assert upkeep.archived_rows(spark, log).where(F.col("seq") == 0).first().after == CHANGES[0][1]
    upkeep.erase_deleted_customers(spark, log, [], folder)
    assert seqs(spark.table(log)) == [1, 2, 6, 7] and seqs(upkeep.archived_rows(spark, log)) == [0, 3, 4, 5]
    assert not any("ann" in str(r) for r in spark.table(log).unionByName(upkeep.archived_rows(spark, log)).collect())


def test_a_partitioned_log_is_refused(spark):
    folder = run_folder(spark, "test")
    append_raw(spark, "batched_log", spark.createDataFrame([(1, "c", image(1, "ann"), None, 1, None)], COLUMNS), folder)
    for job in (lambda: upkeep.erase_deleted_customers(spark, "batched_log", [], folder), lambda: upkeep.archive_superseded(spark, "batched_log", CUSTOMERS, 0, folder)):
        with pytest.raises(ValueError, match="partitioned"):
            job()
