"""Physical plans of the scale-critical operators."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame

from changelake.plans import models, reports
from changelake.sources import bronze


def plan_text(df: DataFrame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_per_key_reduces_before_the_shuffle(spark, sf):
    tree = plan_text(models.stg_accounts_job(spark, sf)).split("\n\n")[0]
    # The tree shows the last step first: limit, exchange, limit, scan.
    steps = [name for line in tree.split("\n") for name in ("WindowGroupLimit", "Exchange", "Scan") if name in line]
    assert steps == ["WindowGroupLimit", "Exchange", "WindowGroupLimit", "Scan"]


def test_filters_and_columns_reach_the_scan(spark, sf):
    text = plan_text(models.stg_transactions_job(spark, sf))
    assert "PushedFilters: [IsNotNull(op), Not(EqualTo(op,d))]" in text
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "before" not in read_schema


def test_relationship_count_aggregates_child_keys_first(spark, sf):
    from changelake.operators.quality import count_orphans

    child = spark.read.parquet(f"{sf}/transaction_rows.parquet")
    parent = spark.read.parquet(f"{sf}/account_rows.parquet")
    df = spark.range(1).select(count_orphans(child, "account_id", parent, "account_id").alias("n"))
    accounts = {r.account_id for r in parent.collect()}
    orphans = sum(r.account_id is not None and r.account_id not in accounts for r in child.collect())
    assert df.collect()[0].n == orphans > 0


def exchanged_columns(df: DataFrame) -> str:
    """What every exchange of the plan gets."""
    return "\n".join(part.split("\n\n")[0] for part in plan_text(df).split(") Exchange\n")[1:])


def test_reports_shuffle_no_row_images(spark, sf):
    for job in (
        reports.key_churn_top_job, reports.field_change_counts_job, reports.status_transition_counts_job,
        reports.tie_report_job, reports.replayed_events_job, reports.mark_miss_report_job,
    ):
        text = exchanged_columns(job(spark, sf))
        assert "Input [" in text
        assert "after#" not in text and "before#" not in text, job.__name__


def test_mark_is_compared_with_the_stored_change_time(spark, sf):
    text = plan_text(models.filter_after_mark_job(spark, sf))
    scan = "\n".join(line for line in text.split("\n") if line.startswith("PushedFilters:"))
    assert "GreaterThan(source_ts_ms," in scan


def test_a_landed_line_is_parsed_once_for_all_outputs(spark):
    record = '{"op":"c","after":{"customer_id":1},"source_ts_ms":5}'
    landed = spark.createDataFrame([("customers/dt=2026-01-31/a.jsonl", 1, f" {record} \r"), ("customers/dt=2026-01-31/a.jsonl", 2, f"{record} x")], "path string, line_no int, line string")
    parsed = bronze.parse_lines(landed)
    assert plan_text(parsed).count("parseJson") == 1
    kept = parsed.persist()
    for output in (kept.where("status = 'good'"), kept.where("status = 'rejected'"), bronze.load_report(kept)):
        assert "parseJson" not in output._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    good, bad = kept.orderBy("line_no").collect()
    assert (good.line, good.op, good.after, good.source_ts_ms) == (None, "c", '{"customer_id":1}', 5)
    assert (bad.line, bad.reason) == (f"{record} x", "invalid_json")
    kept.unpersist()
