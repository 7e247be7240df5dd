"""Total balance of every customer and currency, kept live from account changes.

Three tables are kept, all by key range.  ``accounts`` has the customer and the
version of each account's newest change.  ``placed`` has a row for each customer
and account that ever belonged together, and whether it still counts there.
``totals`` is summed from the ranges of ``placed`` that a batch touches.

``accounts`` is brought up to date last.  So a batch that is retried after a stop
finds the same changes as before, and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import epoch_ms_to_timestamp
from changelake.operators.joins import upsert_partitioned
from changelake.operators.latest import change_order, latest_per_key
from changelake.plans.entities import ACCOUNTS
from changelake.plans.models import CURRENT_ACCOUNTS_WITH_DELETES_SQL
from changelake.plans.staging import typed_events
from changelake.sources.tables import BUCKET, key_range_bucket, touched_partitions, write_partitions, write_version
from changelake.streaming.sources import recorded_batches
from changelake.workspace import run_folder

#: Accounts, and customers, in one key range.
RANGE = 1 << 20


def account_changes(batch: DataFrame) -> DataFrame:
    """The newest change of each account in a batch: where it belongs then, and
    whether it ``counts`` there."""
    events = typed_events(batch.where(F.col("op").isNotNull()), ACCOUNTS, key_fallback=True).where(F.col("_key").isNotNull())
    counts = (F.col("op") != "d") & F.col("account_id").isNotNull()
    return latest_per_key(events, "_key").select(
        F.col("_key").alias("account_id"), "customer_id", "currency", F.col("balance_exact").alias("balance"), counts.alias("counts"), "source_ts_ms", "seq")


def _age(time: str, seq: str) -> Column:
    return F.struct(F.col(time).isNull().alias("untimed"), F.col(time).alias("time"), F.col(seq).alias("seq"))


def placements(changes: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the changes that are newer than the ``known`` accounts say about each
    customer and account: it counts here now, or no longer."""
    if known is None:
        return changes
    held = known.select("account_id", F.col("customer_id").alias("_from"), F.col("source_ts_ms").alias("_time"), F.col("seq").alias("_seq"))
    joined = changes.join(held, "account_id", "left").where(F.col("_seq").isNull() | (_age("source_ts_ms", "seq") > _age("_time", "_seq")))
    moved = F.col("_seq").isNotNull() & ~F.col("_from").eqNullSafe(F.col("customer_id"))
    sides = F.array(F.struct("customer_id", "counts"), F.when(moved, F.struct(F.col("_from").alias("customer_id"), F.lit(False).alias("counts"))))
    rows = joined.select("account_id", "currency", "balance", "source_ts_ms", "seq", F.explode(sides).alias("side")).where(F.col("side").isNotNull())
    return rows.select("account_id", "side.customer_id", "currency", "balance", "side.counts", "source_ts_ms", "seq")


def customer_totals(placed: DataFrame) -> DataFrame:
    """Sums for each customer and currency; 0 accounts where none counts any more."""
    of = lambda column: F.when(F.col("counts"), F.col(column))
    return placed.groupBy(BUCKET, "customer_id", "currency").agg(
        F.count_if("counts").alias("accounts"),
        F.coalesce(F.sum(of("balance")), F.lit(0)).cast("decimal(22,2)").alias("total_balance"),
        epoch_ms_to_timestamp(F.max(of("source_ts_ms"))).alias("last_updated_at"),
    )


def apply_account_changes(spark: SparkSession, batch: DataFrame, prefix: str, folder: str, width: int = RANGE) -> None:
    """Bring the tables of ``prefix`` up to date with a batch of raw account changes."""
    accounts, placed = f"{prefix}_accounts", f"{prefix}_placed"
    changes = spark.read.parquet(write_version(account_changes(batch), folder, f"{prefix}_changes"))
    known = None
    if spark.catalog.tableExists(accounts):
        ranges = touched_partitions(changes.select(key_range_bucket("account_id", width).alias(BUCKET)))
        known = spark.table(accounts).where(F.col(BUCKET).isin(ranges))
    rows = spark.read.parquet(write_version(placements(changes, known), folder, f"{prefix}_placements"))
    upsert_partitioned(spark, placed, rows, ["customer_id", "account_id"], width, folder, change_order())
    ranges = touched_partitions(rows.select(key_range_bucket("customer_id", width).alias(BUCKET)))
    totals = customer_totals(spark.table(placed).where(F.col(BUCKET).isin(ranges)))
    write_partitions(spark, f"{prefix}_totals", totals.select(*(c for c in totals.columns if c != BUCKET), BUCKET), folder, sort_by="customer_id")
    upsert_partitioned(spark, accounts, changes.select("account_id", "customer_id", "source_ts_ms", "seq"), "account_id", width, folder, change_order())


def current_totals(spark: SparkSession, prefix: str) -> DataFrame:
    """One row for each customer and currency with at least one account."""
    return spark.table(f"{prefix}_totals").where("accounts > 0").drop(BUCKET)


def stream_balances(spark: SparkSession, changes: DataFrame, prefix: str, folder: str, checkpoint: str) -> None:
    """Run a stream of raw account changes into the tables of ``prefix``."""
    query = changes.writeStream.foreachBatch(lambda batch, _: apply_account_changes(spark, batch, prefix, folder))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


STREAM_CUSTOMER_BALANCES_SQL = f"""
SELECT customer_id, currency, count(*) AS accounts, CAST(coalesce(sum(CAST(balance AS DECIMAL(18,2))), 0) AS DECIMAL(22,2)) AS total_balance,
       max(last_updated_at) AS last_updated_at
FROM ({CURRENT_ACCOUNTS_WITH_DELETES_SQL}) WHERE account_id IS NOT NULL GROUP BY customer_id, currency
"""


def stream_customer_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the recorded account changes into the totals, twice on one
    checkpoint; the totals at the end."""
    folder = run_folder(spark, "balances")
    prefix = f"b{folder.rsplit('/', 1)[-1][:12]}"
    for _ in range(2):
        stream_balances(spark, recorded_batches(spark, root, "accounts_raw"), prefix, folder, f"{folder}/checkpoint")
    return current_totals(spark, prefix)
