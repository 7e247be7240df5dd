"""Marts: the customer and account dimensions and the transaction fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions import full_name
from changelake.operators.joins import enrich_left, filter_after_mark, high_water_mark_ms
from changelake.operators.latest import latest_per_key
from changelake.plans.entities import ACCOUNT_COLUMNS, FACT_COLUMNS


def dim_customers(stg: DataFrame) -> DataFrame:
    """Current customers with full_name after last_name."""
    return stg.select(
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email", "phone", "city", "state", "country", "last_updated_at",
    )


def dim_accounts(stg: DataFrame) -> DataFrame:
    """Current accounts, passed through from staging."""
    return stg.select(*ACCOUNT_COLUMNS)


def fct_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Full build: every staged transaction event with the customer of its
    account's current state (null when the account is unknown)."""
    return enrich_left(txns, accounts, "account_id", ["customer_id"]).select(*FACT_COLUMNS)


def fact_increment(
    events: DataFrame,
    accounts: DataFrame,
    target: DataFrame | None,
    lookback_ms: int | None = None,
) -> DataFrame:
    """The enriched rows one incremental run upserts.

    events: typed transaction events with seq and source_ts_ms.  On a later
    run (``target`` given) only events strictly newer than the target's
    high-water mark pass (less ``lookback_ms``).  Each run then keeps the
    newest event per transaction id, so the merge sees one row per key, and
    adds the customer from current accounts.
    """
    if target is not None:
        events = filter_after_mark(events, "source_ts_ms", high_water_mark_ms(target, "ingested_at", lookback_ms))
    latest = latest_per_key(events, "transaction_id")
    return enrich_left(latest, accounts, "account_id", ["customer_id"])




def repair_customer_ids(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill null customer ids from current accounts; rows whose account is
    still unknown stay null, rows with a customer are untouched."""
    acc = accounts.select("account_id", F.col("customer_id").alias("_cust"))
    missing = fact.where(F.col("customer_id").isNull())
    have = fact.where(F.col("customer_id").isNotNull())
    fixed = (
        missing.join(acc, "account_id", "left")
        .withColumn("customer_id", F.col("_cust"))
        .drop("_cust")
        .select(*fact.columns)
    )
    return have.unionByName(fixed)


def stale_customer_rows(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows whose customer_id differs from their account's current
    customer (null-safe), re-enriched.  Only the key columns are compared, so
    the full rows are read just for the rows that change."""
    current = accounts.select("account_id", F.col("customer_id").alias("_now"))
    joined = fact.join(current, "account_id", "left")
    stale = joined.where(~F.col("customer_id").eqNullSafe(F.col("_now")))
    return stale.withColumn("customer_id", F.col("_now")).drop("_now").select(*fact.columns)
