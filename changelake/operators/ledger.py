"""Balance postings: applying signed deltas to accounts and posting them as
change events with running balances, in exact decimals.

Per-account sums pre-aggregate on the map side.  Running balances are
computed per (account, hour) and offset by the totals of the account's
earlier hours, so a busy account is spread over many tasks rather than
sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import timestamp_to_epoch_us

BALANCE = "decimal(18,2)"


def unique_postings(postings: DataFrame) -> DataFrame:
    """Postings with equal seq are copies: keep one."""
    return postings.dropDuplicates(["seq"])


def apply_balance_deltas(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Accounts with their postings applied: balance plus the exact sum of
    deltas, updated_at advanced to the latest posting time.  Postings for
    unknown accounts are ignored; accounts without postings are unchanged
    (balance widened to decimal(18,2))."""
    per_account = unique_postings(postings).groupBy("account_id").agg(
        F.sum("delta").alias("_delta"), F.max("ts").alias("_last_ts")
    )
    j = accounts.join(per_account, "account_id", "left")
    cols = []
    for c in accounts.columns:
        if c == "balance":
            cols.append((F.col("balance") + F.coalesce("_delta", F.lit(0))).cast(BALANCE).alias("balance"))
        elif c == "updated_at":
            cols.append(F.greatest("updated_at", "_last_ts").alias("updated_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def running_balances(
    accounts: DataFrame, postings: DataFrame, bucket_us: int = 3_600_000_000
) -> DataFrame:
    """Postings with a time whose account exists, once per seq, each with
    ``running_balance``: the opening balance plus the deltas of the account
    up to and including this posting in (ts, seq) order.  Sums run within
    (account, hour) and add the totals of the account's earlier hours."""
    bucket_col = "_bucket"
    p = (
        unique_postings(postings)
        .where(F.col("ts").isNotNull())
        .join(accounts.select("account_id", F.col("balance").alias("_opening")), "account_id")
        .withColumn(bucket_col, F.floor(timestamp_to_epoch_us("ts") / F.lit(bucket_us)).cast("bigint"))
    )
    within = p.withColumn(
        "_within",
        F.sum("delta").over(
            Window.partitionBy("account_id", bucket_col)
            .orderBy("ts", "seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = p.groupBy("account_id", bucket_col).agg(F.sum("delta").alias("_total"))
    offsets = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_total").over(
                Window.partitionBy("account_id").orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("account_id", bucket_col, "_before")
    return within.join(offsets, ["account_id", bucket_col]).withColumn(
        "running_balance", (F.col("_opening") + F.col("_before") + F.col("_within")).cast(BALANCE)
    ).drop("_opening", "_before", "_within", bucket_col)


def post_ledger(posted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each posting with its running balance (see running_balances) as
    (account update, completed transaction): the update carries the running
    balance and the transaction the same amount, both with seq and ts."""
    posted = posted.withColumn(
        "transaction_type", F.when(F.col("delta") >= 0, "DEPOSIT").otherwise("WITHDRAWAL")
    ).withColumn("status", F.lit("COMPLETED"))
    updates = posted.select("seq", "account_id", F.col("running_balance").alias("balance"), F.col("ts").alias("updated_at"))
    txns = posted.select(
        "seq", "account_id", "transaction_type", F.col("delta").cast(BALANCE).alias("amount"), "status",
        F.col("ts").alias("transaction_ts"),
    )
    return updates, txns
