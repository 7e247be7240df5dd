"""Jobs for balance postings and source-table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.ledger import apply_balance_deltas, post_ledger, running_balances
from changelake.sources.jdbc import scan_source_table, write_source_table
from changelake.sources.tables import write_version
from changelake.workspace import read_table, run_folder

APPLY_BALANCE_DELTAS_SQL = """
WITH p AS (SELECT DISTINCT seq, account_id, delta, ts FROM postings),
s AS (SELECT account_id, sum(delta) AS d, max(ts) AS last_ts FROM p GROUP BY 1)
SELECT a.account_id, CAST(a.balance + coalesce(s.d, 0) AS DECIMAL(18,2)) AS balance,
       CASE WHEN s.last_ts IS NULL THEN a.updated_at WHEN a.updated_at IS NULL THEN s.last_ts
            ELSE greatest(a.updated_at, s.last_ts) END AS updated_at
FROM account_rows a LEFT JOIN s ON a.account_id = s.account_id
"""


def apply_balance_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    """Account balances and update times after applying every posting once."""
    accounts = read_table(spark, root, "account_rows")
    postings = read_table(spark, root, "postings")
    return apply_balance_deltas(accounts, postings).select("account_id", "balance", "updated_at")


POST_LEDGER_SQL = """
WITH p AS (SELECT DISTINCT seq, account_id, delta, ts FROM postings WHERE ts IS NOT NULL)
SELECT p.seq, p.account_id, p.delta, p.ts,
       CAST(a.balance + sum(p.delta) OVER (PARTITION BY p.account_id ORDER BY p.ts, p.seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_balance,
       CASE WHEN p.delta >= 0 THEN 'DEPOSIT' ELSE 'WITHDRAWAL' END AS transaction_type,
       'COMPLETED' AS status
FROM p JOIN account_rows a ON a.account_id = p.account_id
"""


def post_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Post every timed posting: write the account update events and the
    completed transactions, and return one row per posting."""
    accounts = read_table(spark, root, "account_rows")
    postings = read_table(spark, root, "postings")
    folder = run_folder(spark, "ledger")
    posted_path = write_version(running_balances(accounts, postings), folder, "postings_posted")
    posted = spark.read.parquet(posted_path)
    updates, txns = post_ledger(posted)
    write_version(updates, folder, "account_updates")
    write_version(txns, folder, "completed_transactions")
    return posted.select(
        "seq", "account_id", "delta", "ts", "running_balance",
        F.when(F.col("delta") >= 0, "DEPOSIT").otherwise("WITHDRAWAL").alias("transaction_type"),
        F.lit("COMPLETED").alias("status"),
    )


SCAN_SOURCE_TABLES_SQL = "SELECT * FROM account_rows"


def scan_source_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Full read of the account table, for the initial load."""
    return scan_source_table(spark, "accounts", "account_id", 4, path=f"{root.rstrip('/')}/account_rows.parquet")


WRITE_SOURCE_TABLE_SQL = "SELECT * FROM transaction_rows"


def write_source_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the transaction rows to an empty table in batches of 1,000."""
    target = f"{run_folder(spark, 'source')}/transactions"
    write_source_table(read_table(spark, root, "transaction_rows"), "transactions", 1000, path=target)
    return spark.read.parquet(target)
