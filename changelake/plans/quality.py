"""Jobs that run the data checks and contracts on the source tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.quality import (
    apply_defaults,
    assign_ids,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_type_bounds,
    check_unique,
    contract_reasons,
)
from changelake.plans import sqlparts as q
from changelake.plans.contracts import (
    ACCOUNT_CONTRACT,
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    CUSTOMER_CONTRACT,
    TRANSACTION_CONTRACT,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
)
from changelake.plans.marts import dim_accounts, dim_customers, fct_transactions
from changelake.plans.models import FCT_TRANSACTIONS_SQL
from changelake.plans.staging import stg_accounts, stg_customers, stg_transactions
from changelake.sources.tables import materialize_table, write_version
from changelake.workspace import read_table, run_concurrently, run_folder

CHECK_UNIQUE_SQL = f"""
SELECT transaction_id, count(*) AS rows FROM ({FCT_TRANSACTIONS_SQL})
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated transaction ids of the full-build fact."""
    txns = stg_transactions(read_table(spark, root, "transactions_raw"))
    accounts = stg_accounts(read_table(spark, root, "accounts_raw"))
    return check_unique(fct_transactions(txns, accounts), "transaction_id")


CHECK_NOT_NULL_SQL = "SELECT account_id FROM account_rows WHERE customer_id IS NULL"


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Source accounts without a customer."""
    return check_not_null(read_table(spark, root, "account_rows"), "customer_id", ["account_id"])


CHECK_RELATIONSHIPS_SQL = """
SELECT account_id, customer_id FROM account_rows a
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = a.customer_id)
"""


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    """Source accounts whose customer does not exist."""
    accounts = read_table(spark, root, "account_rows")
    customers = read_table(spark, root, "customer_rows")
    return check_relationships(accounts, "customer_id", customers, "customer_id", ["account_id"])


def _enum_sql(table: str, id_col: str, column: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{table}' AS table_name, {id_col} AS id, '{column}' AS column_name, {column} AS value "
        f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed})"
    )


CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join([
    _enum_sql("account_rows", "account_id", "account_type", ACCOUNT_TYPES),
    _enum_sql("account_rows", "account_id", "account_status", ACCOUNT_STATUSES),
    _enum_sql("transaction_rows", "transaction_id", "transaction_type", TRANSACTION_TYPES),
    _enum_sql("transaction_rows", "transaction_id", "status", TRANSACTION_STATUSES),
])


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Source values outside the declared account and transaction enumerations."""
    accounts = read_table(spark, root, "account_rows")
    txns = read_table(spark, root, "transaction_rows")
    return check_accepted_values(accounts, "account_rows", "account_id", ACCOUNT_CONTRACT.enums).unionByName(
        check_accepted_values(txns, "transaction_rows", "transaction_id", TRANSACTION_CONTRACT.enums)
    )


def _bounds_sql(table: str, contract) -> str:
    parts = []
    for column, limit in contract.max_chars.items():
        parts.append(
            f"SELECT '{table}' AS table_name, {contract.key} AS id, '{column}' AS column_name "
            f"FROM {table} WHERE length({column}) > {limit}"
        )
    for column, bound in contract.max_abs.items():
        parts.append(
            f"SELECT '{table}', {contract.key}, '{column}' FROM {table} "
            f"WHERE abs(CAST({column} AS DECIMAL(38,2))) >= {bound}"
        )
    return " UNION ALL ".join(parts)


CHECK_TYPE_BOUNDS_SQL = " UNION ALL ".join([
    _bounds_sql("customer_rows", CUSTOMER_CONTRACT),
    _bounds_sql("account_rows", ACCOUNT_CONTRACT),
    _bounds_sql("transaction_rows", TRANSACTION_CONTRACT),
])


def _named(contract, table: str):
    return type(contract)(**{**contract.__dict__, "name": table})


def check_type_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Source values over their declared length or money bounds."""
    parts = [
        check_type_bounds(read_table(spark, root, "customer_rows"), _named(CUSTOMER_CONTRACT, "customer_rows")),
        check_type_bounds(read_table(spark, root, "account_rows"), _named(ACCOUNT_CONTRACT, "account_rows")),
        check_type_bounds(
            read_table(spark, root, "transaction_rows"), _named(TRANSACTION_CONTRACT, "transaction_rows")
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def enforce_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Split account rows into valid and rejected by the accounts contract,
    write the two sets apart and return every row with its reasons."""
    accounts = read_table(spark, root, "account_rows")
    parents = {"customers": read_table(spark, root, "customer_rows")}
    checked = contract_reasons(accounts, ACCOUNT_CONTRACT, parents)
    folder = run_folder(spark, "contracts")
    staged = write_version(checked, folder, "accounts_checked")
    checked = spark.read.parquet(staged)
    valid_path = write_version(checked.where(F.size("reasons") == 0).drop("reasons"), folder, "accounts_valid")
    rejected_path = write_version(checked.where(F.size("reasons") > 0), folder, "accounts_rejected")
    valid = spark.read.parquet(valid_path).select(
        "account_id", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(rejected_path).select("account_id", F.lit(False).alias("valid"), "reasons")
    return valid.unionByName(rejected)


APPLY_DEFAULTS_SQL = """
SELECT transaction_id, account_id, transaction_type, amount, merchant, 'COMPLETED' AS status,
       TIMESTAMP '2026-03-03 00:00:00' AS transaction_ts
FROM transaction_rows
"""

# Insert time used for defaults: the end of the activity window.
DEFAULTS_NOW = "2026-03-03 00:00:00"


def apply_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Source transactions inserted without status and time, defaults filled."""
    rows = read_table(spark, root, "transaction_rows").drop("status", "transaction_ts")
    return apply_defaults(rows, TRANSACTION_CONTRACT, DEFAULTS_NOW)


ASSIGN_IDS_SQL = """
WITH e AS (SELECT max(transaction_id) AS m FROM transaction_rows
           WHERE transaction_ts < TIMESTAMP '2026-02-16 00:00:00' OR transaction_ts IS NULL)
SELECT transaction_id AS old_id,
       CAST((SELECT m FROM e) + row_number() OVER (ORDER BY transaction_ts, transaction_id) AS BIGINT) AS new_id
FROM transaction_rows WHERE transaction_ts >= TIMESTAMP '2026-02-16 00:00:00'
"""


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows from 2026-02-16 on are treated as new inserts and renumbered
    above the largest id of the earlier rows."""
    rows = read_table(spark, root, "transaction_rows")
    cut = F.lit("2026-02-16 00:00:00").cast("timestamp_ntz")
    existing = rows.where((F.col("transaction_ts") < cut) | F.col("transaction_ts").isNull())
    new = rows.where(F.col("transaction_ts") >= cut).withColumnRenamed("transaction_id", "old_id")
    numbered = assign_ids(new, existing, "transaction_id", ["transaction_ts", "old_id"])
    return numbered.select("old_id", "new_id")


# ---------------------------------------------------------------- the eight mart checks

CHECK_NAMES = (
    "unique_dim_customers_customer_id",
    "not_null_dim_customers_customer_id",
    "unique_dim_accounts_account_id",
    "not_null_dim_accounts_account_id",
    "relationships_dim_accounts_customer_id",
    "unique_fct_transactions_transaction_id",
    "not_null_fct_transactions_transaction_id",
    "relationships_fct_transactions_account_id",
)


def _key_figures(df: DataFrame, column: str, unique_name: str, not_null_name: str) -> DataFrame:
    """Both key checks of one column from a single aggregation: distinct
    non-null values occurring more than once, and null rows."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    figures = per_key.agg(
        F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).alias("_dup"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("_null"),
    )
    return figures.select(
        F.inline(F.array(
            F.struct(F.lit(unique_name).alias("check_name"), F.col("_dup").cast("bigint").alias("failures")),
            F.struct(F.lit(not_null_name).alias("check_name"), F.col("_null").cast("bigint").alias("failures")),
        ))
    )


def _orphan_figure(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    orphans = per_key.join(keys, per_key[column] == keys["_parent_key"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def mart_checks(spark: SparkSession, customers: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """The eight mart checks with failure counts and pass/fail status.

    unique: distinct non-null values occurring more than once; not_null:
    null rows; relationships: child rows with a non-null key absent from the
    parent.  Each key column is aggregated once for both of its checks, child
    keys are counted before the anti join, and the report is one lazy query
    of eight rows.
    """
    n = CHECK_NAMES
    parts = [
        _key_figures(customers, "customer_id", n[0], n[1]),
        _key_figures(accounts, "account_id", n[2], n[3]),
        _orphan_figure(accounts, "customer_id", customers, "customer_id", n[4]),
        _key_figures(fact, "transaction_id", n[5], n[6]),
        _orphan_figure(fact, "account_id", accounts, "account_id", n[7]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _check_sql() -> str:
    dc = f"({q.stg_customers_sql()})"
    da = f"({q.stg_accounts_sql()})"
    ft = f"({FCT_TRANSACTIONS_SQL})"

    def uniq(t: str, c: str) -> str:
        return f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"

    def nn(t: str, c: str) -> str:
        return f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"

    def rel(child: str, c: str, parent: str, p: str) -> str:
        return (
            f"(SELECT count(*) FROM {child} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} y WHERE y.{p} = x.{c}))"
        )

    figures = [
        uniq(dc, "customer_id"), nn(dc, "customer_id"), uniq(da, "account_id"), nn(da, "account_id"),
        rel(da, "customer_id", dc, "customer_id"), uniq(ft, "transaction_id"), nn(ft, "transaction_id"),
        rel(ft, "account_id", da, "account_id"),
    ]
    selects = [
        f"SELECT '{n}' AS check_name, CAST({f} AS BIGINT) AS failures" for n, f in zip(CHECK_NAMES, figures)
    ]
    body = " UNION ALL ".join(selects)
    return f"SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"


RUN_CHECKS_SQL = _check_sql()


def publish_marts(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild and publish dim_customers, dim_accounts and fct_transactions.
    The two dimensions are built concurrently; the fact is enriched from the
    published account dimension so staging of accounts is computed once."""
    customers, accounts = run_concurrently(
        lambda: materialize_table(
            spark, dim_customers(stg_customers(read_table(spark, root, "customers_raw"))), "dim_customers", folder
        ),
        lambda: materialize_table(
            spark, dim_accounts(stg_accounts(read_table(spark, root, "accounts_raw"))), "dim_accounts", folder
        ),
    )
    txns = stg_transactions(read_table(spark, root, "transactions_raw"))
    fact = materialize_table(spark, fct_transactions(txns, accounts), "fct_transactions", folder)
    return customers, accounts, fact


def run_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts, then run the eight mart checks on them."""
    customers, accounts, fact = publish_marts(spark, root, run_folder(spark, "marts"))
    return mart_checks(spark, customers, accounts, fact)
