"""Restore the source tables from their change logs, as they stood at an instant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import epoch_us_to_timestamp, image_field, parse_image, wire_timestamp
from changelake.operators.latest import latest_per_key
from changelake.plans import sqlparts as q
from changelake.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from changelake.plans.upkeep import change_key
from changelake.sources.tables import write_version
from changelake.workspace import read_table, run_folder

#: The table and column that a row's parent is found by.
PARENTS = {ACCOUNTS.name: (CUSTOMERS.name, "customer_id"), TRANSACTIONS.name: (ACCOUNTS.name, "account_id")}


def source_column(image: str, name: str) -> Column:
    """A column of a source table from a parsed row image, in the table's type."""
    if name.endswith("_id"):
        value = image_field(image, name, "bigint")
    elif name in ("balance", "amount"):
        value = image_field(image, name, "decimal(14,2)")
    elif name == "date_of_birth":
        value = F.date_from_unix_date(image_field(image, name, "int"))
    elif name == "transaction_ts":
        value = wire_timestamp(image_field(image, name, "variant"))
    elif name.endswith("_at"):
        value = epoch_us_to_timestamp(image_field(image, name, "bigint"))
    else:
        value = image_field(image, name, "string")
    return value.alias(name)


def rows_as_of(log: DataFrame, entity: Entity, at_ms: int) -> DataFrame:
    """The rows of a source table as they stood at change time ``at_ms``.  Changes
    without a time or an op do not count."""
    changes = log.where(F.col("op").isNotNull() & (F.col("source_ts_ms") <= at_ms))
    parsed = changes.select(change_key(entity).alias("_key"), "op", "source_ts_ms", "seq", parse_image("after").alias("_img"))
    typed = parsed.where(F.col("_key").isNotNull()).select("_key", "op", "source_ts_ms", "seq", *(source_column("_img", c) for c in entity.declared))
    return latest_per_key(typed, "_key").where(F.col("op") != "d").select(*entity.declared)


def restore_tables(spark: SparkSession, logs: dict[str, DataFrame], at_ms: int, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write customers, accounts and transactions as they stood at ``at_ms`` below
    ``folder``.  Returns the restored tables, and the rows left out because their
    parent is not restored: (table_name, row_id, reason)."""
    tables, orphans = {}, []
    for entity in ENTITIES:
        rows, reason = rows_as_of(logs[entity.name], entity, at_ms), F.lit(None).cast("string")
        if entity.name in PARENTS:
            parent, column = PARENTS[entity.name]
            present = tables[parent].select(column, F.lit(True).alias("_present"))
            rows = rows.join(present, column, "left")
            reason = F.when(F.col("_present").isNull(), F.lit(f"{column} is not among the restored {parent}"))
        marked = rows.select(*entity.declared, reason.alias("reason"), reason.isNull().alias("restored"))
        path = write_version(marked, folder, entity.name, ["restored"])
        written = spark.read.schema(marked.schema).parquet(path)
        tables[entity.name] = written.where("restored").select(*entity.declared)
        orphans.append(written.where("not restored").select(F.lit(entity.name).alias("table_name"), F.col(entity.key).alias("row_id"), "reason"))
    return tables, reduce(DataFrame.unionByName, orphans)


#: 2026-02-22 00:00:00 UTC in epoch milliseconds.
RESTORE_AT_MS = 1771718400000


def restore_source_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """All restored rows of the three source tables, side by side."""
    logs = {e.name: read_table(spark, root, e.raw_table) for e in ENTITIES}
    tables, _ = restore_tables(spark, logs, RESTORE_AT_MS, run_folder(spark, "restore"))
    named = [tables[e.name].select(F.lit(e.name).alias("table_name"), F.col(e.key).alias("row_id"), "*") for e in ENTITIES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def _column_sql(name: str) -> str:
    if name == "transaction_ts":
        return f"{q.wire_ts('after')} AS {name}"
    if name == "date_of_birth":
        return f"DATE '1970-01-01' + {q.field('after', name, 'INTEGER')} AS {name}"
    if name.endswith("_at"):
        return f"make_timestamp({q.field('after', name, 'BIGINT')}) AS {name}"
    return f"{q.field('after', name, 'BIGINT' if name.endswith('_id') else 'DECIMAL(14,2)' if name in ('balance', 'amount') else 'VARCHAR')} AS {name}"


def _rows_sql(entity: Entity) -> str:
    key = f"CASE WHEN op = 'd' THEN {q.field('before', entity.key, 'BIGINT')} ELSE {q.field('after', entity.key, 'BIGINT')} END"
    return f"""SELECT '{entity.name}' AS table_name, k AS row_id, {", ".join(map(_column_sql, entity.declared))}
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY source_ts_ms DESC, seq DESC) AS rn
      FROM (SELECT *, {key} AS k FROM {entity.raw_table} WHERE op IS NOT NULL AND source_ts_ms <= {RESTORE_AT_MS}) WHERE k IS NOT NULL)
WHERE rn = 1 AND op <> 'd'"""


RESTORE_SOURCE_TABLES_SQL = f"""
WITH c AS ({_rows_sql(CUSTOMERS)}),
a AS (SELECT * FROM ({_rows_sql(ACCOUNTS)}) WHERE customer_id IN (SELECT customer_id FROM c)),
t AS (SELECT * FROM ({_rows_sql(TRANSACTIONS)}) WHERE account_id IN (SELECT account_id FROM a))
SELECT * FROM c UNION ALL BY NAME SELECT * FROM a UNION ALL BY NAME SELECT * FROM t
"""
