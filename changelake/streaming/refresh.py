"""One scheduled refresh of the marts.

refresh_marts loads unseen bronze files, brings both dimensions up to date
(the newest record per key of the new files is merged by version into a
keyed state, which equals re-ranking all loaded records), upserts the fact
with the newest version of each transaction from the new files, publishes
the marts and then runs the eight mart checks.  Ties in change time go to the later file and line, so
the result does not depend on how files were split into runs.  The fact is
partitioned by transaction-id range and a refresh rewrites only the ranges
it touches: those of new versions, and those of rows whose account now has
a different customer (re-enriched so the fact matches a single full load).  An
index from accounts to key ranges finds the latter without reading the fact.
Loaded rows can also be read by name, as ``customers_raw`` and so on.

run_cycle adds the Type-2 history of customers and accounts, taken from the
same loaded rows, and keeps the check report.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import image_field, parse_image
from changelake.operators.history import scd2_apply_partitioned
from changelake.operators.joins import enrich_left, upsert_partitioned
from changelake.operators.latest import latest_per_key
from changelake.plans.entities import ACCOUNT_COLUMNS, ACCOUNTS, CUSTOMER_COLUMNS, CUSTOMERS, FACT_COLUMNS
from changelake.plans.history import HISTORY_BUCKET_WIDTH
from changelake.plans.marts import dim_accounts, dim_customers, stale_customer_rows
from changelake.plans.models import FACT_BUCKET_WIDTH
from changelake.plans.quality import mart_checks
from changelake.plans.staging import current_state, transaction_events
from changelake.sources.tables import BUCKET, key_range_bucket, publish, touched_partitions, write_version
from changelake.streaming.loading import LoadPaths, load_raw, raw_rows
from changelake.workspace import run_concurrently


# Catalog name of the refreshed fact: one row per transaction, kept by
# key-range merges (the full-build fact, with repeated events, is a separate
# table named fct_transactions).
FACT_TABLE = "fct_transactions_current"

# Catalog name of the index from accounts to the fact: the customer that the
# fact has for each account, and the key ranges that hold its transactions.
INDEX_TABLE = "fct_transactions_accounts"

# Keys per partition of the dimension state tables and of the index.
DIM_BUCKET_WIDTH = 1 << 20


def load_order() -> list[Column]:
    """Newest first for loaded records: change time (null largest), then the
    later file, then the later line."""
    return [F.col("source_ts_ms").desc_nulls_first(), F.col("path").desc(), F.col("line_no").desc()]


def merged_batch(spark: SparkSession, progress: str) -> int:
    """The last loaded batch noted in ``progress``; -1 before the first."""
    try:
        return spark.read.schema("batch long").parquet(progress).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1


def note_merged(spark: SparkSession, progress: str, fresh: DataFrame) -> None:
    """Note in ``progress`` the last batch of ``fresh``, if it has any."""
    newest = fresh.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        spark.createDataFrame([(newest,)], "batch long").coalesce(1).write.mode("append").parquet(progress)


def moved_accounts(spark: SparkSession, index: str, accounts: DataFrame, seen: DataFrame, folder: str) -> DataFrame:
    """Those of the accounts ``seen`` whose customer differs from the one that
    the fact has for them, with the key ranges of the fact that hold their
    rows.  A change of balance or status moves no account."""
    keys = seen.where(F.col("account_id").isNotNull()).distinct().withColumn(BUCKET, key_range_bucket("account_id", DIM_BUCKET_WIDTH))
    held = spark.table(index).where(F.col(BUCKET).isin(touched_partitions(keys))).drop(BUCKET)
    now = accounts.join(keys, "account_id", "left_semi").select("account_id", F.col("customer_id").alias("now"))
    moved = held.join(now, "account_id").where(~F.col("customer_id").eqNullSafe(F.col("now"))).select("account_id", "ranges")
    return spark.read.parquet(write_version(moved, folder, f"{index}_moved"))


def index_accounts(spark: SparkSession, index: str, rows: DataFrame, folder: str) -> None:
    """Note for each account in ``rows`` of the fact its customer and the key
    ranges that hold its rows, beside those noted before."""
    ranges = F.collect_set(key_range_bucket("transaction_id", FACT_BUCKET_WIDTH))
    own = rows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.max("customer_id").alias("customer_id"), ranges.alias("ranges"))
    if spark.catalog.tableExists(index):
        own = own.withColumn(BUCKET, key_range_bucket("account_id", DIM_BUCKET_WIDTH))
        held = spark.table(index).where(F.col(BUCKET).isin(touched_partitions(own))).select("account_id", F.col("ranges").alias("held"))
        own = own.join(held, "account_id", "left").select("account_id", "customer_id", F.array_union("ranges", F.coalesce("held", F.array().cast("array<bigint>"))).alias("ranges"))
    upsert_partitioned(spark, index, own, "account_id", DIM_BUCKET_WIDTH, folder)


def refresh_marts(
    spark: SparkSession,
    paths: LoadPaths,
    warehouse: str,
    prefix: str = "",
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One refresh; returns (published fact, check report).

    The last merged batch is noted after all marts are written.  A refresh
    merges every loaded batch after it, so one that follows a crash takes up
    what was loaded but not merged; merging a batch again changes nothing.  If
    the catalog does not know the fact, every loaded batch is merged."""
    load_raw(spark, paths, max_files_per_trigger, prefix)
    fact_name = f"{prefix}{FACT_TABLE}"
    progress = f"{warehouse}/{prefix}merged_batches"
    merged = merged_batch(spark, progress)
    fresh = raw_rows(spark, paths.raw, merged if spark.catalog.tableExists(fact_name) else -1)

    def current(entity, columns) -> DataFrame:
        """Merge this refresh's newest rows per key into the entity's state
        (key ranges touched only) and return its current rows."""
        rows = current_state(fresh.where(F.col("table") == entity.name), entity, order=load_order())
        state_cols = ["_key", "source_ts_ms", "path", "line_no", *columns]
        state = upsert_partitioned(
            spark, f"{prefix}{entity.name}_state", rows.select(*state_cols), "_key", DIM_BUCKET_WIDTH,
            warehouse, load_order(), equal_replaces=True,
        )
        return state.select(*columns)

    dim_c, dim_a = run_concurrently(
        lambda: _publish(spark, dim_customers(current(CUSTOMERS, CUSTOMER_COLUMNS)), warehouse, f"{prefix}dim_customers"),
        lambda: _publish(spark, dim_accounts(current(ACCOUNTS, ACCOUNT_COLUMNS)), warehouse, f"{prefix}dim_accounts"),
    )

    cols = [*FACT_COLUMNS, "source_ts_ms", "path", "line_no"]
    latest = latest_per_key(
        transaction_events(fresh.where(F.col("table") == "transactions")), "_key", load_order()
    )
    incoming = enrich_left(latest, dim_a, "account_id", ["customer_id"]).select(*cols)
    index = f"{prefix}{INDEX_TABLE}"
    if spark.catalog.tableExists(fact_name):
        fact = spark.table(fact_name)
        if spark.catalog.tableExists(index):
            events = fresh.where((F.col("table") == "accounts") & (F.col("op") != "d"))
            seen = events.select(image_field(parse_image("after"), "account_id", "bigint").alias("account_id"))
            moved = moved_accounts(spark, index, dim_a, seen, warehouse)
            ranges = [row[0] for row in moved.select(F.explode("ranges")).distinct().collect()]
            stale = stale_customer_rows(fact.where(F.col(BUCKET).isin(ranges)).join(moved, "account_id", "left_semi").select(*cols), dim_a)
        else:  # a fact that was built before there was an index
            stale = stale_customer_rows(fact.select(*cols), dim_a)
            index_accounts(spark, index, fact.select(*cols), warehouse)
        incoming = latest_per_key(incoming.unionByName(stale), "transaction_id", load_order())
    incoming = spark.read.parquet(write_version(incoming, warehouse, f"{fact_name}_changes"))
    upsert_partitioned(spark, fact_name, incoming, "transaction_id", FACT_BUCKET_WIDTH, warehouse, load_order(), equal_replaces=True)
    index_accounts(spark, index, incoming, warehouse)
    note_merged(spark, progress, fresh)
    fact = spark.table(fact_name).select(*FACT_COLUMNS)
    report = mart_checks(spark, dim_c, dim_a, fact)
    return fact, report


def update_history(spark: SparkSession, raw_root: str, warehouse: str, prefix: str = "") -> dict[str, DataFrame]:
    """Bring ``<prefix>customers_snapshot`` and ``<prefix>accounts_snapshot``
    up to date with the raw rows that the loader wrote below ``raw_root``.

    Only batches not applied before are read: a key's newest change among them
    opens a version if it is later than the version that is open, which is what
    the newest change of all loaded rows would do.  Changes without a time or a
    key open none.  A run that follows a crash applies its batches again, which
    changes nothing."""
    tables = {f"{prefix}{e.name}_snapshot": (e, columns) for e, columns in ((CUSTOMERS, CUSTOMER_COLUMNS), (ACCOUNTS, ACCOUNT_COLUMNS))}
    progress = f"{warehouse}/{prefix}history_batches"
    applied = merged_batch(spark, progress)
    fresh = raw_rows(spark, raw_root, applied if all(map(spark.catalog.tableExists, tables)) else -1)

    def apply(name: str) -> DataFrame:
        entity, columns = tables[name]
        timed = fresh.where((F.col("table") == entity.name) & F.col("source_ts_ms").isNotNull())
        newest = current_state(timed, entity, order=load_order()).where(F.col("_key").isNotNull()).select(*columns)
        return scd2_apply_partitioned(spark, name, newest, entity.key, "last_updated_at", HISTORY_BUCKET_WIDTH, warehouse).drop(BUCKET)

    done = run_concurrently(*[lambda name=name: apply(name) for name in tables])
    note_merged(spark, progress, fresh)
    return {entity.name: history for (entity, _), history in zip(tables.values(), done, strict=True)}


def run_cycle(
    spark: SparkSession, paths: LoadPaths, warehouse: str, prefix: str = ""
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """All scheduled work in one warehouse: load new files, refresh the marts,
    update the history, run the checks.  Returns the fact, the history tables
    by entity and the check report, which is also kept as
    ``<prefix>check_report``.  A cycle that stops is taken up by the next."""
    fact, checks = refresh_marts(spark, paths, warehouse, prefix)
    history = update_history(spark, paths.raw, warehouse, prefix)
    return fact, history, _publish(spark, checks, warehouse, f"{prefix}check_report")


def _publish(spark: SparkSession, df: DataFrame, warehouse: str, name: str) -> DataFrame:
    return publish(spark, name, write_version(df, warehouse, name))
