"""Staging: typed rows from raw change logs.

A raw change log has one row per captured change: ``seq`` (load position),
``op`` (r snapshot, c insert, u update, d delete), ``after`` and ``before``
(JSON row images), ``source_ts_ms`` (change time) and ``ingested_at``
(landing time).  Images are parsed once, typed fields are taken before any
shuffle, and only the typed columns travel through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import (
    epoch_ms_to_timestamp,
    image_field,
    parse_image,
    wire_timestamp,
)
from changelake.operators.latest import latest_per_key
from changelake.plans.entities import (
    ACCOUNT_COLUMNS,
    ACCOUNTS,
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    Entity,
)
from changelake.sources.raw import raw_table
from changelake.sources.tables import materialize_view


# Exact type of money taken from row images (the source declares 14 digits
# at scale 2; the widest type keeps out-of-range values in every sum).
MONEY = "decimal(38,2)"


def drop_delete_events(raw: DataFrame) -> DataFrame:
    """Rows whose op is present and not 'd'; a null op fails the comparison
    and is dropped as well."""
    return raw.where(F.col("op") != "d")


def typed_events(
    raw: DataFrame, entity: Entity, image: str = "after", key_fallback: bool = False
) -> DataFrame:
    """One row per raw row: its change-log columns (seq, op, source_ts_ms,
    ingested_at and any others) and the entity's staged fields taken from
    ``image``; for transactions also the typed
    transaction_ts.  ``_key`` is the entity key of the image; with
    ``key_fallback`` it is taken from the other image when the chosen one is
    null, so delete events keep their key."""
    other = "before" if image == "after" else "after"
    carried = [c for c in raw.columns if c not in ("after", "before")]
    parsed = raw.select(*carried, parse_image(image).alias("_img"), parse_image(other).alias("_other"))
    cols = [F.col(c) for c in carried]
    key = image_field("_img", entity.key, "bigint")
    if key_fallback:
        key = F.when(F.col("_img").isNull(), image_field("_other", entity.key, "bigint")).otherwise(key)
    cols.append(key.alias("_key"))
    for name, dtype in entity.staged:
        cols.append(image_field("_img", name, dtype).alias(name))
    for name in entity.exact:
        cols.append(image_field("_img", name, MONEY).alias(f"{name}_exact"))
    if entity is TRANSACTIONS:
        cols.append(
            wire_timestamp(image_field("_img", "transaction_ts", "variant")).alias("transaction_ts")
        )
    return parsed.select(*cols)


def current_state(
    raw: DataFrame, entity: Entity, deletes: str = "ignore", order: list[Column] | None = None
) -> DataFrame:
    """Latest image per key with the change-log columns still attached.

    deletes='ignore' (the model default) drops delete events and null ops
    before ranking, so a deleted key keeps its last image.  deletes='apply'
    ranks every event with an op, keying deletes by their before image, and
    then drops keys whose newest event is a delete ('apply_keep' keeps those
    delete winners, for callers that need them).  ``order`` replaces the
    default ranking (change time, then load position).
    """
    if deletes == "ignore":
        events = typed_events(drop_delete_events(raw), entity)
    elif deletes in ("apply", "apply_keep"):
        events = typed_events(raw.where(F.col("op").isNotNull()), entity, key_fallback=True)
    else:
        raise ValueError("deletes must be 'ignore', 'apply' or 'apply_keep'")
    latest = latest_per_key(events, "_key", order)
    if deletes == "apply":
        latest = latest.where(F.col("op") != "d")
    return latest.withColumn("last_updated_at", epoch_ms_to_timestamp("source_ts_ms"))


def stg_customers(raw: DataFrame, deletes: str = "ignore", order: list[Column] | None = None) -> DataFrame:
    """Current state of every customer: latest non-delete image per customer."""
    return current_state(raw, CUSTOMERS, deletes, order).select(*CUSTOMER_COLUMNS)


def stg_accounts(raw: DataFrame, deletes: str = "ignore", order: list[Column] | None = None) -> DataFrame:
    """Current state of every account: latest non-delete image per account."""
    return current_state(raw, ACCOUNTS, deletes, order).select(*ACCOUNT_COLUMNS)


def transaction_events(raw: DataFrame) -> DataFrame:
    """Every non-delete transaction event, typed.  Keeps seq, op and
    source_ts_ms for ranking and ``landed_us`` (landing instant, epoch
    microseconds) for cuts by landing time; ``ingested_at`` is the change time
    as a zoneless timestamp, as the fact names it."""
    return (
        typed_events(drop_delete_events(raw), TRANSACTIONS)
        .withColumn("landed_us", F.unix_micros(F.col("ingested_at").try_cast("timestamp")))
        .withColumn("ingested_at", epoch_ms_to_timestamp("source_ts_ms"))
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Typed transaction change events, one row per non-delete event, not
    deduplicated.  A narrow projection: no shuffle."""
    return transaction_events(raw).select(*TRANSACTION_COLUMNS)


def publish_staging(spark: SparkSession, prefix: str = "", order: list[Column] | None = None) -> list[str]:
    """Publish the staging models as the views ``stg_customers``,
    ``stg_accounts`` and ``stg_transactions`` (after ``prefix``) over the raw
    tables of that prefix, and return their names.

    The views store no rows: a raw row that is added later shows at once.  They
    last as long as the session; publishing again replaces them.  ``order``
    replaces the default ranking of a key's rows."""
    models = {
        "customers": lambda raw: stg_customers(raw, order=order),
        "accounts": lambda raw: stg_accounts(raw, order=order),
        "transactions": stg_transactions,
    }
    for table, model in models.items():
        materialize_view(model(raw_table(spark, table, prefix)), f"{prefix}stg_{table}")
    return [f"{prefix}stg_{table}" for table in models]


def current_transactions(raw: DataFrame) -> DataFrame:
    """Latest non-delete event per transaction id, typed, with the change-log
    columns seq and source_ts_ms kept for later merges."""
    return latest_per_key(transaction_events(raw), "_key")
