"""Jobs that build the staging models, marts and incremental fact from the
raw change logs below a table root (``<root>/<table>.parquet``).

Each job takes ``(spark, root)`` and returns a DataFrame.  Jobs that publish
tables write below the session's shared folder (see ``changelake.workspace``)
and return what they published, read back.  The ``*_SQL`` constants state in
DuckDB SQL, over the same tables, what the jobs return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import (
    canonical_json,
    epoch_ms_to_timestamp,
    full_name,
    image_field,
    image_key,
    landed_by,
    landing_day,
    landing_time,
    parse_image,
    wire_timestamp,
)
from changelake.operators.joins import (
    RepeatedKeys,
    enrich_left,
    filter_after_mark,
    high_water_mark,
    high_water_mark_ms,
    merge_upsert,
    repeated_keys,
    upsert_partitioned,
)
from changelake.operators.images import flatten_image
from changelake.operators.latest import change_order, latest_per_key
from changelake.plans import sqlparts as q
from changelake.plans.entities import ACCOUNTS, FACT_COLUMNS
from changelake.plans.marts import (
    dim_accounts,
    dim_customers,
    fact_increment,
    fct_transactions,
    repair_customer_ids,
)
from changelake.plans.staging import (
    current_transactions,
    drop_delete_events,
    stg_accounts,
    stg_customers,
    stg_transactions,
    transaction_events,
)
from changelake.sources.tables import materialize_table, publish, write_version
from changelake.workspace import read_table, run_folder

# Landing instant that ends the first incremental run: 2026-02-16 00:00:00 UTC.
FIRST_RUN_CUT_US = 1771200000000000
FIRST_RUN_CUT_SQL = "TIMESTAMPTZ '2026-02-16 00:00:00+00'"


def _landed_by_cut() -> F.Column:
    return landed_by("ingested_at", FIRST_RUN_CUT_US)


# ---------------------------------------------------------------- staging

STG_CUSTOMERS_SQL = q.stg_customers_sql()
STG_ACCOUNTS_SQL = q.stg_accounts_sql()
STG_TRANSACTIONS_SQL = q.STG_TRANSACTIONS


def stg_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every customer from the customer change log."""
    return stg_customers(read_table(spark, root, "customers_raw"))


def stg_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every account from the account change log."""
    return stg_accounts(read_table(spark, root, "accounts_raw"))


def stg_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every non-delete transaction event, typed and not deduplicated."""
    return stg_transactions(read_table(spark, root, "transactions_raw"))


CURRENT_ACCOUNTS_WITH_DELETES_SQL = f"""
WITH ev AS (
  SELECT op, seq, source_ts_ms,
         coalesce({q.field('after', 'account_id', 'BIGINT')}, CASE WHEN after IS NULL THEN {q.field('before', 'account_id', 'BIGINT')} END) AS k,
         {q.ACCOUNT_FIELDS}, {q.ms_ts('source_ts_ms')} AS last_updated_at
  FROM accounts_raw WHERE op IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY {q.CHANGE_ORDER}) AS rn FROM ev)
SELECT {q.ACCOUNT_COLS} FROM r WHERE rn = 1 AND op <> 'd'
"""


def current_accounts_with_deletes_job(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts honouring deletes: a key whose newest event is a
    delete is absent, and a late older update cannot bring it back."""
    return stg_accounts(read_table(spark, root, "accounts_raw"), deletes="apply")


# ---------------------------------------------------------------- marts

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, phone, city, state, country, last_updated_at
FROM ({q.stg_customers_sql()})
"""
DIM_ACCOUNTS_SQL = q.stg_accounts_sql()


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension, rebuilt in full and published as table dim_customers."""
    dim = dim_customers(stg_customers(read_table(spark, root, "customers_raw")))
    return materialize_table(spark, dim, "dim_customers", run_folder(spark, "marts"))


def dim_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension, rebuilt in full and published as table dim_accounts."""
    dim = dim_accounts(stg_accounts(read_table(spark, root, "accounts_raw")))
    return materialize_table(spark, dim, "dim_accounts", run_folder(spark, "marts"))


FCT_TRANSACTIONS_SQL = f"""
SELECT t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount, t.merchant,
       t.status, t.transaction_ts, t.ingested_at
FROM ({q.STG_TRANSACTIONS}) t LEFT JOIN ({q.stg_accounts_sql()}) a ON t.account_id = a.account_id
"""


def full_fact(spark: SparkSession, root: str) -> DataFrame:
    """The full-build fact as a plan (not written)."""
    txns = stg_transactions(read_table(spark, root, "transactions_raw"))
    accounts = stg_accounts(read_table(spark, root, "accounts_raw"))
    return fct_transactions(txns, accounts)


def fct_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the transaction fact, published as table fct_transactions."""
    return materialize_table(spark, full_fact(spark, root), "fct_transactions", run_folder(spark, "marts"))


# Width of the key ranges the incremental fact is partitioned by.
FACT_BUCKET_WIDTH = 1 << 24


def _incremental_fact(
    spark: SparkSession,
    root: str,
    lookback_ms: int | None = None,
    by_version: bool = False,
    repair: bool = False,
    rerun: bool = True,
) -> DataFrame:
    """Two incremental runs of the fact, each written to a table partitioned
    by transaction-id range; a run rewrites only the ranges it touches.

    Run 1 is the first build over events landed by the cut, enriched with
    accounts landed by the same instant.  Run 2 takes events newer than the
    run-1 high-water mark, enriched with all accounts, and upserts them; with
    ``rerun`` it runs a second time, which finds nothing newer than the mark.
    """
    traw = read_table(spark, root, "transactions_raw")
    araw = read_table(spark, root, "accounts_raw")
    folder = run_folder(spark, "fact")
    name = f"fct_incremental_{folder.rsplit('/', 1)[-1][:16]}"
    events = transaction_events(traw)
    cols = [*FACT_COLUMNS, "seq", "source_ts_ms"]

    acc1 = stg_accounts(araw.where(_landed_by_cut()))
    run1 = fact_increment(transaction_events(traw.where(_landed_by_cut())), acc1, None).select(*cols)
    target = upsert_partitioned(spark, name, run1, "transaction_id", FACT_BUCKET_WIDTH, folder)

    acc2 = stg_accounts(araw)
    version = change_order() if by_version else None

    def later_run(target: DataFrame) -> DataFrame:
        inc = fact_increment(events, acc2, target, lookback_ms).select(*cols)
        if repair:
            fixed = repair_customer_ids(
                target.where(F.col("customer_id").isNull()).select(*cols), acc2
            ).where(F.col("customer_id").isNotNull())
            inc = inc.unionByName(fixed.join(inc.select("transaction_id"), "transaction_id", "left_anti"))
        return upsert_partitioned(spark, name, inc, "transaction_id", FACT_BUCKET_WIDTH, folder, version)

    result = later_run(target)
    if rerun:
        result = later_run(result)
    return result.select(*FACT_COLUMNS)


def _incremental_sql(lookback: str = "", by_version: bool = False, repair: bool = False) -> str:
    run1_keep = "r1.*" if not repair else (
        "r1.* EXCLUDE (customer_id), CASE WHEN r1.customer_id IS NULL THEN a2.customer_id "
        "ELSE r1.customer_id END AS customer_id"
    )
    repair_join = "LEFT JOIN acc2 a2 ON r1.account_id = a2.account_id" if repair else ""
    if by_version:
        winner = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
   ORDER BY source_ts_ms DESC NULLS FIRST, seq DESC, side) AS rk
   FROM (SELECT *, 0 AS side FROM run1k UNION ALL SELECT *, 1 AS side FROM run2)) WHERE rk = 1"""
        final = f"SELECT {q.FACT_COLS} FROM ({winner})"
    else:
        final = f"""
SELECT {q.FACT_COLS} FROM run2
UNION ALL
SELECT {q.FACT_COLS} FROM run1k WHERE NOT EXISTS
  (SELECT 1 FROM run2 WHERE run2.transaction_id IS NOT DISTINCT FROM run1k.transaction_id)"""
    return f"""
WITH ev AS (SELECT seq, source_ts_ms, {q.landed()} AS landed, {q.TRANSACTION_FIELDS}
            FROM transactions_raw WHERE op <> 'd'),
acc1 AS ({q.stg_accounts_sql(f"{q.landed()} <= {FIRST_RUN_CUT_SQL}")}),
acc2 AS ({q.stg_accounts_sql()}),
l1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {q.CHANGE_ORDER}) rn
       FROM ev WHERE landed <= {FIRST_RUN_CUT_SQL}) WHERE rn = 1),
run1 AS (SELECT l1.*, acc1.customer_id FROM l1 LEFT JOIN acc1 ON l1.account_id = acc1.account_id),
mark AS (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM run1),
l2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {q.CHANGE_ORDER}) rn
       FROM ev WHERE ingested_at > (SELECT m FROM mark){lookback}) WHERE rn = 1),
run2 AS (SELECT l2.* EXCLUDE (landed, rn), acc2.customer_id FROM l2 LEFT JOIN acc2 ON l2.account_id = acc2.account_id),
run1k AS (SELECT {run1_keep} FROM (SELECT * EXCLUDE (landed, rn) FROM run1) r1 {repair_join})
{final}
"""


FCT_TRANSACTIONS_INCREMENTAL_SQL = _incremental_sql()
FCT_REPAIR_CUSTOMER_IDS_SQL = _incremental_sql(repair=True)
FCT_INCREMENTAL_LOOKBACK_SQL = _incremental_sql(lookback=" - INTERVAL 1 SECOND", by_version=True)


def fct_transactions_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental fact: strict high-water mark, matched rows replaced."""
    return _incremental_fact(spark, root)


def fct_repair_customer_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental fact whose second run fills customer ids left null because
    a transaction was loaded before its account."""
    return _incremental_fact(spark, root, repair=True)


def fct_incremental_lookback_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental fact whose second run looks one second behind the mark and
    replaces a stored row only with a newer version."""
    return _incremental_fact(spark, root, lookback_ms=1000, by_version=True)


AUDIT_INCREMENTAL_FACT_SQL = f"""
WITH stored AS (SELECT * FROM ({FCT_TRANSACTIONS_INCREMENTAL_SQL})),
acc AS ({q.stg_accounts_sql()}),
whole AS (SELECT t.transaction_id, t.account_id, acc.customer_id, t.transaction_type, t.amount, t.merchant, t.status,
                 t.transaction_ts, t.ingested_at
          FROM ({q.current_transactions_sql("true")}) t LEFT JOIN acc ON t.account_id = acc.account_id
          WHERE t.transaction_id IS NOT NULL)
SELECT w.transaction_id,
       CASE WHEN s.transaction_id IS NULL THEN 'missing'
            WHEN (s.account_id, s.transaction_type, s.amount, s.merchant, s.status, s.transaction_ts, s.ingested_at)
                 IS DISTINCT FROM (w.account_id, w.transaction_type, w.amount, w.merchant, w.status, w.transaction_ts, w.ingested_at)
            THEN 'stale' ELSE 'customer' END AS problem,
       s.customer_id AS stored_customer_id, w.customer_id AS full_customer_id
FROM whole w LEFT JOIN stored s ON s.transaction_id = w.transaction_id
WHERE s IS DISTINCT FROM w
"""


def audit_incremental_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Which transactions the incremental fact lacks, holds in an old version
    or with an old customer, compared with a full build."""
    stored = _incremental_fact(spark, root)
    events = current_transactions(read_table(spark, root, "transactions_raw"))
    accounts = stg_accounts(read_table(spark, root, "accounts_raw"))
    whole = enrich_left(events, accounts, "account_id", ["customer_id"]).where(F.col("transaction_id").isNotNull())
    values = [c for c in FACT_COLUMNS if c not in ("transaction_id", "customer_id")]
    sides = [
        df.select("transaction_id", F.col("customer_id").alias(f"{side}_customer_id"), F.struct(*values).alias(side))
        for side, df in (("stored", stored), ("full", whole))
    ]
    both = sides[1].join(sides[0], "transaction_id", "left")
    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(~F.col("stored").eqNullSafe(F.col("full")), "stale")
        .when(~F.col("stored_customer_id").eqNullSafe(F.col("full_customer_id")), "customer")
    )
    return both.select("transaction_id", problem.alias("problem"), "stored_customer_id", "full_customer_id").where("problem is not null")


MERGE_CONFLICTS_SQL = f"""
WITH f AS ({q.current_transactions_sql(f"{q.landed()} <= {FIRST_RUN_CUT_SQL}")}),
mark AS (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM f)
SELECT transaction_id, count(*) AS source_rows, count(DISTINCT CAST(after AS JSON)) AS images
FROM (SELECT after, source_ts_ms, {q.TRANSACTION_FIELDS} FROM transactions_raw WHERE op <> 'd')
WHERE ingested_at > (SELECT m FROM mark) AND transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def merge_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all events after the mark into the fact without reducing them to
    one per key: the merge is refused as a whole if a key repeats, and the
    keys that block it are returned."""
    folder = run_folder(spark, "conflicts")
    name = f"fct_conflicts_{folder.rsplit('/', 1)[-1][:16]}"
    target = upsert_partitioned(spark, name, _run1_fact(spark, root).select(*FACT_COLUMNS), "transaction_id", FACT_BUCKET_WIDTH, folder)
    raw = read_table(spark, root, "transactions_raw")
    events = transaction_events(raw.withColumn("image", canonical_json("after")))
    source = filter_after_mark(events, "source_ts_ms", high_water_mark_ms(target, "ingested_at"))
    rows = source.withColumn("customer_id", F.lit(None).cast("bigint")).select(*FACT_COLUMNS)
    try:
        upsert_partitioned(spark, name, rows, "transaction_id", FACT_BUCKET_WIDTH, folder)
    except RepeatedKeys:
        images = source.groupBy("transaction_id").agg(F.count_distinct("image").alias("images"))
        return repeated_keys(source, "transaction_id").join(images, "transaction_id")
    return repeated_keys(source, "transaction_id").withColumn("images", F.lit(0).cast("bigint"))


def _run1_fact(spark: SparkSession, root: str) -> DataFrame:
    traw = read_table(spark, root, "transactions_raw")
    araw = read_table(spark, root, "accounts_raw")
    events = transaction_events(traw.where(_landed_by_cut()))
    acc1 = stg_accounts(araw.where(_landed_by_cut()))
    return fact_increment(events, acc1, None)


HIGH_WATER_MARK_SQL = f"""
WITH f AS ({q.current_transactions_sql(f"{q.landed()} <= {FIRST_RUN_CUT_SQL}")})
SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM f
"""


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Mark of the run-1 fact: its largest change time, or 1900-01-01."""
    target = _run1_fact(spark, root)
    return spark.range(1).select(high_water_mark(target, "ingested_at").alias("mark"))


FILTER_AFTER_MARK_SQL = f"""
WITH m AS ({HIGH_WATER_MARK_SQL})
SELECT seq, {q.field('after', 'transaction_id', 'BIGINT')} AS transaction_id, {q.ms_ts('source_ts_ms')} AS ingested_at
FROM transactions_raw WHERE op <> 'd' AND {q.ms_ts('source_ts_ms')} > (SELECT mark FROM m)
"""


def filter_after_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged events strictly newer than the run-1 fact's mark."""
    target = _run1_fact(spark, root)
    events = transaction_events(read_table(spark, root, "transactions_raw"))
    kept = filter_after_mark(events, "source_ts_ms", high_water_mark_ms(target, "ingested_at"))
    return kept.select("seq", "transaction_id", "ingested_at")


# ---------------------------------------------------------------- operators on their own

LATEST_PER_KEY_SQL = f"""
SELECT transaction_id, seq, op, source_ts_ms FROM (
  SELECT coalesce({q.field('after', 'transaction_id', 'BIGINT')},
                  CASE WHEN after IS NULL THEN {q.field('before', 'transaction_id', 'BIGINT')} END) AS transaction_id,
         seq, op, source_ts_ms,
         row_number() OVER (PARTITION BY transaction_id ORDER BY {q.CHANGE_ORDER}) AS rn
  FROM transactions_raw) WHERE rn = 1
"""


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Winner per transaction id over the whole log, deletes included."""
    raw = read_table(spark, root, "transactions_raw")
    keyed = raw.select(
        image_key(parse_image("after"), parse_image("before"), "transaction_id").alias("transaction_id"),
        "seq", "op", "source_ts_ms",
    )
    return latest_per_key(keyed, "transaction_id")


DROP_DELETE_EVENTS_SQL = "SELECT seq, op FROM transactions_raw WHERE op <> 'd'"


def drop_delete_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Transaction events left after removing deletes and null ops."""
    return drop_delete_events(read_table(spark, root, "transactions_raw")).select("seq", "op")


FLATTEN_IMAGE_SQL = f"""
SELECT seq, {q.field('before', 'account_id', 'BIGINT')} AS account_id, {q.field('before', 'customer_id', 'BIGINT')} AS customer_id,
       {q.field('before', 'account_type')} AS account_type, {q.field('before', 'account_status')} AS account_status,
       {q.field('before', 'balance', 'DOUBLE')} AS balance, {q.field('before', 'currency')} AS currency,
       make_timestamp({q.field('before', 'opened_at', 'BIGINT')}) AS opened_at,
       make_timestamp({q.field('before', 'updated_at', 'BIGINT')}) AS updated_at
FROM accounts_raw WHERE before IS NOT NULL
"""


def flatten_image_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns of the before image of every account change that has one."""
    raw = read_table(spark, root, "accounts_raw").where(F.col("before").isNotNull())
    fields = [*ACCOUNTS.staged, ("opened_at", "epoch_us"), ("updated_at", "epoch_us")]
    return flatten_image(raw, fields, "before")


ENRICH_LEFT_SQL = """
SELECT t.transaction_id, t.account_id, a.customer_id
FROM transaction_rows t LEFT JOIN account_rows a ON t.account_id = a.account_id
"""


def enrich_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Each source transaction with the customer of its account, or null."""
    txns = read_table(spark, root, "transaction_rows").select("transaction_id", "account_id")
    accounts = read_table(spark, root, "account_rows")
    return enrich_left(txns, accounts, "account_id", ["customer_id"])


MERGE_UPSERT_SQL = f"""
WITH s AS ({q.stg_accounts_sql()})
SELECT account_id, customer_id, account_type, account_status, balance, currency, 'source' AS origin FROM s
UNION ALL
SELECT account_id, customer_id, account_type, account_status, CAST(balance AS DOUBLE), currency, 'target'
FROM account_rows t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.account_id IS NOT DISTINCT FROM t.account_id)
"""


def merge_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert current accounts from the log into the source table read."""
    cols = ["account_id", "customer_id", "account_type", "account_status", "balance", "currency"]
    target = (
        read_table(spark, root, "account_rows")
        .withColumn("balance", F.col("balance").cast("double"))
        .select(*cols)
        .withColumn("origin", F.lit("target"))
    )
    source = stg_accounts(read_table(spark, root, "accounts_raw")).select(*cols).withColumn(
        "origin", F.lit("source")
    )
    return merge_upsert(target, source, "account_id")


MATERIALIZE_TABLE_SQL = q.stg_accounts_sql()


def materialize_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish dim_accounts twice under one name; the second version replaces
    the first and readers see exactly the rebuilt rows."""
    folder = run_folder(spark, "marts")
    dim = dim_accounts(stg_accounts(read_table(spark, root, "accounts_raw")))
    materialize_table(spark, dim, "dim_accounts_published", folder)
    path = write_version(dim, folder, "dim_accounts_published")
    publish(spark, "dim_accounts_published", path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- scalar functions

EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT DISTINCT seq, source_ts_ms, {q.ms_ts('source_ts_ms')} AS changed_at FROM transactions_raw"


def epoch_ms_to_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Change time of every transaction event as a zoneless timestamp."""
    raw = read_table(spark, root, "transactions_raw").select("seq", "source_ts_ms").dropDuplicates(["seq"])
    return raw.withColumn("changed_at", epoch_ms_to_timestamp("source_ts_ms"))


PARSE_WIRE_TIMESTAMP_SQL = f"""
SELECT DISTINCT seq, (after->>'transaction_ts') AS raw, {q.wire_ts('after')} AS parsed
FROM transactions_raw WHERE after IS NOT NULL
"""


def parse_wire_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Business time of every transaction image, parsed from its wire form."""
    raw = read_table(spark, root, "transactions_raw").where(F.col("after").isNotNull())
    image = parse_image("after")
    text, value = (image_field(image, "transaction_ts", kind) for kind in ("string", "variant"))
    return raw.select("seq", text.alias("raw"), wire_timestamp(value).alias("parsed")).dropDuplicates(["seq"])


FULL_NAME_SQL = "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM customer_rows"


def full_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Full name of every source customer."""
    rows = read_table(spark, root, "customer_rows")
    return rows.select("customer_id", full_name("first_name", "last_name").alias("full_name"))


LANDING_STAMP_SQL = f"""
SELECT DISTINCT seq, CAST(timezone('UTC', {q.landed()}) AS TIMESTAMP) AS landed_at,
       strftime(timezone('UTC', {q.landed()}), '%Y-%m-%d') AS dt
FROM transactions_raw
"""


def landing_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    """UTC landing time and landing day of every transaction event."""
    raw = read_table(spark, root, "transactions_raw").select("seq", "ingested_at").dropDuplicates(["seq"])
    return raw.select("seq", landing_time("ingested_at").alias("landed_at"), landing_day("ingested_at").alias("dt"))
