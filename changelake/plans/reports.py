"""Monitoring and business reports over the change logs and current state.

Counting reports pre-aggregate on the map side (``groupBy`` with partial
aggregation), so a key or day holding a large share of the rows is reduced
before the shuffle.  Top-k reports use ``orderBy().limit(k)``, which plans as
a per-partition top-k merged in one small final step, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions import (
    canonical_json,
    epoch_ms_to_timestamp,
    image_field,
    image_key,
    instant_ms,
    landed_after,
    landed_by,
    landing_time,
    parse_image,
)
from changelake.operators.latest import latest_per_key
from changelake.plans import sqlparts as q
from changelake.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES
from changelake.plans.models import FIRST_RUN_CUT_SQL, FIRST_RUN_CUT_US
from changelake.plans.staging import current_state, current_transactions, stg_accounts, stg_customers
from changelake.workspace import read_table

LATE_AFTER_MS = 3_600_000


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The three raw logs as one: table_name, seq, op, source_ts_ms,
    ingested_at, after, before and the row key (entity_id, from after, or
    from before when after is null)."""
    parts = []
    for e in ENTITIES:
        raw = read_table(spark, root, e.raw_table)
        parts.append(
            raw.select(
                F.lit(e.name).alias("table_name"), "seq", "op", "source_ts_ms", "ingested_at", "after", "before",
                image_key(parse_image("after"), parse_image("before"), e.key).alias("entity_id"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def once_per_seq(df: DataFrame) -> DataFrame:
    """Rows with equal (table_name, seq) are copies: keep one."""
    return df.dropDuplicates(["table_name", "seq"])


def image_digest(image: str):
    """SHA-256 of an image as a JSON value: equal for equal images, and all
    that a shuffle has to carry of them."""
    return F.unhex(F.sha2(canonical_json(image), 256))


def _sql_log() -> str:
    parts = []
    for e in ENTITIES:
        key = (
            f"CASE WHEN after IS NULL THEN {q.field('before', e.key, 'BIGINT')} "
            f"ELSE {q.field('after', e.key, 'BIGINT')} END"
        )
        parts.append(
            f"SELECT DISTINCT '{e.name}' AS table_name, seq, op, source_ts_ms, ingested_at, after, before, "
            f"{key} AS entity_id FROM {e.raw_table}"
        )
    return " UNION ALL ".join(parts)


LOG_SQL = _sql_log()
LAG_SQL = f"(epoch_us({q.landed()}) // 1000 - source_ts_ms)"
UTC_DAY_SQL = f"CAST(timezone('UTC', {q.landed()}) AS DATE)"


# ---------------------------------------------------------------- capture monitoring

CAPTURE_LAG_BY_TABLE_DAY_SQL = f"""
SELECT table_name, {UTC_DAY_SQL} AS day, count(*) AS events,
       count(*) FILTER (WHERE {LAG_SQL} > {LATE_AFTER_MS}) AS late_events, max({LAG_SQL}) AS max_lag_ms
FROM ({LOG_SQL}) WHERE source_ts_ms IS NOT NULL GROUP BY 1, 2
"""


def _lagged(spark: SparkSession, root: str) -> DataFrame:
    log = once_per_seq(change_log(spark, root).where(F.col("source_ts_ms").isNotNull()))
    return log.withColumn("lag_ms", instant_ms("ingested_at") - F.col("source_ts_ms"))


def capture_lag_by_table_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC landing day: events, events landed over an hour
    after their change, and the worst lag."""
    lagged = _lagged(spark, root).withColumn("day", landing_time("ingested_at").cast("date"))
    return lagged.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_ms") > LATE_AFTER_MS).alias("late_events"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


LATE_CHANGE_REPORT_SQL = f"""
SELECT table_name, seq, entity_id, op, {LAG_SQL} AS lag_ms
FROM ({LOG_SQL}) WHERE source_ts_ms IS NOT NULL AND {LAG_SQL} > {LATE_AFTER_MS}
"""


def late_change_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Change events that landed more than an hour after they happened."""
    return (
        _lagged(spark, root)
        .where(F.col("lag_ms") > LATE_AFTER_MS)
        .select("table_name", "seq", "entity_id", "op", "lag_ms")
    )


NULL_CHANGE_TIME_REPORT_SQL = f"SELECT table_name, seq, op, entity_id FROM ({LOG_SQL}) WHERE source_ts_ms IS NULL"


def null_change_time_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Change events without a change time, which would win current state."""
    log = change_log(spark, root).where(F.col("source_ts_ms").isNull())
    return once_per_seq(log).select("table_name", "seq", "op", "entity_id")


REPLAYED_EVENTS_SQL = f"""
SELECT {q.field('after', 'transaction_id', 'BIGINT')} AS transaction_id, source_ts_ms, count(DISTINCT seq) AS copies
FROM transactions_raw WHERE op = 'c' AND source_ts_ms IS NOT NULL
GROUP BY 1, 2, CAST(json(after) AS VARCHAR) HAVING count(DISTINCT seq) > 1
"""


def replayed_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Inserts delivered more than once: same id, change time and image
    under different load positions."""
    raw = read_table(spark, root, "transactions_raw").where(
        (F.col("op") == "c") & F.col("source_ts_ms").isNotNull()
    )
    keyed = raw.select(
        image_field(parse_image("after"), "transaction_id", "bigint").alias("transaction_id"),
        "source_ts_ms", image_digest("after").alias("_image"), "seq",
    )
    return (
        keyed.groupBy("transaction_id", "source_ts_ms", "_image")
        .agg(F.count_distinct("seq").alias("copies"))
        .where(F.col("copies") > 1)
        .select("transaction_id", "source_ts_ms", "copies")
    )


KEY_CHURN_TOP_SQL = f"""
SELECT account_id, updates, CAST(row_number() OVER (ORDER BY updates DESC, account_id) AS INTEGER) AS rank FROM (
  SELECT account_id, count(*) AS updates FROM (
    SELECT DISTINCT seq, {q.field('after', 'account_id', 'BIGINT')} AS account_id FROM accounts_raw WHERE op = 'u')
  WHERE account_id IS NOT NULL GROUP BY 1)
ORDER BY updates DESC, account_id LIMIT 20
"""


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def key_churn_top_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty accounts with the most update events."""
    raw = read_table(spark, root, "accounts_raw").where(F.col("op") == "u")
    counts = (
        raw.select("seq", image_field(parse_image("after"), "account_id", "bigint").alias("account_id"))
        .where(F.col("account_id").isNotNull())
        .distinct()
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    return _top(counts, 20, [F.col("updates").desc(), F.col("account_id").asc()])


MARK_MISS_REPORT_SQL = f"""
WITH ev AS (SELECT DISTINCT seq, source_ts_ms, {q.landed()} AS landed, {q.field('after', 'transaction_id', 'BIGINT')} AS transaction_id
            FROM transactions_raw WHERE op <> 'd'),
m AS (SELECT max(source_ts_ms) AS mark FROM ev WHERE landed <= {FIRST_RUN_CUT_SQL})
SELECT seq, transaction_id, source_ts_ms FROM ev
WHERE landed > {FIRST_RUN_CUT_SQL} AND source_ts_ms IS NOT NULL AND source_ts_ms <= (SELECT mark FROM m)
"""


def mark_miss_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Transaction events a strict high-water mark loses because they landed
    after the first run although their change time is not after the mark."""
    raw = read_table(spark, root, "transactions_raw").where(F.col("op") != "d")
    mark = raw.where(landed_by("ingested_at", FIRST_RUN_CUT_US)).agg(F.max("source_ts_ms")).scalar()
    missed = raw.where(landed_after("ingested_at", FIRST_RUN_CUT_US) & (F.col("source_ts_ms") <= mark))
    return missed.select(
        "seq", image_field(parse_image("after"), "transaction_id", "bigint").alias("transaction_id"), "source_ts_ms"
    ).distinct()


TIE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{e.name}' AS table_name, entity_id, source_ts_ms, events FROM (
  SELECT entity_id, source_ts_ms, count(DISTINCT seq) AS events, count(DISTINCT img) AS images,
         row_number() OVER (PARTITION BY entity_id ORDER BY source_ts_ms DESC) AS rn
  FROM (SELECT {q.field('after', e.key, 'BIGINT')} AS entity_id, source_ts_ms, seq, CAST(json(after) AS VARCHAR) AS img
        FROM {e.raw_table} WHERE op <> 'd' AND source_ts_ms IS NOT NULL)
  WHERE entity_id IS NOT NULL GROUP BY entity_id, source_ts_ms)
WHERE rn = 1 AND events >= 2 AND images >= 2"""
    for e in ENTITIES
)


def tie_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose current state is decided only by load order: at their
    latest change time there are several loads with different images."""
    parts = []
    for e in ENTITIES:
        raw = read_table(spark, root, e.raw_table).where(
            (F.col("op") != "d") & F.col("source_ts_ms").isNotNull()
        )
        per_time = (
            raw.select(
                image_field(parse_image("after"), e.key, "bigint").alias("entity_id"),
                "source_ts_ms", "seq", image_digest("after").alias("_image"),
            )
            .where(F.col("entity_id").isNotNull())
            .groupBy("entity_id", "source_ts_ms")
            .agg(F.count_distinct("seq").alias("events"), F.count_distinct("_image").alias("_images"))
        )
        latest = latest_per_key(per_time, "entity_id", [F.col("source_ts_ms").desc()])
        parts.append(
            latest.where((F.col("events") >= 2) & (F.col("_images") >= 2)).select(
                F.lit(e.name).alias("table_name"), "entity_id", "source_ts_ms", "events"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _drift_sql() -> str:
    parts = []
    for e in ENTITIES:
        declared = ", ".join(f"'{c}'" for c in e.declared)
        parts.append(
            f"SELECT '{e.name}' AS table_name, field, count(DISTINCT seq) AS rows, min(source_ts_ms) AS first_source_ts_ms "
            f"FROM (SELECT seq, source_ts_ms, unnest(json_keys(after)) AS field FROM {e.raw_table} WHERE after IS NOT NULL) "
            f"WHERE field NOT IN ({declared}) GROUP BY field"
        )
    return " UNION ALL ".join(parts)


SCHEMA_DRIFT_FIELDS_SQL = _drift_sql()


def schema_drift_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Fields in row images the source table does not declare, with volume
    and first change time."""
    parts = []
    for e in ENTITIES:
        raw = read_table(spark, root, e.raw_table).where(F.col("after").isNotNull())
        declared = F.array(*[F.lit(c) for c in e.declared])
        extra = raw.select(
            "seq", "source_ts_ms",
            F.explode(F.array_except(F.json_object_keys("after"), declared)).alias("field"),
        )
        parts.append(
            extra.groupBy("field").agg(
                F.count_distinct("seq").alias("rows"), F.min("source_ts_ms").alias("first_source_ts_ms")
            ).select(F.lit(e.name).alias("table_name"), "field", "rows", "first_source_ts_ms")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _json_value_sql(img: str, c: str) -> str:
    return f"(CASE WHEN json_type({img}->'{c}') IS NULL OR json_type({img}->'{c}') = 'NULL' THEN NULL ELSE CAST({img}->'{c}' AS VARCHAR) END)"


FIELD_CHANGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_json_value_sql('before', c)} IS DISTINCT FROM {_json_value_sql('after', c)}) AS changes "
    f"FROM (SELECT DISTINCT seq, after, before FROM customers_raw WHERE op = 'u' AND after IS NOT NULL AND before IS NOT NULL)"
    for c in CUSTOMERS.declared
)


def _json_value(img, name: str):
    v = F.try_variant_get(img, f"$.{name}", "variant")
    return F.when(v.isNull() | F.is_variant_null(v), None).otherwise(F.to_json(v))


def field_change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each customer column changes in update events."""
    raw = (
        read_table(spark, root, "customers_raw")
        .where((F.col("op") == "u") & F.col("after").isNotNull() & F.col("before").isNotNull())
        .select("seq", parse_image("after").alias("a"), parse_image("before").alias("b"))
    )
    changed = raw.select(
        "seq", *[(~_json_value(F.col("b"), c).eqNullSafe(_json_value(F.col("a"), c))).alias(c) for c in CUSTOMERS.declared]
    ).distinct()
    counts = changed.agg(*[F.count_if(c).alias(c) for c in CUSTOMERS.declared])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CUSTOMERS.declared)
    return counts.selectExpr(f"stack({len(CUSTOMERS.declared)}, {pairs}) AS (column_name, changes)")


STATUS_TRANSITION_COUNTS_SQL = """
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT DISTINCT seq, before->>'status' AS from_status, after->>'status' AS to_status
  FROM transactions_raw WHERE op = 'u')
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY 1, 2
"""


def status_transition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Transaction status transitions seen in update events."""
    raw = read_table(spark, root, "transactions_raw").where(F.col("op") == "u")
    pairs = raw.select(
        "seq",
        image_field(parse_image("before"), "status", "string").alias("from_status"),
        image_field(parse_image("after"), "status", "string").alias("to_status"),
    ).where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull()).distinct()
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


# ---------------------------------------------------------------- business reports over current state

CURRENT_TXNS_SQL = q.current_transactions_sql()


def _current_txn_sql() -> str:
    base = q.current_transactions_sql()
    return base.replace(
        f"{q.field('after', 'amount', 'DOUBLE')} AS amount, ",
        f"{q.field('after', 'amount', 'DOUBLE')} AS amount, TRY_CAST(after->>'amount' AS DECIMAL(38,2)) AS amount_exact, ",
    )


CURRENT_TXN_EXACT_SQL = _current_txn_sql()

DAILY_TRANSACTION_SUMMARY_SQL = f"""
SELECT CAST(transaction_ts AS DATE) AS day, transaction_type, status, count(*) AS transactions,
       CAST(sum(amount_exact) AS DECIMAL(22,2)) AS total_amount
FROM ({CURRENT_TXN_EXACT_SQL}) GROUP BY 1, 2, 3
"""


def daily_transaction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and exact amounts by type and status over the current
    state of each transaction."""
    txns = current_transactions(read_table(spark, root, "transactions_raw"))
    return txns.groupBy(
        F.to_date("transaction_ts").alias("day"), "transaction_type", "status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_exact").cast("decimal(22,2)").alias("total_amount"),
    )


CUSTOMER_SUMMARY_SQL = f"""
WITH c AS ({q.stg_customers_sql()}),
a AS (SELECT * FROM (SELECT {q.ACCOUNT_FIELDS}, TRY_CAST(after->>'balance' AS DECIMAL(18,2)) AS balance_exact,
        row_number() OVER (PARTITION BY {q.field('after', 'account_id', 'BIGINT')} ORDER BY {q.CHANGE_ORDER}) AS rn
      FROM accounts_raw WHERE op <> 'd') WHERE rn = 1),
t AS ({CURRENT_TXNS_SQL}),
pa AS (SELECT customer_id, count(*) AS accounts, sum(balance_exact) AS bal FROM a GROUP BY 1),
pt AS (SELECT a.customer_id, count(*) AS transactions FROM t JOIN a ON t.account_id = a.account_id GROUP BY 1)
SELECT c.customer_id, coalesce(pa.accounts, 0) AS accounts, CAST(coalesce(pa.bal, 0) AS DECIMAL(22,2)) AS total_balance,
       coalesce(pt.transactions, 0) AS transactions
FROM c LEFT JOIN pa ON pa.customer_id = c.customer_id LEFT JOIN pt ON pt.customer_id = c.customer_id
"""


def customer_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per current customer: accounts, exact total balance and current
    transactions.  Transactions are counted per account before the join to
    accounts, so a busy account is one row in every shuffle."""
    customers = stg_customers(read_table(spark, root, "customers_raw"))
    accounts = current_state(read_table(spark, root, "accounts_raw"), ACCOUNTS).select(
        "account_id", "customer_id", "balance_exact"
    )
    per_customer = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_exact").alias("_bal")
    )
    per_account = (
        current_transactions(read_table(spark, root, "transactions_raw"))
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    txn_per_customer = (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("_n").alias("transactions"))
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .join(txn_per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("_bal", F.lit(0)).cast("decimal(22,2)").alias("total_balance"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        )
    )


ORPHAN_TRANSACTIONS_BY_DAY_SQL = f"""
WITH t AS ({CURRENT_TXNS_SQL}), a AS ({q.stg_accounts_sql()})
SELECT CAST(transaction_ts AS DATE) AS day, count(*) AS orphans FROM t
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.account_id = t.account_id) GROUP BY 1
"""


def orphan_transactions_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of current transactions whose account is not in the
    account dimension."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(F.col("account_id").isNotNull())
    per_key = txns.groupBy("account_id", F.to_date("transaction_ts").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    known = stg_accounts(read_table(spark, root, "accounts_raw")).select("account_id")
    orphans = per_key.join(known, "account_id", "left_anti")
    return orphans.groupBy("day").agg(F.sum("_n").cast("bigint").alias("orphans"))


# End of the activity window, for ageing.
WINDOW_END = "2026-03-03 00:00:00"

PENDING_TRANSACTION_AGING_SQL = f"""
SELECT transaction_id, account_id,
       CAST(floor(epoch_us(TIMESTAMP '{WINDOW_END}' - transaction_ts) / 3600000000) AS BIGINT) AS age_hours
FROM ({CURRENT_TXNS_SQL}) WHERE status = 'PENDING'
"""


def pending_transaction_aging_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions still pending at the end of the window, with their age in
    whole hours."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(F.col("status") == "PENDING")
    micros = F.timestamp_diff("MICROSECOND", F.col("transaction_ts"), F.lit(WINDOW_END).cast("timestamp_ntz"))
    return txns.select(
        "transaction_id", "account_id", F.floor(micros / F.lit(3_600_000_000)).cast("bigint").alias("age_hours")
    )


RECONCILE_LOG_WITH_SOURCE_SQL = f"""
WITH l AS ({q.stg_accounts_sql()}), s AS (SELECT * FROM account_rows)
SELECT coalesce(l.account_id, s.account_id) AS account_id,
  CASE WHEN l.account_id IS NULL THEN 'source_only' WHEN s.account_id IS NULL THEN 'log_only'
       WHEN l.customer_id IS NOT DISTINCT FROM s.customer_id AND l.account_type IS NOT DISTINCT FROM s.account_type
        AND l.account_status IS NOT DISTINCT FROM s.account_status AND l.currency IS NOT DISTINCT FROM s.currency
        AND CAST(round(l.balance, 2) AS DECIMAL(18,2)) IS NOT DISTINCT FROM CAST(s.balance AS DECIMAL(18,2)) THEN 'match'
       ELSE 'differ' END AS status
FROM l FULL OUTER JOIN s ON l.account_id = s.account_id
"""


def reconcile_log_with_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare current accounts rebuilt from the log with the source table."""
    log = stg_accounts(read_table(spark, root, "accounts_raw")).select(
        *[F.col(c).alias(f"l_{c}") for c in ("account_id", "customer_id", "account_type", "account_status", "balance", "currency")]
    )
    src = read_table(spark, root, "account_rows").select(
        *[F.col(c).alias(f"s_{c}") for c in ("account_id", "customer_id", "account_type", "account_status", "balance", "currency")]
    )
    j = log.join(src, log["l_account_id"] == src["s_account_id"], "full_outer")
    same = F.lit(True)
    for c in ("customer_id", "account_type", "account_status", "currency"):
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"s_{c}"))
    same = same & F.round(F.col("l_balance"), 2).cast("decimal(18,2)").eqNullSafe(
        F.col("s_balance").cast("decimal(18,2)")
    )
    status = (
        F.when(F.col("l_account_id").isNull(), "source_only")
        .when(F.col("s_account_id").isNull(), "log_only")
        .when(same, "match")
        .otherwise("differ")
    )
    return j.select(F.coalesce("l_account_id", "s_account_id").alias("account_id"), status.alias("status"))


TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
SELECT account_id, volume, CAST(row_number() OVER (ORDER BY volume DESC, account_id) AS INTEGER) AS rank FROM (
  SELECT account_id, CAST(sum(abs(amount_exact)) AS DECIMAL(22,2)) AS volume FROM ({CURRENT_TXN_EXACT_SQL})
  WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
ORDER BY volume DESC, account_id LIMIT 10
"""


def top_accounts_by_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts moving the most money over current transactions."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(
        F.col("account_id").isNotNull() & F.col("amount").isNotNull()
    )
    volume = txns.groupBy("account_id").agg(F.sum(F.abs("amount_exact")).cast("decimal(22,2)").alias("volume"))
    return _top(volume, 10, [F.col("volume").desc(), F.col("account_id").asc()])


# ---------------------------------------------------------------- approximate monitoring

def approx_distinct_keys_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys changed per table and UTC change day
    (HyperLogLog++, 1% relative standard deviation)."""
    log = change_log(spark, root).where(F.col("source_ts_ms").isNotNull() & F.col("entity_id").isNotNull())
    return log.groupBy("table_name", F.to_date(epoch_ms_to_timestamp("source_ts_ms")).alias("day")).agg(
        F.approx_count_distinct("entity_id", rsd=0.01).cast("double").alias("distinct_keys")
    )


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per type
    (rank error about 1/10,000 of the group)."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(
        F.col("amount").isNotNull() & F.col("transaction_type").isNotNull()
    )
    qs = txns.groupBy("transaction_type").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000).alias("_q")
    )
    return qs.select(
        "transaction_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent merchants over current transactions.  Counts are
    exact (partial aggregation keeps the shuffle to one row per merchant per
    task), which is within any approximation bound."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(F.col("merchant").isNotNull())
    counts = txns.groupBy("merchant").agg(F.count(F.lit(1)).cast("double").alias("transactions"))
    return counts.orderBy(F.col("transactions").desc(), F.col("merchant").asc()).limit(10)


# ---------------------------------------------------------------- lifecycle reports

SETTLEMENT_LATENCY_BY_DAY_SQL = f"""
WITH ins AS (SELECT {q.field('after', 'transaction_id', 'BIGINT')} AS transaction_id, min(source_ts_ms) AS inserted_ms
             FROM transactions_raw WHERE op = 'c' AND source_ts_ms IS NOT NULL GROUP BY 1),
done AS (SELECT {q.field('after', 'transaction_id', 'BIGINT')} AS transaction_id, min(source_ts_ms) AS settled_ms
         FROM transactions_raw
         WHERE op = 'u' AND source_ts_ms IS NOT NULL AND before->>'status' = 'PENDING' AND after->>'status' = 'COMPLETED'
         GROUP BY 1),
j AS (SELECT CAST(epoch_ms(ins.inserted_ms) AS DATE) AS day, done.settled_ms - ins.inserted_ms AS latency_ms
      FROM ins JOIN done ON ins.transaction_id = done.transaction_id WHERE done.settled_ms >= ins.inserted_ms)
SELECT day, count(*) AS settled, CAST(floor(avg(latency_ms)) AS BIGINT) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM j GROUP BY day
"""


def settlement_latency_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """How long pending transactions take to complete: per UTC day of the
    insert, the number settled and the average and worst time from the
    insert event to the first update from PENDING to COMPLETED."""
    raw = read_table(spark, root, "transactions_raw").where(F.col("source_ts_ms").isNotNull())
    after = parse_image("after")
    before = parse_image("before")
    tid = image_field(after, "transaction_id", "bigint")
    inserted = raw.where(F.col("op") == "c").groupBy(tid.alias("transaction_id")).agg(
        F.min("source_ts_ms").alias("inserted_ms")
    )
    settled = (
        raw.where(
            (F.col("op") == "u")
            & (image_field(before, "status", "string") == "PENDING")
            & (image_field(after, "status", "string") == "COMPLETED")
        )
        .groupBy(tid.alias("transaction_id"))
        .agg(F.min("source_ts_ms").alias("settled_ms"))
    )
    j = inserted.join(settled, "transaction_id").where(F.col("settled_ms") >= F.col("inserted_ms"))
    return j.groupBy(F.to_date(epoch_ms_to_timestamp("inserted_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("settled"),
        F.floor(F.avg(F.col("settled_ms") - F.col("inserted_ms"))).cast("bigint").alias("avg_latency_ms"),
        F.max(F.col("settled_ms") - F.col("inserted_ms")).alias("max_latency_ms"),
    )


def _deleted_but_current_sql() -> str:
    parts = []
    for e in ENTITIES:
        key = (
            f"CASE WHEN after IS NULL THEN {q.field('before', e.key, 'BIGINT')} "
            f"ELSE {q.field('after', e.key, 'BIGINT')} END"
        )
        parts.append(f"""SELECT '{e.name}' AS table_name, entity_id, source_ts_ms AS deleted_ms FROM (
  SELECT {key} AS entity_id, op, source_ts_ms,
         row_number() OVER (PARTITION BY {key} ORDER BY {q.CHANGE_ORDER}) AS rn
  FROM {e.raw_table} WHERE op IS NOT NULL) d
WHERE rn = 1 AND op = 'd' AND entity_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM {e.raw_table} r WHERE r.op <> 'd' AND {q.field('r.after', e.key, 'BIGINT')} = d.entity_id)""")
    return " UNION ALL ".join(parts)


DELETED_BUT_CURRENT_SQL = _deleted_but_current_sql()


def deleted_but_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys that staging keeps as current although their newest change is a
    delete (deletes are dropped before ranking), with the delete's time:
    rows a consumer of the dimensions should know are gone at the source."""
    parts = []
    for e in ENTITIES:
        raw = read_table(spark, root, e.raw_table)
        newest = current_state(raw, e, deletes="apply_keep")
        kept = current_state(raw, e).select(F.col("_key").alias("entity_id"))
        gone = newest.where(F.col("op") == "d").select(F.col("_key").alias("entity_id"), "source_ts_ms")
        parts.append(
            gone.join(kept, "entity_id", "left_semi").select(
                F.lit(e.name).alias("table_name"), "entity_id", F.col("source_ts_ms").alias("deleted_ms")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT account_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month, count(*) AS transactions,
         CAST(coalesce(sum(amount_exact) FILTER (WHERE amount_exact > 0), 0) AS DECIMAL(22,2)) AS money_in,
         CAST(coalesce(-sum(amount_exact) FILTER (WHERE amount_exact < 0), 0) AS DECIMAL(22,2)) AS money_out
  FROM ({CURRENT_TXN_EXACT_SQL})
  WHERE status = 'COMPLETED' AND account_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2),
b AS (SELECT {q.field('after', 'account_id', 'BIGINT')} AS account_id, {q.field('after', 'balance', 'DOUBLE')} AS balance, source_ts_ms, seq
      FROM accounts_raw WHERE op <> 'd' AND source_ts_ms IS NOT NULL)
SELECT *,
  (SELECT balance FROM b WHERE b.account_id = t.account_id AND epoch_ms(source_ts_ms) < t.month
   ORDER BY source_ts_ms DESC, seq DESC LIMIT 1) AS opening_balance,
  (SELECT balance FROM b WHERE b.account_id = t.account_id AND epoch_ms(source_ts_ms) < t.month + INTERVAL 1 MONTH
   ORDER BY source_ts_ms DESC, seq DESC LIMIT 1) AS closing_balance
FROM t
"""


def account_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement of every account with completed transactions: their
    number, money in and out, and the balance before and after the month.

    Transactions and balances are reduced to a row per account and month
    before they meet, so a busy account's history is never in one task."""
    txns = current_transactions(read_table(spark, root, "transactions_raw")).where(
        (F.col("status") == "COMPLETED") & F.col("account_id").isNotNull() & F.col("transaction_ts").isNotNull()
    )
    amount = F.col("amount_exact")
    total = lambda part: F.coalesce(F.sum(part), F.lit(0)).cast("decimal(22,2)")
    moved = txns.groupBy("account_id", F.trunc("transaction_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        total(F.when(amount > 0, amount)).alias("money_in"),
        total(F.when(amount < 0, -amount)).alias("money_out"),
    )
    log = read_table(spark, root, "accounts_raw").where((F.col("op") != "d") & F.col("source_ts_ms").isNotNull())
    balances = log.select(
        image_field(parse_image("after"), "account_id", "bigint").alias("account_id"),
        F.trunc(epoch_ms_to_timestamp("source_ts_ms"), "month").alias("month"),
        F.struct("source_ts_ms", "seq", image_field(parse_image("after"), "balance", "double").alias("balance")).alias("state"),
    ).where(F.col("account_id").isNotNull())
    last = balances.groupBy("account_id", "month").agg(F.max("state").alias("state"))
    months = Window.partitionBy("account_id").orderBy("month")
    upto = lambda end: F.last("state", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, end))["balance"]
    return (
        moved.join(last, ["account_id", "month"], "full")
        .withColumns({"opening_balance": upto(-1), "closing_balance": upto(0)})
        .where(F.col("transactions").isNotNull())
        .select("account_id", "month", "transactions", "money_in", "money_out", "opening_balance", "closing_balance")
    )
