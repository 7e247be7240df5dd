"""Jobs for the capture and landing path: broker messages to bronze records,
bronze files, and change events from table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import epoch_us_to_timestamp
from changelake.operators.ledger import apply_balance_deltas
from changelake.plans.entities import ACCOUNTS
from changelake.plans.staging import stg_accounts
from changelake.sources import bronze, capture, messages
from changelake.sources.tables import write_version
from changelake.workspace import read_table, run_folder

# Snapshot time of the initial load (2026-01-31 00:00:00 UTC, epoch ms) and
# change time of the diff (2026-03-03 00:00:00 UTC).
SNAPSHOT_TS_MS = 1769817600000
DIFF_TS_MS = 1772496000000

_MSG = "topic, partition, \"offset\""
_TXT = "decode(value)"
_VALID = f"(value IS NOT NULL AND octet_length(value) > 0 AND json_valid({_TXT}))"
_IS_OBJECT = f"coalesce(CASE WHEN {_VALID} THEN json_type({_TXT}) END = 'OBJECT', false)"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_messages")


DECODE_MESSAGES_SQL = f"""
SELECT {_MSG},
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty' WHEN json_valid({_TXT}) THEN 'json' ELSE 'malformed' END AS status,
  CASE WHEN {_VALID} THEN CASE json_type({_TXT})
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS json_type
FROM change_messages
"""


def decode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Status (empty, malformed, json) and JSON type of every broker message."""
    return messages.decode_messages(_messages(spark, root)).select(*messages.MESSAGE_COLUMNS, "status", "json_type")


DROP_TOMBSTONES_SQL = f"""
SELECT {_MSG} FROM change_messages
WHERE value IS NOT NULL AND octet_length(value) > 0 AND regexp_replace({_TXT}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> 'null'
"""


def drop_tombstones_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages left after dropping tombstones; deletes and malformed values stay."""
    return messages.drop_tombstones(_messages(spark, root)).select(*messages.MESSAGE_COLUMNS)


UNWRAP_ENVELOPE_SQL = f"""
WITH o AS (SELECT {_MSG}, TRY_CAST({_TXT} AS JSON) AS j FROM change_messages
           WHERE {_IS_OBJECT}),
e AS (SELECT {_MSG}, json_exists(j, '$.payload') AS wrapped,
             CASE WHEN NOT json_exists(j, '$.payload') THEN j
                  WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->'payload' END AS env FROM o)
SELECT {_MSG}, wrapped, env->>'op' AS op, TRY_CAST(env->>'ts_ms' AS BIGINT) AS ts_ms FROM e WHERE env IS NOT NULL
"""


def unwrap_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    """Op and change time from each message's envelope, bare or wrapped in payload."""
    env = messages.unwrap_envelope(messages.decode_messages(_messages(spark, root))).where(F.col("_env").isNotNull())
    return env.select(
        *messages.MESSAGE_COLUMNS, "wrapped",
        F.try_variant_get("_env", "$.op", "string").alias("op"),
        F.try_variant_get("_env", "$.ts_ms", "bigint").alias("ts_ms"),
    )


ROUTE_BY_TOPIC_SQL = """
SELECT CASE WHEN strpos(topic, '.') = 0 THEN topic ELSE regexp_extract(topic, '[^.]*$') END AS table_name,
       count(*) AS messages
FROM change_messages GROUP BY 1
"""


def route_by_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages per table, the table being the last part of the topic."""
    routed = messages.route_by_topic(_messages(spark, root))
    return routed.groupBy("table_name").agg(F.count(F.lit(1)).alias("messages"))


def _json_text_sql(env: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({env}, '$.{name}') IS NULL OR json_type({env}, '$.{name}') = 'NULL' THEN NULL "
        f"ELSE CAST({env}->'{name}' AS VARCHAR) END"
    )


TO_BRONZE_RECORDS_SQL = f"""
WITH o AS (SELECT {_MSG}, TRY_CAST({_TXT} AS JSON) AS j FROM change_messages
           WHERE {_IS_OBJECT}),
e AS (SELECT {_MSG}, CASE WHEN NOT json_exists(j, '$.payload') THEN j
                          WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->'payload' END AS env FROM o)
SELECT {_MSG}, regexp_extract(topic, '[^.]*$') AS table_name, env->>'op' AS op,
       {_json_text_sql('env', 'after')} AS after, {_json_text_sql('env', 'before')} AS before,
       TRY_CAST(env->>'ts_ms' AS BIGINT) AS source_ts_ms
FROM e WHERE env IS NOT NULL
"""


def to_bronze_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landable message projected to its bronze fields."""
    return messages.to_bronze_records(_messages(spark, root))


QUARANTINE_REPORT_SQL = f"""
WITH c AS (SELECT topic,
  CASE WHEN value IS NULL OR octet_length(value) = 0 OR regexp_replace({_TXT}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') = 'null' THEN 'tombstone'
       WHEN NOT {_IS_OBJECT} THEN 'malformed'
       WHEN json_exists(TRY_CAST({_TXT} AS JSON), '$.payload') AND json_type(TRY_CAST({_TXT} AS JSON), '$.payload') <> 'OBJECT' THEN 'malformed'
       ELSE 'landed' END AS outcome,
  CASE WHEN {_IS_OBJECT} THEN json_keys(TRY_CAST({_TXT} AS JSON)) = [] ELSE false END AS empty_object
  FROM change_messages)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE outcome = 'tombstone') AS tombstones,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'landed' AND empty_object) AS empty_objects,
       count(*) FILTER (WHERE outcome = 'landed') AS landed
FROM c GROUP BY topic
"""


def quarantine_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, tombstones, malformed values, empty objects and landed."""
    return messages.quarantine_report(_messages(spark, root))


# ---------------------------------------------------------------- change events from table reads

def snapshot_to_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot events of every customer row at the initial-load time."""
    rows = read_table(spark, root, "customer_rows")
    return capture.snapshot_to_changes(rows, "customer_id", SNAPSHOT_TS_MS)


def diff_to_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Change events between the account table and the same table with the
    postings applied."""
    old = read_table(spark, root, "account_rows")
    new = apply_balance_deltas(old, read_table(spark, root, "postings"))
    return capture.diff_to_changes(old, new, "account_id", DIFF_TS_MS)


def encode_change_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot events of the account table encoded as broker messages and
    published to the accounts topic; returns the published messages."""
    rows = read_table(spark, root, "account_rows")
    events = capture.snapshot_to_changes(rows, "account_id", SNAPSHOT_TS_MS)
    encoded = messages.encode_change_messages(events, "accounts", "account_id")
    folder = f"{run_folder(spark, 'topics')}/messages"
    messages.publish_messages(encoded, folder=folder)
    published = spark.read.parquet(folder)
    return published.select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ---------------------------------------------------------------- bronze lines

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


_LINE_OK = "coalesce(CASE WHEN json_valid(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) THEN json_type(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) END = 'OBJECT', false)"

SPLIT_MALFORMED_SQL = """
SELECT path, line_no,
  CASE WHEN regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> '' AND CASE WHEN json_valid(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) THEN json_type(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) END = 'OBJECT'
       THEN 'good' ELSE 'rejected' END AS status,
  CASE WHEN regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') = '' THEN 'empty' WHEN NOT json_valid(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) THEN 'invalid_json'
       WHEN CASE WHEN json_valid(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) THEN json_type(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) END <> 'OBJECT' THEN 'not_object' END AS reason
FROM landed_lines
"""


def split_malformed_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed line and keep the rejected ones in a quarantine
    table with path and line_no."""
    classified = bronze.classify_lines(_landed(spark, root)).select("path", "line_no", "status", "reason")
    folder = run_folder(spark, "bronze")
    path = write_version(classified, folder, "landed_lines_classified")
    write_version(spark.read.parquet(path).where(F.col("status") == "rejected"), folder, "quarantine")
    return spark.read.parquet(path)


LOAD_REPORT_SQL = f"""
SELECT path, regexp_extract(path, '(?:^|/)(?:table=)?([^/]+)/dt=[^/]*/[^/]*$', 1) AS "table",
       count(*) AS lines, count(*) FILTER (WHERE {_LINE_OK}) AS loaded,
       count(*) - count(*) FILTER (WHERE {_LINE_OK}) AS rejected
FROM landed_lines GROUP BY path
"""


def load_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines seen, records loaded and lines rejected."""
    return bronze.load_report(_landed(spark, root))


def _bronze_records(lines: DataFrame) -> DataFrame:
    good, _ = bronze.split_malformed(lines)
    return bronze.bronze_day(
        good.select(
            bronze.table_from_path("path").alias("table"),
            "line",
            F.try_variant_get("_rec", "$.ingested_at", "string").alias("ingested_at"),
        )
    )


WRITE_BRONZE_SQL = f"""
SELECT regexp_extract(path, '(?:^|/)(?:table=)?([^/]+)/dt=[^/]*/[^/]*$', 1) AS "table",
       strftime(timezone('UTC', TRY_CAST(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')->>'ingested_at' AS TIMESTAMPTZ)), '%Y-%m-%d') AS dt,
       count(*) AS records
FROM landed_lines WHERE {_LINE_OK} GROUP BY 1, 2
"""


def write_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the valid records as JSON lines by table and UTC day; return the
    written files read back, counted per table and day."""
    out = run_folder(spark, "bronze")
    bronze.write_lines(_bronze_records(_landed(spark, root)), out, max_records=None)
    files = bronze.written_files(spark, out)
    return files.groupBy("table", "dt").agg(F.sum("records").cast("bigint").alias("records"))


def write_bounded_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the valid records with at most 500 records per file."""
    out = run_folder(spark, "bronze")
    bronze.write_lines(_bronze_records(_landed(spark, root)), out, max_records=bronze.RECORD_CAP)
    files = bronze.written_files(spark, out)
    return files.groupBy("table", "dt").agg(
        F.sum("records").cast("bigint").alias("records"), F.max("records").cast("bigint").alias("max_file_records")
    )


# ---------------------------------------------------------------- round trip

BRONZE_ROUND_TRIP_SQL = """
SELECT account_id, customer_id, account_type, account_status, CAST(balance AS DOUBLE) AS balance, currency
FROM account_rows
"""


def bronze_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """account_rows -> snapshot events -> broker messages -> bronze files ->
    raw rows -> staging, returning the table rebuilt."""
    rows = read_table(spark, root, "account_rows")
    events = capture.snapshot_to_changes(rows, "account_id", SNAPSHOT_TS_MS)
    msgs = messages.encode_change_messages(events, ACCOUNTS.name, ACCOUNTS.key).select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
    )
    records = messages.to_bronze_records(msgs).withColumn("ingested_at", F.lit("2026-01-31T00:00:00+00:00"))
    lines = bronze.bronze_day(records).select(
        F.col("table_name").alias("table"), "dt",
        bronze.bronze_line(
            F.col("op"), F.col("after"), F.col("before"), F.col("source_ts_ms"), F.col("ingested_at"),
            seq=F.col("offset"),
        ).alias("line"),
    )
    out = run_folder(spark, "bronze")
    bronze.write_lines(lines, out)
    raw = bronze.records_from_lines(bronze.read_landed_lines(spark, out))
    staged = stg_accounts(raw)
    return staged.select("account_id", "customer_id", "account_type", "account_status", "balance", "currency")


BRONZE_FILE_LAG_SQL = f"""
WITH r AS (SELECT path, TRY_CAST(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')->>'ingested_at' AS TIMESTAMPTZ) AS t
           FROM landed_lines WHERE {_LINE_OK})
SELECT path, regexp_extract(path, '(?:^|/)(?:table=)?([^/]+)/dt=[^/]*/[^/]*$', 1) AS "table", count(*) AS records,
       CAST(timezone('UTC', min(t)) AS TIMESTAMP) AS first_landed, CAST(timezone('UTC', max(t)) AS TIMESTAMP) AS last_landed,
       CAST((epoch_us(max(t)) - epoch_us(min(t))) // 1000 AS BIGINT) AS span_ms
FROM r GROUP BY path
"""


def bronze_file_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: its table, records, the landing times of its first and
    last record (UTC) and the span between them in whole milliseconds, which
    shows how long records wait in the landing buffer before a file is
    flushed."""
    good, _ = bronze.split_malformed(_landed(spark, root))
    recs = good.select(
        "path", F.try_variant_get("_rec", "$.ingested_at", "string").alias("_at")
    ).withColumn("_us", F.unix_micros(F.col("_at").try_cast("timestamp")))
    per_file = recs.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.min("_us").alias("_first"), F.max("_us").alias("_last")
    )
    return per_file.select(
        "path",
        bronze.table_from_path("path").alias("table"),
        "records",
        epoch_us_to_timestamp("_first").alias("first_landed"),
        epoch_us_to_timestamp("_last").alias("last_landed"),
        F.floor((F.col("_last") - F.col("_first")) / 1000).cast("bigint").alias("span_ms"),
    )
