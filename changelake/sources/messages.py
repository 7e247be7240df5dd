"""Broker change messages: decoding, tombstones, envelopes and routing.

A message has ``topic``, ``key`` and ``value`` (UTF-8 JSON bytes),
``partition`` and ``offset``.  The value is a change envelope (op, before,
after, ts_ms, ...), bare or wrapped as ``{"schema": ..., "payload": {...}}``.
Everything here is a narrow projection: one task per input partition and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions import parse_image, parse_json_text, strip_whitespace

MESSAGE_COLUMNS = ("topic", "partition", "offset")


def _text() -> Column:
    return F.col("value").cast("string")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` (empty, malformed or json), ``json_type`` (top-level type
    of json values) and ``_json`` (the parsed value)."""
    parsed = messages.withColumn("_json", parse_json_text(_text()))
    empty = F.col("value").isNull() | (F.length("value") == 0)
    status = F.when(empty, "empty").when(F.col("_json").isNull(), "malformed").otherwise("json")
    first = F.substring(strip_whitespace(_text()), 1, 1)
    json_type = (
        F.when(status != "json", None)
        .when(F.is_variant_null("_json"), "null")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return parsed.withColumn("status", status).withColumn("json_type", json_type)


def is_tombstone() -> Column:
    """Null value, zero bytes, or the JSON text null (white space ignored)."""
    return F.col("value").isNull() | (F.length("value") == 0) | (strip_whitespace(_text()) == "null")


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Messages that are not tombstones; malformed values and deletes stay."""
    return messages.where(~is_tombstone())


def route_by_topic(messages: DataFrame) -> DataFrame:
    """Add ``table_name``: the text after the last dot of the topic."""
    return messages.withColumn("table_name", F.substring_index("topic", ".", -1))


def unwrap_envelope(decoded: DataFrame) -> DataFrame:
    """For decoded JSON objects: ``wrapped`` (a payload key is present) and
    ``_env``, the payload object when wrapped, else the object itself.
    ``_env`` is null when the payload holds a non-object."""
    obj = decoded.where(F.col("json_type") == "object")
    payload = F.try_variant_get("_json", "$.payload", "variant")
    payload_is_object = F.try_variant_get(payload, "$", "map<string,variant>").isNotNull() & F.startswith(
        F.to_json(payload), F.lit("{")
    )
    env = F.when(payload.isNull(), F.col("_json")).when(payload_is_object, payload)
    return obj.withColumn("wrapped", payload.isNotNull()).withColumn("_env", env)


def envelope_text(name: str) -> Column:
    """JSON text of an envelope member exactly as sent (key order and number
    text kept); null when absent or JSON null.  Needs ``wrapped``."""
    return F.when(F.col("wrapped"), F.get_json_object(_text(), f"$.payload.{name}")).otherwise(
        F.get_json_object(_text(), f"$.{name}")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """One row per message with ``outcome``: tombstone, malformed or landed,
    and ``empty_object`` for ``{}`` values (which land with null fields)."""
    decoded = decode_messages(messages)
    payload = F.try_variant_get("_json", "$.payload", "variant")
    payload_ok = payload.isNull() | F.startswith(F.to_json(payload), F.lit("{"))
    outcome = (
        F.when(is_tombstone(), "tombstone")
        .when((F.col("status") != "json") | (F.col("json_type") != "object") | ~payload_ok, "malformed")
        .otherwise("landed")
    )
    empty_object = (F.col("json_type") == "object") & (F.to_json("_json") == "{}")
    return decoded.withColumn("outcome", outcome).withColumn("empty_object", empty_object & (outcome == "landed"))


def to_bronze_records(messages: DataFrame) -> DataFrame:
    """Messages that can land, projected to bronze fields: table_name, op,
    after, before (JSON text), source_ts_ms, with topic, partition and offset.
    Unknown fields inside images are kept."""
    env = unwrap_envelope(decode_messages(drop_tombstones(messages))).where(F.col("_env").isNotNull())
    return route_by_topic(env).select(
        "topic", "partition", "offset", "table_name",
        F.try_variant_get("_env", "$.op", "string").alias("op"),
        envelope_text("after").alias("after"),
        envelope_text("before").alias("before"),
        F.try_variant_get("_env", "$.ts_ms", "bigint").alias("source_ts_ms"),
    )


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, tombstones, malformed, empty objects (which
    land) and landed."""
    c = classify_messages(messages)
    return c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "tombstone").alias("tombstones"),
        F.count_if(F.col("outcome") == "malformed").alias("malformed"),
        F.count_if(F.col("empty_object")).alias("empty_objects"),
        F.count_if(F.col("outcome") == "landed").alias("landed"),
    )


def encode_change_messages(changes: DataFrame, table: str, key: str, prefix: str = "corebank.public") -> DataFrame:
    """Schemaless broker messages for change events: topic
    ``<prefix>.<table>``, key ``{"<key>": id}`` and value
    ``{"op", "before", "after", "ts_ms"}`` with nulls kept.  ``changes`` has
    op, before and after (JSON text) and source_ts_ms."""
    keep_nulls = {"ignoreNullFields": "false"}
    value = F.to_json(
        F.struct(
            F.col("op"),
            parse_image("before").alias("before"),
            parse_image("after").alias("after"),
            F.col("source_ts_ms").alias("ts_ms"),
        ),
        keep_nulls,
    )
    return changes.select(
        F.lit(f"{prefix}.{table}").alias("topic"),
        F.to_json(F.struct(F.col(key).alias(key))).alias("key"),
        value.alias("value"),
    )


def publish_messages(
    encoded: DataFrame,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish encoded messages (topic, key, value) to their topics: the Kafka
    sink when ``bootstrap_servers`` is given, else Parquet files below
    ``folder`` partitioned by topic, with the broker's binary key and value."""
    out = encoded.select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    if bootstrap_servers is not None:
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or folder")
    out.write.mode("append").partitionBy("topic").parquet(folder)
