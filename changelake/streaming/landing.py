"""Continuous landing: broker change messages to bronze JSON-lines files.

One source feeds two file sinks, each with its own checkpoint and commit
log, so both are exactly-once: bronze records partitioned by table and UTC
landing day (with a cap on the records of a file), and a quarantine of values that
cannot become records.  Tombstones are dropped.  The whole path is narrow:
no shuffle, one task per source partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions import epoch_us_to_timestamp, parse_image
from changelake.sources import messages
from changelake.sources.bronze import RECORD_CAP, bronze_line


@dataclass
class LandingPaths:
    bronze: str
    quarantine: str
    checkpoints: str


def landing_stamps(df: DataFrame) -> DataFrame:
    """Add ``ingested_at`` (ISO-8601 UTC text of the landing time) and ``dt``
    (its UTC day), independent of the session time zone."""
    utc = epoch_us_to_timestamp(F.unix_micros(F.current_timestamp()))
    return df.withColumn("_utc", utc).withColumn(
        "ingested_at", F.concat(F.date_format("_utc", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    ).withColumn("dt", F.col("_utc").cast("date").cast("string")).drop("_utc")


def bronze_records(stream: DataFrame) -> DataFrame:
    """Kept messages as bronze lines (``value``) with ``table`` and ``dt``.
    A line holds op, after, before (as sent), source_ts_ms, ingested_at, and
    the message's partition and offset as ``seq``."""
    recs = landing_stamps(messages.to_bronze_records(stream))
    line = bronze_line(
        F.col("op"), F.col("after"), F.col("before"), F.col("source_ts_ms"), F.col("ingested_at"),
        seq=F.col("offset"), partition=F.col("partition"),
    )
    return recs.select(line.alias("value"), F.col("table_name").alias("table"), "dt")


def quarantined(stream: DataFrame) -> DataFrame:
    """Messages that are not tombstones and cannot land, with the reason."""
    c = messages.classify_messages(stream).where(F.col("outcome") == "malformed")
    reason = F.when(F.col("status") == "malformed", "invalid_json").when(
        F.col("json_type") != "object", "not_object"
    ).otherwise("payload_not_object")
    return c.select("topic", "partition", "offset", reason.alias("reason"), F.col("value").cast("string").alias("value"))


def land_changes(
    stream: DataFrame,
    paths: LandingPaths,
    available_now: bool = True,
    processing_time: str | None = None,
    max_records: int = RECORD_CAP,
) -> list[StreamingQuery]:
    """Start the landing queries; they resume from ``paths.checkpoints``.  A
    bronze file holds at most ``max_records`` records."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")

    bronze_q = trig(
        bronze_records(stream)
        .writeStream.format("text")
        .option("maxRecordsPerFile", max_records)
        .option("checkpointLocation", f"{paths.checkpoints}/bronze")
        .partitionBy("table", "dt")
        .outputMode("append")
    ).start(paths.bronze)
    quarantine_q = trig(
        quarantined(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
        .outputMode("append")
    ).start(paths.quarantine)
    return [bronze_q, quarantine_q]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every landing query has stopped."""
    for q in queries:
        q.awaitTermination()


def read_landed(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Bronze records read back through the sink's commit log: table,
    partition, seq, op, after, before (JSON text), source_ts_ms."""
    lines = spark.read.text(bronze_root).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/table=([^/]+)/dt=", 1).alias("table"),
        "value",
        parse_image("value").alias("_r"),
    )

    def text(name: str):
        return F.get_json_object("value", f"$.{name}")

    return lines.select(
        "table",
        F.try_variant_get("_r", "$.partition", "int").alias("partition"),
        F.try_variant_get("_r", "$.seq", "bigint").alias("seq"),
        F.try_variant_get("_r", "$.op", "string").alias("op"),
        text("after").alias("after"),
        text("before").alias("before"),
        F.try_variant_get("_r", "$.source_ts_ms", "bigint").alias("source_ts_ms"),
    )


def quarantine_counts(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Quarantined messages per topic and reason."""
    schema = "topic string, partition int, offset bigint, reason string, value string"
    return spark.read.schema(schema).parquet(quarantine_root).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
