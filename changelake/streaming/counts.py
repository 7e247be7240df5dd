"""Streaming count of change events per table, hour of change time and op.

Copies (equal table and seq) count once however far apart they arrive: each
group keeps the load positions it has seen, as short offsets into ranges of
32,768 positions.  The state grows with the events, however far apart their
positions lie.  No event is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions import epoch_ms_to_timestamp

HOUR_MS = 3_600_000


def seen_positions(events: DataFrame) -> DataFrame:
    """The streaming part: ``events`` (table_name, seq, op, source_ts_ms) as
    sets of seq per table, hour, op and range of positions."""
    kept = events.where(F.col("op").isNotNull() & F.col("source_ts_ms").isNotNull())
    hour = epoch_ms_to_timestamp(F.floor(F.col("source_ts_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS))
    return kept.groupBy("table_name", hour.alias("window_start"), "op", F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.collect_set(F.bitmap_bit_position("seq").cast("short")).alias("seen")
    )


def hourly_change_counts(seen: DataFrame) -> DataFrame:
    """Events per table, hour and op from the sets of positions."""
    return seen.groupBy("table_name", "window_start", "op").agg(F.sum(F.size("seen")).alias("events"))
