"""Scalar Column helpers.  All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from changelake.functions.json import (
    canonical_json,
    image_field,
    image_key,
    parse_image,
    parse_json_text,
)
from changelake.functions.text import full_name, strip_whitespace
from changelake.functions.time import (
    EPOCH_NTZ,
    epoch_ms_to_timestamp,
    epoch_us_to_timestamp,
    instant_ms,
    landed_after,
    landed_by,
    landing_day,
    landing_stamp,
    landing_time,
    parse_wire_timestamp,
    wire_timestamp,
    timestamp_to_epoch_ms,
    timestamp_to_epoch_us,
)

__all__ = [
    "EPOCH_NTZ",
    "canonical_json",
    "epoch_ms_to_timestamp",
    "epoch_us_to_timestamp",
    "full_name",
    "image_field",
    "image_key",
    "instant_ms",
    "landed_after",
    "landed_by",
    "landing_day",
    "landing_stamp",
    "landing_time",
    "parse_image",
    "parse_json_text",
    "parse_wire_timestamp",
    "wire_timestamp",
    "strip_whitespace",
    "timestamp_to_epoch_ms",
    "timestamp_to_epoch_us",
]
