"""Scalar helpers on hand-picked edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changelake.functions import (
    epoch_ms_to_timestamp,
    full_name,
    image_field,
    image_key,
    landing_day,
    landing_time,
    parse_image,
    parse_wire_timestamp,
    strip_whitespace,
)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).collect()[0].out


def test_wire_timestamps(spark):
    cases = {
        "1767225600123456": dt.datetime(2026, 1, 1, 0, 0, 0, 123456),
        "2026-02-03 10:11:12.123456": dt.datetime(2026, 2, 3, 10, 11, 12, 123456),
        "2026-02-03T10:11:12": dt.datetime(2026, 2, 3, 10, 11, 12),
        "2026-02-03 10:11:12.1234567": None,
        "2026-02-03": None,
        "12ab": None,
        " 123": None,
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, parse_wire_timestamp(F.col("v")), text) == want, text


def test_epoch_millis_keep_the_fraction(spark):
    assert one(spark, epoch_ms_to_timestamp(F.col("v")), 1769817600390, "v bigint") == dt.datetime(
        2026, 1, 31, 0, 0, 0, 390000
    )
    assert one(spark, epoch_ms_to_timestamp(F.col("v")), None, "v bigint") is None


def test_landing_stamp_in_utc(spark):
    text = "2026-01-31T23:30:00.5+05:00"
    assert one(spark, landing_time(F.col("v")), text) == dt.datetime(2026, 1, 31, 18, 30, 0, 500000)
    assert one(spark, landing_day(F.col("v")), "2026-01-31T23:30:00+00:00") == "2026-01-31"
    assert one(spark, landing_day(F.col("v")), "2026-02-01T01:00:00+02:00") == "2026-01-31"


def test_full_name_keeps_padding_and_nulls(spark):
    df = spark.createDataFrame([(" Ana ", "Lee"), ("Ana", None), (None, "Lee")], "a string, b string")
    assert [r.n for r in df.select(full_name("a", "b").alias("n")).collect()] == [" Ana  Lee", None, None]


def test_image_fields_exact_and_case_sensitive(spark):
    # Made-up row images for the test.
    img = '{"transaction_id":3000000000,"Status":"X","status":"PENDING","amount":1.7,"id_text":"42"}'
    v = parse_image(F.col("v"))
    assert one(spark, image_field(v, "transaction_id", "bigint"), img) == 3000000000
    assert one(spark, image_field(v, "status", "string"), img) == "PENDING"
    assert one(spark, image_field(v, "missing", "string"), img) is None
    assert one(spark, image_field(v, "id_text", "bigint"), img) == 42
    assert one(spark, image_field(v, "amount", "double"), img) == 1.7


def test_key_falls_back_to_before_only_without_after(spark):
    df = spark.createDataFrame(
        [('{"k":1}', '{"k":2}'), (None, '{"k":3}'), ('{"x":1}', '{"k":4}')], "a string, b string"
    )
    got = [r.k for r in df.select(image_key(parse_image("a"), parse_image("b"), "k").alias("k")).collect()]
    assert got == [1, 3, None]


def test_strip_whitespace(spark):
    assert one(spark, strip_whitespace(F.col("v")), "\t {} \r\n") == "{}"
