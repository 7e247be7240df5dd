"""Typed columns from JSON row images."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changelake.functions import epoch_us_to_timestamp, image_field, parse_image


def flatten_image(raw: DataFrame, fields: list[tuple[str, str]], image: str = "after") -> DataFrame:
    """Typed columns from a JSON row image by a fixed (name, type) list.
    Type 'epoch_us' reads epoch microseconds as a zoneless timestamp."""
    img = parse_image(image)
    cols = []
    for name, dtype in fields:
        if dtype == "epoch_us":
            cols.append(epoch_us_to_timestamp(image_field("_img", name, "bigint")).alias(name))
        else:
            cols.append(image_field("_img", name, dtype).alias(name))
    return raw.withColumn("_img", img).select("seq", *cols)
