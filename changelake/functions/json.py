"""JSON row images.

Images arrive as JSON text.  They are parsed once into a ``VARIANT`` and typed
fields are taken by path, which is exact for 64-bit ids, keeps numbers that
arrive as text, and is case-sensitive on field names.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Stands after a text to show that the text was one whole JSON value.
_END = "end-of-value-7c1f"


def parse_variant(c: Column | str) -> Column:
    """JSON text to a VARIANT; null if it does not begin with a JSON value.

    An object may repeat a key, as JSON allows; the last value counts.  Spark
    refuses such objects unless the session accepts them, so every parser here
    goes through this function."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_col(c))


def listed_json(c: Column | str) -> Column:
    """A text as the first element of a parsed list, for ``whole_json``."""
    return parse_variant(F.concat(F.lit("["), _col(c), F.lit(f',"{_END}"]')))


def whole_json(listed: Column | str) -> Column:
    """The VARIANT of a text from ``listed_json``; null unless the whole text is
    one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    element of a list: whatever else it holds then stands before the mark."""
    listed = _col(listed)
    whole = (F.try_variant_get(listed, "$[1]", "string") == _END) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def parse_json_text(c: Column | str) -> Column:
    """JSON text to a VARIANT; null unless the whole text is one JSON value."""
    return whole_json(listed_json(c))


def parse_image(c: Column | str) -> Column:
    """JSON text to a VARIANT; null or unparseable text gives null."""
    return parse_variant(c)


def image_field(image: Column | str, name: str, data_type: str) -> Column:
    """Typed field of a parsed image; absent fields and JSON nulls give null."""
    return F.try_variant_get(_col(image), f"$.{name}", data_type)


def image_key(after: Column | str, before: Column | str, key: str) -> Column:
    """Row key from the after image, or from the before image when after is null."""
    return F.when(_col(after).isNull(), image_field(before, key, "bigint")).otherwise(
        image_field(after, key, "bigint")
    )


def canonical_json(c: Column | str) -> Column:
    """Canonical text of a JSON value (object keys sorted, numbers normalised),
    so images can be compared and grouped as JSON values rather than as text."""
    return F.to_json(parse_variant(c))
