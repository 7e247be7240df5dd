"""Time conversions that do not depend on the session time zone.

Change times arrive as epoch milliseconds, row-image timestamps as epoch
microseconds, and landing times as ISO-8601 text with an offset.  Casting an
epoch through ``timestamp_millis`` and then to ``timestamp_ntz`` shifts with
the session zone, so every conversion here adds an offset to the zoneless
epoch instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz")

_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a zoneless timestamp, fraction kept; null stays null."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch())


def epoch_us_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds to a zoneless timestamp."""
    return F.timestamp_add("MICROSECOND", _col(c), _epoch())


def timestamp_to_epoch_us(c: Column | str) -> Column:
    """Zoneless timestamp to epoch microseconds (inverse of epoch_us_to_timestamp)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(c))


def timestamp_to_epoch_ms(c: Column | str) -> Column:
    """Zoneless timestamp to epoch milliseconds, truncated."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(c))


def parse_wire_timestamp(c: Column | str) -> Column:
    """Parse a transaction time sent as epoch microseconds or as text.

    A value of only digits is microseconds after 1970-01-01 00:00:00.  Text of
    the form ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (space or ``T``) is that local
    date-time.  Anything else is null.
    """
    s = _col(c)
    digits = s.rlike(r"^[0-9]+$")
    iso = s.rlike(_ISO_LOCAL)
    return (
        F.when(digits, epoch_us_to_timestamp(s.try_cast("bigint")))
        .when(iso, s.try_cast("timestamp_ntz"))
    )


def wire_timestamp(value: Column | str) -> Column:
    """A transaction time in a parsed image: any JSON number is epoch
    microseconds (fractions cut off), text is parsed as above."""
    v = _col(value)
    kind = F.schema_of_variant(v)
    number = F.try_variant_get(v, "$", "decimal(38,6)").try_cast("bigint")
    text = F.try_variant_get(v, "$", "string")
    return F.when(kind == "STRING", parse_wire_timestamp(text)).when(kind != "BOOLEAN", epoch_us_to_timestamp(number))


def _instant(c: Column | str) -> Column:
    return _col(c).try_cast("timestamp")


def instant_ms(c: Column | str) -> Column:
    """Epoch milliseconds (truncated) of ISO-8601 text carrying an offset."""
    return F.floor(F.unix_micros(_instant(c)) / F.lit(1000)).cast("bigint")


def landing_time(c: Column | str) -> Column:
    """UTC wall-clock time of ISO-8601 landing text, zoneless, microseconds kept."""
    return epoch_us_to_timestamp(F.unix_micros(_instant(c)))


def landing_day(c: Column | str) -> Column:
    """UTC day (yyyy-MM-dd text) of ISO-8601 landing text: the bronze partition."""
    return landing_time(c).cast("date").cast("string")


def landing_stamp(c: Column | str) -> Column:
    """Both landing fields of ISO-8601 landing text: a struct of
    ``landed_at`` (UTC wall clock, zoneless) and ``dt`` (its day as text)."""
    return F.struct(landing_time(c).alias("landed_at"), landing_day(c).alias("dt"))


def landed_by(c: Column | str, cut_us: int) -> Column:
    """Landing text at or before the instant ``cut_us`` (epoch microseconds).
    A coarse text bound two days past the cut, which no offset can cross, is
    added so the Parquet scan can skip row groups by their statistics; the
    exact comparison decides."""
    bound = (_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=cut_us, days=2)).strftime("%Y-%m-%d")
    col = _col(c)
    return (col < F.lit(bound)) & (F.unix_micros(col.try_cast("timestamp")) <= F.lit(cut_us))


def landed_after(c: Column | str, cut_us: int) -> Column:
    """Landing text strictly after the instant ``cut_us``, with a coarse
    text bound two days before the cut for row-group skipping."""
    bound = (_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=cut_us, days=-2)).strftime("%Y-%m-%d")
    col = _col(c)
    return (col > F.lit(bound)) & (F.unix_micros(col.try_cast("timestamp")) > F.lit(cut_us))
