"""Change capture from table reads: snapshot events and table diffs.

Row images are JSON objects of every column: text as given, nulls as JSON
null, money as a JSON number, dates as days and timestamps as microseconds
since 1970-01-01.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions import timestamp_to_epoch_us

KEEP_NULLS = {"ignoreNullFields": "false"}


def _wire(df: DataFrame, name: str, money_as_double: bool) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_to_epoch_us(c).alias(name)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).alias(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).alias(name)
    if isinstance(dtype, T.DecimalType) and money_as_double:
        return c.cast("double").alias(name)
    return c


def row_image(df: DataFrame, columns: Sequence[str] | None = None, money_as_double: bool = True) -> Column:
    """JSON text of each row as it travels in change events."""
    cols = list(columns or df.columns)
    return F.to_json(F.struct(*[_wire(df, c, money_as_double) for c in cols]), KEEP_NULLS)


def snapshot_to_changes(df: DataFrame, key: str, ts_ms: int) -> DataFrame:
    """One snapshot event (op 'r', no before image) per existing row."""
    return df.select(
        F.col(key),
        F.lit("r").alias("op"),
        row_image(df).alias("after"),
        F.lit(None).cast("string").alias("before"),
        F.lit(ts_ms).cast("bigint").alias("source_ts_ms"),
    )


def diff_to_changes(old: DataFrame, new: DataFrame, key: str, ts_ms: int) -> DataFrame:
    """Insert, update and delete events with full images from two versions of
    a table, compared by key with null-safe equality on every column.
    Unchanged rows emit nothing.  One full outer join on the key."""
    cols = old.columns
    o = old.select(*cols, row_image(old, money_as_double=False).alias("_img")).select(
        *[F.col(c).alias(f"_o_{c}") for c in cols], F.col("_img").alias("_o_img")
    )
    n = new.select(*cols, row_image(new, money_as_double=False).alias("_img")).select(
        *[F.col(c).alias(f"_n_{c}") for c in cols], F.col("_img").alias("_n_img")
    )
    j = o.join(n, o[f"_o_{key}"] == n[f"_n_{key}"], "full_outer")
    in_old = F.col(f"_o_{key}").isNotNull()
    in_new = F.col(f"_n_{key}").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    op = F.when(in_new & ~in_old, "c").when(in_old & ~in_new, "d").when(~same, "u")
    return (
        j.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select(
            F.coalesce(f"_n_{key}", f"_o_{key}").alias(key),
            "op",
            F.when(F.col("op") != "c", F.col("_o_img")).alias("before"),
            F.when(F.col("op") != "d", F.col("_n_img")).alias("after"),
            F.lit(ts_ms).cast("bigint").alias("source_ts_ms"),
        )
    )
