"""Last write wins: the newest row per key.

``row_number() == 1`` over a key window plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key.  A key holding a large share of the
log is reduced on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_order(ts: str = "source_ts_ms", seq: str = "seq") -> list[Column]:
    """Newest first: largest change time, a null change time counting as the
    largest, then the largest load position."""
    return [F.col(ts).desc_nulls_first(), F.col(seq).desc_nulls_last()]


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep, per key, the row ranked first by ``order_by`` (default: change
    time descending with nulls first, then load position descending).

    A null key is a group of its own.  Rows that tie on every ordering column
    must be copies of each other for the result to be deterministic, which
    holds for change logs where equal load positions mean equal rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order_by) if order_by is not None else change_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
