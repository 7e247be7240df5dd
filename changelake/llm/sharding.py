"""Shard documents by jump consistent hashing.

A key and the number of shards decide the shard, without a table of the ring.
With one more shard, the keys that move all move into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each unsigned 64-bit key.

    A key's own random sequence says at which numbers of shards it would move;
    the last such jump below ``shards`` is where it stays."""
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: str, shards: int) -> Column:
    """The shard of a row by its key; null keys share one shard."""

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return of(F.xxhash64(key))


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text", part_rows: int = 10_000) -> DataFrame:
    """Write ``docs`` to ``folder``, one sub-folder for each shard, and return
    the written rows with ``shard``, ``slot`` (0, 1, 2 ... within the shard)
    and ``grown_shard``, the shard after one more is added.

    Slots are dealt out in parts of about ``part_rows`` rows, each numbered on
    its own from the sum of the parts before it, so no task sees a whole shard.
    Repeated rows each get a slot; no rows give no shard."""
    parts = docs.count() // (part_rows * shards) + 1
    part = F.pmod(F.xxhash64(key, text, F.lit("part")), F.lit(parts)).cast("int")
    # The input row travels as one struct, so its columns cannot clash.
    placed = docs.select(F.struct("*").alias("row"), shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"), part.alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "part").count()
    first = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # Joined before they are numbered, the rows are shuffled once for both.
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.col("row")[key]))
    slot = (F.col("first") + within - 1).cast("long").alias("slot")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "grown_shard", "slot")]
    out = placed.join(first, ["shard", "part"]).select(*kept, "shard", "grown_shard", slot)
    out.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(out.schema).parquet(folder)
