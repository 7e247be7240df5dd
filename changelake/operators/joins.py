"""Joins and merges: enrichment, upserts and the high-water mark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.time import timestamp_to_epoch_ms
from changelake.sources.tables import BUCKET, key_range_bucket, touched_partitions, write_partitions


def enrich_left(facts: DataFrame, dim: DataFrame, on: str, columns: Sequence[str]) -> DataFrame:
    """Left equi-join adding ``columns`` of ``dim`` to every fact row; facts
    without a match get nulls.  The dimension side is reduced to the key and
    the requested columns before the join.  No broadcast is forced: AQE
    broadcasts it when its measured size is small and otherwise runs a
    sort-merge join whose skewed fact partitions it splits."""
    right = dim.select(on, *columns)
    return facts.join(right, on, "left").select(*facts.columns, *columns)


# The mark of a table without any time.
EARLIEST = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame, column: str, floor: str = EARLIEST) -> Column:
    """Scalar subquery: the largest non-null ``column`` of ``target``, or
    ``floor`` when there is none.  Evaluated once, with partial aggregation."""
    mark = target.agg(
        F.coalesce(F.max(column), F.lit(floor).cast("timestamp_ntz")).alias("mark")
    )
    return mark.scalar()


def high_water_mark_ms(target: DataFrame, column: str, lookback_ms: int | None = None) -> Column:
    """:func:`high_water_mark` less ``lookback_ms`` in epoch milliseconds: one
    value, so that a filter of stored change times by it reaches the scan."""
    mark = F.coalesce(F.max(column), F.lit(EARLIEST).cast("timestamp_ntz"))
    return target.agg((timestamp_to_epoch_ms(mark) - F.lit(lookback_ms or 0)).alias("mark")).scalar()


def filter_after_mark(df: DataFrame, column: str, mark: Column) -> DataFrame:
    """Rows whose ``column`` is strictly later than ``mark``; null times never
    pass."""
    return df.where(F.col(column) > mark)


class RepeatedKeys(ValueError):
    """A merge source holds more than one row for a key."""


def repeated_keys(source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Non-null keys that ``source`` holds more than once, with their count."""
    keys = [key] if isinstance(key, str) else list(key)
    return source.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")


def require_unique_keys(source: DataFrame, key: str | Sequence[str]) -> None:
    """Raise :class:`RepeatedKeys` unless ``source`` has one row per key."""
    found = repeated_keys(source, key).limit(5).collect()
    if found:
        raise RepeatedKeys(f"the merge source repeats keys, among them {[tuple(r)[:-1] for r in found]}; nothing was merged")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
    version: Sequence[Column] | None = None,
    equal_replaces: bool = False,
) -> DataFrame:
    """Upsert by key: source rows replace matched target rows, new keys are
    inserted, nothing is deleted.

    Without ``version`` every matched row is replaced.  With ``version`` (sort
    expressions, newest first) the newer of the stored and incoming row wins,
    so applying the same batch twice changes nothing; of equal versions the
    stored row stays unless ``equal_replaces``.  A ``source`` that repeats a
    key is refused with :class:`RepeatedKeys`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = target.columns
    require_unique_keys(source, keys)
    if version is None:
        src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = [target[k].eqNullSafe(src_keys[f"_k_{k}"]) for k in keys]
        kept = target.join(src_keys, cond, "left_anti")
        return kept.unionByName(source.select(*cols))
    both = target.withColumn("_side", F.lit(0)).unionByName(
        source.select(*cols).withColumn("_side", F.lit(1))
    )
    w = Window.partitionBy(*keys).orderBy(*version, F.col("_side").desc() if equal_replaces else F.col("_side"))
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_side")


def upsert_partitioned(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    key: str | Sequence[str],
    width: int,
    folder: str,
    version: Sequence[Column] | None = None,
    equal_replaces: bool = False,
) -> DataFrame:
    """Upsert ``source`` (one row per key) into the key-range partitioned
    table ``name``: only the partitions the batch touches are read, merged
    and rewritten, so the cost follows the batch, not the table.  The batch is
    computed once, into a folder of its own.  Of several key columns the first
    gives the range."""
    first = key if isinstance(key, str) else key[0]
    batch = f"{folder.rstrip('/')}/{name}/batch-{uuid.uuid4().hex}"
    source.withColumn(BUCKET, key_range_bucket(first, width)).write.parquet(batch)
    src = spark.read.parquet(batch)
    if not spark.catalog.tableExists(name):
        require_unique_keys(src, key)
        return write_partitions(spark, name, src, folder, sort_by=first)
    touched = touched_partitions(src)
    if not touched:
        return spark.table(name)
    target = spark.table(name).where(F.col(BUCKET).isin(touched))
    merged = merge_upsert(target.select(*src.columns), src.select(*src.columns), key, version, equal_replaces)
    return write_partitions(spark, name, merged, folder, sort_by=first)
