"""Type-2 history and point-in-time lookups.

scd2_init / scd2_apply sample current state into versions with
``[valid_from, valid_to)`` intervals.  next_change_time and as_of_join work
on full change histories.  Both split a key's timeline into time buckets
first, so one very active key is spread over many tasks instead of being
sorted whole in one, and neither ever pairs every row of a key with every
other row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.sources.tables import BUCKET, key_range_bucket, touched_partitions, write_partitions


def scd2_init(current: DataFrame, updated_at: str) -> DataFrame:
    """First run: one open version per row, valid from its update time."""
    return current.withColumn("valid_from", F.col(updated_at)).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz")
    )


def scd2_apply(history: DataFrame, current: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Later run, by the timestamp rule.

    A new key opens a version.  A key whose ``updated_at`` is later than its
    open version's valid_from closes that version at ``updated_at`` and opens
    a new one, even if no attribute changed.  Equal, earlier or null times
    change nothing, so applying the same state twice is a no-op.  Keys absent
    from ``current`` stay open.  One full outer join of the open versions with
    ``current`` emits one or two rows per key.
    """
    cols = history.columns
    attrs = [c for c in cols if c not in ("valid_from", "valid_to")]
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    c = current.select(*[F.col(a).alias(f"_c_{a}") for a in attrs])
    j = o.join(c, o[f"_o_{key}"].eqNullSafe(c[f"_c_{key}"]), "full_outer")

    has_o = F.col(f"_o_{key}").isNotNull() | F.col("_o_valid_from").isNotNull()
    has_c = F.col(f"_c_{updated_at}").isNotNull() | F.col(f"_c_{key}").isNotNull()
    newer = has_c & F.col(f"_c_{updated_at}").isNotNull() & (
        ~has_o | (F.col(f"_c_{updated_at}") > F.col("_o_valid_from"))
    )

    def old_version(valid_to: Column) -> Column:
        return F.struct(*[F.col(f"_o_{a}").alias(a) for a in attrs], F.col("_o_valid_from").alias("valid_from"),
                        valid_to.cast("timestamp_ntz").alias("valid_to"))

    new_version = F.struct(*[F.col(f"_c_{a}").alias(a) for a in attrs],
                           F.col(f"_c_{updated_at}").alias("valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    emitted = F.array(
        F.when(has_o & ~newer, old_version(F.col("_o_valid_to"))),
        F.when(has_o & newer, old_version(F.col(f"_c_{updated_at}"))),
        F.when(newer, new_version),
    )
    versions = j.select(F.inline(F.filter(emitted, lambda x: x.isNotNull())))
    return closed.unionByName(versions.select(*cols))


def next_change_time(
    events: DataFrame,
    key: str,
    time_ms: str,
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """Add ``next_ms``: the time of the key's next event (null for the last).

    ``events`` must hold one row per (key, time).  The lead is taken within
    (key, time bucket); the last event of a bucket takes the first time of
    the key's next non-empty bucket, found on the per-bucket summary, which
    has at most one row per key and bucket.
    """
    b = F.floor(F.col(time_ms) / F.lit(bucket_ms)).cast("bigint")
    e = events.withColumn("_bucket", b)
    within = e.withColumn(
        "_next", F.lead(time_ms).over(Window.partitionBy(key, "_bucket").orderBy(time_ms))
    )
    firsts = e.groupBy(key, "_bucket").agg(F.min(time_ms).alias("_first"))
    following = firsts.withColumn(
        "_next_bucket_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_next_bucket_first")
    joined = within.join(
        following,
        (within[key].eqNullSafe(following[key])) & (within["_bucket"] == following["_bucket"]),
        "left",
    ).drop(following[key]).drop(following["_bucket"])
    return joined.withColumn("next_ms", F.coalesce("_next", "_next_bucket_first")).drop(
        "_next", "_next_bucket_first", "_bucket"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_us: str,
    right_us: str,
    right_value: str,
    bucket_us: int = 3_600_000_000,
) -> DataFrame:
    """For each left row, the ``right_value`` of the right row of the same key
    with the greatest ``right_us`` at or before ``left_us`` (null when there is
    none, or when the key or ``left_us`` is null: null keys match nothing, as
    in an equi-join).  Times are epoch microseconds.

    Left and right rows are merged into one time-ordered stream per (key,
    bucket) and the match is the last right value seen.  A right row from an
    earlier bucket reaches a bucket through a carry-in row taken from the
    per-bucket summary.  No pairs are formed.
    """
    def bucket(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(bucket_us)).cast("bigint")

    matchable = F.col(left_us).isNotNull() & F.col(key).isNotNull()
    lt = left.where(matchable).withColumn("_b", bucket(left_us))
    no_time = left.where(~matchable).withColumn("_match", F.lit(None).cast(right.schema[right_value].dataType))

    r = right.where(F.col(right_us).isNotNull() & F.col(key).isNotNull()).withColumn("_b", bucket(right_us))
    need = lt.select(key, "_b").distinct()

    # Last right value per (key, bucket), then the carry-in for each needed bucket.
    last_in_bucket = r.groupBy(key, "_b").agg(F.max_by(right_value, right_us).alias("_v"))
    marks = need.withColumn("_v", F.lit(None).cast(right.schema[right_value].dataType)).withColumn("_is_need", F.lit(1))
    summary = last_in_bucket.withColumn("_is_need", F.lit(0)).unionByName(marks)
    w = Window.partitionBy(key).orderBy("_b", F.col("_is_need").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = (
        summary.withColumn("_carry", F.last("_v", ignorenulls=True).over(w))
        .where(F.col("_is_need") == 1)
        .select(key, "_b", "_carry")
    )

    vtype = right.schema[right_value].dataType
    lcols = left.columns
    stream_left = lt.select(
        *[F.col(c) for c in lcols], "_b", F.col(left_us).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(vtype).alias("_v"),
    )
    stream_right = r.join(need, [key, "_b"], "left_semi").select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key) for c in lcols],
        "_b", F.col(right_us).alias("_t"), F.lit(0).alias("_kind"), F.col(right_value).alias("_v"),
    )
    stream_carry = carry.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key) for c in lcols],
        "_b", F.lit(None).cast("bigint").alias("_t"), F.lit(-1).alias("_kind"), F.col("_carry").alias("_v"),
    )
    stream = stream_left.unionByName(stream_right).unionByName(stream_carry)
    w2 = Window.partitionBy(key, "_b").orderBy(F.col("_t").asc_nulls_first(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        stream.withColumn("_match", F.last("_v", ignorenulls=True).over(w2))
        .where(F.col("_kind") == 1)
        .select(*lcols, "_match")
    )
    return matched.unionByName(no_time.drop("_b"))


def versions_from_log(events: DataFrame, key: str, time_ms: str, value_cols: Sequence[str]) -> DataFrame:
    """Every version of every key from a full change log.

    ``events`` holds one row per (key, time) with ``is_delete``.  Each
    non-delete event starts a version valid until the key's next event of
    any kind; deletes start none.
    """
    with_next = next_change_time(events, key, time_ms)
    return with_next.where(~F.col("is_delete")).select(key, time_ms, "next_ms", *value_cols)


def scd2_apply_partitioned(
    spark: SparkSession,
    name: str,
    current: DataFrame,
    key: str,
    updated_at: str,
    width: int,
    folder: str,
) -> DataFrame:
    """scd2_init / scd2_apply on the key-range partitioned history table
    ``name``.  Keys that open or close a version are found by comparing
    ``current`` with the open versions (key and valid_from only) of the key
    ranges it holds; only ranges with such keys are re-applied and rewritten.
    ``current`` may leave out keys without a change, and is computed once, into
    a folder of its own."""
    batch = f"{folder.rstrip('/')}/{name}/batch-{uuid.uuid4().hex}"
    current.withColumn(BUCKET, key_range_bucket(key, width)).write.parquet(batch)
    cur = spark.read.parquet(batch)
    if not spark.catalog.tableExists(name):
        return write_partitions(spark, name, scd2_init(cur, updated_at), folder, sort_by=key)
    history = spark.table(name)
    held = touched_partitions(cur)
    open_from = history.where(F.col(BUCKET).isin(held) & F.col("valid_to").isNull()).select(
        F.col(key).alias("_k"), F.col("valid_from").alias("_open_from")
    )
    changing = cur.join(open_from, cur[key].eqNullSafe(open_from["_k"]), "left").where(
        F.col(updated_at).isNotNull()
        & (F.col("_open_from").isNull() | (F.col(updated_at) > F.col("_open_from")))
    )
    touched = touched_partitions(changing)
    if not touched:
        return history
    part = history.where(F.col(BUCKET).isin(touched))
    applied = scd2_apply(part.select(*history.columns), cur.where(F.col(BUCKET).isin(touched)), key, updated_at)
    return write_partitions(spark, name, applied.select(*history.columns), folder, sort_by=key)
