"""Data checks and table contracts over whole tables.

A check returns the violating rows; no row means the check passes.  Row-level
rules are column expressions evaluated in one pass; uniqueness and
references use aggregations and joins that pre-aggregate on the map side, so
a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.workspace import run_folder


@dataclass(frozen=True)
class TableContract:
    """The rules a source table declares.

    key: primary-key column.  required: columns that may not be null.
    unique: other columns whose non-null values may occur once.
    enums: accepted values per column (compared exactly; null passes).
    max_chars: length limit in characters per text column.
    max_abs: numbers must have an absolute value strictly below the bound.
    references: column -> (parent table name, parent column).
    defaults: value filled when a column is omitted from an insert;
    the special value ``NOW`` stands for the insert time.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    enums: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_chars: Mapping[str, int] = field(default_factory=dict)
    max_abs: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)


NOW = "NOW"


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-null values of ``columns`` occurring more than once, with ``rows``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    return df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_not_null(df: DataFrame, column: str, ids: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is null, identified by ``ids``."""
    return df.where(F.col(column).isNull()).select(*ids)


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, ids: Sequence[str] = ()
) -> DataFrame:
    """Child rows with a non-null ``column`` matching no parent row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    rows = child.where(F.col(column).isNotNull())
    orphans = rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")
    return orphans.select(*ids, column) if ids else orphans


def count_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> Column:
    """Number of child rows with a non-null key absent from the parent, as a
    scalar.  Child keys are counted first, so each key crosses the shuffle
    once per map task however many rows share it."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    orphans = per_key.join(keys, per_key[column] == keys["_parent_key"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()


def check_accepted_values(
    df: DataFrame, table_name: str, id_column: str, enums: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row per row and column holding a non-null value outside its list:
    table_name, id, column_name, value."""
    parts = []
    for column, values in enums.items():
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        parts.append(
            bad.select(
                F.lit(table_name).alias("table_name"),
                F.col(id_column).alias("id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
            )
        )
    return _union_all(parts)


def bound_violations(contract: TableContract) -> dict[str, Column]:
    """Column -> condition that is true when the value breaks its bound."""
    out: dict[str, Column] = {}
    for column, limit in contract.max_chars.items():
        out[column] = F.char_length(F.col(column)) > limit
    for column, bound in contract.max_abs.items():
        out[column] = F.abs(F.col(column).cast("decimal(38,2)")) >= F.lit(bound).cast("decimal(38,2)")
    return out


def check_type_bounds(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per row and column over its declared bound: table_name, id,
    column_name.  Lengths count Unicode code points; nulls pass."""
    parts = []
    for column, broken in bound_violations(contract).items():
        if column not in df.columns:
            continue
        parts.append(
            df.where(broken).select(
                F.lit(contract.name).alias("table_name"),
                F.col(contract.key).cast("bigint").alias("id"),
                F.lit(column).alias("column_name"),
            )
        )
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_reasons(
    df: DataFrame, contract: TableContract, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Every row with ``reasons``: the sorted names of the rules it breaks.

    Reasons are ``<key>_duplicate``, ``<col>_null`` for required columns,
    ``<col>_missing_parent``, ``<col>_invalid`` (enumerations),
    ``<col>_too_long`` and ``<col>_out_of_range`` (bounds).
    """
    out = df
    checks: list[Column] = []
    dup_cols = [contract.key, *contract.unique]
    for column in dup_cols:
        counts = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias(f"_dup_{column}"))
            .where(F.col(f"_dup_{column}") > 1)
        )
        out = out.join(counts, column, "left")
        checks.append(F.when(F.col(f"_dup_{column}").isNotNull(), F.lit(f"{column}_duplicate")))
    for column in contract.required:
        checks.append(F.when(F.col(column).isNull(), F.lit(f"{column}_null")))
    for column, (parent_name, parent_column) in contract.references.items():
        keys = (
            parents[parent_name]
            .select(F.col(parent_column).alias(f"_ref_{column}"))
            .where(F.col(f"_ref_{column}").isNotNull())
            .distinct()
            .withColumn(f"_has_{column}", F.lit(True))
        )
        out = out.join(keys, out[column] == keys[f"_ref_{column}"], "left").drop(f"_ref_{column}")
        checks.append(
            F.when(
                F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                F.lit(f"{column}_missing_parent"),
            )
        )
    for column, values in contract.enums.items():
        checks.append(
            F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(values)), F.lit(f"{column}_invalid"))
        )
    for column, limit in contract.max_chars.items():
        checks.append(F.when(F.char_length(F.col(column)) > limit, F.lit(f"{column}_too_long")))
    for column, bound in contract.max_abs.items():
        checks.append(
            F.when(
                F.abs(F.col(column).cast("decimal(38,2)")) >= F.lit(bound).cast("decimal(38,2)"),
                F.lit(f"{column}_out_of_range"),
            )
        )
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return out.withColumn("reasons", reasons).select(*df.columns, "reasons")


def enforce_contract(
    df: DataFrame, contract: TableContract, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid rows, rejected rows with their reasons)."""
    checked = contract_reasons(df, contract, parents)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return valid, rejected


def apply_defaults(df: DataFrame, contract: TableContract, now: str) -> DataFrame:
    """Add the contract's default for each column omitted from ``df``; a
    column that is present keeps its values, nulls included.  ``now`` is the
    insert time used for ``NOW`` defaults (zoneless text)."""
    cols = []
    for column in contract.columns:
        if column in df.columns:
            cols.append(F.col(column))
        elif column in contract.defaults:
            value = contract.defaults[column]
            lit = F.lit(now).cast("timestamp_ntz") if value == NOW else F.lit(value)
            cols.append(lit.alias(column))
        else:
            raise ValueError(f"column {column} is omitted and has no default")
    return df.select(*cols)


def assign_ids(
    new_rows: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Number ``new_rows`` in ``order_by`` order with ids above the largest
    ``key`` of ``existing``: dense, unique and increasing.

    The rows are range-partitioned on the ordering (which must be unique) and
    sorted within partitions, so partitions hold consecutive runs.
    ``monotonically_increasing_id`` then encodes (partition, position); the
    per-partition counts (one row per partition, broadcast) give the
    offsets.  The numbered rows are written once and counts and ids are both
    taken from that copy, as sorting anew could draw other ranges.  No task
    ever sees all rows.
    """
    start = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    n = partitions or new_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    numbered = (
        new_rows.repartitionByRange(int(n), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id().cast("bigint"))
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part"), 33) + 1)
    )
    folder = run_folder(new_rows.sparkSession, "numbered")
    numbered.write.parquet(folder)
    numbered = new_rows.sparkSession.read.schema(numbered.schema).parquet(folder)
    counts = numbered.groupBy("_part").agg(F.max("_pos").alias("_count"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("new_id", start + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )
