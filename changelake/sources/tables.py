"""Publishing tables so readers see a whole version or nothing.

Parquet has no transactions, and overwriting a path that is being read
fails and leaves it empty.  A rebuild therefore writes a new version folder
and then repoints a catalog table at it; the catalog change is atomic, and
readers that already resolved the name keep reading the old files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: nothing is stored, readers recompute it."""
    df.createOrReplaceTempView(name)
    return df


def write_version(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` below ``folder`` and
    return its path.  The version folder is new, so nothing is overwritten."""
    path = f"{folder.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _described(spark: SparkSession, name: str, what: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == what).collect()
    return rows[-1]["data_type"] if rows else None


def _provider(spark: SparkSession, name: str) -> str:
    """File format of a catalog table."""
    return (_described(spark, name, "Provider") or "parquet").lower()


def location(spark: SparkSession, name: str) -> str:
    """The folder that a catalog table points at."""
    return _described(spark, name, "Location").rstrip("/")


def _add_new_columns(spark: SparkSession, name: str, path: str) -> None:
    """Declare the columns of a new version that the table lacks; earlier
    versions show them as null.  A column cannot change its type."""
    known = {f.name.lower(): f.dataType for f in spark.table(name).schema}
    fields = spark.read.parquet(path).schema
    changed = [f.name for f in fields if known.get(f.name.lower(), f.dataType) != f.dataType]
    if changed:
        raise ValueError(f"table {name}: the new version changes the type of {', '.join(changed)}")
    added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name.lower() not in known)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` at the version folder ``path``."""
    quoted = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        if _provider(spark, name) == "parquet":  # text tables have one column for ever
            _add_new_columns(spark, name, path)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{quoted}'")
    return spark.table(name)


def materialize_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    folder: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` by a full rebuild from ``df`` and return the
    version written.  If the write fails the name still points at the
    previous version."""
    path = write_version(df, folder, name, partition_by)
    publish(spark, name, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- key-range partitioned tables

BUCKET = "_bucket"


def key_range_bucket(key: str, width: int) -> Column:
    """Partition of a row: its key divided by ``width`` (ids that grow land in
    the newest partitions, so inserts touch few of them); null keys -1."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("bigint"), F.lit(-1).cast("bigint"))


def write_partitions(
    spark: SparkSession, name: str, df: DataFrame, folder: str, sort_by: str | None = None
) -> DataFrame:
    """Write ``df`` (which has a ``_bucket`` column) into a new version folder
    and point each written partition of table ``name`` at it; other
    partitions are untouched.  Each repoint is one catalog change, so a reader
    sees either the old or the new rows of a partition.  With ``sort_by`` the
    rows of each file are sorted by that column, so Parquet statistics let key
    lookups skip row groups."""
    version = f"{folder.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    # One file per key range; adaptive execution splits only large ranges.
    gathered = df.hint("rebalance", F.col(BUCKET))
    out = gathered.sortWithinPartitions(BUCKET, sort_by) if sort_by else gathered
    out.write.mode("errorifexists").partitionBy(BUCKET).parquet(version)
    try:
        written = spark.read.schema(df.schema).parquet(version)
        buckets = [r[0] for r in written.select(BUCKET).distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        buckets = []
    if not spark.catalog.tableExists(name):
        (
            df.limit(0).write.format("parquet").partitionBy(BUCKET)
            .option("path", f"{folder.rstrip('/')}/{name}/empty-{uuid.uuid4().hex}")
            .saveAsTable(name)
        )
    if buckets:
        adds = " ".join(
            f"PARTITION ({BUCKET}={b}) LOCATION '{version}/{BUCKET}={b}'" for b in buckets
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {adds}")
        for b in buckets:
            spark.sql(f"ALTER TABLE {name} PARTITION ({BUCKET}={b}) SET LOCATION '{version}/{BUCKET}={b}'")
        spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def touched_partitions(source: DataFrame) -> list[int]:
    """The partitions a batch touches: at most one value per partition."""
    return [r[0] for r in source.select(BUCKET).distinct().collect()]
