"""Raw change logs by name: ``customers_raw``, ``accounts_raw``, ``transactions_raw``.

A raw table is a catalog table with one partition for each batch of rows.  A
batch is written first and then added, which is one change of the catalog, so
readers see all of it or nothing, and whatever reads the table by its name, such
as a view, finds the new rows without further action.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch"
RAW_COLUMNS = "path string, line_no int, op string, after string, before string, source_ts_ms bigint, ingested_at string, seq bigint"


def raw_table_name(table: str, prefix: str = "") -> str:
    return f"{prefix}{table}_raw"


def create_raw_table(spark: SparkSession, name: str, folder: str, columns: str = RAW_COLUMNS) -> None:
    """Declare an empty raw table with files below ``folder``, unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {BATCH} bigint) USING parquet PARTITIONED BY ({BATCH}) LOCATION '{folder}'")


def add_batch(spark: SparkSession, name: str, batch: int, folder: str) -> None:
    """Add the Parquet files in ``folder`` to raw table ``name``.  A batch that is
    added again, as after a stop, counts once: its last folder is read."""
    partition = f"PARTITION ({BATCH}={batch})"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {name}")


def append_raw(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Write ``rows`` below ``folder`` as the next batch of raw table ``name``,
    which is created with their columns if it is new.  One writer at a time."""
    create_raw_table(spark, name, folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))
    known = [int(row[0].partition("=")[2]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    written = f"{folder}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(written)
    add_batch(spark, name, max(known, default=-1) + 1, written)


def raw_table(spark: SparkSession, table: str, prefix: str = "") -> DataFrame:
    """All rows loaded so far into the raw table of ``table``."""
    return spark.table(raw_table_name(table, prefix))
