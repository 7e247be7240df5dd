"""Source databases: full parallel scans for the initial load and batched
inserts.  With a JDBC URL these use Spark's JDBC source and sink; without
one they work on a Parquet table with the same layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_query(table: str, key: str, parts: int) -> str:
    """SQL for the first key of each of ``parts`` equally large runs of rows in
    key order.  The database works it out, so large gaps between ids and ids
    that bunch together give even runs all the same."""
    tiles = f"SELECT {key} AS k, NTILE({parts}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS k FROM ({tiles}) tiles GROUP BY part"


def range_predicates(key: str, starts: list[int]) -> list[str]:
    """Conditions that each row meets exactly one of: a key range from each of
    ``starts`` to the next.  The first also takes smaller keys and nulls, the
    last all larger keys, so rows that arrive after the split are read too."""
    bounds = sorted(set(starts))[1:]
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *between, f"{key} >= {bounds[-1]}"]


def scan_source_table(
    spark: SparkSession,
    table: str,
    key: str,
    num_partitions: int,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read a source table in full, every row exactly once.  A database is read
    in up to ``num_partitions`` ranges of its numeric key with about as many
    rows each; a Parquet table is read as its files are split."""
    if url is not None:
        properties = properties or {}
        starts = spark.read.jdbc(url, f"({split_query(table, key, num_partitions)}) starts", properties=properties)
        predicates = range_predicates(key, [int(r[0]) for r in starts.collect()])
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if path is None:
        raise ValueError("give a JDBC url or the path of the table")
    return spark.read.parquet(path)


def scan_source_tables(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Initial load: every allow-listed table (name -> numeric key) read in
    full in ``num_partitions`` parallel key ranges."""
    return {
        name: scan_source_table(spark, name, key, num_partitions, url=url, properties=properties)
        for name, key in tables.items()
    }


def write_source_table(
    df: DataFrame,
    table: str,
    batch_size: int = 1000,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Append ``df`` to a source table in batches of ``batch_size`` rows
    (JDBC ``batchsize``; for a Parquet table at most that many rows per
    written file)."""
    if url is not None:
        df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})
        return
    if path is None:
        raise ValueError("give a JDBC url or the path of the table")
    df.write.mode("append").option("maxRecordsPerFile", batch_size).parquet(path)
