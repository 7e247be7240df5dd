"""Loading landed bronze files into raw tables, each file exactly once.

The bronze root is a file-source stream: the source's log remembers which
files were read, so any number of runs over the same checkpoint loads each
file once, and a file uploaded again under another name is a new file.
Each micro-batch writes its raw rows, rejected lines and per-file report
into folders named by the batch id; a retried batch overwrites its own
folders, so retries never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.plans.entities import ENTITIES
from changelake.sources import bronze, lines, raw
from changelake.workspace import run_concurrently

LOOK_UP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass
class LoadPaths:
    bronze: str
    raw: str
    quarantine: str
    reports: str
    checkpoint: str


def landed_lines_stream(spark: SparkSession, bronze_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new bronze files (both layouts) with their file and block."""
    reader = lines.line_reader(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines.block_lines(reader.load(bronze_root))


def numbered_batch(placed: DataFrame) -> DataFrame:
    """One batch's persisted lines with ``table``, ``path`` and ``line_no``."""
    path = bronze.relative_path("file")
    return lines.number_lines(placed, path=path, table=bronze.table_from_path(path)).drop("file")


def load_batch(new_lines: DataFrame, batch_id: int, paths: LoadPaths, prefix: str | None = None) -> None:
    """Parse and number the lines of one batch of files, once, and write raw
    rows (partitioned by table), rejected lines and the per-file report for this
    batch.  With ``prefix`` the rows are then added to the named raw tables."""
    placed = bronze.parse_lines(lines.in_order(new_lines)).persist()
    try:
        numbered = numbered_batch(placed)
        good, rejected = (numbered.where(F.col("status") == status) for status in ("good", "rejected"))
        rows = good.select("table", "path", "line_no", *bronze.BRONZE_FIELDS, "seq")
        run_concurrently(
            lambda: rows.write.mode("overwrite").partitionBy("table").parquet(f"{paths.raw}/batch={batch_id}"),
            lambda: rejected.select("path", "line_no", "reason", "line").write.mode("overwrite").parquet(
                f"{paths.quarantine}/batch={batch_id}"
            ),
            lambda: bronze.load_report(numbered).write.mode("overwrite").parquet(f"{paths.reports}/batch={batch_id}"),
        )
    finally:
        placed.unpersist()
    if prefix is not None:
        name_batches(new_lines.sparkSession, paths.raw, prefix, batch_id)


def name_batches(spark: SparkSession, raw_root: str, prefix: str = "", batch: int | None = None) -> None:
    """Make loaded batches readable as ``<prefix><table>_raw``: ``batch``, or
    all if a name is new, as in a catalog that was set up again."""
    names = {e.name: raw.raw_table_name(e.name, prefix) for e in ENTITIES}
    new = [name for name in names.values() if not spark.catalog.tableExists(name)]
    for name in new:
        raw.create_raw_table(spark, name, raw_root)
    if not new and batch is None:
        return
    rows = raw_rows(spark, raw_root)
    loaded = rows if new else rows.where(F.col("batch_id") == batch)
    for row in loaded.select("batch_id", "table").distinct().where(F.col("table").isin(list(names))).collect():
        raw.add_batch(spark, names[row.table], row.batch_id, f"{raw_root}/batch={row.batch_id}/table={row.table}")


@contextmanager
def files_looked_up_by_core(spark: SparkSession) -> Iterator[None]:
    """Look up the files of a batch in one task a core.  Spark's default is a
    task for each file, and starting it takes longer than the look-up."""
    before = spark.conf.get(LOOK_UP_TASKS)
    spark.conf.set(LOOK_UP_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LOOK_UP_TASKS, before)


def load_raw(
    spark: SparkSession,
    paths: LoadPaths,
    max_files_per_trigger: int | None = None,
    prefix: str | None = None,
) -> list[int]:
    """Load every landed file not loaded before and return the batch ids this
    run wrote (empty when there was nothing new).  With ``prefix`` all loaded
    rows can be read by name, as ``<prefix>customers_raw`` and so on."""
    batches: list[int] = []
    if prefix is not None:
        name_batches(spark, paths.raw, prefix)

    def handle(df: DataFrame, batch_id: int) -> None:
        load_batch(df, batch_id, paths, prefix)
        batches.append(batch_id)

    with files_looked_up_by_core(spark):
        q = (
            landed_lines_stream(spark, paths.bronze, max_files_per_trigger)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return batches


RAW_SCHEMA = (
    "path string, line_no int, op string, after string, before string, "
    "source_ts_ms bigint, ingested_at string, seq bigint, batch bigint, table string"
)


def raw_rows(spark: SparkSession, raw_root: str, after_batch: int | None = None) -> DataFrame:
    """Loaded raw rows with their ``batch_id``; with ``after_batch`` only those
    of later batches, whose folders alone are read.  Nothing loaded yet gives
    no rows; any other failure to read is an error."""
    try:
        df = spark.read.option("basePath", raw_root).schema(RAW_SCHEMA).parquet(raw_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], RAW_SCHEMA)
    if after_batch is not None:
        df = df.where(F.col("batch") > after_batch)
    return df.withColumnRenamed("batch", "batch_id")
