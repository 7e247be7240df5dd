"""Compaction of loaded raw rows: one folder for each table and day.

The loader leaves a folder for each batch.  Compaction copies the rows of new
batches into day folders, together with what a day had before, and then writes a
list of the folders that count.  That list is one small file, so readers change
from the old folders to the new ones at once, and a compaction that stops before
it has changed nothing.  Batches on the list are retired: no reader opens them,
and the storage's own rules may delete them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.sources.bronze import day_from_path
from changelake.sources.raw import RAW_COLUMNS
from changelake.streaming.loading import raw_rows

LISTED = "last_batch long, version string, day string"


def day_name() -> Column:
    return F.concat_ws("/", "table", "dt")


def listed_folders(spark: SparkSession, compacted: str) -> tuple[int, dict[str, str]]:
    """The last batch that is compacted (-1 before the first), and for each
    ``<table>/<dt>`` the version folder that holds it.  One entry a day."""
    try:
        lists = spark.read.schema(LISTED).parquet(f"{compacted}/lists")
        rows = lists.join(lists.agg(F.max("last_batch").alias("last_batch")), "last_batch").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return max((r.last_batch for r in rows), default=-1), {r.day: r.version for r in rows}


def day_folders(spark: SparkSession, compacted: str, days: dict[str, str]) -> DataFrame:
    """The rows in these day folders; others are not opened."""
    if not days:
        return spark.createDataFrame([], f"{RAW_COLUMNS}, table string, dt string")
    rows = spark.read.schema(f"{RAW_COLUMNS}, version string, table string, dt string").parquet(f"{compacted}/days")
    by_version = [(F.col("version") == v) & day_name().isin([d for d, held in days.items() if held == v]) for v in sorted(set(days.values()))]
    return rows.where(reduce(or_, by_version)).drop("version")


def compacted_rows(spark: SparkSession, raw_root: str, compacted: str) -> DataFrame:
    """All loaded raw rows with their ``dt``: compacted days, and the batches
    that were loaded since."""
    last, days = listed_folders(spark, compacted)
    newer = raw_rows(spark, raw_root, last).drop("batch_id").withColumn("dt", day_from_path("path"))
    return day_folders(spark, compacted, days).unionByName(newer)


def compact_raw(spark: SparkSession, raw_root: str, compacted: str) -> list[str]:
    """Compact the batches that were loaded since the last time and return the
    days (``<table>/<dt>``) that were written; only those are read again."""
    last, days = listed_folders(spark, compacted)
    fresh = raw_rows(spark, raw_root, last).withColumn("dt", day_from_path("path"))
    found = fresh.groupBy(day_name().alias("day")).agg(F.max("batch_id").alias("batch")).collect()
    if not found:
        return []
    changed, newest = {r.day for r in found}, max(r.batch for r in found)
    before = day_folders(spark, compacted, {d: v for d, v in days.items() if d in changed})
    version = uuid.uuid4().hex
    rows = before.unionByName(fresh.where(F.col("batch_id") <= newest).drop("batch_id"))
    # Large days are split over several tasks, and so into several files.
    rows.hint("rebalance", F.col("table"), F.col("dt")).write.partitionBy("table", "dt").parquet(f"{compacted}/days/version={version}")
    listed = [(newest, v, d) for d, v in (days | dict.fromkeys(changed, version)).items()]
    spark.createDataFrame(listed, LISTED).coalesce(1).write.mode("append").parquet(f"{compacted}/lists")
    return sorted(changed)
