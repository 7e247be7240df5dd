"""Where jobs write their tables, and how the session is configured.

Jobs never write to a machine-local temporary folder.  Output goes below the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the table
warehouse when that is unset); each run takes a fresh sub-folder so reruns
and retries never overwrite what a reader may be using.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session: ``spark.checkpoint.dir``, or below
    the table warehouse (``spark.sql.warehouse.dir``) when that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_changelake"
    return base.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder below the shared root for one run of one job."""
    return "/".join([shared_root(spark), "changelake", *parts, uuid.uuid4().hex])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_concurrently(*jobs):
    """Run independent Spark jobs from separate threads so the cluster works
    on all of them at once; returns their results in order.  An exception in
    any job is raised after all have finished."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
