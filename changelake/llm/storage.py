"""Intermediate tables and training samples shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.workspace import run_folder

HASH_RANGE = 1 << 30
#: Rows that go to Python at a time.  Whole texts are long, and Spark holds each
#: batch outside its heap: its default of 10,000 rows takes many times the room.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the session's shared folder and read it back.

    This cuts lineage, and the copy survives the loss of any executor."""
    folder = run_folder(frame.sparkSession, "corpus", name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def labelled_sample(rows: DataFrame, key: str, text: str, label: str, size: int, max_chars: int, labels: DataFrame | None = None) -> pd.DataFrame:
    """About ``size`` rows that have a text and a label, as (text, label,
    weight) on the driver, to fit a classifier on.  ``labels`` holds the labels
    by ``key`` if ``rows`` does not.

    Every label gets the same number of rows, or all it has if those are
    fewer, so that rare labels are learnt from a corpus of any size; ``weight``
    is the number of rows that each row stands for.  Rows are chosen by a hash
    of ``key`` before any text is moved, so a rerun fits the same model; rows
    with the same key and label give one text.  Texts over ``max_chars``
    characters are left to the rows that are scored: the sample holds at most
    about ``size * max_chars`` characters whatever the size of the corpus."""
    known = [F.col(label).alias("label")] if labels is None else []
    short = rows.where(F.length(text) <= max_chars).select(F.col(key).alias("key"), F.col(text).alias("text"), *known)
    keyed = short.drop("text") if labels is None else short.select("key").join(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key")
    usable = stored(keyed.where(F.col("key").isNotNull() & F.col("label").isNotNull()), "labelled_keys")
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    each = quota(list(counts.values()), size)
    kind = usable.schema["label"].dataType
    limits = [x for name, n in counts.items() if n > each for x in (F.lit(name).cast(kind), F.lit(int(each / n * HASH_RANGE)))]
    limit = F.coalesce(F.create_map(*limits)[F.col("label")], F.lit(HASH_RANGE)) if limits else F.lit(HASH_RANGE)
    chosen = usable.where(F.pmod(F.xxhash64("key"), F.lit(HASH_RANGE)) < limit).distinct()
    # About ``size`` keys, so they can go to every task.
    drawn = short.join(F.broadcast(chosen), [c for c in chosen.columns if c in short.columns])
    frame = drawn.groupBy("key", "label").agg(F.min("text").alias("text")).select("key", "text", "label").toPandas()
    frame["weight"] = frame["label"].map(counts).astype("float64") / frame.groupby("label")["label"].transform("size")
    return frame.sort_values(["key", "text"]).drop(columns="key").reset_index(drop=True)


def quota(counts: list[int], size: int) -> int:
    """The most rows that each label can give for ``size`` rows in all, when
    some have fewer; at least one."""
    left = size
    for k, n in enumerate(sorted(counts)):
        each = left // (len(counts) - k)
        if n > each:
            return max(1, each)
        left -= n
    return max(counts, default=1)


def weights_of(sample: pd.DataFrame) -> np.ndarray:
    """How many rows each row of a sample stands for; one if it does not say."""
    return sample["weight"].to_numpy() if "weight" in sample else np.ones(len(sample))


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to one of ``folds`` parts, by its key alone."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
