"""Text files as numbered lines, however large a file is.

Spark reads a large file in blocks, by several tasks.  Lines are numbered
within their block as they are read; the counts of a file's earlier blocks,
one small row each, then give the number within the file.  No task holds a
whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from changelake.workspace import run_folder

#: Most blocks whose counts are sent to every task (about 20 MB); the counts of
#: more are joined by a shuffle.
BROADCAST_BLOCKS = 100_000


def line_reader(reader: DataFrameReader | DataStreamReader) -> DataFrameReader | DataStreamReader:
    """Set up a batch or streaming reader for lines that end with a newline
    only, in files at any depth."""
    return reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")


def block_lines(read: DataFrame) -> DataFrame:
    """Lines from ``line_reader`` with the file and block they come from."""
    return read.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def in_order(lines: DataFrame) -> DataFrame:
    """Add ``place``, which grows from line to line of a block.  Blocks and
    places depend on how Spark splits the files, which may differ each time a
    plan runs: persist or write the result before numbering it."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to a new folder of the session's shared root."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def number_lines(placed: DataFrame, **of_file: Column) -> DataFrame:
    """Replace ``block`` and ``place`` by ``line_no``, counted from 1 in each
    file.  ``placed`` comes from ``in_order`` and is persisted or written.
    Columns ``of_file`` depend on ``file`` only; they are worked out for each
    block instead of each line."""
    blocks = placed.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shift = (before + 1 - F.col("first")).alias("shift")
    shifts = written(blocks.select("file", "block", shift, *[c.alias(name) for name, c in of_file.items()]), "line_counts")
    if shifts.count() <= BROADCAST_BLOCKS:
        shifts = F.broadcast(shifts)
    return placed.join(shifts, ["file", "block"]).withColumn(
        "line_no", (F.col("place") + F.col("shift")).cast("int")
    ).drop("block", "place", "shift")


def read_numbered_lines(spark: SparkSession, paths: str | list[str], **of_file: Column) -> DataFrame:
    """(file, line, line_no) of every line of the text files below ``paths``,
    and the columns ``of_file`` that follow from its file.  The lines are copied
    once, as Parquet, to hold their order."""
    return number_lines(written(in_order(block_lines(line_reader(spark.read).load(paths))), "lines"), **of_file)
