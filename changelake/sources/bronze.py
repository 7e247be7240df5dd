"""Bronze: JSON-lines files of change records by table and UTC landing day.

Two folder layouts are accepted: ``<table>/dt=<day>/<file>`` and
``table=<table>/dt=<day>/<file>``.  Files are read as numbered lines, so a
record is identified by (path, line_no) and bad lines are kept, classified
and counted rather than dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import landing_day
from changelake.functions.json import listed_json, whole_json
from changelake.functions.text import strip_leading_whitespace
from changelake.sources.lines import block_lines, line_reader, read_numbered_lines

BRONZE_FIELDS = ("op", "after", "before", "source_ts_ms", "ingested_at")
RECORD_CAP = 500

_REL_PATH = r"((?:table=)?[^/]+/dt=[^/]+/[^/]+)$"


def table_from_path(path: Column | str) -> Column:
    """Table of a bronze path: the folder before ``/dt=``, without ``table=``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(?:^|/)(?:table=)?([^/]+)/dt=[^/]*/[^/]*$", 1)


def day_from_path(path: Column | str) -> Column:
    """The ``dt`` folder of a bronze path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"/dt=([^/]+)/[^/]*$", 1)


def relative_path(file_path: Column | str) -> Column:
    """The ``<table>/dt=<day>/<file>`` tail of a full file URI."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(p, _REL_PATH, 1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('good' for a JSON object, surrounding white space
    ignored, else 'rejected'), ``reason`` ('empty', 'not_object' or
    'invalid_json'; null when good) and ``_rec`` (the parsed record)."""
    t = strip_leading_whitespace(F.col("line"))
    # A column of its own is parsed once, however often the next one refers to it.
    rec = lines.withColumn("_listed", listed_json("line")).withColumn("_rec", whole_json("_listed")).drop("_listed")
    empty = t == ""
    invalid = F.col("_rec").isNull()
    is_object = F.startswith(t, F.lit("{"))
    reason = F.when(empty, "empty").when(invalid, "invalid_json").when(~is_object, "not_object")
    return rec.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "good").otherwise("rejected")
    )


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records, rejected lines with path, line_no and reason)."""
    c = classify_lines(lines)
    return c.where(F.col("status") == "good"), c.where(F.col("status") == "rejected").drop("_rec")


def load_report(lines: DataFrame) -> DataFrame:
    """Per file: its table, lines seen, records loaded and lines rejected.
    Lines that have a ``status`` are not parsed again."""
    c = lines if "status" in lines.columns else classify_lines(lines)
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "good").alias("loaded")
    ).select(
        "path", table_from_path("path").alias("table"), "lines", "loaded",
        (F.col("lines") - F.col("loaded")).alias("rejected"),
    )


def _record_text(name: str) -> Column:
    """JSON text of a record member as written; null when absent or null."""
    return F.get_json_object("line", f"$.{name}")


def _record_columns() -> list[Column]:
    """The five bronze fields and ``seq`` of the parsed record ``_rec``."""
    return [
        F.try_variant_get("_rec", "$.op", "string").alias("op"),
        _record_text("after").alias("after"),
        _record_text("before").alias("before"),
        F.try_variant_get("_rec", "$.source_ts_ms", "bigint").alias("source_ts_ms"),
        F.try_variant_get("_rec", "$.ingested_at", "string").alias("ingested_at"),
        F.try_variant_get("_rec", "$.seq", "bigint").alias("seq"),
    ]


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Good lines as raw rows: table, path, line_no, the five bronze fields
    (after and before as JSON text; absent keys null) and ``seq`` when the
    record carries its load position."""
    good, _ = split_malformed(lines)
    return good.select(table_from_path("path").alias("table"), "path", "line_no", *_record_columns())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status``, ``reason`` and record fields.  ``line``
    itself stays on rejected lines only.  Persist the result where several
    outputs are made of it: a filter on ``status`` otherwise parses each line
    again, several times over."""
    kept = [c for c in lines.columns if c != "line"]
    rejected = F.when(F.col("status") == "rejected", F.col("line")).alias("line")
    return classify_lines(lines).select(*kept, rejected, "status", "reason", *_record_columns())


def read_landed_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every line of the bronze files below ``root`` (both layouts), numbered
    from 1 in each file, with the path from the table's folder on."""
    return read_numbered_lines(spark, root, path=relative_path("file")).select("path", "line_no", "line")


def read_bronze_partition(spark: SparkSession, root: str, table: str, day: str) -> DataFrame:
    """Lines of one table's files for one landing day, in either layout.  The
    glob names only the two matching folders, so no other folder is listed."""
    base = root.rstrip("/")
    pattern = f"{base}/{{{table},table={table}}}/dt={day}"
    try:
        return read_landed_lines(spark, [pattern])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, line_no int, line string")


def bronze_day(records: DataFrame) -> DataFrame:
    """Add ``dt``: the UTC day of each record's own ingested_at."""
    return records.withColumn("dt", landing_day("ingested_at"))


def bronze_line(
    op: Column, after: Column, before: Column, source_ts_ms: Column, ingested_at: Column, **extra: Column
) -> Column:
    """One bronze record as JSON text.  ``after`` and ``before`` are JSON
    text and are embedded as they are, so images keep their key order and
    number text; null fields are written as null."""
    scalars = F.to_json(
        F.struct(op.alias("op"), source_ts_ms.alias("source_ts_ms"), ingested_at.alias("ingested_at"),
                 *[c.alias(k) for k, c in extra.items()]),
        {"ignoreNullFields": "false"},
    )
    head = F.substring(scalars, 1, F.length(scalars) - 1)
    return F.concat(
        head, F.lit(',"after":'), F.coalesce(after, F.lit("null")),
        F.lit(',"before":'), F.coalesce(before, F.lit("null")), F.lit("}"),
    )


def write_lines(lines: DataFrame, root: str, max_records: int | None = RECORD_CAP) -> None:
    """Write records, given as their JSON text in ``line`` with ``table`` and
    ``dt``, as JSON-lines files under ``table=<table>/dt=<day>/``.  An empty
    input writes no data file."""
    w = lines.select(F.col("line").alias("value"), "table", "dt").write.mode("append").partitionBy("table", "dt")
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.text(root)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_bronze(records: DataFrame, root: str) -> None:
    """Append bronze records (``line`` JSON text with ``table`` and ``dt``)
    as JSON lines under ``table=<table>/dt=<day>/``; nothing is written for
    an empty batch."""
    write_lines(records, root, max_records=None)


def write_bounded_files(records: DataFrame, root: str, max_records: int = RECORD_CAP) -> None:
    """As write_bronze, with at most ``max_records`` records per file."""
    write_lines(records, root, max_records=max_records)


def written_files(spark: SparkSession, root: str) -> DataFrame:
    """Per written file: table, dt (null for records without a landing
    time), path and record count."""
    lines = spark.read.text(root).select(F.col("_metadata.file_path").alias("file"))
    dt = day_from_path(relative_path("file"))
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("records")).select(
        F.regexp_extract("file", r"/table=([^/]+)/dt=", 1).alias("table"),
        F.when(dt == NULL_PARTITION, None).otherwise(dt).alias("dt"),
        "file",
        "records",
    )


def compaction_groups(lines: DataFrame, target_lines: int) -> DataFrame:
    """Assign each line a compaction group: per (table, dt) at most
    min(files, ceil(lines / target_lines)) groups, so compaction never
    produces more files than it started with.  Lines of one file stay in
    one group."""
    stats = lines.groupBy("table", "dt").agg(
        F.count_distinct("path").alias("_files"), F.count(F.lit(1)).alias("_lines")
    ).withColumn(
        "_groups", F.least("_files", F.greatest(F.lit(1), F.ceil(F.col("_lines") / F.lit(target_lines))))
    )
    joined = lines.join(stats.select("table", "dt", "_groups"), ["table", "dt"])
    return joined.withColumn("_group", F.pmod(F.xxhash64("path"), F.col("_groups"))).drop("_groups")


def compact_bronze(spark: SparkSession, source_root: str, target_root: str, target_lines: int = 100_000) -> DataFrame:
    """Rewrite the bronze files below ``source_root`` into fewer, larger files
    below ``target_root`` (a new folder), line for line, under the same
    ``table=<table>/dt=<day>`` folders.  Returns per (table, dt) the line and
    file counts before and after.  Publishing the new root (by repointing a
    name) retires the old files in one step."""
    lines = block_lines(line_reader(spark.read).load(source_root)).withColumn("path", relative_path("file")).select(
        table_from_path("path").alias("table"), day_from_path("path").alias("dt"), "path", "line"
    )
    grouped = compaction_groups(lines, target_lines)
    before = lines.groupBy("table", "dt").agg(
        F.count(F.lit(1)).alias("lines_before"), F.count_distinct("path").alias("files_before")
    )
    (
        grouped.repartition("table", "dt", "_group")
        .select(F.col("line").alias("value"), "table", "dt")
        .write.mode("errorifexists")
        .partitionBy("table", "dt")
        .text(target_root)
    )
    written = spark.read.text(target_root).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/table=([^/]+)/dt=", 1).alias("table"),
        F.regexp_extract(F.col("_metadata.file_path"), r"/dt=([^/]+)/[^/]*$", 1).alias("dt"),
        F.col("_metadata.file_path").alias("file"),
    )
    after = written.groupBy("table", "dt").agg(
        F.count(F.lit(1)).alias("lines_after"), F.count_distinct("file").alias("files_after")
    )
    return before.join(after, ["table", "dt"], "full_outer").select(
        "table", "dt", "lines_before", "lines_after", "files_before", "files_after"
    )
