"""Upkeep of raw change logs: erasing deleted customers and archiving old rows.

A log here is a catalog table whose rows lie in one folder.  Both jobs write the
log anew and then point its name at the new folder, which is one change of the
catalog: a run that stops before it leaves the old log as it was, and can be
repeated.  Folders that a log has left are not deleted; the storage's own rules
should remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions import image_field, parse_image
from changelake.functions.json import image_key
from changelake.functions.time import landed_by
from changelake.operators.history import scd2_init
from changelake.plans import sqlparts as q
from changelake.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from changelake.plans.marts import dim_customers
from changelake.plans.staging import stg_customers
from changelake.sources.tables import BUCKET, location, materialize_table, publish, touched_partitions, write_partitions, write_version
from changelake.workspace import read_table, run_folder

#: What identifies a person in a customer's image, and in tables made from it.
PERSONAL = ("first_name", "last_name", "email", "phone", "date_of_birth", "address")
DERIVED = ("full_name",)


def change_age() -> Column:
    """Sorts changes from old to new; one without a change time is the newest."""
    return F.struct(F.col("source_ts_ms").isNull().alias("untimed"), "source_ts_ms", "seq")


# ---------------------------------------------------------------- erasing deleted customers

def deleted_customers(log: DataFrame) -> DataFrame:
    """The customer_id of every customer whose newest change is a delete."""
    changes = log.where(F.col("op").isNotNull()).select(parse_image("after").alias("_after"), parse_image("before").alias("_before"), "op", "source_ts_ms", "seq")
    newest = changes.groupBy(image_key("_after", "_before", CUSTOMERS.key).alias("customer_id")).agg(F.max_by("op", change_age()).alias("op"))
    return newest.where((F.col("op") == "d") & F.col("customer_id").isNotNull()).select("customer_id")


def without_personal_fields(image: Column | str) -> Column:
    """A JSON image with null in every personal field it has; others stay."""
    fields = parse_image(image).try_cast("map<string,variant>")
    return F.to_json(F.transform_values(fields, lambda name, value: F.when(~name.isin(*PERSONAL), value)))


def images_to_erase(log: DataFrame, deleted: DataFrame) -> DataFrame:
    """The log with ``_after`` and ``_before``: whether that image belongs to a
    deleted customer and still names the person.  An image that is no JSON
    belongs to nobody and is left as it is."""
    marked = log
    for image in ("after", "before"):
        parsed = parse_image(image)
        named = F.coalesce(*(image_field(parsed, f, "string") for f in PERSONAL)).isNotNull()
        gone = deleted.select(F.col("customer_id").alias("_gone"))
        owner = image_field(parsed, CUSTOMERS.key, "bigint")
        marked = marked.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left")
        marked = marked.withColumn(f"_{image}", F.col("_gone").isNotNull() & named).drop("_owner", "_gone")
    return marked


def clear_table(spark: SparkSession, name: str, deleted: DataFrame, folder: str) -> bool:
    """Empty the personal columns of deleted customers in a table made from the
    log, such as a dimension or a history.  A table kept by key range is
    rewritten only in the ranges concerned.  Returns whether anything was left to
    clear."""
    table = spark.table(name)
    columns = [c for c in table.columns if c in PERSONAL + DERIVED]
    due = table.join(deleted, "customer_id", "left_semi").where(F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull())
    by_range = BUCKET in table.columns
    touched = touched_partitions(due) if by_range else []
    if not touched and (by_range or due.isEmpty()):
        return False
    rows = table.where(F.col(BUCKET).isin(touched)) if by_range else table
    marked = rows.join(deleted.withColumn("_gone", F.lit(True)), "customer_id", "left")
    cleared = marked.select(*(F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else c for c in table.columns))
    if by_range:
        write_partitions(spark, name, cleared, folder, sort_by="customer_id")
    else:
        materialize_table(spark, cleared, name, folder)
    return True


def erase_deleted_customers(spark: SparkSession, log: str, tables: list[str], folder: str) -> list[str]:
    """Erase the personal data of deleted customers from the customer log named
    ``log``, its archive and ``tables`` made from it.  Rows, keys and all other
    fields stay.  Returns the names of what was rewritten: nothing on a second run."""
    require_one_folder(spark, log)
    rows = spark.table(log)
    deleted = spark.read.parquet(write_version(deleted_customers(rows), folder, "deleted_customers"))
    changed = [name for name in tables if clear_table(spark, name, deleted, folder)]
    archive = archived_rows(spark, log)
    every = rows.withColumn("archived", F.lit(False)).unionByName(archive.withColumn("archived", F.lit(True)))
    marked = images_to_erase(every, deleted)
    if not marked.where("_after or _before").isEmpty():
        images = {i: F.when(F.col(f"_{i}"), without_personal_fields(i)).otherwise(F.col(i)).alias(i) for i in ("after", "before")}
        replace_log(spark, log, marked.select(*(images.get(c, F.col(c)) for c in every.columns)), [], folder)
        changed.append(log)
    return changed


_IMAGE_FIELDS = {"customer_id": "bigint", **dict.fromkeys(PERSONAL, "string"), "date_of_birth": "bigint", "city": "string", "state": "string", "country": "string"}


def customer_images(log: DataFrame) -> DataFrame:
    """One row for each image of a customer log, typed; copies of a row count once."""
    sides = F.array(*(F.struct(F.lit(i).alias("image"), F.col(i).alias("json")) for i in ("after", "before")))
    images = log.select("seq", F.inline(sides)).where(F.col("json").isNotNull()).select("seq", "image", parse_image("json").alias("_img"))
    typed = images.select("seq", "image", *(image_field("_img", f, t).alias(f) for f, t in _IMAGE_FIELDS.items()))
    return typed.dropDuplicates(["seq", "image"])


def publish_logs(spark: SparkSession, root: str, entities: tuple[Entity, ...], folder: str) -> dict[str, str]:
    """Publish raw logs as tables of their own; returns their names by entity."""
    names = {e.name: f"u{folder.rsplit('/', 1)[-1][:12]}_{e.raw_table}" for e in entities}
    for e in entities:
        materialize_table(spark, read_table(spark, root, e.raw_table), names[e.name], folder)
    return names


def erase_deleted_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted customers from the customer log, the dimension and the
    history; the images that the log then holds."""
    folder = run_folder(spark, "erasure")
    log = publish_logs(spark, root, (CUSTOMERS,), folder)["customers"]
    current = stg_customers(spark.table(log))
    dimension, history = log.replace("customers_raw", "dim_customers"), log.replace("customers_raw", "customers_snapshot")
    materialize_table(spark, dim_customers(current), dimension, folder)
    materialize_table(spark, scd2_init(current, "last_updated_at"), history, folder)
    erase_deleted_customers(spark, log, [dimension, history], folder)
    return customer_images(spark.table(log))


_OWNER = f"CASE WHEN after IS NULL THEN {q.field('before', 'customer_id', 'BIGINT')} ELSE {q.field('after', 'customer_id', 'BIGINT')} END"
_SHOWN = ", ".join(
    f"CASE WHEN {q.field('img', 'customer_id', 'BIGINT')} IN (SELECT id FROM gone) THEN NULL ELSE {q.field('img', f, 'BIGINT' if t == 'bigint' else 'VARCHAR')} END AS {f}"
    if f in PERSONAL else f"{q.field('img', f, 'BIGINT' if t == 'bigint' else 'VARCHAR')} AS {f}"
    for f, t in _IMAGE_FIELDS.items()
)
ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH gone AS (SELECT id FROM (SELECT {_OWNER} AS id, op, row_number() OVER (PARTITION BY {_OWNER} ORDER BY {q.CHANGE_ORDER}) AS rn
                              FROM customers_raw WHERE op IS NOT NULL) WHERE rn = 1 AND op = 'd' AND id IS NOT NULL),
images AS (SELECT DISTINCT seq, 'after' AS image, after AS img FROM customers_raw WHERE after IS NOT NULL
           UNION ALL SELECT DISTINCT seq, 'before', before FROM customers_raw WHERE before IS NOT NULL)
SELECT seq, image, {_SHOWN} FROM images
"""


# ---------------------------------------------------------------- archiving superseded changes

def change_key(entity: Entity) -> Column:
    """The key a change is about: a delete names it in its before image."""
    return F.when(F.col("op") == "d", image_field(parse_image("before"), entity.key, "bigint")).otherwise(image_field(parse_image("after"), entity.key, "bigint"))


def current_changes(log: DataFrame, entity: Entity) -> DataFrame:
    """The seq of each change that a current state rests on: for every key the
    newest change, and the newest that is no delete."""
    changes = log.where(F.col("op").isNotNull()).select(change_key(entity).alias("_key"), "op", "source_ts_ms", "seq").where(F.col("_key").isNotNull())
    newest = changes.groupBy("_key").agg(F.max(change_age()).alias("any"), F.max(F.when(F.col("op") != "d", change_age())).alias("live"))
    return newest.select(F.explode(F.array("any.seq", "live.seq")).alias("seq")).where(F.col("seq").isNotNull()).distinct()


def archive_superseded(spark: SparkSession, name: str, entity: Entity, before_us: int, folder: str) -> bool:
    """Move the changes that landed before the instant ``before_us`` (epoch
    microseconds) and that no current state rests on from log ``name`` to its
    archive.  Returns whether any were moved."""
    require_one_folder(spark, name)
    log = spark.table(name)
    needed = spark.read.parquet(write_version(current_changes(log, entity).withColumn("_needed", F.lit(True)), folder, f"{name}_needed"))
    old = F.coalesce(landed_by("ingested_at", before_us - 1), F.lit(False)) & change_key(entity).isNotNull()
    marked = log.join(needed, "seq", "left").select(*log.columns, (old & F.col("_needed").isNull()).alias("archived"))
    if marked.where("archived").isEmpty():
        return False
    replace_log(spark, name, marked, archive_folders(spark, name), folder)
    return True


#: The list of a log's archive folders, beside the log's own folder.
ARCHIVES = "_archives"


def require_one_folder(spark: SparkSession, name: str) -> None:
    """Raise unless the rows of log ``name`` lie in one folder: a partitioned table
    keeps reading its partitions wherever its name points."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"log {name} is partitioned; it must lie in one folder to be replaced at once")


def replace_log(spark: SparkSession, name: str, rows: DataFrame, earlier: list[str], folder: str) -> None:
    """Replace log ``name`` by the ``rows`` that are not ``archived``, and add the
    others to its archive, which keeps the folders ``earlier``.

    The new log and the list of its archive's folders lie side by side, so the one
    change that shows the new log also shows the rows in the archive."""
    version = write_version(rows, folder, name, ["archived"])
    moved = [] if spark.read.schema(rows.schema).parquet(version).where("archived").isEmpty() else [f"{version}/archived=true"]
    listed = [(path,) for path in (*earlier, *moved)]
    spark.createDataFrame(listed, "folder string").coalesce(1).write.parquet(f"{version}/{ARCHIVES}")
    publish(spark, name, f"{version}/archived=false")


def archive_folders(spark: SparkSession, name: str) -> list[str]:
    """The folders of a log's archive: one for each run that moved rows."""
    at, _, last = location(spark, name).rpartition("/")
    return [r.folder for r in spark.read.parquet(f"{at}/{ARCHIVES}").collect()] if last == "archived=false" else []


def archived_rows(spark: SparkSession, name: str) -> DataFrame:
    """All rows that were moved from log ``name``, with all their columns."""
    log, folders = spark.table(name), archive_folders(spark, name)
    return reduce(DataFrame.unionByName, (spark.read.schema(log.schema).parquet(f) for f in folders), log.limit(0))


#: Changes that landed before 2026-02-17 00:00:00 UTC are old.
ARCHIVE_BEFORE_US = 1771286400000000


def archive_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the old, superseded changes of all three logs; where each change
    then lies."""
    folder = run_folder(spark, "archive")
    parts = []
    for e in ENTITIES:
        name = publish_logs(spark, root, (e,), folder)[e.name]
        archive_superseded(spark, name, e, ARCHIVE_BEFORE_US, folder)
        for rows, archived in ((spark.table(name), False), (archived_rows(spark, name), True)):
            parts.append(rows.select(F.lit(e.name).alias("table_name"), "seq", "op", "source_ts_ms", F.lit(archived).alias("archived")))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "seq", "archived"])


def _archive_sql(entity: Entity) -> str:
    key = f"CASE WHEN op = 'd' THEN {q.field('before', entity.key, 'BIGINT')} ELSE {q.field('after', entity.key, 'BIGINT')} END"
    return f"""
SELECT '{entity.name}' AS table_name, seq, op, source_ts_ms,
       coalesce({q.landed()} < TIMESTAMPTZ '2026-02-17 00:00:00+00', false) AND k IS NOT NULL
       AND NOT coalesce(op IS NOT NULL AND (newest = 1 OR (op <> 'd' AND newest_live = 1)), false) AS archived
FROM (SELECT *, row_number() OVER (PARTITION BY k, op IS NULL ORDER BY {q.CHANGE_ORDER}) AS newest,
             row_number() OVER (PARTITION BY k, op IS NULL, op = 'd' ORDER BY {q.CHANGE_ORDER}) AS newest_live
      FROM (SELECT DISTINCT *, {key} AS k FROM {entity.raw_table}))"""


ARCHIVE_CHANGE_LOG_SQL = " UNION ALL ".join(map(_archive_sql, (CUSTOMERS, ACCOUNTS, TRANSACTIONS)))
