"""Prepare a document corpus for training: five stages, each written as
Parquet and read again by the next.

A stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the tables, and returns the
documents it keeps with the columns they came with; the last returns tokens.
Stages that run Python set the session's Arrow batch size (``use_small_batches``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import bpe, decontamination, jobs, languages, secret_scan, simhash
from changelake.llm.storage import stored, use_small_batches
from changelake.workspace import read_table

def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter,
    also if no document names its language and so none can be learnt."""
    use_small_batches(spark)
    model = jobs.language_model(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest
    id, or any if several have it or none has an id."""
    use_small_batches(spark)
    # Ids may be null or repeated; row numbers must be written to stay the same.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_number")), "numbered_documents")
    keyed = rows.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row_number").alias("row"), "doc.text")
    found = simhash.near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.SIMHASH_BITS, key="row")
    repeated = found.where("row.row_number != component_id.row_number").select("row.row_number")
    return rows.join(repeated, "row_number", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    use_small_batches(spark)
    return decontamination.uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs.select(others, "text"), secret_scan.SecretModel.fit(docs)))
    kept = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return masked.select(*(kept.get(c, F.col(f"others.{c}")) for c in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as unsigned 32-bit integers."""
    use_small_batches(spark)
    encoded = bpe.encode(docs, jobs.vocabulary_path())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
