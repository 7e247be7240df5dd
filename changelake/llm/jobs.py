"""The corpus operators applied to whole tables: ``job(spark, root)``.

Each job reads ``<root>/<table>.parquet`` and returns one row per document (or
vector, page, match) with ids, decisions and digests of what its operator made.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import bpe, collocations, decontamination, embeddings, languages, main_text, quality, repeats, secret_scan, sharding, simhash, toxicity, vector_codes
from changelake.llm.storage import in_fold, labelled_sample, stored, use_small_batches
from changelake.workspace import read_table, run_folder

#: Documents whose labels are kept for judging a classifier: (parts, part).
LANGUAGE_FOLD = QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
SHINGLE_WORDS, SIMHASH_BITS = 3, 2


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of both.  Sets the
    session's Arrow batch size (``use_small_batches``)."""
    use_small_batches(spark)
    encoded = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary_path())
    both = bpe.decode(encoded, vocabulary_path())
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model(docs: DataFrame) -> languages.LanguageModel:
    """Fitted on about 4,000 of the documents that have a language."""
    return languages.LanguageModel.fit(labelled_sample(docs, "doc_id", "text", "lang", 4000, 20_000))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that saw none of the fold
    held out."""
    docs, held_out = read_table(spark, root, "documents"), in_fold("doc_id", *LANGUAGE_FOLD)
    found = languages.identify(docs.select("doc_id", "text"), language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the passage."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, and how many of each fixed kind."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.SecretModel.fit(docs)).select("doc_id", "secrets")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM[0])
    return found.select(
        "doc_id", *(of(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.BASE),
        F.sha2(secret_scan.joined(base), 256).alias("base_sha256"), secret_scan.joined(F.col("secrets")).alias("spans"),
    )


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector; the first of each group is kept."""
    found = embeddings.near_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to eight shards by their id, and list what was
    written where."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, run_folder(spark, "corpus", "shards"), 8)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_sample(spark: SparkSession, root: str, label: str, held_out: Column) -> pd.DataFrame:
    """About 4,000 of the documents that have this label and are not held out."""
    docs = read_table(spark, root, "documents").where(~held_out)
    return labelled_sample(docs, "doc_id", "text", label, 4000, 20_000, read_table(spark, root, "labels"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, by a ranking learnt from all labelled
    ones but the fold held out."""
    docs, held_out = read_table(spark, root, "documents").select("doc_id", "text"), in_fold("doc_id", *QUALITY_FOLD)
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where("label is not null").distinct()
    # Only the features meet the labels, so no text is moved.
    labelled = stored(quality.measured(docs.where(~held_out)).join(labels, "doc_id").select("features", "label"), "quality_features")
    scored = quality.score_quality(docs, quality.Ranking.learn(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learnt without the fold
    held out."""
    held_out = in_fold("doc_id", *TOXICITY_FOLD)
    lexicon = toxicity.Lexicon.fit(judged_sample(spark, root, "toxic", held_out))
    scored = toxicity.score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by trees that learnt from made layouts
    with the texts of about 300 pages."""
    pages = read_table(spark, root, "pages")
    sample = labelled_sample(pages.withColumn("label", F.lit(1)), "page_id", "html", "label", 300, 50_000)
    found = main_text.extract(pages.select("page_id", "url", "html"), main_text.fit(sample["text"].tolist()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one has already, in strings of 50
    bytes or more, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as the indexes of 16 codebook entries, with the squared
    error of each vector and of each label."""
    vectors = read_table(spark, root, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(vector_codes.encode_vectors(vectors, books, ("vec_id", "label")), "vector_codes")
    # Summed and written first, the errors of few labels are small enough to send to every task.
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
