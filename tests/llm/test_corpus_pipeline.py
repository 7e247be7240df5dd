"""The stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(key, text, None, None, None) for key, text in rows], SCHEMA)


def test_near_duplicates_with_missing_and_repeated_ids(spark, scratch):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(50)) for name in ("one", "two", "three", "four"))
    docs = table(spark, [(5, one), (5, one), (None, two), (None, two), (3, three), (7, three), (7, four), (None, one)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 5), (two, None), (three, 3), (four, 7)])


def test_contaminated_documents_with_missing_and_repeated_ids(spark, scratch):
    item, other = (" ".join(f"{name}{k}" for k in range(40)) for name in ("item", "other"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(None, item), (None, other), (1, item), (1, other), (2, None)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, other), (1, other), (2, "")]


def test_documents_stay_when_none_names_its_language(spark, scratch):
    docs = table(spark, [(1, "plain words"), (2, "日本語"), (3, "123 !"), (4, ""), (5, None)])
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, scratch).collect()} == {1, 2}


def test_all_stages_keep_other_columns(spark, scratch):
    # The key is made up for the test.
    secret = "password=aB3dE5fG7hJ9kL1mN3"
    rows = [(k, f"document {k} " + " ".join(f"w{k}x{j}" for j in range(30)) + f" {secret}", "en", 0, 0.5, "r", ["s"], "row", "doc") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source int, score double, row_number string, secrets array<string>, row string, doc string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns[2:] == ["lang", "source", "score", "row_number", "secrets", "row", "doc"]
    found = docs.collect()
    assert len(found) == 20 and all(r[2:] == rows[0][2:] and secret not in r.text for r in found)
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.count() == 20 and tokens.where("n_tokens > 0 and octet_length(ids) = 4 * n_tokens").count() == 20
    assert all(stage(spark, docs.limit(0), scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)
