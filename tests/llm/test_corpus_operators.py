"""The corpus operators on small made-up rows, odd ones included, against the
tokenizers library, brute force or cases planted here."""

from __future__ import annotations

import itertools
import os
import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changelake.llm import bpe, decontamination, embeddings, jobs, languages, main_text, quality, secret_scan, sharding, simhash, toxicity
from changelake.llm.components import connected_components
from changelake.llm.dom import read_page
from changelake.llm.storage import labelled_sample
from changelake.workspace import run_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, secrets string"
ODD = [None, "", "  \n ", "é é ΣΑΣ Σ", "a\x1cb", "<|endoftext|>x <|startoftext|>", "日本語 123 ²", "lolololol!!! ??", "word " * 30_000, "don't WE'LL"]


@pytest.fixture()
def docs(spark):
    rows = [(k, t, "en", None, "clashes") for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "no key", None, None, None)], SCHEMA)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_library(docs, nothing):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    library.no_padding()
    found = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(found) == len(ODD) + 2
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, VOCABULARY).count() == 0


def test_random_words_equal_the_library():
    library, own, chance = Tokenizer.from_file(VOCABULARY), bpe.WordEncoder(VOCABULARY), random.Random(0)
    texts = ["".join(chance.choice("aabenstlo0é'-. ßThI") for _ in range(40)) for _ in range(500)]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_take_memory_in_proportion():
    library, own, chance = Tokenizer.from_file(VOCABULARY), bpe.WordEncoder(VOCABULARY), random.Random(1)
    word = "".join(chance.choice("aabenstlo") for _ in range(12_000))
    tracemalloc.start()
    ids = own.encode_batch([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    assert peak < 40e6


def test_token_round_trip_sends_texts_in_small_batches(spark, tmp_path):
    spark.createDataFrame([(1, "some words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    try:
        assert jobs.token_round_trip(spark, str(tmp_path)).first().n_tokens == 2
        assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = [range(41), range(100, 160), range(200, 202)]
    assert set(found) == {k for g in groups for k in g}
    assert all(len({found[k] for k in g}) == 1 for g in groups)
    assert len(set(found.values())) == 3


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_fingerprint_links_equal_brute_force(spark, radius):
    chance = random.Random(radius)
    values = {chance.getrandbits(64) - (1 << 63) for _ in range(60)}
    for value in list(values)[:40]:
        for _ in range(3):
            for bit in chance.sample(range(63), 2):
                value ^= 1 << bit
            values.add(value)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius).collect()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius

    def groups(pairs):
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(v for v in values if find(v) == r) for r in map(find, values)}

    assert all(near(a, b) for a, b in links)
    assert groups(links) == groups(p for p in itertools.combinations(values, 2) if near(*p))


def test_near_duplicate_documents(docs, nothing):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == 3
    assert simhash.near_duplicates(nothing, 3, 2).count() == 0


def test_languages_and_mixtures(docs, nothing):
    english, german = "the house and the garden of this town ", "das Haus und der Garten in dieser Stadt "
    model = languages.LanguageModel.fit(pd.DataFrame({"text": [english * 5, german * 5], "label": ["en", "de"]}))
    assert next(iter(model.shares("the town and the house"))) == "en"
    assert set(model.shares(english * 3 + german * 3)) == {"en", "de"}
    rows = {r.doc_id: r.lang_pred for r in languages.identify(docs, model).collect()}
    assert rows[0] == rows[1] == rows[2] == languages.UNKNOWN and rows[9] == "en"
    assert languages.identify(nothing, languages.LanguageModel.fit(pd.DataFrame({"text": [], "label": []}))).count() == 0


def test_rare_labels_are_sampled(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 4000 = 0, 'rare', if(id % 2 = 0, 'a', 'b')) as lang")
    sample = labelled_sample(rows, "doc_id", "text", "lang", 200, 100)
    assert (sample["label"] == "rare").sum() == 5 and 120 < len(sample) < 300
    assert sample.groupby("label")["weight"].sum().round().to_dict() == {"a": 9995, "b": 10_000, "rare": 5}
    assert labelled_sample(rows.limit(0), "doc_id", "text", "lang", 200, 100).empty


def test_benchmark_copies(spark, docs, nothing):
    words = [f"w{k}" for k in range(400)]
    item, other = " ".join(words[:40]), " ".join(words[100:140])
    edited = " ".join(w if k % 9 else "changed" for k, w in enumerate(words[:40]))
    texts = [f"before it {item} after", f"x {edited.upper()}, y", " ".join(words[200:300]), " ".join(words[:5]), None, ""]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(held, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(held, items, block_words=1).collect()} == {(0, 1), (1, 1)}
    assert decontamination.contaminated(docs, items.limit(0)).count() == decontamination.contaminated(nothing, items).count() == 0


def test_edited_copies_beside_full_ones(spark):
    # The texts and their changes are made up for the test.
    words = [f"w{k}" for k in range(40)]
    edited = [" ".join(w if k % n else "changed" for k, w in enumerate(words)) for n in (5, 6, 7)]
    texts = [" ".join(words), *edited, *[edited[0]] * 30]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(held, items).collect()} == set(range(len(texts)))


def test_benchmark_copies_equal_a_full_alignment(spark):
    # The texts and their changes are made up for the test.
    chance = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    some = lambda n: chance.choices(vocabulary, k=n)
    items = [["the", "usual", "first", "words", *some(n)] for n in (9, 15, 30, 45, 60)]

    def edited(words, step, kind):
        at = {"change": lambda w: some(1), "add": lambda w: [w, *some(1)], "drop": lambda w: []}
        return [x for k, w in enumerate(words) for x in (at[kind](w) if k % step == step - 1 else [w])]

    texts = [[*some(200), *edited(own, step, kind), *some(200)] for own in items for step in (1, 2, 3, 4, 5, 8) for kind in ("change", "add", "drop")]
    texts += [own[: len(own) * part // 8] for own in items for part in range(9)] + [["yes"], ["well", "yes"], some(3000)]
    held = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    asked = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(items)), (9, "Yes!")], "item_id long, text string")
    least = lambda own: max(0.5, decontamination.LEAST_WORDS / len(own))
    expected = {(d, k) for d, t in enumerate(texts) if t for k, own in enumerate(items) if decontamination.similarity(own, t) >= least(own)}
    found = decontamination.contaminated(held, asked).collect()
    assert len(expected) > 60 and {(r.doc_id, r.item_id) for r in found} == expected | {(len(texts) - 3, 9)}


def test_secrets_and_mask(spark, docs, nothing):
    # All of these secrets are made up for the test.
    chance = random.Random(1)
    key = lambda n, letters: "".join(chance.choice(letters) for _ in range(n))
    mixed, lower = "abcdefghijkXYZKLMQR0123456789", "0123456789abcdef"
    loose = key(36, mixed)
    texts = [f'é API-key: no. Password = "{key(14, mixed)}" and AKIA{key(16, "ABCDEF234567")}', f"({key(40, lower)})", f"see {loose} here", "an extraordinarilylongbutordinaryword stays", None, "token=short"]
    word = lambda: "".join(chance.choice(["con", "fi", "gu", "ra", "tion", "im", "ple", "men", "ta", "ly", "or", "di", "na", "ry"]) for _ in range(4))
    texts += [f"{' '.join(word() for _ in range(40))} {key(32, lower)} secret={key(30, mixed)}" for _ in range(60)]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(held, secret_scan.SecretModel.fit(held))
    rows = {r.doc_id: r for r in secret_scan.mask_secrets(found.withColumn("whole", F.col("text"))).collect()}
    kinds = {k: [s.kind for s in r.secrets] for k, r in rows.items()}
    assert [kinds[k] for k in range(6)] == [["assign", "access"], ["hex"], ["random"], [], [], []]
    span = rows[2].secrets[0]
    assert rows[2].whole[span.start : span.end] == loose and rows[2].text == "see [secret] here"
    assert rows[1].text == "([secret])" and rows[3].text == texts[3] and rows[4].text is None
    model = secret_scan.SecretModel.fit(nothing)
    assert secret_scan.find_secrets(nothing, model).count() == 0 and secret_scan.find_secrets(docs, model).count() == len(ODD) + 2


def test_secrets_joined_to_ordinary_words(spark):
    # All of these secrets are made up for the test.
    chance = random.Random(2)
    key = lambda n: "".join(chance.choice("abcdefghijkXYZKLMQR0123456789") for _ in range(n))
    syllables = ["con", "fi", "gu", "ra", "tion", "ser", "vi", "ce", "no", "ti", "da", "ta", "ba", "se", "cre", "den", "tial"]
    word = lambda: "".join(chance.choice(syllables) for _ in range(4))
    ordinary = [f"{' '.join(word() for _ in range(40))} secret={key(30)}" for _ in range(100)]
    model = secret_scan.SecretModel.fit(spark.createDataFrame([(t,) for t in ordinary], "text string"))
    names = ["configuration_credential=", "service/notification/", "database/configuration/credential/"]
    texts = [f"{name}{key(24)}" for name in names] + [f"{name}data" for name in names] + ["-" * 60, "a/b/c/d/e/f/g/h/i/j/k"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in found if r.secrets} == {0, 1, 2}


def test_rare_secrets_are_learnt_from(spark):
    # The secrets are made up for the test.
    chance = random.Random(3)
    key = lambda: "".join(chance.choice("abcdefghijkXYZKLMQR0123456789") for _ in range(30))
    texts = [f"ordinary sentences numbered {k} without anything confidential" for k in range(20_000)]
    texts[::200] = [f"password={key()}" for _ in range(100)]
    held = spark.createDataFrame([(t,) for t in texts], "text string")
    model = secret_scan.SecretModel.fit(held, sample_rows=100)
    few = spark.createDataFrame([(f"see {key()} here",), ("extraordinarysentences",)], "text string")
    assert [len(r.secrets) for r in secret_scan.find_secrets(few, model).collect()] == [1, 0]


def test_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(0)
    base = chance.normal(size=(400, 16))
    near = base[:150] + chance.normal(size=(150, 16)) * 0.05
    rows = [(k, v.astype("float32").tolist(), k % 2) for k, v in enumerate([*base, *near, *[base[3]] * 50])]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 1), (905, [None] + [1.0] * 15, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    assert [found[k][0] for k in range(len(rows))] == linked.sum(axis=1).tolist()
    assert all(found[k][1] == found[j][1] for k, j in zip(*np.nonzero(linked), strict=True))
    assert all(found[k] == (0, k) for k, *_ in odd)
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_uneven_vectors_meet_all_their_neighbours():
    chance = np.random.default_rng(0)
    spread = np.exp(-np.arange(384) / 4.0)
    base = chance.normal(size=(4000, 384)) * spread
    near = base + chance.normal(size=base.shape) * spread * 0.12
    base, near = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (base, near))
    linked = (base * near).sum(axis=1) >= 0.98
    index = embeddings.MultiIndex.fit(base, 16, 0.98)
    (home, visits), (other, back) = index.cells(base[linked]), index.cells(near[linked])
    assert linked.sum() > 1000 and (home != other).sum() > 100
    assert all(a == b or b in v or a in w for a, v, b, w in zip(home, visits, other, back, strict=True))


@pytest.mark.parametrize("codewords", [8, 32])
def test_traversal_reaches_its_target_recall(codewords):
    chance = np.random.default_rng(1)
    base = chance.normal(size=(3000, 64)) + 2 * chance.normal(size=(40, 64))[np.arange(3000) % 40]
    near = base + chance.normal(size=base.shape) * 0.2 * np.linalg.norm(base, axis=1, keepdims=True) / 8
    base, near = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (base, near))
    linked = (base * near).sum(axis=1) >= 0.98
    assert linked.sum() > 1000
    seen = {}
    for recall in (0.95, 1.0):
        index = embeddings.MultiIndex.fit(base, codewords, 0.98, recall)
        (home, visits), (other, back) = index.cells(base[linked]), index.cells(near[linked])
        met = [a == b or b in v or a in w for a, v, b, w in zip(home, visits, other, back, strict=True)]
        seen[recall] = np.mean(met), sum(map(len, visits))
    assert seen[1.0][0] == 1 and 0.9 <= seen[0.95][0]
    assert seen[0.95][1] < seen[1.0][1] / 2
    margins = [m[0] for m in index.margins(base[:1])]
    distances = (margins[0][:, None] ** 2 + margins[1] ** 2).ravel()
    order = list(index.nearest_cells(*margins))
    assert sorted(order) == np.flatnonzero(distances <= index.reach**2).tolist()
    assert (np.diff(distances[order]) >= 0).all()


def test_shards(spark, docs, nothing):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    written = sharding.write_shards(many, run_folder(spark, "shards"), 8, part_rows=50).toPandas()
    assert len(written) == 5000 and written["shard"].between(0, 7).all()
    for _, shard in written.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = written[written["shard"] != written["grown_shard"]]
    assert (moved["grown_shard"] == 8).all() and 400 < len(moved) < 720
    assert sharding.write_shards(docs, run_folder(spark, "shards"), 3).count() == len(ODD) + 2
    assert sharding.write_shards(nothing, run_folder(spark, "shards"), 3).count() == 0


def test_quality_ranking(docs, nothing):
    chance = random.Random(0)
    words = "a plain sentence of common words that says something about the town and its river".split()
    good = [" ".join(chance.choices(words, k=60)) + "." for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in chance.choices(words, k=60)) for _ in range(50)]
    sample = pd.DataFrame({"text": good[:150] + bad[:40], "label": [1] * 150 + [0] * 40})
    ranking = quality.Ranking.fit(sample)
    assert all(ranking.score(t) < quality.GOOD for t in bad[40:])
    assert sum(ranking.score(t) >= quality.GOOD for t in good[150:]) >= 48
    assert quality.score_quality(docs, ranking).where("score between 0 and 1").count() == len(ODD) + 2
    assert quality.score_quality(nothing, quality.Ranking.fit(sample.head(0))).count() == 0


def test_quality_ranking_learns_from_every_row(spark, nothing):
    chance = random.Random(1)
    words = "a plain sentence of common words that says something about the town and its river".split()
    good = [" ".join(chance.choices(words, k=60)) + "." for _ in range(6000)]
    bad = [" ".join(w + "$$$" for w in chance.choices(words, k=60)) for _ in range(40)]
    rows = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, label int")
    learn = lambda some: quality.Ranking.learn(quality.measured(some))
    pairs = quality.pairs_of(quality.measured(rows).select(F.col("features").alias("x"), (F.col("label") == 1).alias("good")), 6000, 40)
    assert pairs.count() == 6000
    ranking = learn(rows)
    assert [ranking.score(t) >= quality.GOOD for t in good + bad] == [True] * 6000 + [False] * 40
    assert all(learn(rows.where("label = 1")).score(t) >= quality.GOOD - 0.3 for t in good[:5])
    assert learn(rows.where("label = 0")).score(bad[0]) < 0.01
    assert learn(nothing.select("text", F.lit(1).alias("label"))).score("text") == pytest.approx(quality.GOOD)


def test_toxicity_lexicon(docs, nothing):
    # The insults and the sentences around them are made up for the test.
    chance = random.Random(0)
    words = "people met near old bridge today while rain fell over quiet fields again".split()
    clean = [" ".join(chance.choices(words, k=40)) + (" trash can" if k % 3 == 0 else "") for k in range(120)]
    toxic = [" ".join([*chance.choices(words, k=20), chance.choice(["idiot", "trash person"]), *chance.choices(words, k=20)]) for _ in range(60)]
    lexicon = toxicity.Lexicon.fit(pd.DataFrame({"text": clean + toxic, "label": [0] * 120 + [1] * 60}))
    line = " ".join(words)
    assert all(lexicon.score(f"{line} {t} {line}") >= 0.5 for t in ("idiot", "1d10t", "іdiоt", "IDIOT!"))
    assert lexicon.score(f"{line} trash can idiot {line}") >= 0.5
    assert lexicon.score(f"{line} trash can {line}") < 0.5 and lexicon.score(line) < 0.5
    assert toxicity.score_toxicity(docs, lexicon).where("score < 0.5").count() == len(ODD) + 2
    assert toxicity.score_toxicity(nothing, toxicity.Lexicon.fit(pd.DataFrame({"text": [], "label": []}))).count() == 0


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><div id="cookie-notice">We use cookies.</div>
<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class="post-content"><h1>Title &amp; more</h1>
<p>First <b>bold</b> words of a text that goes on for\n a while, with commas,<br>and a break.<p>Second paragraph, not closed, which is also a longer one.
<div class="advert">Buy now!</div><p>Last one of the text, again with several words in it.</p></div>
<section id="comments"><div class="comment"><p>Great article, thank you for writing it all down!</p></div></section><footer>&copy; 2020 Somebody</footer></body>"""


def test_main_text(spark):
    trees = main_text.fit([PAGE] * 3, layouts=400)
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain text"), (5, "<p" * 1000), (6, '<a href="' + "x" * 100_000)], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract(pages, trees).collect()}
    assert found[1].split("\n") == [
        "Title & more", "First bold words of a text that goes on for a while, with commas, and a break.",
        "Second paragraph, not closed, which is also a longer one.", "Last one of the text, again with several words in it."]
    assert found[2] == found[3] == "" and found[4] == "plain text"


@pytest.mark.parametrize(("html", "blocks"), [
    ("a<svg/>b<p>c", ["ab", "c"]), ('a<svg viewBox="0 0"/>b', ["ab"]), ("a<svg w=1/>b</svg>c", ["ac"]), ("a<script/>b</script>c", ["ac"]),
    ("<a title=it's>two</a> three's", ["two three's"]), ("<a x = \"1>2\" y='>'>t", ["t"]), ('<a b="never closed>rest', ["rest"])])
def test_markup_that_browsers_show(html, blocks):
    assert [text for _, text in read_page(html).blocks] == blocks


def test_time_for_deep_pages_grows_with_their_length():
    begin = time.perf_counter()
    for html in ("<div>" * 20_000, "<p><td>" * 20_000, "<li><div>" * 10_000, "<a b='x'>" * 20_001):
        page = read_page(f"{html}text")
        main_text.features(page)
        assert page.blocks == [(len(page.tag) - 1, "text")]
    assert time.perf_counter() - begin < 10


def test_labels_from_their_own_table(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text", "id as label").union(spark.sql("select 1L, 'again', 0L from range(500)"))
    labels = spark.range(1000).selectExpr("id as doc_id", "if(id % 100 = 0, 1, 0) as toxic", "'clashes' as text")
    sample = labelled_sample(docs, "doc_id", "text", "toxic", 100, 100, labels)
    assert sample["label"].sum() == 10 and 60 < len(sample) < 160 and not sample["text"].duplicated().any()
    assert labelled_sample(docs, "doc_id", "text", "toxic", 100, 100, labels.limit(0)).empty
