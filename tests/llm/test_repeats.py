"""Removal of repeated passages against a plain search for every string."""

from __future__ import annotations

import random

import pytest

from changelake.llm import repeats


def plain_removal(rows, length):
    first, found = {}, []
    texts = [((1 << 63) - 1 if key is None else key, (text or "").encode()) for key, text, _ in rows]
    for key, data in texts:
        for k in range(len(data) - length + 1):
            string = data[k : k + length]
            first[string] = min(key, first.get(string, key))
    for (own, *_), (key, data) in zip(rows, texts, strict=True):
        gone = {j for k in range(len(data) - length + 1) if first[data[k : k + length]] < key for j in range(k, k + length)}
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        found.append((own, len(data), len(gone), sum(k - 1 not in gone for k in gone), kept))
    return sorted(found, key=str)


@pytest.mark.parametrize("chunk", [1 << 24, 1 << 10])
def test_repeats_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    chance = random.Random(chunk)
    words = [("".join(chance.choice("abcdé ") for _ in range(chance.randrange(1, 9)))) for _ in range(300)]
    text = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passages, line = [text(n) for n in (8, 10, 12, 30, 200)], text(12)[:60]
    rows = []
    for k in range(150):
        own = text(chance.randrange(60))
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(own) + 1)
            own = own[:at] + chance.choice([*passages, line, line]) + own[at:]
        rows.append((k, own, None))
    near = passages[4]
    rows += [(200 + k, near[: k * 17] + "X" + near[k * 17 :], None) for k in range(20)] + [(300 + k, near, None) for k in range(20)]
    rows += [(400, "a" * 500, None), (401, "a" * 49, None), (402, "a" * 50, None), (403, "ab" * 100, None), (404, "b" + "ab" * 40, None)]
    rows += [(None, near, "no key"), (None, near + "?", "no key"), (7, rows[7][1], "again"), (7, rows[8][1], None), (500, None, None), (501, "", None), (-5, near[100:400], None)]
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    found = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(frame).collect()]
    assert sorted(found, key=str) == plain_removal(rows, 50)


def test_buckets_do_not_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET", 1000)
    rows = spark.createDataFrame([(k, f"{k:05d}" * 20) for k in range(1000)], "key long, text string")
    buckets = repeats.bucket_count(rows)
    assert buckets == 100
    answered = repeats.ask(rows, 50, strings=False, buckets=buckets)
    assert answered.rdd.getNumPartitions() == 100


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
