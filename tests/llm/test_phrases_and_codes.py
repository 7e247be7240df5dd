"""Collocations and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from changelake.llm import collocations, jobs, vector_codes

TEXTS = "doc_id long, text string, lang string, score string"


def plain_collocations(rows, least, top):
    """All phrases, counted by their texts."""
    counts, totals, found = {}, Counter(), {}
    for _, text, lang, _ in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            seen.update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return found


def test_collocations_equal_plain_counts(spark):
    chance = random.Random(0)
    words = ["New", "york", "city", "é", "É", "a", "b", "日本", "of the", "x\ty", "u\x1fv"]
    text = lambda: "".join(chance.choice(words) + chance.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60))
    rows = [(k, text(), chance.choice(["en", "de", None, "und"]), "clashes") for k in range(120)]
    rows += [rows[0]] * 3 + [(None, text(), "en", None), (None, text(), "en", None), (5, text(), "de", None), (200, None, "en", None), (201, "", None, None), (202, " .,", "fr", None), (203, "new york " * 20_000, "en", None)]
    found = collocations.collocations(spark.createDataFrame(rows, TEXTS), least=10, top=25).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == plain_collocations(rows, 10, 25)
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    row = spark.sql("select 999999999999999L a, 999999999999999L l, 999999999999998L r").selectExpr(collocations.SCORE).first()
    assert row[0] == 10**6 * 999999999999999**2 // (999999999999999 * 999999999999998)


def plain_codes(rows, rounds=2):
    kept = sorted((k, [int(np.floor(256 * np.float64(x))) for x in v], label) for k, v, label in rows)
    width = len(kept[0][1]) // 16
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, width)
    books = parts[:64].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        entry = distance.argmin(axis=2)
        for p in range(16) if step < rounds else ():
            for e in range(books.shape[1]):
                if (mine := entry[:, p] == e).any():
                    books[p, e] = parts[mine, p].sum(axis=0) // mine.sum()
    return {k: (bytes(e.tolist()).hex(), int(d)) for (k, *_), e, d in zip(kept, entry, distance.min(axis=2).sum(axis=1), strict=True)}, books


def test_vector_codes_equal_plain_rounds(spark, scratch):
    chance = np.random.default_rng(0)
    rows = [(int(k), (chance.normal(size=64) * 0.1).round(2).astype("float32").tolist(), [None, 1, 2][k % 3]) for k in chance.permutation(300)]
    rows += [(1000 + k, rows[7][1], 1) for k in range(100)]
    odd = [(-3, None, 1), (-2, [float("nan")] * 64, 1), (-1, [float("inf")] + [0.0] * 63, None), (2000, [None] + [1.0] * 63, 2)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = {r.vec_id: r for r in jobs.compressed_vectors(spark, scratch).collect()}
    codes, books = plain_codes(rows)
    assert {k: (r.code, r.error) for k, r in found.items()} == codes
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    label = {k: name for k, _, name in rows}
    assert all(r.label_error == sum(codes[j][1] for j in codes if label[j] == label[k]) for k, r in found.items())


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, code string"
    few = spark.createDataFrame([(1, [0.5, -0.5, 1e300], "clashes"), (1, [0.5], None), (None, [], None)], schema)
    books = vector_codes.learn_codebooks(few)
    assert books.shape == (16, 3, 1)
    found = vector_codes.encode_vectors(few, books).collect()
    assert len(found) == 3 and all(r.error == 0 for r in found)
    assert vector_codes.encode_vectors(few.limit(0), vector_codes.learn_codebooks(few.limit(0))).count() == 0
