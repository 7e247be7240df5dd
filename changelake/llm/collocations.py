"""Phrases whose words stand together more often than apart.

Every run of one to three words is named by a fingerprint: a polynomial of its
words' hashes, taken from one running sum over the text.  Only fingerprints,
counts and the documents they stand in are shuffled.  The texts of frequent
phrases are then read from the first and the last of those documents, which also
shows whether two phrases share a fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.storage import stored

#: Words end at a space or a tab, pieces of text at these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # never part of a UTF-8 text
CLEAN = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
UNKNOWN = "und"
#: Characters of text that are counted together before anything is shuffled.
CHUNK_CHARS = 1 << 22
BASE = 0x9E3779B97F4A7C15
#: The score of a cut; the products pass 64 bits.
SCORE = (
    "cast(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) as decimal(38, 0))"
    " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
)


class Fingerprints:
    """Names of word runs under one ``seed``.  The two lowest bits of a
    fingerprint are its number of words."""

    def __init__(self, seed: int):
        self.seed = seed
        self.words = {BREAK: 0}

    def word(self, word: bytes) -> int:
        found = self.words.get(word)
        if found is None:
            found = self.words[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return found

    def runs(self, words: list[bytes], code: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(starts, fingerprints) of all runs of one, two and three words that
        cross no break, in a language with the hash ``code``."""
        hashes = np.fromiter(map(self.word, words), np.uint64, len(words))
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))
        up, down = powers(BASE), powers(pow(BASE, -1, 1 << 64))
        sums = np.append(np.uint64(0), np.cumsum(hashes * down[:-1]))
        whole, found = np.ones(len(words), bool), []
        for size in (1, 2, 3):
            whole = whole[: max(0, len(words) - size + 1)] & (hashes[size - 1 :] != 0)
            starts = np.flatnonzero(whole)
            value = (sums[starts + size] - sums[starts]) * up[starts + size - 1] + np.uint64(code * (2 * size + 1) % (1 << 64))
            found.append((starts, (value & ~np.uint64(3) | np.uint64(size)).view(np.int64)))
        return found


def words_of(text: str | None) -> list[bytes]:
    """The words in lower case (A to Z only), with a break between pieces."""
    return (text or "").encode("utf-8", "replace").lower().translate(CLEAN).replace(BREAK, b" \xff ").split()


def count_runs(seed: int, buckets: int):
    """Count the runs of a task's texts, chunk by chunk; a language's code,
    with its two lowest bits cleared, stands for any of its words.

    The counts leave as one row for each of ``buckets``, with arrays that are
    ordered by document: they take half the room of single rows."""

    def counted(keys: list[int], runs: list[np.ndarray], words: Counter) -> pd.DataFrame:
        ends = np.cumsum([len(r) for r in runs])
        value, first, count = np.unique(np.concatenate(runs), return_index=True, return_counts=True)
        first = np.searchsorted(ends, first, side="right")  # the first text that has it
        value = np.append(value, np.fromiter(words.keys(), np.int64, len(words)))
        count, first = np.append(count, list(words.values())).astype(np.int64), np.append(first, np.zeros(len(words), np.int64))
        bucket = (value >> 2) % buckets
        order = np.lexsort((first, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        split = lambda column: np.split(column[order], cuts) if len(order) else []
        return pd.DataFrame({"bucket": [int(b[0]) for b in split(bucket)], "runs": split(value), "docs": split(np.array(keys, np.int64)[first]), "counts": split(count)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, keys, found, words, held = Fingerprints(seed), [], [], Counter(), 0
        for batch in batches:
            for key, code, text in zip(batch["key"], batch["code"], batch["text"], strict=True):
                runs = [values for _, values in names.runs(words_of(text), code)]
                keys.append(key)
                found.append(np.concatenate(runs))
                words[code & ~3] += len(runs[0])
                held += len(text or "")
                if held >= CHUNK_CHARS:
                    yield counted(keys, found, words)
                    names, keys, found, words, held = Fingerprints(seed), [], [], Counter(), 0
        if keys:
            yield counted(keys, found, words)

    return count


def phrase_texts(seed: int):
    """Find the wanted runs of each document and write them out, with the
    fingerprints of the parts on either side of every cut."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, rows = Fingerprints(seed), []
            for lang, code, text, wanted in zip(batch["lang"], batch["code"], batch["text"], batch["wanted"], strict=True):
                words = words_of(text)
                runs = names.runs(words, code)
                at = [dict(zip(starts.tolist(), values.tolist(), strict=True)) for starts, values in runs]
                for size, (starts, values) in enumerate(runs[1:], 2):
                    chosen = np.flatnonzero(np.isin(values, wanted))
                    for k in chosen[np.unique(values[chosen], return_index=True)[1]].tolist():
                        start = int(starts[k])
                        lefts = [at[cut - 1][start] for cut in range(1, size)]
                        rights = [at[size - cut - 1][start + cut] for cut in range(1, size)]
                        rows.append((int(values[k]), lang, b" ".join(words[start : start + size]).decode(), lefts, rights))
            yield pd.DataFrame(rows, columns=["run", "lang", "phrase", "lefts", "rights"])

    return find


def frequent_phrases(docs: DataFrame, least: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(run, count) of all runs that stand ``least`` times or more, totals of
    languages included, and (run, lang, phrase, lefts, rights) of those of two
    or three words, once for each text that was found under the fingerprint."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.mapInPandas(count_runs(seed, partitions), "bucket int, runs array<long>, docs array<long>, counts array<long>")
    # One bucket a partition: the arrays are unpacked after the shuffle.
    runs = packed.repartitionById(partitions, F.col("bucket")).select("bucket", F.inline(F.arrays_zip("runs", "docs", "counts")).alias("run", "doc", "count"))
    counted = runs.groupBy("bucket", "run").agg(F.sum("count").alias("count"), F.min("doc").alias("first"), F.max("doc").alias("last"))
    size = F.col("run").bitwiseAND(F.lit(3))
    frequent = stored(counted.where((F.col("count") >= least) | (size == 0)).drop("bucket"), "frequent_runs")
    places = frequent.where(size > 1).select("run", F.explode(F.array_distinct(F.array("first", "last"))).alias("key"))
    wanted = places.groupBy("key").agg(F.collect_list("run").alias("wanted"))
    texts = docs.join(wanted, "key").select("lang", "code", "text", "wanted").mapInPandas(phrase_texts(seed), "run long, lang string, phrase string, lefts array<long>, rights array<long>")
    return frequent.select("run", "count"), stored(texts.distinct(), "phrase_texts")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50, key: str = "doc_id", lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language as (lang, rank, phrase, a, l, r, n,
    score).

    A phrase has two or three words and stands ``a`` times, ``least`` at the
    fewest.  Cut in two, its parts stand ``l`` and ``r`` times; its score is a
    million times a * a / (l * r), rounded down, at the cut where that is
    lowest, the first of several.  ``n`` counts all words of the language.  A
    phrase is left out if a longer one holds it and has at least ``inside`` per
    cent of its occurrences.

    Words are in lower case (A to Z only); phrases do not cross punctuation or
    line ends.  Null texts count as empty, documents without a language as
    language ``und``.  Keys are whole numbers that only help to find a text again:
    they may be null or repeated.  Repeated rows count each time; no rows, or no
    frequent phrase, give no rows.  Other columns do not matter."""
    rows = docs.select(F.coalesce(key, F.lit(-1)).cast("long").alias("key"), F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    rows = rows.withColumn("code", F.xxhash64("lang"))
    seed = 0
    while True:
        counts, texts = frequent_phrases(rows, least, seed)
        if texts.groupBy("run").count().where("count > 1").isEmpty():
            break
        seed += 1  # two phrases share a fingerprint: take others
    number = lambda name, run: counts.select(F.col("run").alias(run), F.col("count").alias(name))
    phrases = texts.join(counts, "run").withColumnRenamed("count", "a")
    cuts = phrases.select("run", "lang", "phrase", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "parts"))
    cuts = cuts.select("run", "lang", "phrase", "a", "cut", F.col("parts.lefts").alias("left"), F.col("parts.rights").alias("right"))
    cuts = cuts.join(number("l", "left"), "left").join(number("r", "right"), "right")
    scored = cuts.withColumn("score", F.expr(SCORE)).groupBy("run", "lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    longer = phrases.where(F.size("lefts") > 1).select("a", F.explode(F.array(F.col("lefts")[1], F.col("rights")[0])).alias("run"))
    longest = longer.groupBy("run").agg(F.max("a").alias("held"))
    kept = scored.join(longest, "run", "left").where(F.coalesce(100 * F.col("held") < inside * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    whole = F.xxhash64("lang").bitwiseAND(F.lit(~3))
    return ranked.withColumn("whole", whole).join(number("n", "whole"), "whole").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n", F.col("best.score").alias("score"))
