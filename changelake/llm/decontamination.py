"""Find training documents that hold passages of benchmark items.

One scan of the documents looks up the rarer word pairs of a block of items.
Each place that shares as many as a copy must keep is aligned with the item, so
that edited copies are found too, however their changes are spread and however
many other copies there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import stored

WORD = re.compile(r"\w+")
#: A copy is worth at least this many equal words; an item with fewer is found
#: only in texts that consist of it.
LEAST_WORDS = 8
#: A copy of an item in a document.
COPY = ("item_id", "similarity", "passage")
COPIES = "array<struct<item_id:long,similarity:double,passage:string>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class SeedIndex:
    """The word pairs of a block of items.

    An alignment that reaches ``least`` of an exact copy's score keeps a known
    number of the item's pairs of neighbours: a changed or missing word breaks two
    pairs and costs 1.5, any other edit breaks fewer for its cost.  So the pairs
    that most items share need not be looked up, and places with fewer of the
    others than a copy must keep are passed over.  No copy is lost by either."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.items = [(key, words_of(text)) for key, text in items]
        self.least = least
        self.whole = defaultdict(list)
        self.ids: dict[str, int] = {}
        codes = []
        for key, words in self.items:
            if len(words) < LEAST_WORDS:
                self.whole[" ".join(words)].append(key)
                words = []
            codes.append(np.array([self.ids.setdefault(w, len(self.ids)) for w in words], np.int64))
        self.lengths = np.array([len(c) for c in codes], np.int64)
        item = np.repeat(np.arange(len(codes)), np.maximum(self.lengths - 1, 0))
        at = np.concatenate([np.arange(len(c) - 1) for c in codes if len(c)] or [np.zeros(0, np.int64)])
        pair = np.concatenate([self.pairs(c[:-1], c[1:]) for c in codes if len(c)] or [np.zeros(0, np.int64)])
        kept = np.maximum(np.ceil(self.lengths - 1 - (1 - least) * self.lengths * 4 / 3 - 1e-9).astype(np.int64), 1)
        common = kept // 2
        self.needed = kept - common
        _, same, often = np.unique(pair, return_inverse=True, return_counts=True)
        order = np.lexsort((at, -often[same], item))  # each item's most frequent pairs first
        place = np.arange(len(order)) - np.searchsorted(item, item[order])
        rare = order[place >= common[item[order]]]
        rare = rare[np.argsort(pair[rare], kind="stable")]
        self.item, self.at = item[rare], at[rare]
        self.seeds, first = np.unique(pair[rare], return_index=True)
        self.first = np.append(first, len(rare))

    @staticmethod
    def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right

    def hits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a text has pairs of items, side by side or with a word between
        them: the items, and the places in the text and in the item."""
        codes = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        known = [np.flatnonzero((codes[:-gap] >= 0) & (codes[gap:] >= 0)) for gap in (1, 2)]
        value = np.concatenate([self.pairs(codes[k], codes[k + gap]) for gap, k in enumerate(known, 1)])
        starts = np.concatenate(known)
        spot = np.minimum(np.searchsorted(self.seeds, value), len(self.seeds) - 1)
        found = self.seeds[spot] == value
        starts, spot = starts[found], spot[found]
        many = self.first[spot + 1] - self.first[spot]
        row = np.arange(many.sum()) + np.repeat(self.first[spot] - np.cumsum(many) + many, many)
        return self.item[row], np.repeat(starts, many), self.at[row]

    def places(self, words: list[str]) -> Iterator[tuple[int, list[str], list[str]]]:
        """Where items may occur in a text: the item's key and words, and the
        words of the passage."""
        if not len(self.seeds) or len(words) < 2:
            return
        item, start, at = self.hits(words)
        enough = np.bincount(item, minlength=len(self.items)) >= self.needed
        order = np.flatnonzero(enough[item])
        order = order[np.lexsort((start[order], item[order]))]
        item, start, at = item[order], start[order], at[order]
        edges = np.flatnonzero(np.diff(item, prepend=-1, append=-1)) if len(item) else []
        for a, b in zip(edges[:-1], edges[1:]):
            key, own = self.items[item[a]]
            t, p, reach = start[a:b], at[a:b], 2 * len(own)
            # A copy at the limit has up to one added word for each of its own.
            ends = np.searchsorted(t, t + reach, "right")
            full = ends - np.arange(len(t)) >= self.needed[item[a]]
            inside = np.zeros(len(t) + 1, np.int64)
            np.add.at(inside, np.flatnonzero(full), 1)
            np.add.at(inside, ends[full], -1)
            t, p = (x[np.cumsum(inside[:-1]) > 0] for x in (t, p))
            for run in np.split(np.arange(len(t)), np.flatnonzero(np.diff(t) > reach) + 1):
                if len(run):
                    low, high = (t[run] - p[run]).min() - len(own), (t[run] - p[run]).max() + 2 * len(own)
                    yield key, own, words[max(0, low) : high]

    def copies(self, text: str | None) -> list[tuple[int, float, str]]:
        """The copies of items in a text: values of ``COPY``."""
        words = words_of(text)
        found = [(key, 1.0, " ".join(words)) for key in self.whole.get(" ".join(words), [])] if 0 < len(words) < LEAST_WORDS else []
        for key, own, passage in self.places(words):
            least = max(self.least, LEAST_WORDS / len(own))
            if most_similar(own, passage) >= least and (score := similarity(own, passage)) >= least:
                known = set(own)
                shared = [k for k, w in enumerate(passage) if w in known]
                found.append((key, score, " ".join(passage[shared[0] : shared[-1] + 1])))
        return found


def most_similar(item: list[str], passage: list[str]) -> float:
    """What :func:`similarity` can reach at most, whatever the order of the
    passage's words."""
    there, value, best = set(passage), 0.0, 0.0
    for word in item:
        value = value + 1 if word in there else max(0.0, value - 0.5)
        best = max(best, value)
    return best / max(1, len(item))


def similarity(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the
    score of an exact copy: 1 for an equal word, -0.5 for a changed, added or
    missing one."""
    codes = {w: k for k, w in enumerate(dict.fromkeys(passage))}
    text = np.array([codes[w] for w in passage])
    gaps = 0.5 * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        step = np.maximum(row - 0.5, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == codes.get(word, -1), 1.0, -0.5))
        row = np.maximum.accumulate(step + gaps) - gaps  # words added in the passage
        best = max(best, float(row.max()))
    return best / max(1, len(item))


def blocks(items: DataFrame, key: str, text: str, block_words: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of about ``block_words`` words, one block
    at a time on the driver."""
    block, size = [], 0
    rows = items.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t")).where("t is not null").distinct()
    for k, t in rows.toLocalIterator():
        block.append((k, t))
        size += len(words_of(t))
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def copies_in(text: Column, index: SeedIndex) -> Column:
    """The copies of the index's items in a text, as ``COPIES``."""

    @F.pandas_udf(COPIES)
    def copies(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(COPY, copy, strict=True)) for copy in index.copies(t)] for t in texts], dtype=object)

    return copies(text)


def uncontaminated(
    docs: DataFrame, items: DataFrame, least: float = 0.5, text: str = "text",
    item_key: str = "item_id", item_text: str = "text", block_words: int = 500_000,
) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item, as
    :func:`contaminated` finds them.  Each row is judged by its text alone, so
    keys may be null or repeated."""
    kept = docs
    for n, block in enumerate(blocks(items, item_key, item_text, block_words)):
        rows = stored(kept, "uncontaminated") if n else kept  # one block's index at a time on the workers
        kept = rows.where(F.size(copies_in(F.col(text), SeedIndex(block, least))) == 0)
    return kept


def contaminated(
    docs: DataFrame, items: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", block_words: int = 500_000,
) -> DataFrame:
    """(``key``, item_id, similarity, passage) for each document and benchmark
    item of which it holds a copy, exact or edited: the best place, if its
    alignment reaches ``least`` of an exact copy's score.

    Every copy that a full alignment would find is found.  An item of fewer than
    ``LEAST_WORDS`` words, such as "yes", counts only where it is the whole text.
    The items are the query set: they go to the workers in blocks of
    ``block_words`` words, and each block scans the documents once.  Null and wordless texts
    match nothing; repeated rows give one result; no items, no rows."""
    found = []
    for block in blocks(items, item_key, item_text, block_words):
        copies = docs.select(F.col(key).alias("doc"), copies_in(F.col(text), SeedIndex(block, least)).alias("copies"))
        found.append(stored(copies.select("doc", F.inline("copies")), "benchmark_copies"))
    if not found:
        return docs.select(F.col(key), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("similarity"), F.lit("").alias("passage")).where("false")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = every.groupBy("doc", "item_id").agg(F.max(F.struct("similarity", "passage")).alias("best"))
    return best.select(F.col("doc").alias(key), "item_id", "best.similarity", "best.passage")
