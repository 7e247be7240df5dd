"""Compress vectors to short codes with codebooks learnt from all of them.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in its position's codebook.  Parts repeat, and many more share
their first dimensions, so the distances to all entries are worked out along a
trie of the distinct parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, SCALE = 16, 64, 256
#: Scaled components are kept within this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Distinct parts whose distances are held at a time.
BLOCK = 8192


def complete(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def scaled_parts(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Integer parts, (rows, PARTS, width); short vectors are filled up with zeros."""
    whole, sizes = np.zeros((len(vectors), PARTS * width)), np.array([len(v) for v in vectors])
    if sizes.any():
        whole[np.arange(PARTS * width) < sizes[:, None]] = np.concatenate(list(vectors))
    return np.clip(np.floor(SCALE * whole), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), PARTS, width)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each of ``parts`` (the lowest index if
    several are), and its squared distance.

    Sorted, the distinct parts are the leaves of a trie in depth-first order;
    a node's distances are its parent's plus those in one more dimension.  The
    walk takes a block of leaves at a time, so its memory does not grow."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    fresh = np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1)) if len(ranked) else np.zeros(0, bool)
    leaves = ranked[fresh]
    entry, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for at in range(0, len(leaves), BLOCK):
        block = leaves[at : at + BLOCK]
        sums, node, begins = np.zeros((1, len(book)), np.int64), np.zeros(len(block), np.int64), np.arange(len(block)) == 0
        for depth in range(block.shape[1]):
            begins[1:] |= block[1:, depth] != block[:-1, depth]
            heads = np.flatnonzero(begins)
            sums = sums[node[heads]] + (block[heads, depth, None] - book[:, depth]) ** 2
            node = np.cumsum(begins) - 1
        entry[at : at + BLOCK] = sums.argmin(axis=1)[node]
        distance[at : at + BLOCK] = sums.min(axis=1)[node]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(fresh) - 1
    return entry[leaf], distance[leaf]


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", rounds: int = 2) -> np.ndarray:
    """Codebooks, (PARTS, entries, width), of all vectors that are complete.

    Each starts as the parts of the ``ENTRIES`` vectors with the smallest keys
    (all of them if there are fewer).  A round assigns every part to its nearest
    entry and moves each entry to the floor of its parts' mean; unused entries
    stay.  Tasks return only their sums for each entry."""
    usable = complete(vectors, vector).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    width = -(-(usable.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS)
    first = usable.orderBy("key", "vector").limit(ENTRIES).collect()
    books = scaled_parts([np.array(row.vector, float) for row in first], width).transpose(1, 0, 2)
    for _ in range(rounds if first and width else 0):
        totals = usable.mapInPandas(entry_sums(books), "part int, entry int, place int, total long").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        for row in totals.collect():
            sums[row.part, row.entry, row.place] = row.total
        counts = sums[..., width:]
        books = np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), books)
    return books


def entry_sums(books: np.ndarray):
    """What one task adds to each entry: its parts' components, then their number."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = books.shape[2]
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for position, parts in enumerate(scaled_parts(batch["vector"], width).transpose(1, 0, 2)):
                entry, _ = nearest_entries(parts, books[position])
                np.add.at(sums[position], entry, np.column_stack((parts, np.ones(len(parts), np.int64))))
        part, entry, place = np.nonzero(sums)
        yield pd.DataFrame({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "place": place.astype(np.int32), "total": sums[part, entry, place]})

    return add


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ("vec_id",), vector: str = "embedding") -> DataFrame:
    """The columns ``keep`` of every complete vector, with ``code``, its
    entries' indexes as two hex digits each, and ``error``, the squared
    distance to them in scaled units.

    Vectors that are null or hold a null, an infinity or no number have no
    code and are left out.  Other columns do not matter; repeated rows stay
    repeated; no rows give no rows.  Vectors of unequal length are compared as
    if filled up with zeros; components beyond 65,536 count as that."""

    @F.pandas_udf("code string, error long")
    def coded(batch: pd.Series) -> pd.DataFrame:
        parts = scaled_parts(batch, books.shape[2])
        entries, error = np.zeros((len(batch), PARTS), np.uint8), np.zeros(len(batch), np.int64)
        for position in range(PARTS if books.shape[2] else 0):
            entries[:, position], distance = nearest_entries(parts[:, position], books[position])
            error += distance
        return pd.DataFrame({"code": [row.tobytes().hex() for row in entries], "error": error})

    found = complete(vectors, vector).select(F.struct(*keep).alias("kept"), coded(F.col(vector).cast("array<double>")).alias("found"))
    return found.select(*(F.col("kept")[c].alias(c) for c in keep), "found.code", "found.error")
