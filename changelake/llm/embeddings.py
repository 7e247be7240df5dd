"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  Each
vector lives in the cell of its nearest codewords and visits further cells in
order of distance, until the target share of its near duplicates must live in
those seen.  All that meet in a cell are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.llm.storage import HASH_RANGE, stored

#: Vectors of a cell that one task compares with as many others.
BLOCK = 2048
HOME, GUEST = 1, 2


def unit(vectors: pd.Series, size: int | None = None) -> np.ndarray:
    """Unit vectors as rows, filled with zeros up to ``size``."""
    size = size or max(map(len, vectors))
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors, strict=True):
        row[: min(size, len(vector))] = vector[:size]
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


@dataclass
class MultiIndex:
    """Codebooks of the two halves and how far vectors look for others."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, least: float, recall: float = 1.0, steps: int = 8) -> MultiIndex:
        """K-means on unit vectors.  With a ``recall`` of 1 the reach is how far
        apart vectors with cosine ``least`` are, with room for rounding, so no
        pair can be missed.  A smaller one is the share of made neighbours, the
        farthest that still link, whose cells lie within reach."""
        chance, books = np.random.default_rng(0), []
        for half in np.array_split(sample, 2, axis=1):
            book = half[chance.choice(len(half), min(codewords, len(half)), replace=False)]
            for _ in range(steps):
                nearest = ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
                sums, counts = np.zeros_like(book), np.bincount(nearest, minlength=len(book))
                np.add.at(sums, nearest, half)
                book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
            books.append(book)
        index = cls((books[0], books[1]), math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6)
        if recall < 1:
            # Neighbours differ as the vectors of the sample do, so in the same dimensions.
            away = sample[chance.permutation(len(sample))] - sample[chance.permutation(len(sample))]
            away -= (away * sample).sum(axis=1, keepdims=True) * sample
            away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
            lives = [m.argmin(axis=1) for m in index.margins(least * sample + math.sqrt(1 - least**2) * away)]
            first, second = (np.take_along_axis(m, k[:, None], axis=1) for m, k in zip(index.margins(sample), lives, strict=True))
            index.reach = min(index.reach, float(np.quantile(np.hypot(first, second), recall)) + 1e-6)
        return index

    def margins(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, how far vectors are at least from each codeword's
        cell: the distance to its border with the cell of the nearest one."""
        margins = []
        for half, book in zip(np.split(vectors, [self.halves[0].shape[1]], axis=1), self.halves, strict=True):
            distance = (book**2).sum(axis=1) - 2 * half @ book.T
            apart = np.linalg.norm(book[distance.argmin(axis=1)][:, None] - book[None], axis=2)
            margins.append((distance - distance.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-9))
        return margins

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """The home cell of each vector, and the cells it visits: those within
        reach that come after its home.  Of two vectors near each other in
        different cells, the one in the earlier cell visits the other."""
        first, second = self.margins(vectors)
        width = len(self.halves[1])
        home = first.argmin(axis=1) * width + second.argmin(axis=1)
        visits = [[c for c in self.nearest_cells(*margins) if c > own] for own, *margins in zip(home, first, second, strict=True)]
        return home, visits

    def nearest_cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Multi-sequence traversal: the cells within reach, nearest first, from
        the distances to the codewords of both halves."""
        rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        far, across = (np.sort(m**2).tolist() for m in (first, second))
        waiting = [(far[0] + across[0], 0, 0)]
        while waiting and waiting[0][0] <= self.reach**2:
            _, i, j = heapq.heappop(waiting)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(waiting, (far[i] + across[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(waiting, (far[i + 1] + across[0], i + 1, 0))


def links_within(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare the guests and homes of one block with its homes: for each
    vector that has links, their number and a vector it is connected to."""
    vectors, ids, copies = unit(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
    role = rows["role"].to_numpy()
    asks, lives, visits = np.flatnonzero(role & GUEST), np.flatnonzero(role & HOME), role == GUEST
    linked = (vectors[asks] @ vectors[lives].T >= least) & (ids[asks][:, None] != ids[lives])
    # Those at home here meet each other from both sides, visitors only from one.
    visits = visits[asks] & ~rows["at_home"].to_numpy()[asks]
    count = np.zeros(len(rows), np.int64)
    np.add.at(count, asks, linked @ copies[lives])
    np.add.at(count, lives, copies[asks][visits] @ linked[visits])
    group = ids.copy()
    touched, nearby = linked.any(axis=1), linked.any(axis=0)
    asks, lives, linked = asks[touched], lives[nearby], linked[touched][:, nearby]
    while len(asks):
        before = group.copy()
        group[asks] = np.minimum(group[asks], np.where(linked, group[lives], np.iinfo(np.int64).max).min(axis=1))
        group[lives] = np.minimum(group[lives], np.where(linked, group[asks][:, None], np.iinfo(np.int64).max).min(axis=0))
        if (before == group).all():
            break
    found = (count > 0) | (group != ids)
    return pd.DataFrame({"id": ids[found], "links": count[found], "near": group[found]})


def near_vectors(
    vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    sample_rows: int = 20_000, cell_rows: int = 2000, recall: float = 1.0,
) -> DataFrame:
    """(``key``, n_links, component_id) for every row: how many other vectors
    of the same label and length have a cosine of ``least`` or more with it,
    and the smallest key reachable over such links, its own included.

    Vectors that are null, empty, zero or hold a null or non-finite component,
    and those without a label, link with nothing.  Equal vectors are compared
    once and counted as often as they occur.  The codebooks are fitted on about
    ``sample_rows`` distinct vectors and grow with their number, for about
    ``cell_rows`` vectors a cell; every vector is indexed.  With a ``recall``
    below 1 about that share of the farthest links is found, for fewer copies
    of each vector; with 1 no link is missed."""
    norm = F.aggregate(F.col(vector), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.struct(F.col(label), F.size(vector)).alias("label"), F.coalesce((norm > 0) & (norm < math.inf) & F.col(label).isNotNull(), F.lit(False)).alias("usable"))
    digest = F.struct(F.xxhash64("label", "vector").alias("a"), F.hash("vector", "label").alias("b"))
    keyed = rows.select("id", "usable", F.when(F.col("usable"), digest).alias("digest"), "label", "vector")
    once = keyed.where("usable").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    once = stored(once, "distinct_vectors")
    number = once.count()
    share = min(1.0, sample_rows / max(1, number))
    sample = once.where(F.pmod(F.xxhash64("id"), F.lit(HASH_RANGE)) <= int(share * HASH_RANGE)).select("vector").toPandas()["vector"]
    found = None
    if len(sample):
        index = MultiIndex.fit(unit(sample), min(256, max(8, math.ceil(math.sqrt(number / cell_rows)))), least, recall)
        size = sum(book.shape[1] for book in index.halves)

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in range(0, len(batch), BLOCK):
                    part = batch.iloc[k : k + BLOCK]
                    home, visits = index.cells(unit(part["vector"], size))
                    yield part.assign(home=home, visits=visits)

        given = once.select("id", "copies", F.to_json("label").alias("label"), "vector")
        kind = given.schema["vector"].dataType.simpleString()
        placed = given.mapInPandas(place, f"id long, copies long, label string, vector {kind}, home long, visits array<long>")
        found = stored(compare(stored(placed, "placed_vectors"), least), "vector_links")
    if found is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = stored(connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b"))), "vector_roots")
    least_id = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    named = roots.join(least_id, "root").select(F.col("node").alias("id"), "component_id")
    summed = once.select("digest", "id", "copies").join(links, "id", "left").join(named, "id", "left")
    by_digest = summed.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return keyed.select("id", "digest").join(by_digest, "digest", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def compare(placed: DataFrame, least: float) -> DataFrame:
    """Bring guests and homes of each cell together, in blocks where a cell is
    large: every block of guests meets every block of homes."""
    at_home = placed.select("label", F.col("home").alias("cell"), F.lit(True).alias("at_home"), "id", "copies", "vector")
    away = placed.select("label", F.explode("visits").alias("cell"), F.lit(False).alias("at_home"), "id", "copies", "vector")
    cells = at_home.select("label", "cell", "at_home").union(away.select("label", "cell", "at_home")).groupBy("label", "cell").agg(
        F.ceil(F.count_if("at_home") / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("guests"))
    both = at_home.union(away).join(cells.where("homes > 0"), ["label", "cell"])
    seat = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    many = lambda n, make: F.transform(F.sequence(F.lit(0), F.col(n) - 1), make)
    row = lambda g, h, role: F.struct(g.alias("guests_block"), h.alias("homes_block"), F.lit(role).alias("role"))
    asks = many("homes", lambda h: row(seat("guests"), h, GUEST))
    lives = many("guests", lambda g: row(g, seat("homes"), HOME))
    seats = F.when((F.col("guests") == 1) & F.col("at_home"), F.array(row(F.lit(0), F.lit(0), HOME | GUEST))).when(F.col("at_home"), F.concat(asks, lives)).otherwise(asks)
    seated = both.select("label", "cell", "at_home", "id", "copies", "vector", F.inline(seats))
    return seated.groupBy("label", "cell", "guests_block", "homes_block").applyInPandas(lambda rows: links_within(rows, least), "id long, links long, near long")
