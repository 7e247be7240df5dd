"""Remove passages that an earlier document has already.

Every string of ``length`` bytes is compared with those of all other documents,
but few are shuffled.  The strings that share their least seed (a shorter string,
by hash) stand side by side and form a cell.  First the cells' seeds are compared:
a seed that one document has alone ends the search there, and a cell that an
earlier document holds whole is removed whole.  Only where a seed is shared but
the cells differ, the strings themselves are compared.

Both steps work alike: each task settles what its own texts can tell and asks
once for each name it has, so a passage in a third of all documents is a few rows
for each task and not a group of all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import stored

SEED_BYTES = 20
#: Bytes of text whose names are worked out at a time, and bytes of names that
#: are settled together; settling takes some 15 times as much memory.
BLOCK, CHUNK = 1 << 20, 1 << 24
#: Bytes of text whose questions are answered together.
BUCKET = 1 << 24
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
SYMBOLS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: What a row of names says: asks, another cell of this seed exists, or an answer.
ASK, DIFFERS, HELD, OPEN = range(4)
ANSWERS = "key long, name long, held boolean"
QUESTIONS = "bucket int, kind int, seeds array<int>, names array<long>, keys array<long>"


class Names:
    """64-bit names of the strings in some texts, from one running sum."""

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.length, n = length, len(self.data)
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        self.up = powers(BASE)
        self.sums = np.append(np.uint64(0), np.cumsum(SYMBOLS[self.data] * powers(pow(BASE, -1, 1 << 64))[:-1]))
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.text = np.repeat(np.arange(len(texts)), sizes)

    def name(self, start: np.ndarray | slice, end: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.up[last]
        value = (value ^ (value >> np.uint64(32))) * MIX
        return value ^ (value >> np.uint64(29))

    def strings(self, size: int) -> np.ndarray:
        """Names of all strings of ``size`` bytes by where they begin."""
        last = len(self.data) - size + 1
        return self.name(slice(0, last), slice(size, None), slice(size - 1, -1)) if last > 0 else np.zeros(0, np.uint64)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, seed, name) of all cells: strings that begin from
        ``begin`` to before ``end``.  The name is that of all their bytes."""
        strings = max(0, len(self.data) - self.length + 1)
        least, width, span = self.strings(SEED_BYTES), self.length - SEED_BYTES + 1, 1
        while 2 * span <= width and strings:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:strings], least[width - span : width - span + strings])
        text = self.text[:strings]
        whole = np.arange(strings) + self.length <= self.ends[text]
        begin = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))[:strings])
        end = np.append(begin[1:], strings)[: len(begin)]
        begin, end = begin[whole[begin]], end[whole[begin]]
        return begin, end, least[begin], self.name(begin, end + self.length - 1, end + self.length - 2)


def blocks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[pd.DataFrame, Names]]:
    """Rows whose texts have about ``BLOCK`` bytes together, with their names."""
    for batch in batches:
        texts = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
        part = np.cumsum([len(t) for t in texts]) // BLOCK
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1) if texts else ():
            yield batch.iloc[rows[0] : rows[-1] + 1], Names(texts[rows[0] : rows[-1] + 1], length)


def questions(seeds: np.ndarray, names: np.ndarray, keys: np.ndarray, buckets: int) -> pd.DataFrame:
    """Settle the names of a chunk among themselves, and ask for the rest."""
    order = np.lexsort((keys, names, seeds))
    seeds, names, keys = seeds[order], names[order], keys[order]
    changed = lambda *columns: np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(keys)]
    fresh, lead = changed(seeds), changed(seeds, names)
    held = (keys > keys[lead][np.cumsum(lead) - 1]) & changed(seeds, names, keys)
    heads = np.flatnonzero(fresh)
    several = np.add.reduceat(lead.astype(np.int64), heads) > 1 if len(heads) else np.zeros(0, bool)
    shared = np.maximum.reduceat(keys, heads) > np.minimum.reduceat(keys, heads) if len(heads) else several
    mixed = (several & shared)[np.cumsum(fresh) - 1]
    kinds = [(ASK, lead & ~mixed), (DIFFERS, fresh & mixed), (HELD, held), (OPEN, lead & mixed)]
    chosen = np.concatenate([np.flatnonzero(where) for _, where in kinds])
    kind = np.repeat([k for k, _ in kinds], [where.sum() for _, where in kinds])
    # Questions about a seed must meet; answers may go anywhere.
    bucket = (np.where(kind <= DIFFERS, seeds[chosen], names[chosen]) >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((keys[chosen], kind, bucket))
    chosen, kind, bucket = chosen[order], kind[order], bucket[order].astype(np.int64)
    cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(kind) != 0)) + 1
    split = lambda column: np.split(column, cuts) if len(chosen) else []
    low = seeds.astype(np.uint32).view(np.int32)
    return pd.DataFrame({
        "bucket": [int(b[0]) for b in split(bucket)], "kind": np.array([k[0] for k in split(kind)], np.int32),
        "seeds": split(low[chosen]), "names": split(names.view(np.int64)[chosen]), "keys": split(keys[chosen])})


def answers(asked: pd.DataFrame) -> pd.DataFrame:
    """(key, name, held) for the questions and answers of one bucket: held if a
    smaller key has the name, else open because its seed has other names."""
    column = lambda rows, name: np.concatenate([*rows[name], np.zeros(0, np.int64)]).astype(np.int64)
    known, asked = asked[asked["kind"] >= HELD], asked[asked["kind"] < HELD]
    out = [pd.DataFrame({"key": column(rows, "keys"), "name": column(rows, "names"), "held": kind == HELD}) for kind, rows in known.groupby("kind")]
    seeds, names, keys = (column(asked, c) for c in ("seeds", "names", "keys"))
    differs = np.repeat(asked["kind"].to_numpy() == DIFFERS, [len(k) for k in asked["keys"]])
    if len(keys):
        order = np.lexsort((keys, names, seeds))
        seeds, names, keys, differs = seeds[order], names[order], keys[order], differs[order]
        fresh = np.append(True, seeds[1:] != seeds[:-1])
        lead = fresh | np.append(True, names[1:] != names[:-1])
        heads, seed = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        shared = np.maximum.reduceat(keys, heads) > np.minimum.reduceat(keys, heads)
        mixed = np.logical_or.reduceat(differs, heads) | (shared & (np.add.reduceat(lead.astype(np.int64), heads) > 1))
        held = keys > keys[lead][np.cumsum(lead) - 1]
        told = ~differs & (held | mixed[seed])
        out.append(pd.DataFrame({"key": keys[told], "name": names[told], "held": held[told]}))
    return pd.concat(out) if out else pd.DataFrame({"key": [], "name": [], "held": []})


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the questions of ``docs``: as many as a shuffle has partitions,
    or more for a large text, so that no bucket grows with the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET))


def ask(docs: DataFrame, length: int, strings: bool, buckets: int) -> DataFrame:
    """The answers for all cells of ``docs``, or for the strings in those that
    are listed in its column ``open``."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for rows, names in blocks(batches, length):
            begin, end, seed, name = names.cells()
            if strings:
                which = np.concatenate([np.flatnonzero(np.isin(name[a:b].view(np.int64), o)) + a for a, b, o in zip(*cell_range(names, begin), rows["open"], strict=True)])
                sizes = end[which] - begin[which]
                begin = np.repeat(begin[which] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
                seed = name = names.strings(length)[begin]
            found.append((seed, name, rows["key"].to_numpy(np.int64)[names.text[begin]]))
            held += len(seed) * (8 if strings else 16)
            if held >= CHUNK:
                yield questions(*map(np.concatenate, zip(*found, strict=True)), buckets)
                found, held = [], 0
        if found:
            yield questions(*map(np.concatenate, zip(*found, strict=True)), buckets)

    # One bucket a partition, so a task writes no more rows than it has readers.
    return docs.mapInPandas(collect, QUESTIONS).repartitionById(buckets, F.col("bucket")).groupBy("bucket").applyInPandas(answers, ANSWERS)


def cell_range(names: Names, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the cells of each text begin and end in the list of cells."""
    last = np.searchsorted(begin, names.ends, side="left")
    return np.append(0, last[:-1])[: len(last)], last


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_bytes, spans, kept) for every row: ``kept`` holds the UTF-8
    bytes of the text without ``spans`` (start, end), the bytes that are part of
    a string of ``length`` bytes which a row with a smaller key has too.

    Strings are judged on the texts as they came, so what is removed from one
    still counts against others.  Keys are whole numbers; rows with the same key
    do not remove each other's text, and null counts as the largest key.  Null
    texts are empty, other columns do not matter, no rows give no rows."""
    if length < SEED_BYTES:
        raise ValueError(f"length must be at least {SEED_BYTES}")
    rows = docs.select(F.coalesce(key, F.lit((1 << 63) - 1)).cast("long").alias("key"), F.col(key).alias("own"), F.col(text).alias("text"))
    buckets = bucket_count(rows)
    cells = stored(ask(rows.select("key", "text"), length, strings=False, buckets=buckets), "repeated_cells")
    opened = cells.where("not held").groupBy("key").agg(F.collect_list("name").alias("open"))
    strings = stored(ask(rows.select("key", "text").join(opened, "key"), length, strings=True, buckets=buckets).where("held"), "repeated_strings")
    marks = cells.where("held").select("key", "name", F.lit(True).alias("cell")).union(strings.select("key", "name", F.lit(False)))
    listed = lambda which: F.collect_list(F.when(which, F.col("name")))
    repeated = marks.groupBy("key").agg(listed(F.col("cell")).alias("cells"), listed(~F.col("cell")).alias("strings"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, names in blocks(batches, length):
            begin, end, _, name = names.cells()
            string, delta = names.strings(length).view(np.int64), np.zeros(len(names.data) + 1, np.int64)
            starts = np.append(0, names.ends[:-1])
            for a, b, s, e, cells, strings in zip(*cell_range(names, begin), starts, names.ends, part["cells"], part["strings"], strict=True):
                if cells is not None and len(cells):
                    held = np.flatnonzero(np.isin(name[a:b].view(np.int64), cells)) + a
                    delta[begin[held]] += 1
                    delta[end[held] + length - 1] -= 1
                if strings is not None and len(strings):
                    held = np.flatnonzero(np.isin(string[s : max(s, e - length + 1)], strings)) + s
                    delta[held] += 1
                    delta[held + length] -= 1
            gone = np.cumsum(delta)[:-1] > 0
            edges = [np.flatnonzero(np.diff(np.concatenate(([False], gone[s:e], [False])).astype(np.int8))) for s, e in zip(starts, names.ends, strict=True)]
            yield pd.DataFrame({
                "own": part["own"].to_numpy(), "n_bytes": names.ends - starts,
                "spans": [[{"start": int(x), "end": int(y)} for x, y in zip(edge[::2], edge[1::2], strict=True)] for edge in edges],
                "kept": [names.data[s:e][~gone[s:e]].tobytes() for s, e in zip(starts, names.ends, strict=True)]})

    schema = f"own {docs.schema[key].dataType.simpleString()}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return rows.join(repeated, "key", "left").mapInPandas(cut, schema).withColumnRenamed("own", key)
