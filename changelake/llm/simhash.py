"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.llm.storage import stored

BITS = 64
#: For each value of a byte, its eight bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no word.

    Words are runs of anything but ASCII white space, in lower case (A to Z
    only); shingles of ``words`` words are hashed with XXH64, seed 42."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined, width = b" ".join(tokens), min(words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=True)], np.uint64)
    # Count the set bits by counting each byte's values.
    cells = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (bigint): see :func:`simhash`."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text)))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all absent from some mask.

    Bit i gets a vector of ``radius + 1`` binary digits, and each other vector
    gives a mask: the bits whose product with it is odd.  ``radius`` vectors
    never span that space, so one vector is orthogonal to all of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect the values of ``fingerprint`` that differ in
    at most ``radius`` bits, 0 to 2; ``distinct`` holds each value once.

    Every such pair shares its masked bits in one of the covering tables.
    Inside a bucket no pairs are formed: two values two bits apart are both one
    bit away from a third, so each value is sent to its neighbours in the bits
    that its tables leave free, and all that meet at a neighbour are linked to
    the least of them.  A bucket of a million values costs as much a value as
    one of two."""
    if radius not in (0, 1, 2):
        raise ValueError("radius must be 0, 1 or 2")
    masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius)])
    tables = distinct.select("fingerprint", F.explode(masks).alias("mask")).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = tables.groupBy("mask", "bucket").count().where("count > 1").drop("count")
    free = tables.join(shared, ["mask", "bucket"]).groupBy("fingerprint").agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    bits = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("bigint") for i in range(BITS)])
    open_bits = F.filter(bits, lambda b: F.col("free").bitwiseAND(b) != 0)
    value = F.col("fingerprint")
    if radius == 2:
        near = F.transform(F.concat(F.array(F.lit(0).cast("bigint")), open_bits), lambda b: F.struct(value.bitwiseXOR(b).alias("at"), F.lit(0).cast("bigint").alias("bit")))
    else:
        near = F.transform(open_bits, lambda b: F.struct(value.bitwiseAND(F.bitwise_not(b)).alias("at"), b.alias("bit")))
    met = free.select("fingerprint", F.explode(near).alias("near"))
    least = met.groupBy("near").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most")).where("b != most").drop("most")
    return met.join(least, "near").select(F.col("fingerprint").alias("a"), "b").where("a != b")


def near_duplicates(docs: DataFrame, words: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``:
    component_id is the smallest key reachable over fingerprints that differ in
    at most ``radius`` bits.

    Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated; a null key never becomes a component_id unless
    its whole component has null keys.  No rows give no rows."""
    marked = stored(fingerprints(docs.select(F.col(key), F.col(text)), words, text).select(key, "fingerprint"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = stored(distinct.join(roots, "fingerprint"), "linked_fingerprints")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    component = linked.join(least, "root").select("fingerprint", "least")
    named = distinct.join(component, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
