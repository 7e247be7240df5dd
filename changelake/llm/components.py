"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b: long) with the ``root`` that all nodes
    of its component share; a root is one of the component's nodes.

    Each pass points every node at the neighbour of least priority and then
    joins the nodes that were pointed at.  Priorities are hashes that change
    with the pass, so a long chain shrinks by a constant factor each time and
    a star, however large, in one pass.  Only minima are shuffled per node,
    and each pass writes its result, so a lost executor repeats one pass."""
    links = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        salt = F.lit(len(passes))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", salt).alias("h"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a", salt).alias("h"), F.col("a").alias("b"))
        parents = stored(nearest.select(F.col("a").alias("node"), F.least("near", own)["b"].alias("root")), "parents")
        passes.append(parents)
        ends = links
        for end in ("a", "b"):
            ends = ends.join(parents.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        merged = ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b")
        links = stored(merged.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = passes.pop()
    while passes:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = passes.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return roots
