"""Text quality by pairwise ranking.

A Bradley-Terry model gives every text a score such that, for a preferred and a
rejected text, the difference of their scores is the log-odds of the
preference.  The scores are linear in the text's features, so learning is
logistic regression on differences of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import weights_of
from changelake.operators.quality import assign_ids

#: Groups of bytes whose share in a text is a feature.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#$%&*+=^~@", b"|<>{}[]\\/_", b" ", b"\n\t\r")
GROUP_OF = np.array([[b in group for group in GROUPS] for b in range(256)], float)
#: Where the score of a good text begins.
GOOD = 0.7


def features(text: str) -> np.ndarray:
    """Shares of kinds of characters, repetition, word length and text length;
    shares also enter as square roots, so that a few count more than none."""
    data, words = text.encode("utf-8", "replace"), text.split()
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ GROUP_OF / max(1, len(data))
    n = max(1, len(words))
    repeated = 1 - len(set(words)) / n
    doubled = sum(map(str.__eq__, words, words[1:])) / n
    size = len(text) / n
    shares = np.append(kinds, [repeated, doubled])
    return np.concatenate((shares, np.sqrt(shares), [math.log1p(n), math.log1p(n) ** 2, size, math.log1p(size)]))


@dataclass
class Ranking:
    """A linear score of the standardised features, and where it is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, sample: pd.DataFrame, pairs: int = 20_000, steps: int = 400) -> Ranking:
        """Learn from rows of (text, label), 1 for good: ``pairs`` pairs of a
        good and a bad text.  The threshold is the quantile of the sample's
        scores that leaves below it the share of texts that are bad, each text
        counted by its ``weight`` if there is one."""
        size = len(features(""))
        if not len(sample):
            return cls(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
        every, label = np.array([features(t) for t in sample["text"]]), sample["label"].to_numpy()
        mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
        x, weights = np.clip((every - mean) / scale, -8, 8), np.zeros(size)
        good, bad = np.flatnonzero(label == 1), np.flatnonzero(label != 1)
        if len(good) and len(bad):
            chance = np.random.default_rng(0)
            difference = x[chance.choice(good, pairs)] - x[chance.choice(bad, pairs)]
            speed = np.zeros(size)
            for _ in range(steps):
                doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
                speed = 0.9 * speed + 0.1 * (doubt @ difference / pairs - 1e-3 * weights)
                weights = weights + speed
        if not len(good):
            return cls(mean, scale, weights, math.inf)
        value, stands = x @ weights, weights_of(sample)
        order = np.argsort(value, kind="stable")
        value, below = value[order], np.cumsum(stands[order])
        cut = int(np.searchsorted(below, stands[bad].sum() * (1 - 1e-9))) if len(bad) else 0
        return cls(mean, scale, weights, float(value[cut] + value[min(cut + 1, len(value) - 1)]) / 2 if len(bad) else float(value[0]))

    @classmethod
    def learn(cls, rows: DataFrame) -> Ranking:
        """Learn from all ``rows`` of (features, label), however many there are:
        ``features`` as ``measured`` gives them, label 1 for good.  Every row is
        in at least one pair, and the threshold leaves as many of the rows below
        it as are bad."""
        size = len(features(""))
        rows = rows.select("features", (F.col("label") == 1).alias("good"))
        known = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
        if not known.good + known.bad:
            return cls(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
        at = [F.col("features")[k] for k in range(size)]
        spread = rows.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
        mean, scale, weights = np.array(spread[:size]), np.array(spread[size:]) + 1e-6, np.zeros(size)
        if not known.good:
            return cls(mean, scale, weights, math.inf)
        x = F.array(*(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (c - float(m)) / float(s))) for c, m, s in zip(at, mean, scale, strict=True)))
        rows = rows.select(x.alias("x"), "good")
        if known.bad:
            model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3)
            weights = model.fit(pairs_of(rows, known.good, known.bad)).coefficients.toArray()
        value = sum((F.col("x")[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))
        ranked = numbered(rows.select(value.alias("value")), F.col("value"))
        cut = ranked.where(F.col("number").isin(max(1, known.bad), known.bad + 1)).agg(F.avg("value")).first()[0]
        return cls(mean, scale, weights, cut)

    def score(self, text: str) -> float:
        """0 to 1; ``GOOD`` at the threshold."""
        value = float(np.clip((features(text) - self.mean) / self.scale, -8, 8) @ self.weights)
        odds = value - self.threshold + math.log(GOOD / (1 - GOOD))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def numbered(rows: DataFrame, order: Column) -> DataFrame:
    """Add ``number``, from 1 without gaps, in this order; rows that are equal in
    it must be equal altogether."""
    ordered = rows.withColumn("order", order)
    none = rows.sparkSession.range(0)
    return assign_ids(ordered, none, "id", ["order"]).withColumnRenamed("new_id", "number").drop("order")


def pairs_of(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs of a good and a bad row of (x, good) as (features, label): the
    difference of the two, every other one turned round.  Rows of the smaller
    kind, met by chance, are used again until all of the larger have one."""
    kinds = [numbered(rows.where(kind).select("x"), F.xxhash64("x")) for kind in (F.col("good"), ~F.col("good"))]
    many, few = kinds if good >= bad else reversed(kinds)
    turned = F.col("number") % 2 == 0
    met = many.withColumn("other", (F.col("number") - 1) % min(good, bad) + 1).join(few.select(F.col("number").alias("other"), F.col("x").alias("y")), "other")
    sign = F.when(turned, -1.0).otherwise(1.0)
    difference = F.zip_with("x", "y", lambda a, b: a - b)
    first = turned if good < bad else ~turned
    return met.withColumn("sign", sign).select(array_to_vector(F.transform(difference, lambda d: d * F.col("sign"))).alias("features"), first.cast("double").alias("label"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its ``features``, a few numbers; null stays out."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    return docs.where(F.col(text).isNotNull()).withColumn("features", of(F.col(text))).drop(text)


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, higher for better texts; a null text is scored as
    an empty one."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([ranking.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn("score", of(F.col(text)))
