"""Toxicity by a weighted lexicon that is learnt from labelled texts.

Texts are folded first, so that look-alike letters and digits put for letters
do not hide a word.  One Aho-Corasick automaton finds all terms; phrases in
which a term is harmless are longer entries of weight zero and so take its
place.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import weights_of

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авеикмнорстухіјѕԁɡαβεικνορτυχ", "abeukmhopctyxijsdgabeikvoptux", strict=True))
#: Signs written for letters.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INVISIBLE = dict.fromkeys("­​‌‍⁠﻿", "")
FOLD = str.maketrans(dict.fromkeys(string.punctuation + string.whitespace, " ") | LOOKALIKES | LEET | INVISIBLE)
SHORTEST, LONGEST = 3, 12


def fold(text: str) -> str:
    """Lower-case words with a space on either side: two between words, as a
    match that ends with a word's space must leave one to the next word."""
    return "".join(f" {word} " for word in text.lower().translate(FOLD).split())


class Lexicon:
    """Terms (a space and the beginning of a word) with their weights."""

    def __init__(self, weights: dict[str, float], slope: float = 1.0, offset: float = 0.0):
        self.weights, self.slope, self.offset = weights, slope, offset

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        found.make_automaton()
        return found

    def density(self, text: str) -> float:
        """The weight of all terms for each word, on a logarithmic scale."""
        if not self.weights:
            return 0.0
        folded = fold(text)
        total = sum(weight for _, weight in self.automaton.iter_long(folded))
        return math.log1p(1000 * total / (20 + len(folded.split()))) if total else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.offset))))

    @classmethod
    def fit(cls, sample: pd.DataFrame, least_texts: int = 4, terms: int = 500) -> Lexicon:
        """Learn from rows of (text, label), 1 for toxic.

        A term must stand in ``least_texts`` toxic texts; its weight is the
        logarithm of how much more often toxic texts use it.  At most ``terms``
        are kept, none of which begins another."""
        uses, texts, words = [Counter(), Counter()], [Counter(), Counter()], [1, 1]
        phrases = [Counter(), Counter()]
        for text, label in zip(sample["text"], sample["label"], strict=True):
            own = fold(text).split()
            counts = Counter()
            for word, n in Counter(own).items():
                for size in range(SHORTEST, min(LONGEST, len(word)) + 1):
                    counts[word[:size]] += min(n, 5)
            uses[label].update(counts)
            texts[label].update(counts.keys())
            words[label] += len(own)
            phrases[label].update(set(zip(own, own[1:], strict=False)))
        ranked = []
        for term, n in texts[1].items():
            weight = math.log((uses[1][term] + 0.5) / words[1]) - math.log((uses[0][term] + 0.5) / words[0])
            if n >= least_texts and weight > 1.5:
                ranked.append((-uses[1][term] * weight, -len(term), term, weight))
        weights: dict[str, float] = {}
        for _, _, term, weight in sorted(ranked):
            if len(weights) >= terms:
                break
            if not any(f" {term[:k]}" in weights for k in range(SHORTEST, len(term))) and not any(t.startswith(f" {term}") for t in weights):
                weights[f" {term}"] = weight
        for (word, after), n in phrases[0].items():
            if n >= 3 and not phrases[1][word, after] and any(f" {word[:k]}" in weights for k in range(SHORTEST, len(word) + 1)):
                weights[fold(f"{word} {after}")] = 0.0
        lexicon = cls(weights)
        lexicon.calibrate(np.array([lexicon.density(t) for t in sample["text"]]), sample["label"].to_numpy(), weights_of(sample))
        return lexicon

    def calibrate(self, density: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        """Put score 0.5 where the labelled texts on the wrong side have the
        least weight."""
        if not label.any() or label.all():
            self.slope, self.offset = 0.0, 30.0 if label.any() else -30.0
            return
        order = np.argsort(density, kind="stable")
        value, toxic, clean = density[order], (label * weight)[order], ((1 - label) * weight)[order]
        wrong = np.cumsum(toxic) + clean.sum() - np.cumsum(clean)  # if the cut is after each
        between = np.append(value[1:] > value[:-1], False)
        cut = int(np.where(between, wrong, math.inf).argmin()) if between.any() else 0
        self.slope = 3.0
        self.offset = -self.slope * float(value[cut] + value[min(cut + 1, len(value) - 1)]) / 2


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1; null and empty texts score as texts without any
    term."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn("score", of(F.col(text)))
