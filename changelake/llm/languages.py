"""Language identification that allows for several languages in one text.

A text is taken as a mixture of languages.  Each language has a table of
n-gram probabilities; expectation-maximisation finds the shares under which
the text's n-grams are likeliest, and a language stays in the set only if it
raises that likelihood by more than its penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TABLE_BITS = 16
STEPS = 12


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed byte trigrams of a text's letters and their counts;
    all that are no letters count as one space."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letter, data, 32)
    data = data[np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32)))]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    mixed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35).astype(np.uint32)
    counts = np.bincount(((mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D)) >> (32 - TABLE_BITS), minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float64)


@dataclass
class LanguageModel:
    """Probabilities of each n-gram (rows) in each language (columns)."""

    names: list[str]
    table: np.ndarray
    penalty: float

    @classmethod
    def fit(cls, sample: pd.DataFrame, penalty: float = 8.0) -> LanguageModel:
        """Learn from rows of (text, label).  ``penalty`` is the gain in
        log-likelihood that an additional language must bring."""
        names = sorted(sample["label"].unique())
        table = np.full((1 << TABLE_BITS, len(names)), 0.05)
        for text, label in zip(sample["text"], sample["label"], strict=True):
            found, counts = grams(text)
            table[found, names.index(label)] += np.minimum(counts, 20)  # a word repeated without end teaches little
        return cls(names, (table / table.sum(axis=0)).astype(np.float32), penalty)

    def shares(self, text: str) -> dict[str, float]:
        """The languages of a text with their shares, largest first; empty
        when the text has no letter or nothing was learnt."""
        if not self.names or not any(map(str.isalpha, text)):
            return {}
        found, counts = grams(text)
        if not len(found):
            return {self.names[0]: 1.0}
        likely, chosen = self.table[found], np.arange(len(self.names))
        share, fit = self.mix(likely, counts)
        while len(chosen) > 1:
            least = int(share.argmin())
            fewer = np.delete(np.arange(len(chosen)), least)
            less_share, less_fit = self.mix(likely[:, chosen[fewer]], counts)
            if fit - less_fit > self.penalty:
                break
            chosen, share, fit = chosen[fewer], less_share, less_fit
        order = np.argsort(-share, kind="stable")
        return {self.names[chosen[k]]: float(share[k]) for k in order}

    @staticmethod
    def mix(likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the columns by expectation-maximisation, and the
        log-likelihood they reach."""
        share = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(STEPS if len(share) > 1 else 0):
            share = share * ((counts / (likely @ share)) @ likely) / counts.sum()
        return share, float(counts @ np.log(likely @ share))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language with the largest share (``und`` for a
    null text, one without a letter, or a model without languages), ``score``,
    that share, and ``languages``, the whole chosen set, largest first."""

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def mixture(texts: pd.Series) -> pd.DataFrame:
        found = [model.shares(t or "") for t in texts]
        first = [next(iter(x.items()), (UNKNOWN, 0.0)) for x in found]
        return pd.DataFrame({"lang_pred": [x[0] for x in first], "score": [min(1.0, x[1]) for x in first], "languages": [list(x) for x in found]})

    named = docs.withColumn("lang_pred", mixture(F.col(text)))
    return named.withColumns({"score": F.col("lang_pred.score"), "languages": F.col("lang_pred.languages"), "lang_pred": F.col("lang_pred.lang_pred")})
