"""Byte-pair encoding of whole texts, one trie walk for all new words of a batch.

The encoding of a word under byte-pair merges has a useful property: cut the
last token off and what is left is the encoding of the shorter prefix.  So it
is enough to know the last token of every prefix.  Words are walked in sorted
order, which is a depth-first traversal of their prefix trie: the states of a
shared prefix are worked out once and reused by every word below it.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Chunks of text whose ids a worker remembers before it starts anew.
REMEMBERED = 250_000
#: White space as Unicode defines it; ``str.split`` also splits at the
#: information separators U+001C to U+001F, which are ordinary characters here.
WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it is printable, else one from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes and decodes with one vocabulary file (byte-level, with word
    ends, lower-casing; the format of the ``tokenizers`` library)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
        self.vocab: dict[str, int] = model["vocab"]
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.made: dict[str, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = left.removesuffix(WORD_END) + right
            if whole in self.made:
                raise ValueError(f"two merges make {whole!r}, so prefixes do not decide encodings")
            self.rank[left, right], self.parts[whole], self.made[whole] = rank, (left, right), rank
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.beginnings = {t[:k] for t in (t.removesuffix(WORD_END) for t in self.vocab) for k in range(len(t) + 1)}
        self.moves: dict[tuple[str, str], tuple[str, list, list]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens beside each other.

        Going back in time from the finished tokens, look at each pair of
        pieces that touched across the border; had a merge joined one before
        either piece was used up, the tokens would not have come about."""
        key = (left, right)
        if (known := self.neighbours.get(key)) is None:
            never = len(self.rank)
            left_until = right_until = never
            known = True
            while known:
                joined = self.rank.get((left, right), never)
                # Equal ranks: the merge further left comes first.
                if joined < left_until and joined <= right_until and joined < never:
                    known = False
                    break
                left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
                if left_made < 0 and right_made < 0:
                    break
                if left_made >= right_made:
                    left_until, left = left_made, self.parts[left][1]
                else:
                    right_until, right = right_made, self.parts[right][0]
            self.neighbours[key] = known
        return known

    def follow(self, state: str, letter: str) -> tuple[str, list, list]:
        """The longest end of the path that begins some token, once ``letter``
        is added, and the tokens that can end there: inside and at the end of
        a word, as (size, token, packed id), longest first."""
        state += letter
        while state not in self.beginnings:
            state = state[1:]
        ends = [state[k:] for k in range(len(state))]
        inner, final = ([(len(t), t + end, struct.pack("<I", self.vocab[t + end])) for t in ends if t + end in self.vocab] for end in ("", WORD_END))
        return state, inner, final

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of every word, packed; ``words`` in byte letters."""
        apart, neighbours, moves, result, path = self.stay_apart, self.neighbours, self.moves, {}, ""
        # For each prefix of the current path: its state and last token.  Whole encodings
        # of all prefixes would take the square of a long word's length.
        states, last = [""], [(0, "", b"")]

        def fitting(n: int, tokens: list) -> tuple[int, str, bytes]:
            for found in tokens:
                size, token, _ = found
                if size == n:
                    return found
                before = last[n - size][1]
                known = neighbours.get((before, token))
                if apart(before, token) if known is None else known:
                    return found
            raise ValueError("the vocabulary lacks a byte letter")

        for word in sorted(words):
            shared, most = 0, min(len(path), len(word) - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :], last[shared + 1 :]
            for n in range(shared, len(word)):
                move = (states[n], word[n])
                if (found := moves.get(move)) is None:
                    found = moves[move] = self.follow(*move)
                if n + 1 < len(word):
                    last.append(fitting(n + 1, found[1]))
                    states.append(found[0])
            size, _, packed = fitting(len(word), found[2])
            ids, n = [packed], len(word) - size
            while n:
                size, _, packed = last[n]
                ids.append(packed)
                n -= size
            result[word] = b"".join(reversed(ids))
            path = word[:-1]
        return result

    def spell(self, word: str) -> str:
        """The word in byte letters; ASCII letters and signs stand for themselves."""
        return word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without white space that are new."""
        spelled = {c: [self.spell(w) for w in ([c] if c.isalpha() else self.words.findall(c))] for c in chunks}
        words = self.encode_words({w for found in spelled.values() for w in found})
        for chunk, found in spelled.items():
            self.known[chunk] = b"".join(map(words.__getitem__, found))

    def chunks(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # a final sigma needs no other form
        return WHITE.split(text) if SEPARATORS.search(text) else text.split()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers."""
        for memory in (self.known, self.neighbours, self.moves):
            if len(memory) > REMEMBERED:
                memory.clear()
        known, result = self.known, []
        split = [[self.chunks(part) for part in self.special_text.split(text)] for text in texts]
        self.learn({c for parts in split for part in parts for c in part if c not in known})
        for text, parts in zip(texts, split, strict=True):
            encoded = [b"".join(map(known.__getitem__, part)) for part in parts]
            for k, found in enumerate(self.special_text.findall(text) if len(parts) > 1 else ()):
                encoded[k] += struct.pack("<I", self.special[found])
            result.append(b"".join(encoded))
        return result


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, read once per process."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_texts(path: str) -> list[str]:
    """The text of each token id of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


def decode_ids(ids: bytes, vocabulary: str) -> str:
    """The tokens' text with a space between tokens, as the vocabulary names
    no decoder that would join them."""
    return " ".join(map(token_texts(vocabulary).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", rows: int = 500) -> DataFrame:
    """Add ``ids``: the text's token ids, packed as little-endian unsigned
    32-bit integers (the layout of training shards).

    A null or empty text has no tokens.  ``vocabulary`` is a path that every
    worker can open.  ``rows`` texts are walked at a time."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            for k in range(0, len(texts), rows):  # part by part, as tokens take more room than texts
                yield pd.Series(encoder(vocabulary).encode_batch(texts[k : k + rows]), dtype=object)

    return docs.withColumn(ids, packed.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded", rows: int = 500) -> DataFrame:
    """Add ``decoded``: the text that packed token ids stand for; null ids
    give an empty text."""

    @F.pandas_udf("string")
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for k in range(0, len(batch), rows):
                yield pd.Series([decode_ids(x or b"", vocabulary) for x in batch.iloc[k : k + rows]], dtype=object)

    return docs.withColumn(decoded, unpacked(F.col(ids)))
