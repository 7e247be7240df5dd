"""Find secrets in texts with DataFrame functions only.

Fixed patterns find what is written like a secret.  Two Markov models of
characters, one of the strings those patterns found and one of the ordinary
words around them, then judge every other long string: it is a secret if it is
far likelier under the first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.storage import HASH_RANGE

#: Kind, pattern, the group that holds the secret, and its least length.
BASE = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{16,}")
#: Signs that join words as well as parts of secrets, and so never speak for a secret.
JOINTS = "+/_=-"
KINDS = [kind for kind, *_ in BASE] + [RANDOM[0]]
CODES = 128
MASK = "[secret]"


SPANS = "array<struct<start:int,end:int,rank:int,kind:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def spans(text: Column, kind: str, pattern: str, group: int, keep: Callable[[Column], Column]) -> Column:
    """The matches of ``pattern`` whose ``group`` fulfils ``keep``, as structs
    of start, end (code points, end exclusive), rank of the kind, kind.

    The text is cut at its matches; the lengths of the pieces give positions."""
    none = F.array().cast(SPANS)
    pieces = F.arrays_zip(F.split(text, pattern), matches(text, pattern), matches(text, pattern, group))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["0"])
        end = start + F.coalesce(F.length(piece["1"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"))
        found = F.when(piece["1"].isNotNull() & keep(piece["2"]), F.concat(done["spans"], F.array(span).cast(SPANS))).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, first, step, lambda done: done["spans"])).otherwise(none)


@dataclass
class SecretModel:
    """The log-likelihood ratio, secret against ordinary, of each step from
    one ASCII character to the next (0 stands before the first), row by row."""

    ratios: list[float]
    least: float = 12.0

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", sample_rows: int = 4000, least: float = 12.0) -> SecretModel:
        """Learn from up to ``sample_rows`` secrets of the fixed patterns, drawn
        from all texts however rare they are, against the other words of eight
        characters or more in about ``sample_rows`` texts; both are chosen by
        their hash.  ``least`` is the log-likelihood ratio of a secret.  If no
        text holds an example of either, the model finds nothing."""
        share = min(1.0, sample_rows / max(1, docs.count()))
        sample = docs.where(F.pmod(F.xxhash64(text), F.lit(HASH_RANGE)) < int(share * HASH_RANGE)).select(F.col(text).alias("text"))
        secrets = F.concat(*(F.filter(matches(F.col("text"), p, g), lambda s, n=n: F.length(s) >= n) for _, p, g, n in BASE))
        rest = F.col("text")
        for _, pattern, _, _ in BASE:
            rest = F.regexp_replace(rest, pattern, " ")
        words = matches(rest, "[A-Za-z0-9_-]{8,}")
        examples = docs.select(F.col(text).alias("text")).select(F.explode(secrets).alias("s")).distinct().orderBy(F.xxhash64("s"), "s").limit(sample_rows)
        strings = examples.select(F.lit(1).alias("secret"), "s").union(sample.select(F.lit(0), F.explode(words)).distinct())
        pair = lambda c, i: F.struct(F.when(i == 0, 0).otherwise(F.ascii(F.get("letters", i - 1))).alias("a"), F.ascii(c).alias("b"))
        steps = strings.withColumn("letters", F.split("s", "")).select("secret", F.explode(F.transform("letters", pair)).alias("step"))
        counts = [[1.0] * CODES * CODES for _ in range(2)]
        seen = [0, 0]
        for row in steps.groupBy("secret", "step").count().where("step.b > 0").collect():  # two counts for each pair of characters at most
            counts[row["secret"]][row["step"]["a"] * CODES + row["step"]["b"]] += row["count"]
            seen[row["secret"]] += 1
        if not all(seen):
            return cls([0.0] * CODES * CODES, least)
        ratios = []
        for a in range(CODES):
            ordinary, secret = (c[a * CODES : (a + 1) * CODES] for c in counts)
            ratios += [math.log(s / sum(secret)) - math.log(o / sum(ordinary)) for s, o in zip(secret, ordinary, strict=True)]
        joint = [chr(k) in JOINTS for k in range(CODES)]
        return cls([max(-3.0, min(0.0 if joint[k // CODES] or joint[k % CODES] else 3.0, r)) for k, r in enumerate(ratios)], least)

    def score(self, string: Column) -> Column:
        """The log-likelihood ratio of the stretch of an ASCII string where it is
        highest, so that ordinary words joined to a secret do not outweigh it."""
        table = F.split(F.lit(",".join(f"{r:.3f}" for r in self.ratios)), ",").cast("array<double>")

        def step(done: Column, letter: Column) -> Column:
            ratio = F.when(letter == "", 0.0).otherwise(F.get(table, done["last"] * CODES + F.ascii(letter)))
            value = F.greatest(done["sum"] + ratio, F.lit(0.0))
            return F.struct(value.alias("sum"), F.greatest(done["best"], value).alias("best"), F.ascii(letter).alias("last"))

        first = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"), F.lit(0).alias("last"))
        return F.aggregate(F.split(string, ""), first, step, lambda done: done["best"])


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans of all secrets in a text as structs of start,
    end (code points, end exclusive), rank and kind, by start, then kind.

    Matches of one kind never overlap; those of different kinds may.  Strings
    that the model alone finds have the kind ``random`` and overlap no other.
    Null and empty texts have no secrets."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(spans(whole, kind, p, g, lambda value, n=n: F.length(value) >= n) for kind, p, g, n in BASE))
    judged = spans(whole, *RANDOM, 0, lambda string: model.score(string) >= model.least)
    found = docs.withColumn("secrets", F.struct(base.alias("base"), judged.alias("judged")))
    overlaps = lambda m: F.exists("secrets.base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.base", F.filter("secrets.judged", lambda m: ~overlaps(m)))))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the spans in ``secrets`` by a mark; overlapping ones get one."""
    whole = F.col(text)

    def step(done: Column, span: Column) -> Column:
        before = F.when(span["start"] < done["at"], "").otherwise(F.concat(F.substring(whole, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK)))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(span["end"].alias("at"), F.concat(done["text"], before).alias("text")))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", first, step, lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))))
    return docs.withColumn(text, F.when(F.size("secrets") == 0, whole).otherwise(masked))


def joined(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
