"""Extract the main text of web pages.

Boosted trees judge every block element of a page by its tag, attributes,
place and text.  The judgements are then made consistent from the leaves up: an
element is either dropped with all that is in it, or kept, and then its
children are decided each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.boosting import BoostedTrees
from changelake.llm.dom import BLOCKS, TAG, Page, read_page

#: Parts of a page: elements they are written with and words in their attributes.
PARTS = {
    "main": ("article main div section", "article content post entry story main body text page blog news prose"),
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs toc tabs links pagination pager"),
    "header": ("header div", "header masthead topbar top logo branding"),
    "footer": ("footer div", "footer foot copyright colophon bottom legal imprint"),
    "sidebar": ("aside div section", "sidebar aside related widget recommended popular trending rail secondary more"),
    "notice": ("div section dialog", "cookie cookies consent notice alert gdpr popup modal privacy paywall warning message toast overlay"),
    "advert": ("div aside section", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner commercial outbrain taboola"),
    "form": ("form div", "form search login signup newsletter subscribe subscription register contact"),
    "comments": ("section div ol", "comments comment respond discussion reply replies disqus thread feedback reader"),
    "share": ("div ul", "share social sharing tags meta author byline follow"),
}
FAMILIES = [frozenset(words.split()) for _, words in PARTS.values()]
TAG_GROUPS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset select option legend search", "h1 h2 h3 h4 h5 h6", "p blockquote pre", "ul ol li dl dt dd", "div section", "#page html body"]
TAG_GROUP = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags.split()}


def features(page: Page) -> np.ndarray:
    """One row for each element: tag group, attribute families, the same of
    all that it is in, depth, place among its siblings, and the text, links
    and tags below it."""
    n, parent = len(page.tag), np.array(page.parent)
    own = np.zeros((n, len(TAG_GROUPS) + len(FAMILIES)))
    for k, (tag, tokens) in enumerate(zip(page.tag, page.tokens, strict=True)):
        if (group := TAG_GROUP.get(tag)) is not None:
            own[k, group] = 1
        if tokens:
            own[k, len(TAG_GROUPS) :] = [not family.isdisjoint(tokens) for family in FAMILIES]
    above, depth, place, children = np.zeros_like(own), np.zeros(n), np.zeros(n), np.zeros(n)
    for k in range(1, n):
        p = parent[k]
        np.maximum(above[p], own[p], out=above[k])
        depth[k], place[k] = depth[p] + 1, children[p]
        children[p] += 1
    below = np.array([page.chars, page.linked, page.inline, np.ones(n)], float)
    for k in range(n - 1, 0, -1):
        below[:, parent[k]] += below[:, k]
    chars, linked, inline, elements = below
    siblings = np.append(children[parent[1:]], 1) if n > 1 else np.ones(1)
    siblings = np.roll(siblings, 1)
    measures = [depth, place, (place + 1) / siblings, siblings, np.log1p(chars), np.log1p(page.chars), linked / (chars + 1), np.log1p(chars / (elements + inline)), np.log1p(elements), chars / (chars[0] + 1)]
    return np.column_stack([own, above, *measures])


def decide(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice in which nothing is kept
    inside a dropped element."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for k in range(len(odds) - 1, 0, -1):
        p = page.parent[k]
        keep[p] += max(keep[k], drop[k])
        drop[p] += drop[k]
    kept = keep >= drop
    kept[0] = True
    for k in range(1, len(odds)):
        kept[k] &= kept[page.parent[k]]
    return kept


def main_texts(pages: list[Page], trees: BoostedTrees) -> list[str]:
    rows = [features(page) for page in pages]
    odds = np.split(trees.odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    kept = [decide(page, o) for page, o in zip(pages, odds, strict=True)]
    return ["\n".join(text for k, text in page.blocks if keep[k]) for page, keep in zip(pages, kept, strict=True)]


class Layouts:
    """Writes pages of known parts, to learn from.  Texts are taken from real
    pages; which parts there are, how they are nested and what their elements
    are called changes from page to page."""

    def __init__(self, texts: list[str], seed: int = 0):
        self.chance = np.random.default_rng(seed)
        self.long = [t for t in texts if len(t) >= 60] or ["A sentence of some length, which stands for the text of a page."]
        self.short = [t for t in texts if len(t) < 60] or ["Home"]

    def pick(self, choices):
        return choices[self.chance.integers(len(choices))]

    def often(self, share: float) -> bool:
        return self.chance.random() < share

    def element(self, part: str, inside: str) -> str:
        tags, words = (x.split() for x in PARTS[part])
        tag = self.pick(tags)
        named = tag in ("div", "section", "ul", "ol") or self.often(0.4)
        name = "-".join(self.pick(words) for _ in range(1 + self.often(0.4)))
        if named and self.often(0.3):
            name = f"{self.pick(['site', 'page', 'block', 'wrap', 'box', 'inner'])}-{name}"
        return f"<{tag}{f' {self.pick(["class", "id"])}={chr(34)}{name}{chr(34)}' if named else ''} data-part={part}>{inside}</{tag}>"

    def sentences(self, most: int) -> str:
        return "".join(f"<p>{self.pick(self.long) if self.often(0.8) else self.pick(self.short)}</p>" for _ in range(self.chance.integers(1, most + 1)))

    def side(self, part: str) -> str:
        items = self.chance.integers(2, 9)
        links = "".join(f"<li><a href=#>{self.pick(self.short)}</a></li>" for _ in range(items))
        if part in ("menu", "share"):
            return self.element(part, links if self.often(0.3) else f"<ul>{links}</ul>")
        if part == "comments":
            return self.element(part, "".join(f"<div{' class=comment' if self.often(0.6) else ''}>{self.sentences(2)}</div>" for _ in range(items)))
        if part == "form":
            return self.element(part, f"<label>{self.pick(self.short)}</label><input><button>{self.pick(self.short)}</button>" + (self.sentences(1) if self.often(0.4) else ""))
        if part == "sidebar" and self.often(0.6):
            return self.element(part, f"<h3>{self.pick(self.short)}</h3><ul>{links}</ul>")
        text = self.pick(self.long) if self.often(0.6) else self.pick(self.short)
        return self.element(part, text if self.often(0.5) else f"<p>{text}</p>" + (f"<ul>{links}</ul>" if self.often(0.2) else ""))

    def page(self) -> str:
        title = f"<h1>{self.pick(self.short)}</h1>"
        body = [self.sentences(3)]
        for _ in range(self.chance.integers(0, 5)):
            body.append(self.pick([f"<h2>{self.pick(self.short)}</h2>", f"<ul><li>{self.pick(self.long)}</li><li>{self.pick(self.short)}</li></ul>", f"<blockquote>{self.pick(self.long)}</blockquote>", f"<div>{self.sentences(3)}</div>", self.sentences(6)]))
        others = [p for p in PARTS if p != "main"]
        if self.often(0.4):
            body.insert(self.chance.integers(len(body) + 1), self.side(self.pick(["advert", "sidebar", "share", "form", "comments", "notice"])))
        article = self.element("main", (title if self.often(0.8) else "") + "".join(body))
        before = [self.side(p) for p in ("header", "menu", "notice", "advert", "form") if self.often(0.5)]
        after = [self.side(p) for p in others if self.often(0.35)]
        whole = "".join([*before, article, *after])
        return f"<html><body>{f'<div>{whole}</div>' if self.often(0.3) else whole}</body></html>"


def fit(pages: list[str], layouts: int = 800) -> BoostedTrees:
    """Learn from ``layouts`` made pages with texts of ``pages``."""
    texts = [text for html in pages for _, text in read_page(html).blocks]
    maker, rows, labels = Layouts(texts), [], []
    for _ in range(layouts):
        html = maker.page()
        page = read_page(html)
        parts = iter(part_of_elements(html))
        inside = ["main"]
        for k in range(1, len(page.tag)):
            part = next(parts)
            above = inside[page.parent[k]]
            inside.append(above if part is None or above != "main" else part)
        rows.append(features(page))
        labels += [part == "main" for part in inside]
    return BoostedTrees.fit(np.concatenate(rows), np.array(labels, float))


def part_of_elements(html: str) -> Iterator[str | None]:
    """The part that each block element of a made page says it is."""
    for found in TAG.finditer(html):
        if found[2] and not found[1] and found[2] in BLOCKS:
            yield found[3].partition("data-part=")[2] or None


def extract(pages: DataFrame, trees: BoostedTrees, html: str = "html", text: str = "text", rows: int = 200) -> DataFrame:
    """Add ``text``, the main text of each page: its blocks in page order, one
    a line, with character references decoded and white space turned into
    single spaces.  A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def main(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sources = batch.fillna("").tolist()
            yield pd.Series([t for k in range(0, len(sources), rows) for t in main_texts([read_page(s) for s in sources[k : k + rows]], trees)], dtype=object)

    return pages.withColumn(text, main(F.col(html)))
