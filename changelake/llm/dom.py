"""A small HTML reader: block elements as a tree, and the text between them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:id|class|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is not shown as text.
UNSEEN = {t: re.compile(rf"</{t}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.I) for t in "script style title textarea noscript template iframe svg math object audio video canvas".split()}
#: Of these, the ones that a slash closes at once, unless it ends an unquoted value.
FOREIGN, CLOSED = frozenset({"svg", "math"}), re.compile(r"(?<!=)(?:^|[\s\"'/]|(?:^|\s)[^\s=\"']+)/\Z")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag ends if it is open, and the elements beyond which it does not look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
        "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}


@dataclass
class Page:
    """Block elements in page order; each lists its parent (an earlier one),
    tag, attribute tokens, characters of own text and of links in it, and the
    number of inline tags.  ``blocks`` are the texts with their element."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["#page"])
    tokens: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    inline: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Read a page as browsers do where markup is missing: a block ends an open
    paragraph, an unknown end tag is ignored, and everything ends with the
    page."""
    page, stack, pieces, links, at = Page(), [0], [], 0, 0
    opened = Counter()  # elements on the stack by name: most searches find nothing to close

    def flush() -> None:
        nonlocal pieces
        if pieces and (text := " ".join("".join(pieces).split())):
            page.blocks.append((stack[-1], text))
            page.chars[stack[-1]] += len(text)
        pieces = []

    def close(names: set[str], beyond: frozenset[str] | set[str] = frozenset()) -> None:
        if not any(opened[name] for name in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            if page.tag[stack[k]] in names:
                opened.subtract(page.tag[j] for j in stack[k:])
                del stack[k:]
                return
            if page.tag[stack[k]] in beyond:
                return

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if links:
                page.linked[stack[-1]] += len(text)

    while found := TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in BLOCKS:
            flush()
            links = 0
            if found[1]:
                close({name})
                continue
            close({"p"}, {"td", "th", "table"})
            if name in ENDS:
                close(*ENDS[name])
            page.parent.append(stack[-1])
            page.tag.append(name)
            values = ATTRIBUTE.findall(found[3]) if "=" in found[3] else ()
            page.tokens.append(frozenset(t.lower() for v in values for t in TOKEN.findall("".join(v))))
            for counts in (page.chars, page.linked, page.inline):
                counts.append(0)
            if name not in VOID:
                stack.append(len(page.tag) - 1)
                opened[name] += 1
        elif not found[1] and name in UNSEEN and not (name in FOREIGN and CLOSED.search(found[3])):
            end = UNSEEN[name].search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            pieces.append("\n")
        else:
            page.inline[stack[-1]] += 1
            if name == "a":
                links = 0 if found[1] else 1
    add(html[at:])
    flush()
    return page
