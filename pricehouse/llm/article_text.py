"""The main text of web pages: flat text blocks classified by a small decision tree.

A page becomes a list of text blocks.  Each is described by its word count and
link density, those of the blocks before and after it, and whether the
markup around it names an article or page furniture.  The tree is grown at first
use from ``EXAMPLES``, a short table of blocks labelled by hand.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody
td tfoot th thead tr ul""".split())
CONTAINERS = BLOCK_TAGS - set("dd dt h1 h2 h3 h4 h5 h6 hr li option p td th tr tbody thead tfoot html body".split())
FURNITURE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
#: Class, id and role names of page parts that are no article text.
FURNITURE_NAMES = """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr login menu modal nav
navbar navigation newsletter notice notification pager pagination paywall popup promo promotion recommended related replies
reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar
widget""".split()
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_FURNITURE = re.compile(rf"(?:^|\s)(?!(?:has|with|no|without)[-_])(?:[a-z0-9]+[-_]+)?(?:{'|'.join(FURNITURE_NAMES)})(?:[-_]+[a-z0-9]+)*(?=\s|$)", re.I)
#: Articles that are no page's main text.  Their other names are often topics, such as ``category-social``.
_SIDE_ARTICLE = re.compile(r"(?:^|\s)(?:advert\w*|comments?|promo\w*|recommended|related|repl(?:y|ies)|sponsor\w*|teaser|widget)(?:[-_]+[a-z0-9]+)*(?=\s|$)", re.I)
_ADVERT = re.compile(r"(?:^|\s)(?:ads?|advert\w*|promo|promotion|sponsor\w*)(?:[-_]+[a-z0-9]+)*(?=\s|$)", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|select|button|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*))(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")
#: Blocks labelled by hand: FEATURES (links are shares of words; place is 1 in an article, -1 in page furniture), then 1 for article text.
EXAMPLES = """
6 0 0 0 40 0 1 1
1 0 6 0 30 0 1 1
2 0 1 0 2 0 1 1
40 0 6 0 60 0.02 1 1
120 0.05 40 0 8 0 1 1
8 0 120 0.05 0 0 1 1
15 0.5 60 0 70 0 1 1
5 0.4 50 0 60 0.1 1 1
3 1 80 0 60 0 1 1
3 1 4 1 3 1 1 1
5 1 3 1 2 1 1 1
4 1 90 0 5 1 1 1
6 1 5 1 0 0 1 1
60 0 0 0 50 0 -1 0
25 0 3 1 40 0 -1 0
8 0 2 1 6 0 -1 0
1 1 1 1 1 1 -1 0
12 0.1 90 0 0 0 -1 0
2 0 30 0 20 0 -1 0
150 0 60 0 10 0.5 -1 0
1 1 1 1 1 1 0 0
2 1 1 1 3 1 0 0
4 0.9 2 1 5 0 0 0
3 0 2 1 2 1 0 0
9 0 1 1 4 0.5 0 0
7 0 0 0 3 0 0 0
5 0 4 0 0 0 0 0
12 0.6 50 0 9 1 0 0
30 0.7 10 1 20 0.8 0 0
45 0.5 30 0.6 2 1 0 0
7 0 2 1 55 0 0 1
4 0 60 0 45 0 0 1
12 0 70 0 80 0.1 0 1
9 0 45 0 30 0 0 1
35 0 7 0 50 0 0 1
80 0.1 35 0 20 0 0 1
25 0 80 0 3 1 0 1
20 0.1 0 0 30 0 0 1
200 0.2 2 1 1 1 0 1
1 0 0 0 1 0 1 1
9 0 9 0 1 0 1 1
10 0 7 0.9 1 0 1 1
300 0 10 0 300 0 1 1
2 0 300 0 200 0 1 1
70 0.3 2 0 5 0 1 1
900 0 1 0 2 0 1 1
4 0 900 0 6 0.2 1 1
30 0 4 0 12 0 1 1
18 0 12 0 0 0 1 1
6 0.2 18 0 140 0 1 1
140 0.1 6 0 500 0 1 1
22 0 3 1 7 0 1 1
11 0 500 0.1 4 1 1 1
300 0 2 0 300 0 -1 0
40 0 300 0 90 0 -1 0
5 0 200 0 3 0 -1 0
2 0 3 0 400 0 -1 0
14 0 900 0 700 0 -1 0
90 0.1 12 0 150 0 -1 0
"""


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or ``(feature, limit, tree at or below it, tree above it)``."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@cache
def trained_tree():
    table = np.array([line.split() for line in EXAMPLES.split("\n") if line], float)
    return grow(table[:, :-1], table[:, -1])


def classify(tree, features: tuple) -> int:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if attributes else ""


def _place(tag: str, attributes: str, place: int) -> int:
    """Where the text inside a container lies, given where the container lies: 1 in an article, -1 in page furniture, -2 in an article's own.

    A whole page can lie in a form or in a container named like furniture, so an article in there
    counts again.  Inside an article's furniture it doesn't: comments are often marked up as articles.
    """
    furniture = _SIDE_ARTICLE if tag in ("article", "main") else _FURNITURE
    if place == -2 or tag in FURNITURE_TAGS or furniture.search(_names(attributes)):
        return -2 if place in (1, -2) else -1
    if tag == "header":
        return place if place > 0 else -1
    return 1 if tag in ("article", "main") else place


def text_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """``(text, words, link density, place)`` of each block that has text, in page order."""
    blocks, parts, linked = [], [], 0
    open_containers: list[tuple[str, int]] = []
    place, in_link, advert, at = 0, False, False, 0

    def add(piece: str) -> int:
        parts.append(piece)
        return len(unescape(piece).split()) if in_link else 0

    def close() -> int:
        words = unescape("".join(parts)).split()
        parts.clear()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), -1 if advert else max(place, -1)))
        return 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            linked += add(html[at : found.start()])
        at = found.end()
        ending, tag = found[2], (found[3] or "").lower()
        if tag == "a":
            in_link = not ending
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            linked = close()
            advert = not ending and tag not in CONTAINERS and bool(_ADVERT.search(_names(found[4])))
            if tag in CONTAINERS and not ending:
                open_containers.append((tag, place))
                place = _place(tag, found[4], place)
            elif ending and any(t == tag for t, _ in open_containers):
                while True:
                    last, place = open_containers.pop()
                    if last == tag:
                        break
    linked += add(html[at:])
    close()
    return blocks


def main_text(html: str) -> str:
    """The article's blocks joined by an empty line; empty if there are none."""
    blocks, tree = text_blocks(html), trained_tree()
    edge = ("", 0, 0.0, 0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        if classify(tree, (*block[1:3], *before[1:3], *after[1:3], block[3])):
            kept.append(block[0])
    return "\n\n".join(kept)


def extract_text(html: Column | str) -> Column:
    """``main_text`` of a column of pages; null counts as empty."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in column], pa.string())

    return extract(html)
