"""The main text of web pages, found as the best-scoring stretch of the page.

Every word adds to the score and every tag takes from it. How much depends on the elements around
it, by weights learned from labelled pages: words inside menus, adverts or comments count against a
stretch. One linear scan finds the contiguous stretch with the highest sum. Blocks within it that
score negative on their own, such as an advert between two paragraphs, are left out.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.labelled_pages import LABELLED_PAGES
from cartwright.llm.text_hash import slices

#: Comments and declarations, an empty drawing, elements whose content is no text, and tags. A slash
#: ends a drawing's tag only outside of attribute values; in the other elements it has no meaning.
_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:-->|--!>|\Z))|<[!?][^>]*>?"
    r"|<svg(?=[\s/])(?:[^>=/]|/(?!>)|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*))*+/>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label main-text mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph or an element of their own kind.
_SIBLINGS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that part a page into sections, and those that never hold its main text.
_SECTIONS, _BESIDE = frozenset("article body div main section td".split()), frozenset("aside footer header nav".split())
#: Words by which a class tells how a page or an element behaves, not what it holds.
_STATES = frozenset("active closed disabled enabled fixed has hidden is js loaded no not off on open ready sticky with without".split())
#: What a tag costs, the least that a word counts, the share of a page's words that is nearly all, and the cost of an aside.
TAG_COST, FLOOR, WHOLE, ASIDE_COST = 0.05, -0.3, 0.9, 1.0


@dataclass
class Page:
    """The elements of a page in order, and its blocks of text.

    Elements have a ``parent`` (the page itself is element 0, its own parent), a ``tag`` and ``names``. A block is
    (text, the innermost element around all of it, number of tags before it, whether it is marked).
    """

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    blocks: list[tuple[str, int, int, bool]] = field(default_factory=list)

    def around(self, element: int) -> set[str]:
        """The names of an element and of all around it."""
        found: set[str] = set()
        while element:
            found |= self.names[element]
            element = self.parent[element]
        return found


def _names(tag: str, rest: str) -> frozenset[str]:
    """The tag and the words of class, id and role, except in names that tell a state, such as ``has-sidebar``."""
    words = [_WORD.findall(name) for value in _NAMED.findall(rest) for name in "".join(value).lower().split()]
    return frozenset((tag, *(f".{w}" for name in words if _STATES.isdisjoint(name) for w in name)))


def read_page(html_text: str) -> Page:
    """Take a page apart, in time that grows with its length however deep elements are nested."""
    page, open_ = Page(), [0]
    parts: list[str] = []
    held = low = tags = at = 0  # ``low``: the fewest elements open since the last piece of text
    marked = own_mark = False

    def text(piece: str) -> None:
        nonlocal held, low, depth, own_mark
        if not parts:
            held, depth = open_[-1], len(open_)
        elif low < depth:
            held, depth = open_[low - 1], low
        low, own_mark = len(open_), marked
        parts.append(piece)

    def block() -> None:
        nonlocal tags
        words = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if words:
            page.blocks.append((words, held, tags, own_mark))
            tags = 0

    def close(first: int) -> None:
        nonlocal low
        for element in open_[first:]:
            places[page.tag[element]].pop()
        del open_[first:]
        low = min(low, first)

    depth = 0
    places: dict[str, list[int]] = defaultdict(list)  # where elements of each tag are among the open ones
    for found in _TOKEN.finditer(html_text):
        if found.start() > at:
            piece = html_text[at : found.start()]
            if not piece.isspace():
                text(piece)
            elif parts:
                parts.append(" ")
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag == "main-text":
            block()
            marked = not found["close"]
            continue
        tags += 1
        if tag == "br":
            if parts:
                parts.append(" ")
            continue
        if tag not in _INLINE:
            block()
        if found["close"]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in _VOID or found["rest"].endswith("/"):
            continue
        ends = _SIBLINGS.get(tag, "").split() or ([] if tag in _INLINE else ["p"])
        last = max((places[e][-1] for e in ends if places[e]), default=0)
        if last and all(page.tag[e] in _INLINE for e in open_[last + 1 : last + 9]) and len(open_) - last < 9:
            close(last)
        places[tag].append(len(open_))
        page.parent.append(open_[-1])
        page.tag.append(tag)
        page.names.append(_names(tag, found["rest"]))
        open_.append(len(page.tag) - 1)
    if at < len(html_text) and not html_text[at:].isspace():
        text(html_text[at:])
    block()
    return page


def fit_weights(pages: Iterable[str] = LABELLED_PAGES) -> dict[str, float]:
    """How much more often words inside an element, or with a class or id word, are main text than not."""
    seen: dict[bool, Counter] = defaultdict(Counter)
    for page in map(read_page, pages):
        for _, element, _, marked in page.blocks:
            seen[marked].update(page.around(element))
            seen[marked][""] += 1
    total = {marked: count[""] for marked, count in seen.items()}
    share = lambda name, marked: (seen[marked][name] + 0.5) / (total[marked] + 1)
    return {name: math.log(share(name, True) / share(name, False)) for name in {*seen[True], *seen[False]} - {""}}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous stretch with the highest sum; an empty one if nothing is above 0."""
    best = total = 0.0
    first = begin = end = 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, k
        total += score
        if total > best:
            best, begin, end = total, first, k + 1
    return begin, end


def main_text(html_text: str, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch of a page, one to a line."""
    page = read_page(html_text)
    size = [0] * len(page.tag)
    for text, element, _, _ in page.blocks:
        size[element] += text.count(" ") + 1
    for element in range(len(size) - 1, 0, -1):
        size[page.parent[element]] += size[element]
    odds, section, source = [0.5] * len(size), [0] * len(size), [0] * len(size)
    for element in range(1, len(size)):
        parent, tag = page.parent[element], page.tag[element]
        # What surrounds nearly the whole page says nothing about any part of it.
        whole = size[element] >= WHOLE * size[0] and tag not in _BESIDE
        odds[element] = odds[parent] + (0.0 if whole else sum(weights.get(name, 0.0) for name in page.names[element]))
        section[element] = element if tag in _SECTIONS else section[parent]
        source[element] = source[parent] or (element if odds[element] <= 0 else 0)
    scored, within, aside = [], 0, 0
    for text, element, tags, _ in page.blocks:
        worth = max(FLOOR, min(1.0, odds[element]))
        score = worth * (text.count(" ") + 1) - TAG_COST * min(tags, 10)
        if worth > 0:
            within, aside = section[element], 0
        elif source[element] and section[page.parent[source[element]]] == within:
            # An element that stands between the paragraphs of a text parts them no more than a few tags do.
            score, aside = (0.0 if aside == source[element] else max(score, -ASIDE_COST)), source[element]
        scored.append((text, worth, score))
    begin, end = best_stretch([score for _, _, score in scored])
    return "\n".join(text for text, own, _ in scored[begin:end] if own > 0)


def _extract(batches: Iterable[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            texts = pa.array([main_text(page or "", weights) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (which also has ``html``).

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined in page order by a line feed. A NULL or empty page, or one without main text, gives an
    empty text. NULL or repeated ids and urls are kept as they are; other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    extract = functools.partial(_extract, weights=weights or fit_weights())
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string")
