"""The main text of web pages, from flat text blocks and a decision tree.

A page is read as a flat list of text blocks. A block is described by its
number of words, the share of them inside links, the same two figures of the
blocks before and after it, and the kind of page section it stands in. A
decision tree trained on a small table of labelled blocks tells main text from
menus, adverts, notices and the like.

Forms and elements with a telling name usually stand beside the main text, but
some wrap it. An element that does is found once the page has been read, and the
page is read again without regard to it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style head noscript template svg iframe object canvas".split())
MAIN = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form menu button select textarea fieldset dialog".split())
#: Words in a class, id or role that name sections beside the main text.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements whose end may be left out, and the starts that end them.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}

PLAIN, INSIDE_MAIN, BESIDE = 0, 1, 2
#: Words from which a block with few links counts as a paragraph.
PARAGRAPH_WORDS = 10

#: On a page with an article, text outside it stands beside it, unless it has more than so many times the article's words.
OUTSIDE_TIMES = 4

#: Labelled blocks: words, link share, words and link share of the block before and of the one after,
#: section (0 plain, 1 inside an article, 2 beside the main text); then 1 for main text.
LABELLED_BLOCKS = (
    (120, 0.00, 80, 0.00, 95, 0.00, 0, 1), (64, 0.03, 7, 0.00, 110, 0.02, 0, 1), (45, 0.00, 60, 0.00, 3, 1.00, 0, 1),
    (28, 0.07, 90, 0.00, 41, 0.00, 0, 1), (18, 0.00, 75, 0.02, 66, 0.00, 0, 1), (9, 0.00, 55, 0.00, 80, 0.00, 0, 1),
    (33, 0.12, 48, 0.00, 52, 0.04, 0, 1), (22, 0.00, 30, 0.00, 25, 0.00, 0, 1), (210, 0.01, 12, 0.00, 8, 0.50, 0, 1),
    (1, 1.00, 1, 1.00, 1, 1.00, 0, 0), (3, 1.00, 2, 1.00, 4, 1.00, 0, 0), (5, 0.80, 3, 1.00, 2, 1.00, 0, 0),
    (12, 0.75, 4, 1.00, 6, 0.66, 0, 0), (30, 0.90, 5, 1.00, 8, 1.00, 0, 0), (4, 0.00, 2, 1.00, 3, 1.00, 0, 0),
    (6, 0.00, 5, 0.60, 4, 1.00, 0, 0), (8, 0.50, 90, 0.00, 2, 1.00, 0, 0), (7, 0.00, 4, 0.00, 3, 1.00, 0, 0),
    (2, 0.00, 0, 0.00, 1, 1.00, 0, 0), (5, 0.00, 6, 0.00, 0, 0.00, 0, 0), (9, 1.00, 70, 0.00, 60, 0.00, 0, 0),
    (65, 0.00, 0, 0.00, 0, 0.00, 0, 1), (40, 0.00, 1, 1.00, 1, 1.00, 0, 1), (24, 0.04, 3, 0.00, 0, 0.00, 0, 1),
    (90, 0.02, 5, 1.00, 2, 1.00, 0, 1), (31, 0.10, 6, 0.00, 4, 0.00, 0, 1), (52, 0.00, 2, 0.00, 3, 1.00, 0, 1),
    (17, 0.00, 0, 0.00, 58, 0.00, 0, 1), (20, 0.00, 4, 0.00, 35, 0.00, 0, 1), (5, 0.00, 0, 0.00, 65, 0.00, 0, 1),
    (3, 0.00, 1, 1.00, 44, 0.00, 0, 1), (6, 0.00, 2, 1.00, 28, 0.05, 0, 1), (4, 0.00, 5, 0.00, 80, 0.00, 0, 1),
    (40, 0.95, 0, 0.00, 65, 0.00, 0, 0), (16, 0.88, 60, 0.00, 0, 0.00, 0, 0), (70, 1.00, 4, 0.00, 3, 0.00, 0, 0),
    (25, 0.72, 30, 0.00, 22, 0.00, 0, 0), (2, 1.00, 1, 1.00, 50, 0.00, 0, 0), (6, 0.66, 3, 0.00, 70, 0.00, 0, 0),
    (8, 0.00, 65, 0.00, 0, 0.00, 0, 0), (5, 0.00, 40, 0.00, 1, 1.00, 0, 0), (7, 0.00, 1, 1.00, 0, 0.00, 0, 0),
    (80, 0.00, 10, 0.00, 95, 0.02, 1, 1), (1, 0.00, 40, 0.00, 1, 0.00, 1, 1), (2, 0.00, 1, 0.00, 1, 0.00, 1, 1),
    (9, 0.00, 8, 1.00, 45, 0.00, 1, 1), (14, 0.20, 60, 0.00, 33, 0.00, 1, 1), (5, 0.00, 0, 0.00, 0, 0.00, 1, 1),
    (40, 0.45, 22, 0.00, 71, 0.00, 1, 1), (6, 1.00, 50, 0.00, 48, 0.00, 1, 1), (3, 0.00, 90, 0.00, 9, 0.10, 1, 1),
    (12, 0.00, 44, 0.00, 5, 1.00, 1, 1), (30, 0.00, 61, 0.00, 1, 1.00, 1, 1), (7, 0.00, 85, 0.00, 2, 1.00, 1, 1),
    (21, 0.00, 38, 0.00, 0, 0.00, 1, 1), (6, 0.00, 52, 0.00, 0, 0.00, 1, 1), (35, 0.05, 70, 0.00, 0, 0.00, 1, 1),
    (4, 0.00, 1, 1.00, 90, 0.00, 1, 1), (10, 0.90, 36, 0.00, 6, 1.00, 1, 1), (17, 1.00, 15, 0.00, 0, 0.00, 1, 1),
    (3, 1.00, 4, 1.00, 5, 1.00, 1, 1), (26, 0.00, 0, 0.00, 3, 1.00, 1, 1), (2, 0.00, 27, 0.00, 14, 0.80, 1, 1),
    (150, 0.00, 3, 1.00, 70, 0.00, 2, 0), (60, 0.00, 55, 0.00, 48, 0.00, 2, 0), (11, 0.00, 1, 1.00, 12, 0.00, 2, 0),
    (8, 0.00, 1, 1.00, 9, 0.00, 2, 0), (1, 1.00, 1, 1.00, 1, 1.00, 2, 0), (25, 0.10, 100, 0.00, 0, 0.00, 2, 0),
    (13, 0.00, 80, 0.00, 0, 0.00, 2, 0), (3, 0.00, 30, 0.00, 2, 1.00, 2, 0), (35, 0.90, 40, 0.00, 20, 0.00, 2, 0),
    (1, 1.00, 0, 0.00, 1, 1.00, 2, 0), (4, 0.00, 0, 0.00, 70, 0.00, 2, 0), (90, 0.00, 0, 0.00, 0, 0.00, 2, 0),
    (20, 0.00, 19, 0.00, 85, 0.00, 2, 0), (45, 0.02, 60, 0.00, 52, 0.00, 2, 0), (16, 0.00, 33, 0.00, 28, 0.00, 2, 0),
    (70, 0.00, 8, 0.00, 64, 0.00, 2, 0), (31, 0.00, 120, 0.00, 40, 0.00, 2, 0), (7, 0.00, 45, 0.00, 51, 0.00, 2, 0),
)


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    section: int


_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
_RAW_END = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}


class _Side:
    """A form or named element that stands beside the main text, unless it wraps it."""

    def __init__(self, number: int, form: bool) -> None:
        self.number, self.form = number, form
        self.words = 0
        self.holds: set[str] = set()


class _Page:
    """The open elements and the block being read while a page's markup is walked once.

    ``wrappers`` has the numbers, in order of their start, of elements that
    count as plain whatever their kind or name.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        self.blocks: list[Block] = []
        self._wrappers, self._started = wrappers, 0
        self._sides: list[_Side] = []
        self._words, self._paragraphs = 0, {PLAIN: 0, INSIDE_MAIN: 0}
        self._fixed = False  # inside an element that never wraps the main text
        self._open: list[tuple[str, int, bool, bool]] = []  # element, section, unseen, fixed
        self._names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._links = 0
        self.section, self.unseen = PLAIN, False

    def end_block(self) -> None:
        words = "".join(self._parts).split() if self._parts else None
        if words:
            block = Block(" ".join(words), len(words), min(self._linked / len(words), 1), self.section)
            self.blocks.append(block)
            if block.link_share < 0.5 and not self._fixed:
                self._words += block.words
                if self.section == BESIDE:
                    self._sides[-1].words += block.words
                elif block.words >= PARAGRAPH_WORDS:
                    self._paragraphs[self.section] += 1
        self._parts, self._linked = [], 0

    def wrapper(self) -> int | None:
        """The number of an element that wraps the page's main text but was read as standing beside it."""
        in_main, anywhere = self._paragraphs[INSIDE_MAIN], sum(self._paragraphs.values())
        for side in sorted(self._sides, key=lambda s: -s.words):
            most = 2 * side.words > self._words
            if side.words and (
                ("main" in side.holds and not in_main)
                or (side.form and (most or (side.holds and not in_main)))
                or ((most or side.holds) and not anywhere)
            ):
                return side.number
        return None

    def text(self, text: str) -> None:
        if text and not self.unseen:
            text = unescape(text)
            self._parts.append(text)
            if self._links:
                self._linked += len(text.split())

    def start(self, tag: str, attributes: str) -> None:
        inline = tag in INLINE
        if not inline:
            self.end_block()
            last = self._open[-1][0] if self._open else None
            if last in ENDED_BY and (ENDED_BY[last] is None or tag in ENDED_BY[last]):
                self._close(len(self._open) - 1)
        if tag in VOID:
            if tag == "br":
                self._parts.append(" ")
            return
        self._links += tag == "a"
        self._started += 1
        wraps = self._started in self._wrappers
        section, unseen = self.section, self.unseen or tag in UNSEEN
        fixed = self._fixed or (tag in ASIDE and tag != "form")
        if tag in MAIN:
            section = max(section, INSIDE_MAIN)
            if section == BESIDE and not fixed:
                self._sides[-1].holds.add(tag)
        elif tag in ASIDE and not wraps:
            section = BESIDE
        if attributes and not attributes.isspace():
            unseen = unseen or _HIDDEN.search(attributes) is not None
            if not wraps and tag not in ("html", "body", *MAIN) and any(
                ASIDE_NAME.search(next(filter(None, m.groups()), "")) for m in _NAMES.finditer(attributes)
            ):
                section = BESIDE
        if not inline or (section, unseen) != (self.section, self.unseen):
            if section != self.section:
                self.end_block()
            self._open.append((tag, self.section, self.unseen, self._fixed))
            self._names[tag] += 1
            if section == BESIDE != self.section and not fixed:
                self._sides.append(_Side(self._started, tag == "form"))
            self.section, self.unseen, self._fixed = section, unseen, fixed

    def end(self, tag: str) -> None:
        if tag == "a":
            self._links = max(self._links - 1, 0)
        if tag not in INLINE:
            self.end_block()
        if self._names[tag]:
            self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def _close(self, at: int) -> None:
        """Closes the elements from place ``at`` on; what held before the first of them holds again."""
        if self._open[at][1] != self.section:
            self.end_block()
        _, self.section, self.unseen, self._fixed = self._open[at]
        self._names.subtract(name for name, *_ in self._open[at:])
        del self._open[at:]


def text_blocks(html: str) -> list[Block]:
    """A page's blocks of visible text in order; white space counts as one space, references are decoded."""
    wrappers: frozenset[int] = frozenset()
    while (wrapper := (page := _read(html, wrappers)).wrapper()) is not None:
        wrappers |= {wrapper}
    inside, plain = (sum(b.words for b in page.blocks if b.section == section) for section in (INSIDE_MAIN, PLAIN))
    if inside and plain <= OUTSIDE_TIMES * inside:
        return [b._replace(section=BESIDE) if b.section == PLAIN else b for b in page.blocks]
    return page.blocks


def _read(html: str, wrappers: frozenset[int]) -> _Page:
    page, at = _Page(wrappers), 0
    while markup := _MARKUP.search(html, at):
        page.text(html[at : markup.start()])
        at = markup.end()
        if tag := markup["tag"]:
            tag = tag.lower()
            if markup["end"]:
                page.end(tag)
            else:
                page.start(tag, markup["attributes"])
                if tag in _RAW_END:
                    end = _RAW_END[tag].search(html, at)
                    at = end.start() if end else len(html)
    page.text(html[at:])
    page.end_block()
    return page


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block; missing neighbours count as empty."""
    own = np.array([(b.words, b.link_share) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.concatenate((none, own[:-1])), np.concatenate((own[1:], none))
    return np.column_stack((own, before[: len(own)], after[: len(own)], [b.section for b in blocks]))


class Node(NamedTuple):
    """Blocks with ``feature`` up to ``most`` go to ``low``, others to ``high``; a leaf has only its ``label``."""

    label: bool
    feature: int = -1
    most: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train_tree(x: np.ndarray, y: np.ndarray) -> Node:
    """A decision tree whose splits leave the least Gini impurity, grown until its leaves are pure."""
    leaf = Node(bool(y.mean() >= 0.5)) if len(y) else Node(False)
    best = (np.inf, -1, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for most in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= most
            impurity = sum(side.sum() * p * (1 - p) for side in (low, ~low) for p in [y[side].mean()])
            best = min(best, (impurity, feature, most))
    if best[1] < 0 or y.min() == y.max():
        return leaf
    _, feature, most = best
    low = x[:, feature] <= most
    return Node(leaf.label, feature, most, train_tree(x[low], y[low]), train_tree(x[~low], y[~low]))


def is_main(tree: Node, x: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row of features."""
    if tree.low is None:
        return np.full(len(x), tree.label)
    return np.where(x[:, tree.feature] <= tree.most, is_main(tree.low, x), is_main(tree.high, x))


def page_text(html: str | None, tree: Node) -> str:
    """Main text blocks in page order, an empty line between them; empty if there are none."""
    blocks = text_blocks(html) if html else []
    verdicts = is_main(tree, features(blocks)) if blocks else []
    return "\n\n".join(b.text for b, main in zip(blocks, verdicts, strict=True) if main)


def main_text(html: Column, labelled: tuple = LABELLED_BLOCKS) -> Column:
    """The main text of each whole page; NULL and empty pages have an empty one.

    ``labelled`` is the table of blocks to train the tree on.
    """
    table = np.array(labelled, dtype=float)
    tree = train_tree(table[:, :-1], table[:, -1])

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([page_text(page.as_py(), tree) for page in pages], pa.string())

    return extract(html)
