"""The main text of web pages: flat text blocks, told apart by a small decision tree.

A page is cut into blocks at its block-level tags. A block is described by its
number of words and the share of them inside links, the same for the blocks
before and after it, and by what it stands in: an article, or a part that never
holds main text (menu, page header, footer, sidebar, notice, advert, form,
comments). A decision tree learnt from the table ``EXAMPLES`` decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Tags that end a text block. Those in CONTAINERS also enclose what follows, up to their end tag.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
CONTAINERS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table ul".split())
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
MAIN_TAGS = frozenset("article main".split())
# Elements whose content is no page text, whatever it looks like.
SILENT = frozenset("button iframe noscript object option script select style svg template textarea title video audio".split())
# Words in class, id or role attributes that mark a part as none of the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer form login menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted promotion related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())

FEATURES = ("aside", "article", "words", "links", "words_before", "links_before", "words_after", "links_after")
# Labelled blocks in the order of FEATURES, then 1 for main text.
EXAMPLES = (
    (1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (1, 0, 2, 1.0, 1, 1.0, 1, 1.0, 0), (1, 0, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (1, 0, 60, 0.0, 80, 0.0, 0, 0.0, 0), (1, 1, 45, 0.0, 90, 0.0, 30, 0.0, 0), (1, 1, 3, 1.0, 70, 0.0, 4, 1.0, 0),
    (1, 1, 12, 0.1, 60, 0.0, 50, 0.0, 0), (1, 0, 8, 0.2, 120, 0.0, 0, 0.0, 0), (1, 1, 150, 0.0, 20, 0.0, 40, 0.0, 0),
    (0, 1, 9, 0.0, 0, 0.0, 80, 0.0, 1), (0, 1, 80, 0.0, 9, 0.0, 1, 0.0, 1), (0, 1, 1, 0.0, 80, 0.0, 65, 0.1, 1),
    (0, 1, 65, 0.1, 1, 0.0, 2, 1.0, 1), (0, 1, 2, 1.0, 65, 0.1, 33, 0.0, 1), (0, 1, 33, 0.0, 2, 1.0, 0, 0.0, 1),
    (0, 1, 1, 1.0, 1, 1.0, 1, 1.0, 1), (0, 1, 4, 0.0, 0, 0.0, 0, 0.0, 1), (0, 1, 6, 0.6, 12, 1.0, 3, 0.9, 1),
    (0, 0, 90, 0.0, 6, 0.0, 70, 0.0, 1), (0, 0, 70, 0.1, 90, 0.0, 40, 0.0, 1), (0, 0, 40, 0.0, 70, 0.1, 3, 1.0, 1),
    (0, 0, 25, 0.1, 2, 1.0, 60, 0.0, 1), (0, 0, 120, 0.2, 0, 0.0, 0, 0.0, 1), (0, 0, 18, 0.0, 40, 0.0, 55, 0.1, 1),
    (0, 0, 7, 0.0, 50, 0.0, 60, 0.0, 1), (0, 0, 5, 0.0, 2, 1.0, 90, 0.0, 1), (0, 0, 3, 0.0, 35, 0.0, 44, 0.0, 1),
    (0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 0, 3, 1.0, 60, 0.0, 2, 1.0, 0), (0, 0, 30, 0.9, 4, 1.0, 50, 0.0, 0),
    (0, 0, 22, 0.7, 30, 0.9, 3, 1.0, 0), (0, 0, 4, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 0, 5, 0.0, 4, 0.0, 3, 0.0, 0), (0, 0, 2, 0.5, 5, 0.0, 1, 1.0, 0), (0, 0, 8, 0.5, 70, 0.0, 0, 0.0, 0),
)


@dataclass(frozen=True)
class Tree:
    """A yes-no question on one feature, or at a leaf the answer."""

    answer: int
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, row: tuple) -> int:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.answer


def grow_tree(rows: tuple, depth: int = 6) -> Tree:
    """Split rows (features, then label) where the labels get purest, until they are pure."""
    ones = sum(r[-1] for r in rows)
    answer = int(2 * ones >= len(rows))
    if depth == 0 or ones in (0, len(rows)):
        return Tree(answer)

    def impurity(part: list) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for a, b in zip(values, values[1:]):
            low, high = [r for r in rows if r[feature] <= a], [r for r in rows if r[feature] > a]
            score = impurity(low) + impurity(high)
            if best is None or score < best[0]:
                best = (score, feature, (a + b) / 2, low, high)
    if best is None:
        return Tree(answer)
    _, feature, limit, low, high = best
    return Tree(answer, feature, limit, grow_tree(tuple(low), depth - 1), grow_tree(tuple(high), depth - 1))


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    return grow_tree(EXAMPLES)


# A tag with its attributes; quoted values may hold ">". The possessive repeats never go back.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*+"|'[^']*+')*+)>""")
_BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?")
_MARKS = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|/|$)")
# A class name such as "has-sidebar" tells what a part stands beside, not what it is.
_BESIDE = re.compile(r"(?i)\b(?:has|have|with|without|no|not)[-_][\w-]+")


@dataclass
class Block:
    text: str
    words: int
    links: float
    aside: int
    article: int


def _encloses(tag: str, attributes: str, outer: tuple[int, int]) -> tuple[int, int]:
    """Whether a new container is aside from the main text, and whether it is in an article."""
    aside, article = outer
    marks = {w for m in _MARKS.findall(attributes) for w in re.split("[^a-z]+", _BESIDE.sub(" ", m.lower()))} if attributes else set()
    aside = aside or tag in ASIDE_TAGS or (tag == "header" and not article)
    aside = aside or (tag not in MAIN_TAGS and not ASIDE_WORDS.isdisjoint(marks)) or bool(_HIDDEN.search(_QUOTED.sub('""', attributes)))
    return int(aside), int(article or tag in MAIN_TAGS)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, tuple[int, int]]] = [("", (0, 0))]
    in_link = False

    def text(piece: str) -> None:
        piece = unescape(piece) if "&" in piece else piece
        parts.append(piece)
        if in_link:
            linked.append(piece)

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            links = min(1.0, len(" ".join(linked).split()) / len(words))
            out.append(Block(" ".join(words), len(words), links, *stack[-1][1]))
        parts.clear()
        linked.clear()

    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            text(page[at:])
            break
        text(page[at:start])
        follows = page[start + 1: start + 2]
        if follows in ("!", "?"):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + (4 if comment else 2))
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        found = _TAG.match(page, start) or _BROKEN_TAG.match(page, start)
        if not found:
            text("<")
            at = start + 1
            continue
        at = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in SILENT:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"(?i)</{re.escape(tag)}[\s/>]").search(page, at)
                at = end.start() if end else len(page)
        elif tag == "br":
            text(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            end_block()
            in_link = False
            if tag in CONTAINERS:
                if not closing:
                    stack.append((tag, _encloses(tag, attributes, stack[-1][1])))
                elif any(tag == t for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
    end_block()
    return out


def main_text(page: str) -> str:
    """The main text: the chosen blocks joined by single spaces."""
    found = blocks(page)
    shape = [(0, 0.0), *((b.words, b.links) for b in found), (0, 0.0)]
    tree = block_tree()
    return " ".join(b.text for i, b in enumerate(found)
                    if tree.decide((b.aside, b.article, *shape[i + 1], *shape[i], *shape[i + 2])))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text, n_chars`` for every page; the text is empty where a page has none.

    A null page is empty. Unclosed tags, comments and scripts reach to the end
    of what holds them. Ids and addresses may be null or repeated and pass
    through. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch[html_col]]
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], batch[url_col], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, url_col, "text", "n_chars"])

    return pages.select(id_col, url_col, html_col).mapInArrow(
        extract, f"{id_col} {dict(pages.dtypes)[id_col]}, {url_col} string, text string, n_chars bigint")
