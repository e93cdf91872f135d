"""Main text of web pages: flat blocks of text, told apart by a small decision tree.

A page is cut into blocks wherever a block-level element begins or ends. A block
is judged by its number of words and share of linked words, by those of the
blocks before and after it, and by where it stands: in an article, in an element
that names itself as something else (menu, advert, comments), or in neither. The
tree that weighs these is fitted to the labelled pages in ``LABELLED_PAGES``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qpulse.llm.hashing import text_slices

#: Elements that begin and end blocks of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose whole content is no text of the page.
SKIPPED_TAGS = "script style noscript template title textarea select button svg math iframe object canvas audio video".split()
#: Elements that stand for something else than the article.
OTHER_TAGS = frozenset("nav aside footer dialog menu".split())
#: The place of a form; unlike in other parts, an article within one is an article, as some pages are one large form.
IN_FORM = -2
#: Words by which classes, ids and roles name such parts.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar widget nav navbar navigation menu "
    "breadcrumb breadcrumbs footer contentinfo complementary masthead topbar toolbar cookie cookies consent gdpr notice notices alert popup modal "
    "newsletter subscribe signup share sharing social related recommended comment comments respond reply replies pagination pager copyright "
    "legal login search".split()
)
#: First words of names such as ``has-sidebar``, which describe the layout around an element.
LAYOUT_WORDS = frozenset("has with without no is".split())

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    rf"|<({'|'.join(SKIPPED_TAGS)})\b[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*+)((?>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
_ARTICLE = re.compile(r"""role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articlebody\b""", re.I)


class Block(NamedTuple):
    """A block's text, words, linked words, place (1 article, -1 other part, 0 unknown) and whether it is a heading."""

    text: str
    words: int
    linked: int
    place: int
    heading: bool


def _place(tag: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands, given where the element itself stands."""
    names = [word for found in _NAMES.findall(attributes) for word in "".join(found).lower().split()] if "=" in attributes else []
    if tag in ("html", "body"):
        return outer
    for name in names:
        parts = re.split(r"[-_]+", name)
        if parts[0] not in LAYOUT_WORDS and (parts[0] in OTHER_NAMES or parts[-1] in OTHER_NAMES):
            return -1
        if outer <= 0 and name in ("header", "site-header", "page-header"):
            return -1
    if tag in OTHER_TAGS or (tag == "header" and outer <= 0) or _HIDDEN.search(attributes):
        return -1
    if (tag in ("article", "main") or _ARTICLE.search(attributes)) and outer != -1:
        return 1
    return IN_FORM if tag == "form" else outer


def text_blocks(page: str) -> list[Block]:
    """All non-empty blocks of a page in order; unclosed and stray tags are taken as browsers take them."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, int]] = []
    depth, link_from = Counter(), -1  # how many tags were open where the current link began

    def close_block() -> None:
        nonlocal parts
        text = " ".join(html.unescape("".join(x for x, _ in parts)).split())
        if text:
            linked = " ".join(html.unescape(" ".join(x for x, in_link in parts if in_link)).split())
            tag, place = open_tags[-1] if open_tags else ("", 0)
            heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            count = lambda x: max(len(x.split()), len(x) // 8)
            blocks.append(Block(text, count(text), min(count(text), count(linked)), max(place, -1), heading))
        parts = []

    def pop() -> None:
        nonlocal link_from
        depth[open_tags.pop()[0]] -= 1
        if len(open_tags) < link_from:
            link_from = -1

    end = page.rfind(">") + 1
    at = 0
    for token in _TOKEN.finditer(page, 0, end):
        if token.start() > at:
            parts.append((page[at : token.start()], link_from >= 0))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in BLOCK_TAGS:
            close_block()
            if token[2]:
                while depth[tag] and open_tags[-1][0] != tag:
                    pop()
                if depth[tag]:
                    pop()
            elif tag != "hr":
                if open_tags and (open_tags[-1][0] == "p" or tag == open_tags[-1][0] == "li"):
                    pop()
                outer = open_tags[-1][1] if open_tags else 0
                open_tags.append((tag, _place(tag, token[4], outer)))
                depth[tag] += 1
        elif tag == "a":
            link_from = -1 if token[2] else len(open_tags)
        elif tag == "br":
            parts.append((" ", link_from >= 0))
    tail = page[at:]
    parts.append((re.split(r"<[a-z/!?]", tail, maxsplit=1, flags=re.I)[0], link_from >= 0))
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: words, share linked, both for the blocks before and after it, place, heading."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    rest = np.array([(b.place, b.heading) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own[:-1]]) if len(own) else own, np.vstack([own[1:], none]) if len(own) else own, rest])


#: Made-up pages as lists of blocks: place (+ article, - other part, . unknown), ``h`` for a heading, words/linked words, ``*`` for main text.
LABELLED_PAGES = """
-1/1 -2/2 -1/1 -9/0 +h8/0* +45/0* +4/0* +80/3* +2/0* +30/0* -12/0 -5/2
-1/1 -1/1 -14/0 +h6/0* +1/0* +7/0* +5/0* +6/0* +4/0* -8/0
.1/1 .1/1 .2/2 .h9/0* .62/2* .71/0* .6/0* .55/4* .90/0* .3/3 .4/4 .5/5
.2/2 .3/3 .1/1 .h7/0* .38/1* .5/0* .44/0* .12/3 .9/4 .2/2 .6/2
.1/1 .2/2 .3/0 .2/2 .1/1 .h5/0* .25/0* .33/0* .3/0 .1/1 .1/1 .4/0 .2/2
.h6/0* .40/0* .h3/0* .52/0* .h2/0* .61/5* .h2/0 .7/7 .6/6 .8/8
.h2/0 .5/5 .4/4 .6/6 .h8/0* .47/0* .36/0* .11/0* .58/0*
.3/0*
.12/0*
.30/0*
.h4/0* .9/0*
.1/1 .2/2 .1/1
.5/5
-40/0 -25/1 -60/0 -h3/0 -18/0 -7/0 -33/2
+h7/0* +50/2* +3/3 +4/4 +2/2 +65/6* +12/3* +9/2* +1/1 -h2/0 -22/0 -35/0 -4/0
+h5/0* +28/0* +h2/0* +6/1* +5/0* +7/1* +19/0* +5/5 +6/6 -15/0
+2/0* +3/0* +1/0* +20/0* +150/9*
+h9/0* -3/1 -2/2 +41/0* -10/0 +37/0* -2/0
""".strip()


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of ``LABELLED_PAGES``."""
    features, labels = [], []
    for line in LABELLED_PAGES.splitlines():
        found = re.findall(r"([-.+])(h?)(\d+)/(\d+)(\*?)", line)
        features.append(block_features([Block("", int(n), int(a), "-.+".index(p) - 1, bool(h)) for p, h, n, a, _ in found]))
        labels += [bool(x[4]) for x in found]
    return np.vstack(features), np.array(labels)


class Split(NamedTuple):
    """A node of the tree: blocks whose feature is at most ``bound`` go low, others high."""

    feature: int
    bound: float
    low: Split | bool
    high: Split | bool


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> Split | bool:
    """A decision tree by lowest Gini impurity; a leaf says what most of its blocks are."""
    best, chosen = len(labels) * 2 * labels.mean() * (1 - labels.mean()) - 1e-9, None
    for i in range(features.shape[1] if depth else 0):
        values = np.unique(features[:, i])
        for bound in (values[1:] + values[:-1]) / 2:
            low = features[:, i] <= bound
            impurity = sum(2 * part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if impurity < best:
                best, chosen = impurity, (i, float(bound))
    if chosen is None:
        return bool(labels.mean() >= 0.5)
    low = features[:, chosen[0]] <= chosen[1]
    return Split(*chosen, grow_tree(features[low], labels[low], depth - 1), grow_tree(features[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def default_tree() -> Split | bool:
    return grow_tree(*labelled_blocks())


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """Which blocks the tree takes for main text."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low = features[:, tree.feature] <= tree.bound
    return np.where(low, classify(tree.low, features), classify(tree.high, features))


def main_text(page: str, tree: Split | bool) -> str:
    """The main blocks of one page, in order, parted by an empty line."""
    blocks = text_blocks(page)
    return "\n\n".join(b.text for b, main in zip(blocks, classify(tree, block_features(blocks)), strict=True) if main)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and markup.

    Returns one row per input row: the columns ``keep`` (any but ``text`` and
    ``n_chars``) as they are, ``text`` and ``n_chars`` (its code points). White
    space inside a block becomes one space, character references are decoded, and
    blocks are joined by an empty line. A null or empty page, or one without any
    article, has an empty text. Repeated rows stay; other columns are ignored.
    Nothing is shuffled, and memory is bounded by a slice of rows and the longest page.
    """
    tree = default_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "_html", 1 << 20):
                raw = data.tobytes()
                texts = [main_text(raw[a:b].decode("utf-8", "replace"), tree) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(run, schema)
