"""Main text of web pages, chosen by tag-path ratios.

Each text block of a page has a root-to-leaf tag path. Text length and
punctuation are added up per path and divided by the path's number of blocks:
articles sit on paths with long, punctuated blocks, menus on paths with many
short ones. The two ratios are smoothed over neighbouring blocks, fused into
one score per path, and paths under the page's threshold are dropped. What the
markup states outright takes part as a weight of the path: containers that
never hold the article (menus, footers, forms, ...) weigh nothing, and an
``article`` or ``main`` element weighs more and counts as one path, so that its
headings and one-word paragraphs stand or fall with it. Blocks between kept ones,
such as the headings and lists of a page without such an element, stay as well.

Defined results: a null, empty or text-free page gives an empty string;
unclosed tags are closed where a parent ends; the text is never cut.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.storage import table
from haulage.session import ship_package

# Elements whose text is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "script style noscript template head title nav header footer aside form button select "
    "textarea iframe object svg canvas menu dialog".split())
# Words in class, id or role that mark a container as something else than the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget "
    "comment comments respond disqus cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe subscription signup login form search share sharing social related "
    "recommended pagination pager copyright legal disclaimer complementary contentinfo".split())
CONTENT_TAGS = frozenset(["article", "main"])
ARTICLE = 4
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the key's group ends an open element of the value's.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")
WORDS = re.compile(r"[a-z]+")
# Classes that tell what a container has beside it, not what it is.
STATES = re.compile(r"(?<!\S)(?:has|no|with|without|hide|show)[-_]\S+")


class BlockReader(HTMLParser):
    """Cuts a page into text blocks: (tag path, weight, text).

    The weight is 0 below a boilerplate container, ``ARTICLE`` inside an article
    and 1 elsewhere.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.blocks: list[tuple[str, int, str]] = []
        self.pieces: list[str] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            if text:
                weight = self.open[-1][1] if self.open else 1
                path = [tag for tag, _ in self.open if tag not in INLINE_TAGS]
                if weight == ARTICLE:  # all of an article counts as one path
                    path = path[:1 + min(path.index(t) for t in CONTENT_TAGS if t in path)]
                self.blocks.append(("/".join(path), weight, text))

    def pop_to(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag in INLINE_TAGS and not attrs:
            weight = self.open[-1][1] if self.open else 1
            if tag not in VOID_TAGS:
                self.open.append((tag, weight))
            return
        if tag not in INLINE_TAGS:
            self.end_block()
            ends = CLOSES.get(tag)
            # A block element ends an open paragraph; list items and cells end their like.
            for at in range(len(self.open) - 1, -1, -1):
                above = self.open[at][0]
                if above == "p" or (ends and above in ends):
                    self.pop_to(at)
                    break
                if above not in INLINE_TAGS:
                    break
        if tag in VOID_TAGS:
            return
        weight = self.open[-1][1] if self.open else 1
        if weight:
            marks = " ".join(value for name, value in attrs
                             if value and name in ("class", "id", "role")).lower()
            if tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(WORDS.findall(STATES.sub("", marks))):
                # A page-wide wrapper may carry such a word without being one.
                weight = weight if tag in ("html", "body", *CONTENT_TAGS) else 0
            if tag in CONTENT_TAGS and weight:
                weight = ARTICLE
        if tag in INLINE_TAGS and weight == 0:
            self.end_block()
        self.open.append((tag, weight))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in ("p", "div"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                below = self.open[at - 1][1] if at else 1
                if tag not in INLINE_TAGS or self.open[at][1] != below:
                    self.end_block()
                self.pop_to(at)
                return
            if tag in INLINE_TAGS and self.open[at][0] not in INLINE_TAGS:
                return

    def updatepos(self, i, j):
        return j  # line numbers aren't used

    def handle_data(self, data):
        self.pieces.append(data)


def smoothed(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours in page order, nearer ones weighing more."""
    kernel = np.array([1.0, 2.0, 4.0, 2.0, 1.0])
    weights = np.convolve(np.ones(len(values)), kernel)[2:-2]
    return np.convolve(values, kernel)[2:-2] / weights


def content_blocks(blocks: list[tuple[str, int, str]], threshold: float) -> list[str]:
    """Texts from the first to the last block on a path that scores at least ``threshold`` times the page's mean."""
    blocks = [b for b in blocks if b[1]]
    if not blocks:
        return []
    _, path = np.unique([b[0] for b in blocks], return_inverse=True)
    nodes = np.bincount(path)
    length = np.bincount(path, [len(b[2]) for b in blocks]) / nodes
    marks = np.bincount(path, [len(PUNCTUATION.findall(b[2])) for b in blocks]) / nodes
    weight = np.array([b[1] for b in blocks], dtype=float)
    fused = smoothed(length[path]) * (1.0 + smoothed(marks[path])) * weight
    score = np.bincount(path, fused) / nodes
    kept = np.flatnonzero((score >= threshold * fused.mean())[path])
    return [b[2] for b in blocks[kept[0]:kept[-1] + 1]] if len(kept) else []


def main_text(html: str | None, threshold: float = 0.3) -> str:
    """The main text of one page, a line for each block."""
    if not html:
        return ""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return "\n".join(content_blocks(reader.blocks, threshold))


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text``; one narrow stage."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v, threshold) for v in values], dtype=object)

    return pages.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
