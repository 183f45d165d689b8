"""Extract the main text of web pages by comparing neighbouring pages.

Pages of one site share their menus, notices and footers and differ in what
they say. Within each host, pages are sorted by URL, and every page is compared
with the one next to it whose URL is most alike: their lines are aligned by
longest common subsequence, and lines in both are page furniture. Two more
signs are used. Elements that are furniture by their tag or class don't count,
unless one so named holds most of the page's text. And where a page marks its
article, the article is what it says: its lines stay even if the next page
repeats them, and lines outside go.
"""

from __future__ import annotations

import os.path
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read

FURNITURE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
# Whole class names, ids and roles that name furniture. Longer names that only hold such a word are left to the comparison.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related search share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that close themselves when the next one of their kind opens.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())


class _Blocks(HTMLParser):
    """Collects a page's blocks of text, each with the named furniture around it and whether it is in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements, each with what held before it, and how many of each tag are open in the innermost article.
        self.open: list[tuple[str, bool, int, bool]] = []
        self.counts: list[Counter] = [Counter()]
        self.articles: list[str] = []
        self.blocks: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        # For each element named as furniture, the one around it; 0 stands for none.
        self.around = [0]
        self.named = 0
        self.dropped = self.article = self.has_article = False

    def _end_block(self):
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((text, self.named, self.article))
            self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        self.open.append((tag, self.dropped, self.named, self.article))
        self.counts[-1][tag] += 1
        found = {k: (v or "").lower() for k, v in attrs}
        names = {name for k in ("class", "id", "role") for name in found.get(k, "").split()}
        if tag in ("article", "main"):
            self.counts.append(Counter())
            self.articles.append(tag)
        if tag in ("article", "main") or found.get("role") in ("article", "main"):
            if not self.dropped and not self.named:
                self.article = self.has_article = True
        elif tag not in ("html", "body"):
            hidden = "hidden" in found or found.get("aria-hidden") == "true"
            self.dropped |= tag in FURNITURE_TAGS or hidden or (tag == "header" and not self.article)
            if names & FURNITURE_NAMES:
                self.around.append(self.named)
                self.named = len(self.around) - 1

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self._end_block()
        ends_article = not self.counts[-1][tag]
        if ends_article:
            # A stray end tag within an article can't close what is around it.
            if not self.articles or self.articles[-1] != tag:
                return
            self.articles.pop()
            self.counts.pop()
        name = None
        while name != tag:
            name, self.dropped, self.named, self.article = self.open.pop()
            # What an ending article leaves open was counted with the article.
            if name == tag or not ends_article:
                self.counts[-1][name] -= 1

    def handle_data(self, data):
        if not self.dropped:
            self.parts.append(data)

    def content(self) -> list[str]:
        """The blocks that may be content."""
        sizes = [0] * len(self.around)
        for text, named, _ in self.blocks:
            sizes[named] += len(text)
        # Inner elements come after those around them.
        for named in range(len(sizes) - 1, 0, -1):
            sizes[self.around[named]] += sizes[named]
        furniture = [False] * len(sizes)
        for named in range(1, len(sizes)):
            furniture[named] = furniture[self.around[named]] or 2 * sizes[named] <= sizes[0]
        return [text for text, named, inside in self.blocks if not furniture[named] and (inside or not self.has_article)]


def blocks_of(html: str | None) -> tuple[list[str], bool]:
    """The blocks of text that may be content, and whether they are a marked article."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.content(), parser.has_article


def shared_lines(a: list[str], b: list[str]) -> np.ndarray:
    """Which lines of ``a`` belong to a longest common subsequence with ``b``."""
    shared = np.zeros(len(a), bool)
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        shared[start] = True
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
        shared[-end] = True
    # Lines found on one side only can't be common; what is left is usually short.
    common = set(a[start : len(a) - end]) & set(b[start : len(b) - end])
    rows = [i for i in range(start, len(a) - end) if a[i] in common]
    other = [line for line in b[start : len(b) - end] if line in common]
    number = {line: i for i, line in enumerate(common)}
    codes = np.array([number[line] for line in other], np.int64)
    lengths = [np.zeros(len(codes) + 1, np.int32)]
    for i in rows:
        with_line = np.where(codes == number[a[i]], lengths[-1][:-1] + 1, lengths[-1][1:])
        lengths.append(np.r_[np.int32(0), np.maximum.accumulate(with_line)])
    j = len(codes)
    for k in range(len(rows), 0, -1):
        while j and lengths[k][j - 1] == lengths[k][j]:
            j -= 1
        if j and lengths[k - 1][j] < lengths[k][j]:
            shared[rows[k - 1]] = True
            j -= 1
    return shared


def main_lines(page: tuple, before: tuple | None, after: tuple | None) -> list[str]:
    """A page's own lines. Pages are ``(host, path, lines, is_article)``; the neighbours may be missing."""
    host, path, lines, is_article = page
    near = [p for p in (before, after) if p is not None and p[0] == host and p[2] != lines]
    if is_article or not near:
        return lines
    nearest = max(near, key=lambda p: len(os.path.commonprefix([p[1], path])))
    return [line for line, shared in zip(lines, shared_lines(lines, nearest[2])) if not shared]


def _extract(batches):
    """Pages in order of host and path. Equal ones in a row are compared as one, with the different ones next to them."""
    before = page = None
    same: list[tuple] = []
    out: list[tuple] = []

    def compare(after: tuple | None) -> None:
        if same:
            text = " ".join(main_lines(page, before, after))
            out.extend((*key, text) for key in same)

    def described() -> pd.DataFrame:
        return pd.DataFrame(out, columns=["page_id", "url", "text"], dtype=object)

    for batch in batches:
        out = []
        for page_id, url, host, path, html in zip(*(batch[c] for c in ("page_id", "url", "host", "path", "html"))):
            now = (host, path, *blocks_of(html))
            if page is None or (now[0], *now[2:]) != (page[0], *page[2:]):
                compare(now)
                before, page, same = page, now, []
            same.append((page_id, url))
        yield described()
    out = []
    compare(None)
    yield described()


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    A page without content, or whose html is null, has an empty text. White
    space within a block becomes one space, and blocks are joined by one. The
    pages are sorted across the cluster, so a host of any size is spread over
    many tasks; a page at the edge of a task has one neighbour instead of two.
    Pages with equal lines are copies and get equal texts: they are compared
    with the nearest page that differs, of two equally near ones with the
    earlier. A page keeps all its lines if its task has no other of its host.
    """
    url = F.coalesce("url", F.lit(""))
    placed = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "").alias("path"),
        "html",
    )
    in_order = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    kind = pages.schema["page_id"].dataType.simpleString()
    return in_order.mapInPandas(_extract, f"page_id {kind}, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
