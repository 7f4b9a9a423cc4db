"""Extract the main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of the text
is link text. The element whose children's densities add up to most holds the
article. Other elements on its way up to the body are kept only if they are as dense
as the sparsest element of that way.

Names in class, id or role tell sidebars, adverts or reader comments, but layout
wrappers bear such words too ("content has-sidebar"). So a named element is left out
at once only if it can't be what holds the article; densities decide on the others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import read_table
from sparsvm.llm.pieces import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
APART = set(
    "head nav footer aside form script style noscript template iframe object svg canvas select button textarea dialog"
    " menu audio video".split()
)
# Words in class, id or role that mark the parts around an article.
APART_NAMES = set(
    "ad ads adsense advert adverts advertisement banner sponsor sponsored promo promotion sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent notice gdpr comment comments"
    " disqus share sharing social related newsletter subscribe popup modal widget toolbar pagination".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus"}
# With one of these, a header is that of an article and holds its title.
ARTICLE_NAMES = {"article", "entry", "post", "story"}
HEADER_NAMES = {"header", "masthead"}
# How an element is named: not like a part around articles, with such a word among others, only so, as reader comments.
UNNAMED, PARTLY, WHOLLY, COMMENTS = range(4)
# A partly named element with this share of the text of the largest one may hold the article too.
MAJOR_SHARE = 1 / 2
# An article element below this share of the longest article or main element is a teaser.
TEASER_SHARE = 1 / 10
# Tags that end an open element of the second group when they start.
PARAGRAPH_ENDS = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
    " table ul".split()
)
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}} | {t: {"p"} for t in PARAGRAPH_ENDS}
# An open element that a start tag closes is sought only inside the nearest of these.
HOLDERS = set("html body div article main section table ul ol dl td th blockquote header footer nav aside form".split())
CONTAINERS = set("body div article main section td center".split())


class _Element:
    __slots__ = ("tag", "parent", "apart", "named", "linked", "chars", "link_chars", "tags", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: int, apart: bool, named: int, linked: bool):
        self.tag, self.parent, self.apart, self.named, self.linked = tag, parent, apart, named, linked
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.sum = 0.0


class _Page(HTMLParser):
    """Elements in page order, and the text runs with the element that holds each; None ends a block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", -1, False, UNNAMED, False)]
        self.open = [0]
        self.runs: list[tuple[int, str] | None] = []

    def _judge(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, int]:
        """Whether an element never holds article text, and how it is named."""
        if any(k == "hidden" for k, _ in attrs):
            return True, UNNAMED
        if tag in ("html", "body", "main"):
            return False, UNNAMED
        whole = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
        words = {w for n in whole for w in re.split(r"[^a-z]+", n) if w}
        if tag == "header" or words & HEADER_NAMES:  # an article's own header holds its title
            titled = bool(words & ARTICLE_NAMES) or any(self.elements[i].tag in ("article", "main") for i in self.open)
            if tag == "header":
                return not titled, UNNAMED
            if titled:
                words -= HEADER_NAMES
        if whole & COMMENT_NAMES:
            return tag in APART, COMMENTS
        if tag == "article":  # "comments-open" and the like stand on stories
            return False, PARTLY if words & (COMMENT_NAMES - {"comments"}) else UNNAMED
        return tag in APART, (WHOLLY if words <= APART_NAMES else PARTLY) if words & APART_NAMES else UNNAMED

    def _close(self, at: int) -> None:
        if any(self.elements[i].tag not in INLINE for i in self.open[at:]):
            self.runs.append(None)
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            here = self.elements[self.open[at]].tag
            if here in ENDS_OPEN.get(tag, ()):
                self._close(at)
                break
            if here in HOLDERS:
                break
        if tag not in INLINE:
            self.runs.append(None)
        parent = self.open[-1]
        above = self.elements[parent]
        apart, named = self._judge(tag, attrs)
        self.elements.append(_Element(tag, parent, above.apart or apart, named, above.linked or tag == "a"))
        if tag == "br":
            self.runs.append((parent, " "))
        if tag not in VOID:
            self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # a slash closes only these; elsewhere HTML ignores it
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[at]].tag == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        self.runs.append((self.open[-1], data))


def _sizes(elements: list[_Element], own: list[int]) -> list[int]:
    """Characters in each element and all inside it, without parts set apart."""
    sizes = [0 if e.apart else size for e, size in zip(elements, own)]
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
    return sizes


def _set_named_apart(elements: list[_Element], own: list[int]) -> None:
    """Mark the named elements that can't hold the article, given each element's own characters."""
    sizes = _sizes(elements, own)
    articles = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and not e.named and sizes[i]]
    longest = max((sizes[i] for i in articles), default=0)
    holds = [False] * len(elements)
    for i in articles:
        if sizes[i] >= TEASER_SHARE * longest:
            while i >= 0 and not holds[i]:
                holds[i], i = True, elements[i].parent
    for i, e in enumerate(elements[1:], 1):
        sure = e.named == COMMENTS or e.named == WHOLLY and bool(articles)
        e.apart = e.apart or elements[e.parent].apart or sure and not holds[i]
    sizes = _sizes(elements, own)
    doubtful = [i for i, e in enumerate(elements) if e.named and not e.apart and not holds[i]]
    if doubtful:
        inside = set(doubtful)
        for i, e in enumerate(elements):
            if e.parent in inside:
                inside.add(i)
        rest = sizes[0] - sum(sizes[i] for i in doubtful if elements[i].parent not in inside)
        least = max(rest, MAJOR_SHARE * max(sizes[i] for i in doubtful))
        for i in doubtful:
            elements[i].apart = sizes[i] < least
        for e in elements[1:]:
            e.apart = e.apart or elements[e.parent].apart


def _measure(page: _Page) -> None:
    """Fill in text and tag counts, densities and the sums of children's densities."""
    elements = page.elements
    own = [0] * len(elements)
    for run in page.runs:
        if run and not elements[run[0]].apart:
            own[run[0]] += sum(map(len, run[1].split()))
    if any(e.named for e in elements):
        _set_named_apart(elements, own)
    for e, size in zip(elements, own):
        if not e.apart:
            e.chars, e.link_chars = size, size * e.linked
    for e in reversed(elements[1:]):
        if not e.apart:
            up = elements[e.parent]
            up.chars, up.link_chars = up.chars + e.chars, up.link_chars + e.link_chars
            up.tags, up.link_tags = up.tags + e.tags + 1, up.link_tags + e.link_tags + (e.tag == "a")
    whole = elements[0]
    link_share = whole.link_chars / max(1, whole.chars)
    for e in elements:
        if e.chars:
            tags = max(1, e.tags)
            base = math.log(e.chars / max(1, e.chars - e.link_chars) * e.link_chars + link_share * e.chars + math.e)
            ratio = e.chars / max(1, e.link_chars) * tags / max(1, e.link_tags)
            e.density = e.chars / tags * math.log(1 + ratio) / math.log(1 + base)
    for e in elements[1:]:
        elements[e.parent].sum += e.density


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one a line; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _measure(page)
    elements = page.elements
    best = max(range(len(elements)), key=lambda i: (elements[i].sum, -i))
    while best and elements[best].tag not in CONTAINERS:
        best = elements[best].parent
    way = [best]
    while way[-1]:
        way.append(elements[way[-1]].parent)
    best = next((i for i in reversed(way) if elements[i].tag in ("article", "main")), best)
    way = way[way.index(best):]
    threshold = min(elements[i].density for i in way)
    path, above_best = set(way), set(way[1:])
    kept = [False] * len(elements)
    for i, e in enumerate(elements):
        above = e.parent >= 0 and kept[e.parent]
        beside = e.parent in above_best and i not in path and e.density >= threshold
        kept[i] = not e.apart and (above or i == best or beside)
    blocks, parts = [], []
    for run in [*page.runs, None]:
        if run is None:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
        elif kept[run[0]]:
            parts.append(run[1])
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, one row per row of pages.

    pages needs page_id, url and html; further columns are ignored. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments are left
    out. White space inside a block becomes one space. A null or empty page, or one
    without an article, gives an empty text.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pages in slices(batches, "html"):
            columns = [batch.column("page_id"), batch.column("url"), pa.array([main_text(p) for p in pages], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of the crawl, and its length in characters."""
    return extract_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
