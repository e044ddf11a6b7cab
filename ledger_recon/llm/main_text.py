"""Finds the article in a web page by what its tag paths hold.

The text of a page falls into blocks, and each block has a path: the elements
around it from the root down.  Articles put much text and punctuation on few
paths, menus and link lists little on each.  So text and punctuation are counted
for every path, per block on it; both ratios are smoothed along the page, fused
by multiplying them, and compared with a threshold.  The article is the smallest
element around all text on paths above it.

What a page itself marks as something else (menus, footers, adverts, comments,
by tag or by name) never counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.batches import small_slices

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; any other starts a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("head nav footer aside form button select textarea script style noscript template iframe "
                             "object svg canvas audio video dialog menu".split())
# Words in a class, id or role that mark menus, notices, adverts and comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer discussion disqus footer form header login masthead menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promotion related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# Names with such words at an end tell what an element has or allows, not what it is.
NOT_ITSELF = frozenset("has no is with without open closed enabled disabled".split())
# A new one of these ends an open one that its own list or table doesn't shield.
ENDS_ITSELF = {"p": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table", "th": "table", "option": "select"}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
BOXES = frozenset("div section center td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[A-Za-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟।]")


def marks_boilerplate(name: str) -> bool:
    """Whether a class, id or role such as ``cookie-notice`` or ``siteFooter`` begins or ends with such a word."""
    words = _WORDS.findall(_CAMEL.sub(" ", name).lower()) or [""]
    ends = {words[0], words[-1]}
    return NOT_ITSELF.isdisjoint(ends) and not BOILERPLATE_WORDS.isdisjoint(ends)


@dataclass
class Block:
    """A piece of text without a break: its path, the elements around it and around its article (or 0), and how much is links."""

    text: str
    path: int
    element: int
    article: int
    linked: int = 0


@dataclass
class _Open:
    """An element that has begun and not ended."""

    tag: str
    path: int
    element: int
    skip: bool
    article: int
    link: bool
    header: bool


@dataclass
class Page(HTMLParser):
    """Reads a page into blocks, each with its tag path; broken nesting is mended as browsers do."""

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self._paths: dict[tuple[int, str], int] = {}
        self._open = [_Open("", 0, 0, False, 0, False, False)]
        self._count: dict[str, int] = {}
        self._text: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            at = next(o for o in reversed(self._open) if o.tag not in INLINE)
            self.blocks.append(Block(text, at.path, at.element, at.article, self._linked))
        self._text, self._linked = [], 0

    def _leave(self, tag: str, shields: str = "") -> None:
        """End the innermost open ``tag`` and all inside it, unless one of ``shields`` stands between."""
        if not self._count.get(tag):
            return
        at = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag or self._open[i].tag in shields.split()), 0)
        if at and self._open[at].tag == tag:
            for left in self._open[at:]:
                self._count[left.tag] -= 1
            del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in ENDS_PARAGRAPH:
            self._leave("p", "table")
        if tag in ENDS_ITSELF and tag != "p":
            self._leave(tag, ENDS_ITSELF[tag])
        if tag in VOID:
            return
        above = self._open[-1]
        names = " ".join([v for k, v in attrs if v and k in ("class", "id", "role")]).split()
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        marked = tag in ("article", "main") or dict(attrs).get("role") in ("article", "main")
        header = above.header or tag == "header"
        skip = above.skip or tag in BOILERPLATE_TAGS or hidden or (tag not in ("html", "body", "main") and any(map(marks_boilerplate, names)))
        if tag == "header" and not above.article:
            skip = True
        if tag in INLINE:
            path, element = above.path, above.element
        else:
            path = self._paths.setdefault((above.path, ".".join([tag, *names])), len(self._paths) + 1)
            element = len(self.parents)
            self.parents.append(above.element)
            self.tags.append(tag)
        self._count[tag] = self._count.get(tag, 0) + 1
        self._open.append(_Open(tag, path, element, skip, element if marked else above.article, above.link or tag == "a", header))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        at = self._open[-1]
        # Of a header inside the article only the headings are text.
        if at.skip or (at.header and not any(self._count.get(h) for h in HEADINGS)):
            return
        self._text.append(data)
        if at.link:
            self._linked += len(data.strip())


def path_scores(blocks: list[Block]) -> np.ndarray:
    """For each block how much its path looks like an article's: smoothed ratios of text and punctuation, multiplied."""
    path = np.unique([b.path for b in blocks], return_inverse=True)[1]
    on_path = np.bincount(path)
    text = np.array([len(b.text) - min(b.linked, len(b.text)) for b in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) * (b.linked * 2 < len(b.text)) for b in blocks], float)
    beside = np.exp(-2.0 * np.arange(-1, 2) ** 2)
    weight = np.convolve(np.ones(len(blocks)), beside)[1:-1]
    smooth = [np.convolve((np.bincount(path, of) / on_path)[path], beside)[1:-1] / weight for of in (text, marks)]
    return np.sqrt(smooth[0] * (1 + smooth[1]))


def article_blocks(page: Page) -> list[Block]:
    """The blocks of a page's article, in order."""
    blocks = page.blocks
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    if len(blocks) < 2:
        return blocks
    scores = path_scores(blocks)
    content = scores >= scores.mean() * (1 - 1e-9)
    # The smallest element around everything that stands beside text on content paths.
    holders = [b.article or page.parents[b.element] for b in blocks]
    held = np.bincount(np.array(holders)[content], minlength=len(page.parents))
    for element in range(len(held) - 1, 0, -1):  # elements are numbered from the outside in
        held[page.parents[element]] += held[element]
    article = int(np.flatnonzero(held == held[0])[-1])
    # Boxes inside it are part of the article if they hold such text; its lists, tables and headings always are.
    kept = np.zeros(len(held), bool)
    kept[article] = True
    for element in range(article + 1, len(held)):
        above = page.parents[element]
        kept[element] = kept[above] and (above != article or page.tags[element] not in BOXES or held[element] > 0)
    good = {b.element for b, c in zip(blocks, content) if c}
    return [b for b in blocks if kept[b.element] or b.element in good]


def main_text(html: str) -> str:
    """The article of one page, one line for each block."""
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    return "\n".join(b.text for b in article_blocks(page))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (the article, blocks on lines of their own) and n_chars.

    A null or empty page, or one without text, gives an empty text.  Broken
    markup is read as browsers read it.  Repeated rows are all kept.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "html"):
            texts = [main_text(html) if html else "" for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html")).mapInArrow(extract, "page_id long, url string, text string")
    return found.select("*", F.char_length("text").cast("long").alias("n_chars"))
