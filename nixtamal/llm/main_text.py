"""Main text of web pages by scoring the page's element tree.

Every text block gives points for its length and its commas to the elements
around it, half as many at each step outward.  An element's points are
discounted by the share of its text that is links.  The best element and those
of its siblings that read like it hold the article.  Menus, adverts, reader
comments and the like are left out wherever they stand, unless the element that is
named so turns out to wrap the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never hold article text, and elements without an end tag.
DROPPED = frozenset(
    "script style noscript template head title nav header footer aside button select textarea"
    " menu dialog iframe object svg canvas audio video map".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp"
    " small span strike strong sub sup time tt u var wbr br".split()
)
# Start tags that end an open element of these names.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SECTIONS = frozenset("html body article main".split())
# Words in the class, id or role of elements that stand beside an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu menubar breadcrumb"
    " breadcrumbs sidebar footer masthead cookie cookies consent popup modal newsletter subscribe subscription signup"
    " widget widgets pagination pager toolbar contentinfo complementary".split()
)
# These say so only at the start of a name: "share-buttons" does, "market-share" doesn't.
ASIDE_STARTS = frozenset("promotion notice notices alert login search share sharing social related recommended".split())
COMMENT_WORDS = frozenset("comment comments respond disqus".split())
# A name that starts like this tells what stands inside an element.
HOLDS = frozenset("has with no".split())
_WORDS = re.compile(r"[a-z]+")
# A comment or tag that the end of the page cuts off.
_CUT_OFF = re.compile(r"<(?:!--(?:(?!-->).)*|/?[a-zA-Z][^<>]*)\Z", re.DOTALL)
_SENTENCE_END = re.compile("[.!?:\u2026\u3002][\"'\u201d\u00bb)]*$")
_COMMAS = re.compile("[,\u060c\u3001\uff0c]")


class _Element:
    __slots__ = ("name", "parent", "dropped", "aside", "depth", "points", "chars", "links", "held")

    def __init__(self, name: str, parent: _Element | None, dropped: bool, aside: bool = False):
        self.name, self.parent, self.dropped, self.aside = name, parent, dropped, aside
        self.held = 0
        self.depth = parent.depth + 1 if parent else 0
        self.points = 0.0
        self.chars = self.links = 0

    def around(self) -> Iterator[_Element]:
        """The element and all that it stands in, innermost first."""
        element: _Element | None = self
        while element:
            yield element
            element = element.parent

    def score(self) -> float:
        return self.points * (1 - self.links / self.chars) if self.chars else 0.0


class _Page(HTMLParser):
    """Collects the blocks of text with the element that each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, False)
        self.open: dict[str, int] = {}
        self.links = 0
        self.pieces: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[_Element, str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.at.dropped:
            self.blocks.append((self.at, text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0

    def leave(self, names: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these names, unless one of ``within`` stands in between."""
        if not any(self.open.get(name) for name in names):
            return
        element = self.at
        while element.parent and element.name not in names:
            if element.name in within:
                return
            element = element.parent
        if element.parent:
            while self.at is not element.parent:
                self.open[self.at.name] -= 1
                self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.links += 1
            elif tag in ("br", "img"):
                self.pieces.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        self.links = 0
        self.leave({"p"}, frozenset({"td", "th", "table", "button"}))
        if tag in ENDED_BY:
            self.leave(ENDED_BY[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        comments, aside = _named_aside(attrs) if tag not in SECTIONS else (False, False)
        self.at = _Element(tag, self.at, self.at.dropped or tag in DROPPED or comments, aside or tag == "form")
        self.open[tag] = self.open.get(tag, 0) + 1
        if tag in ("article", "main") and not self.at.dropped:
            # What wraps an article is no aside, whatever it is called.
            for element in self.at.around():
                element.aside = False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the closing slash except on elements that have no content anyway.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a" and self.links:
                self.links -= 1
            return
        self.end_block()
        self.links = 0
        self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.pieces.append(data)
            if self.links:
                self.link_chars += len(data)


def _named_aside(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element's class, id or role names reader comments, or something else beside an article."""
    comments = aside = False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for words in map(_WORDS.findall, value.lower().split()):
                if words and words[0] not in HOLDS:
                    comments |= not COMMENT_WORDS.isdisjoint(words)
                    aside |= words[0] in ASIDE_STARTS or not ASIDE_WORDS.isdisjoint(words)
    return comments, aside


def _without_asides(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """Leave out blocks in asides.

    On pages without an article element, an aside with three quarters of the text that isn't links wraps the article.
    """
    marked = any(around.name in ("article", "main") for element, _, _ in blocks for around in element.around())
    total = 0
    for element, text, links in blocks:
        total += len(text) - links
        for around in element.around():
            around.held += len(text) - links
    return [
        block for block in blocks if not any(around.aside and (marked or 4 * around.held <= 3 * total) for around in block[0].around())
    ]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty when the page has none.

    Character references are decoded and white space inside a block becomes one
    space.  Broken mark-up is read the way browsers do in common cases: missing
    end tags, a page cut off anywhere, text outside the body.
    """
    page = _Page()
    page.feed(_CUT_OFF.sub("", html or ""))
    page.close()
    page.end_block()
    blocks = _without_asides(page.blocks)
    elements: dict[int, _Element] = {}
    sentences: set[int] = set()
    for element, text, links in blocks:
        points = (1 + len(_COMMAS.findall(text)) + len(text) / 100) * (1 - links / len(text))
        if _SENTENCE_END.search(text):
            sentences |= {id(element), id(element.parent)}
        around: _Element | None = element.parent or element
        share = 1.0
        while around:
            around.points += points * share
            around.chars += len(text)
            around.links += links
            elements[id(around)] = around
            around, share = around.parent, share / 2
    if not elements:
        return ""
    best = max(elements.values(), key=lambda e: (e.score(), e.depth))
    article = best
    while article and article.name not in ("article", "main"):
        article = article.parent
    best = article or best
    kept = {id(best)}
    if best.parent and not article:
        # Short sections count when they hold a sentence; a line such as "About us" does not.
        kept |= {
            i for i, e in elements.items()
            if e.parent is best.parent and e.links < 0.3 * e.chars and (e.score() >= 0.2 * best.score() or i in sentences)
        }
    lines = []
    for element, text, links in blocks:
        beside = element.parent is best.parent and not article and links < 0.3 * len(text)
        around = element
        while around and id(around) not in kept:
            around = around.parent
        if around or beside and element.name in ("p", "h1", "h2", "h3"):
            lines.append(text)
    return "\n".join(lines)


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as column ``text``; every page is read on its own, whole."""
    def read(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(text, F.pandas_udf(read, "string")(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
