"""Main text of web pages, by the text that gathers on each tag path.

A page is read as text blocks, each with the path of tags from the root.  For every path the
text length and the punctuation per block are summed up; articles gather long, punctuated blocks
on few paths.  Both ratios are smoothed over neighbouring blocks and multiplied, and the paths
above a threshold mark the content.  The part of the page that holds them is the article: its
headline and short paragraphs belong to it whatever their length.

Class names tell menus, adverts and comments apart.  A name such as ``no-sidebar`` only holds such a
word; it is believed unless the element has most of the page's text.

Defined results: a null, empty or text-free page gives an empty text; unclosed and crossing tags
are tolerated as browsers do; a page cut off in the middle keeps the text up to there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without page text, and elements that hold what surrounds an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select"}
AROUND = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
#: Words in a class, id or role that mark the same.
AROUND_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted recommended related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Those that are believed in any name, since comments can be longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
             "mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
#: Open elements that a start tag ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile(r"[ \t\n\r\f\v]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: A path is content if its smoothed ratio reaches this share of the page's highest.
THRESHOLD = 0.3


@dataclass
class Element:
    tag: str
    parent: "Element | None"
    around: bool
    article: "Element | None"  # the outermost one that holds it
    path: int  # a hash of the tags from the root
    doubtful: "Element | None" = None  # the innermost one around it whose name may mark surroundings
    nested: int = 0  # open elements of the same inline tag


class Blocks(HTMLParser):
    """Collects (element, text) for each block of visible text outside AROUND elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False, None, 0)
        self.doubtful: list[Element] = []
        self.found: list[tuple[Element, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip(" ")
        self.text = []
        if text and not self.at.around:
            self.found.append((self.at, text))

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE and not self.marked(tag, attrs):
            if tag == "br":
                self.text.append(" ")
            elif tag == self.at.tag:
                self.at.nested += 1
            return
        self.flush()
        if tag in VOID:
            return
        self.end_implied(tag)
        at, mark = self.at, self.marked(tag, attrs)
        around = (at.around or tag in HIDDEN or tag in AROUND and not (tag == "header" and at.article)
                  or mark == "sure")
        self.at = Element(tag, at, around, at.article, hash((at.path, tag)), at.doubtful)
        if tag in ARTICLE and not at.article:
            self.at.article = self.at
        if mark == "doubtful":
            self.at.doubtful = self.at
            self.doubtful.append(self.at)

    def marked(self, tag: str, attrs: list) -> str:
        """Whether names mark an element as surroundings: "sure", "doubtful" or ""."""
        if not attrs or tag in ("html", "body") or tag in ARTICLE:
            return ""
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        words = AROUND_WORDS.intersection(re.split(r"[^a-z]+", named))
        if self.at.article:
            words.discard("header")
        if not words:
            return ""
        return "sure" if words & COMMENT_WORDS or words.intersection(named.split()) else "doubtful"

    def blocks(self) -> list[tuple[Element, str]]:
        """The text outside what names mark, unless that holds most of the text."""
        sizes: dict[int, int] = defaultdict(int)
        for element, text in self.found:
            sizes[id(element.doubtful)] += len(text)
        total = sum(sizes.values())
        for element in reversed(self.doubtful):
            sizes[id(element.parent.doubtful)] += sizes[id(element)]
        left_out = {id(None): False}
        for element in self.doubtful:
            left_out[id(element)] = (2 * sizes[id(element)] <= total
                                     or left_out[id(element.parent.doubtful)])
        return [(e, text) for e, text in self.found if not left_out[id(e.doubtful)]]

    def end_implied(self, tag: str) -> None:
        """Paragraphs end where a block starts, and list items and cells at the next one."""
        if self.at.tag == "p":
            self.at = self.at.parent
        if self.at.tag in ENDS.get(tag, ()):
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and (self.at.tag != tag or self.at.nested):
            self.at.nested -= self.at.tag == tag
            return
        at = self.at
        while at and at.tag != tag:
            at = at.parent
        if at:
            self.flush()
            self.at = at.parent
        elif tag not in INLINE:
            self.flush()


def content_paths(blocks: list[tuple[Element, str]]) -> set[int]:
    """The tag paths whose smoothed text and punctuation ratios stand out."""
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for element, text in blocks:
        totals[element.path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([totals[e.path][:2] / totals[e.path][2] for e, _ in blocks])
    window = np.array([0.25, 0.5, 0.25])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = sum(w * padded[i:i + len(ratios)] for i, w in enumerate(window))
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    return {e.path for (e, _), f in zip(blocks, fused) if f >= THRESHOLD * fused.max()}


def shared_part(elements: list[Element]) -> Element:
    """The smallest element that holds all of ``elements``."""
    above, at = [], elements[0]
    while at:
        above.append(at)
        at = at.parent
    level = {id(e): n for n, e in enumerate(above)}
    highest = 0
    for at in elements:
        passed = []
        while id(at) not in level:
            passed.append(at)
            at = at.parent
        highest = max(highest, level[id(at)])
        level.update((id(e), level[id(at)]) for e in passed)
    return above[highest]


def article(blocks: list[tuple[Element, str]]) -> Element:
    """The smallest part of the page with all content: an article element if there is one."""
    paths = content_paths(blocks)
    content = [e for e, _ in blocks if e.path in paths]
    holder = shared_part([e.article for e in content if e.article] or content)
    # A text block alone is no part of a page; what holds it is.
    return holder.parent if holder.tag in ("p", "h1", "h2", "h3", "li") else holder


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, in page order."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = parser.blocks()
    if not blocks:
        return ""
    within = {id(article(blocks)): True, id(None): False}
    kept = []
    for element, text in blocks:
        passed = []
        while id(element) not in within:
            passed.append(element)
            element = element.parent
        within.update((id(e), within[id(element)]) for e in passed)
        if within[id(element)]:
            kept.append(text)
    return "\n".join(kept)


def extract(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return texts.asNondeterministic()(html)
