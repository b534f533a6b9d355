"""Main text of web pages by tag-path ratios.

Every piece of text has a path of open elements from the root to it. Articles
repeat one path with long, punctuated text; menus, notices and adverts sit on
paths with short text, little punctuation and many links. For each path the
text length (damped), the density of punctuation and the share of links are
fused into one ratio and compared with the page's best path. The paths that
pass show where the article is; headings, lists, tables and other short text
beside them are part of it. Elements that say what they are (navigation,
footers, forms, comment sections and so on) are left out at once.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.tables import read_columns

#: Share of the page's best ratio that a path needs.
THRESHOLD = 0.4
#: Longer text and denser punctuation (marks a character) than in ordinary paragraphs say nothing more.
LONG, DENSE = 600, 0.02
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
#: Elements left out with all they hold. The first ones reach to the end of the page where their end tag is missing.
_RAW = frozenset("iframe script style textarea title".split())
_LEFT_OUT = _RAW | frozenset("noscript object select svg template".split())
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text: what stands beside them belongs to the same article.
_FLOWING = _HEADINGS | {"p", "pre", "blockquote"}
_WHOLE_PAGE = ("", "html", "body")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("aside button dialog footer head menu nav".split())
#: Classes, ids and roles that mark an element as something other than the article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice notices pagination popup promo promotion related replies respond search share sharing sidebar"
    " signup skip social sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Parts that may stand beside those names in one class or id, as in "site-footer"; others, as in "has-sidebar", change what it says.
_NEUTRAL = frozenset(
    "area bar block body bottom box btn button buttons container content div form global group header holder icons inner item items"
    " left links list main message outer overlay page panel policy post posts primary right section secondary site slot"
    " sticky text the top unit wrap wrapper".split()
)
#: Names of parts whose text may well be longer than the article.
_LONG_ASIDES = frozenset("comment comments consent cookie cookies disqus gdpr replies respond".split())
#: Start tags that end an open element of the same kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(eq=False)
class _Element:
    tag: str
    path: str
    parent: _Element | None
    #: Share of the article's text above which it is no aside; 0 for ordinary elements.
    needs: float = 0.0


@dataclass
class _Block:
    inside: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def mostly_links(self) -> bool:
        return 2 * self.linked > len(self.text) - self.text.count(" ")


def _stands_aside(tag: str, attributes: str, inside_article: bool) -> float:
    """0 for ordinary elements; for others the share of the article's text above which they are no aside (1: never)."""
    given = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    hidden = "hidden" in given or given.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(given.get("style", ""))
    if tag in _ASIDE or (tag == "header" and not inside_article) or hidden:
        return 1.0
    names: set[str] = set()
    for name in " ".join(given.get(a, "") for a in ("class", "id", "role")).split():
        parts = {part.lower() for part in _PART.findall(name)}
        if parts <= _ASIDE_NAMES | _NEUTRAL:
            names |= parts & _ASIDE_NAMES
    if names & _LONG_ASIDES:
        return 0.9
    return 0.5 if names or tag in ("fieldset", "form") else 0.0


def _without_asides(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """The blocks outside elements that stand aside.

    Layout wrappers and page-wide forms can look like asides, so those that
    hold most of the article stay. The article is the text of the page's
    ``article`` elements, else of ``main``, else its paragraphs, else all text.
    """
    if not any(e.needs for e in elements):
        return blocks

    def within(tag: str) -> set[_Element]:
        found: set[_Element] = set()
        for e in elements:
            if e.parent in found or (e.tag == tag and not e.needs):
                found.add(e)
        return found

    for part in (within("article"), within("main"), {e for e in elements if e.tag == "p"}, set(elements)):
        held = dict.fromkeys(elements, 0)
        for b in blocks:
            if b.inside in part:
                held[b.inside] += max(0, len(b.text) - b.linked)
        for e in reversed(elements[1:]):
            held[e.parent] += held[e]
        if held[elements[0]]:
            break
    asides: set[_Element] = set()
    for e in elements[1:]:
        if e.parent in asides or (e.needs and held[e] <= e.needs * held[elements[0]]):
            asides.add(e)
    return [b for b in blocks if b.inside not in asides]


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and end of every piece of markup, with its tag, whether it is an end tag, and its attributes.

    Comments and elements that are left out are one piece without a tag.
    """
    at, last, never_closed = 0, page.rfind(">") + 1, set()
    while m := _MARKUP.search(page, at, last):
        tag, closing, end = (m[2] or m[5] or "").lower(), (m[1] or m[4]) == "/", m.end()
        attributes = m[3] or m[6] or ""
        if tag in _LEFT_OUT:
            if not closing and not (tag == "svg" and attributes.endswith("/")) and tag not in never_closed:
                stop = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, end)
                if stop:
                    end = stop.end()
                elif tag in _RAW:
                    end = len(page)
                else:
                    never_closed.add(tag)
            tag = ""
        yield m.start(), end, tag, closing, attributes
        at = end


def _blocks(page: str) -> list[_Block]:
    """The page's text outside asides in blocks, one for each stretch inside one block element."""
    elements = [_Element("", "", None)]
    stack = elements[:]
    blocks: list[_Block] = []
    block, in_link, at = _Block(stack[0]), False, 0

    def text(piece: str) -> None:
        if piece:
            block.parts.append(piece)
            block.linked += len("".join(html.unescape(piece).split())) if in_link else 0

    def next_block() -> None:
        nonlocal block, in_link
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            blocks.append(block)
        block, in_link = _Block(stack[-1]), False

    # A comment without an end hides the rest.
    unfinished = page.find("<!--", page.rfind(">") + 1)
    page = page if unfinished < 0 else page[:unfinished]
    for start, end, tag, closing, attributes in _markup(page):
        text(page[at:start])
        at = end
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            continue
        if tag == "br":
            text(" ")
        if tag in _VOID:
            if tag == "hr":
                next_block()
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            while stack[-1].tag in _SIBLINGS.get(tag, ()) or (stack[-1].tag == "p" and tag != "p"):
                stack.pop()
            top = stack[-1]
            inside = any(e.tag in ("article", "main") for e in stack)
            needs = 0.0 if tag in ("html", "body") else _stands_aside(tag, attributes, inside)
            stack.append(_Element(tag, f"{top.path}/{tag}", top, needs))
            elements.append(stack[-1])
        next_block()
    text(page[at:])
    next_block()
    return _without_asides(elements, blocks)


def _telling(blocks: list[_Block], threshold: float) -> list[bool]:
    """Which blocks stand on a path whose ratio is near the page's best."""
    totals: dict[str, list[int]] = {}
    for b in blocks:
        sums = totals.setdefault(b.inside.path, [0, 0, 0, 0, 0])
        for i, v in enumerate((1, len(b.text), len(_PUNCTUATION.findall(b.text)), b.linked, len(b.text) - b.text.count(" "))):
            sums[i] += v
    score = {
        path: math.log1p(min(length / nodes, LONG)) * (1 + min(1, marks / length / DENSE)) * max(0, 1 - linked / solid)
        for path, (nodes, length, marks, linked, solid) in totals.items()
    }
    least = threshold * max(score.values())
    return [score[b.inside.path] > 0 and score[b.inside.path] >= least for b in blocks]


def _homes(block: _Block) -> Iterator[_Element]:
    """The elements that hold the article if ``block`` is part of it."""
    element = block.inside
    if element.tag in _FLOWING and element.parent:
        yield element.parent
    while element:
        if element.tag in ("article", "main"):
            yield element
            return
        element = element.parent


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of an HTML page: blocks in page order, joined by an empty line.

    Character references are decoded and white space inside a block becomes
    one space. NULL, empty and text-free pages give an empty string.
    """
    blocks = _blocks(page or "")
    if not blocks:
        return ""
    telling = _telling(blocks, threshold)
    homes = {home for b, told in zip(blocks, telling) if told for home in _homes(b)}
    at_home: dict[_Element | None, tuple[bool, bool]] = {None: (False, False)}

    def home(element: _Element | None) -> tuple[bool, bool]:
        """Whether an element of the article's own, and whether any with the page's body, holds ``element``."""
        line = []
        while element not in at_home:
            line.append(element)
            element = element.parent
        own, any_home = at_home[element]
        for e in reversed(line):
            own, any_home = own or (e in homes and e.tag not in _WHOLE_PAGE), any_home or e in homes
            at_home[e] = own, any_home
        return own, any_home

    first, last = (telling.index(True), len(telling) - 1 - telling[::-1].index(True)) if any(telling) else (0, -1)
    kept, leads = [], False
    for i in range(len(blocks) - 1, -1, -1):
        b, heading = blocks[i], blocks[i].inside.tag in _HEADINGS
        own, any_home = home(b.inside)
        between = first < i < last
        keep = telling[i] or (any_home and between) or (own and (heading or not b.mostly_links)) or (heading and leads)
        leads = keep
        if keep:
            kept.append(b.text)
    return "\n\n".join(reversed(kept))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    Rows repeat as given; a NULL page has an empty text; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return with_main_text(read_columns(spark, root, "pages", "page_id", "url", "html"))
