"""The main text of web pages: the article without what surrounds it.

A page becomes a row of text blocks. Naming a block content or boilerplate has a price that
depends on the elements around it and on its own text, and giving two close blocks
different names has a price too, because articles and menus come in one piece. The cheapest
labelling of all blocks is a minimum cut between content and boilerplate.

The price of a block's own text comes from a naive Bayes classifier. Its examples are the
blocks whose surroundings are telling by themselves (an article, a menu, a comment section),
so that it also helps on pages that say nothing about their parts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.markup import MARKUP, TEXT_ELEMENTS, attributes, text_end
from crawlscope.llm.mincut import minimum_cut

#: Elements that start a text block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot"
    " th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split())
#: Elements that end an open element of the same family when the next one starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}

CONTENT_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
#: Words in class, id or role that mark boilerplate wherever they stand, in whatever name.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs cookie cookies disqus gdpr newsletter"
    " pagination popup promo promotions sponsored".split()
)
#: Words that do so if nothing else in the name has a meaning of its own ("share-box", not "share-price").
BOILERPLATE_WORDS = frozenset(
    "banner comment comments consent disclaimer login modal notice notices promotion recommended related replies respond"
    " share sharing signup social sponsor subscribe".split()
)
#: Words that mark the frame of a page; an article inside it is still an article.
FRAME_WORDS = frozenset("contentinfo copyright footer header masthead menu nav navbar navigation sidebar toolbar widget widgets".split())
#: Words that mark the article.
CONTENT_WORDS = frozenset("article articlebody entry main post story".split())
#: Words without a meaning of their own.
PLAIN_WORDS = frozenset(
    "area articles aside bar block body bottom box button buttons col column container content fixed form group icon icons inner"
    " item items layout left link links list message module outer page panel posts right row section site small stories sub text"
    " thread top wrap wrapper".split()
)

_KNOWN = ADVERT_WORDS | BOILERPLATE_WORDS | FRAME_WORDS | CONTENT_WORDS | PLAIN_WORDS
_NAMING = {"class", "id", "role", "itemprop"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)

#: What surroundings say for or against content: by themselves, and by a name that only touches on it.
_SURE, _HINT = 12.0, 3.0
#: Price of separating neighbouring blocks, and those of one parent.
_NEXT, _SIBLING = 1.0, 1.0


@dataclass
class Block:
    """One block of text, how much its surroundings speak for content (below 0: boilerplate), and its parent."""

    text: str
    leaning: float
    parent: int
    linked: int
    tag: str


@dataclass(slots=True)
class _Element:
    """An open element; ``block`` is the place of the nearest text block among the open elements, itself included."""

    tag: str
    number: int
    above: _Element | None
    block: int
    hidden: bool
    said: set[str]
    """Words in its names."""
    sure: set[str]
    """Words in those names that hold nothing unknown."""
    size: int = 0
    leaning: float = 0.0
    firm: bool = False
    """Whether nothing inside it can be content."""


def _opened(tag: str, given: dict[str, str], number: int, above: _Element, place: int) -> _Element:
    said, sure = set(), set()
    for key in _NAMING & given.keys():
        for name in given[key].split():
            words = {w.lower() for w in _WORD.findall(name)}
            said |= words | {name.lower()}
            if words <= _KNOWN:
                sure |= words
    hidden = above.hidden or tag in UNSEEN or "hidden" in given or bool(_HIDDEN.search(given.get("style", "")))
    return _Element(tag, number, above, place if tag in BLOCKS else above.block, hidden, said, sure)


def _lean(elements: list[_Element]) -> None:
    """Settle how much each element speaks for content, from its tag and names and from those around it.

    A form, a header or a frame that holds most of the page's text is a wrapper and says nothing.
    """
    for e in reversed(elements[1:]):
        e.above.size += e.size
    for e in elements[1:]:
        around, e.firm = e.above.leaning, e.above.firm
        wraps = 2 * e.size > elements[0].size
        if e.firm or e.tag in ("html", "body"):
            e.leaning = around
        elif e.said & ADVERT_WORDS or e.sure & BOILERPLATE_WORDS:
            e.leaning, e.firm = -_SURE, True
        elif e.tag in CONTENT_TAGS:
            e.leaning = _SURE
        elif e.tag in BOILERPLATE_TAGS or (e.tag == "form" and not wraps):
            e.leaning = -_SURE
        elif (e.tag == "header" or e.sure & FRAME_WORDS) and around <= 0 and not wraps:
            e.leaning = -_SURE
        elif e.tag in BLOCKS and e.sure & CONTENT_WORDS:
            e.leaning = _SURE
        else:  # a name that only touches on something is a hint
            e.leaning = around + _HINT * (bool(e.said & CONTENT_WORDS) - bool(e.said & (BOILERPLATE_WORDS | FRAME_WORDS)))


def text_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in order, with white space runs as single blanks.

    Broken markup never fails: unknown end tags are skipped, open elements end with their
    parents, and a tag that the page's end cuts short is dropped. Time is linear in the page.
    """
    root = _Element("", 0, None, 0, False, set(), set())
    elements, stack, is_open = [root], [root], Counter()
    found: list[tuple[str, _Element, int, int]] = []
    parts: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            owner = stack[stack[-1].block]
            owner.size += len(text)
            found.append((text, owner, stack[max(0, owner.block - 1)].number, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if stack[-1].block >= depth:
            finish()
        is_open.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    def say(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].hidden:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if is_open["a"] else 0

    def innermost(tag: str) -> int:
        return next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag)

    while match := MARKUP.search(html, at):
        say(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or not match[4]:
            continue
        if match[1]:
            if is_open[tag]:
                close(innermost(tag))
            continue
        if tag in BLOCKS:
            nearest = stack[-1].block
            if stack[nearest].tag == "p" or stack[nearest].tag in CLOSED_BY.get(tag, ()):
                close(nearest)
            finish()
        if tag == "body" and is_open["head"]:
            close(innermost("head"))
        if tag in TEXT_ELEMENTS:
            at = text_end(tag, html, at)
        elif tag in VOID or match[3].endswith("/"):
            parts.append(" " if tag in ("br", "hr") else "")
        else:
            element = _opened(tag, attributes(match[3]), len(elements), stack[-1], len(stack))
            elements.append(element)
            stack.append(element)
            is_open[tag] += 1
    say(html[at:])
    finish()
    _lean(elements)
    return [Block(text, owner.leaning, parent, links, owner.tag) for text, owner, parent, links in found]


def _features(block: Block) -> tuple[str, ...]:
    """What a block's own text shows: its length, its share of links, its last sign and its element."""
    size = len(block.text)
    return (
        f"length {min(size.bit_length(), 10)}",
        f"links {4 * block.linked // size}",
        f"sentence {block.text[-1] in '.!?…。'}",
        f"tag {block.tag}",
    )


def fit_blocks(pages: list[str]) -> dict[str, float]:
    """Log odds of content for each feature, from blocks with telling surroundings.

    Two made-up examples of each kind, a sentence and a link, stand in where pages have none.
    """
    known = {1: Counter(("sentence True", "links 0")), -1: Counter(("sentence False", "links 4"))}
    for page in pages:
        for block in text_blocks(page):
            if abs(block.leaning) > _HINT:
                known[1 if block.leaning > 0 else -1].update(_features(block))
    total = {side: 2 + counts.total() / 4 for side, counts in known.items()}
    return {
        f: log((known[1][f] + 0.5) / total[1]) - log((known[-1][f] + 0.5) / total[-1]) for f in known[1] | known[-1]
    }


def block_cost(block: Block, odds: dict[str, float]) -> float:
    """What it costs to call a block boilerplate rather than content, by its surroundings and its own text."""
    return block.leaning + max(-4.0, min(4.0, sum(odds.get(f, 0.0) for f in _features(block))))


def main_text(html: str, odds: dict[str, float]) -> str:
    """The blocks on the content side of the cheapest cut, one per line."""
    blocks = text_blocks(html)
    costs = [block_cost(b, odds) for b in blocks]
    edges = [(k, k + 1, _NEXT) for k in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], k, _SIBLING))
        last[block.parent] = k
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(costs, edges)) if content)


def main_texts(pages: DataFrame, sample_rows: int = 500, most_bytes: int = 1 << 17) -> DataFrame:
    """``pages`` with the ``text`` of each page's article, from the whole ``html``.

    All columns are returned; an input column ``text`` is replaced. Character references
    are decoded, white space inside a block becomes one blank, and blocks are joined in page
    order by line breaks. A null or empty page, or one without an article, gives an empty text.
    The block classifier is fitted on about ``sample_rows`` pages of up to ``most_bytes``.
    """
    html = F.col("html").cast("string")
    # A range of hashes that about ``sample_rows`` pages fall into; copies of a page count once.
    width = (1 << 31) * sample_rows // max(sample_rows, pages.count())
    drawn = pages.select(html.alias("html"), F.xxhash64(html).alias("hash")).filter(
        (F.octet_length("html") <= most_bytes) & (F.pmod("hash", F.lit(1 << 31)) < width)
    )
    odds = fit_blocks(drawn.groupBy("hash").agg(F.min("html").alias("html")).toArrow().sort_by("hash")["html"].to_pylist())

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", odds) for page in column.to_pylist()], pa.string())

    return pages.withColumn("text", extract(html))
