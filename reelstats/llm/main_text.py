"""The article text of web pages, found by two passes of rules over text blocks.

A page is cut into blocks at its block-level tags. What the markup itself names
as no part of an article (menus, page headers, footers, sidebars, notices,
adverts, forms, reader comments, hidden elements) is left out. The first pass
then looks at each remaining block alone: its length, the share of stop words
and the share of linked characters make it text, clutter or undecided. In the
second pass, undecided blocks take the label of the nearest decided one.
Where a page marks its article (``<article>``, ``<main>``), only blocks within
it are considered; long ones count as text unless they are mostly links, and
short ones if no block decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

LONG_CHARS = 80  # a block from this length on is judged by its stop words
STOP_SHARE = 0.12  # running text has at least this share of stop words
LINK_SHARE = 0.5  # a block with more linked characters than this is a list of links

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they "
    "this to was we were which who will with you "
    "aber als am auch auf aus bei das dass dem den der des die durch ein eine einen er es für hat ich im ist mit nach "
    "nicht oder sich sie sind so über um und von war wie wir zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ont ou où par pas plus pour "
    "que qui sa se ses son sont sur un une vous "
    "al con como del el ella entre era esta este fue ha hay las lo los más muy no o para pero por se sin sobre su sus "
    "también una y ya".split()
)

# Words in the class, id or role of an element that hold no article text.
CLUTTER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset(["header", "masthead"])
ABSENCE_WORDS = frozenset(["has", "with", "no", "without"])  # "with-sidebar" does not name a sidebar

CLUTTER_TAGS = frozenset("nav footer aside form button select dialog menu".split())
RAW_TAGS = frozenset("script style title textarea noscript template svg math iframe object canvas audio video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section "
    "select summary table tbody tfoot thead tr ul".split()
)
CELL_TAGS = frozenset(["td", "th"])
# An open element of the first kind ends where a tag of the second kind starts.
ENDS_AT = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "option": frozenset(["option", "optgroup"]),
}
LISTS = frozenset("ul ol menu dir dl table select".split())

# Quoted values may hold ">" within 2,000 characters; longer ones end at the first.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]{0,2000}+\"|'[^']{0,2000}+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<rest2>[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    region: int  # 0: outside, 1: in <main>, 2: in <article>


@dataclass
class _Element:
    tag: str
    clutter: bool = False
    region: int = 0
    link: bool = False


@dataclass
class _Reader:
    """Follows the tags of one page and collects its blocks."""

    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    stack: list[_Element] = field(default_factory=lambda: [_Element("")])
    open_tags: dict[str, int] = field(default_factory=dict)

    def text(self, raw: str) -> None:
        here = self.stack[-1]
        if raw and not here.clutter:
            text = unescape(raw)
            self.parts.append(text)
            if here.link:
                self.linked += len(text.strip())

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.stack[-1].region))
        self.parts, self.linked = [], 0

    def _pop(self, tag: str) -> None:
        while True:
            closed = self.stack.pop()
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        """Close a paragraph or list entry whose end tag was left out."""
        if tag in BLOCK_TAGS and self.open_tags.get("p"):
            self._pop("p")
        for i in range(len(self.stack) - 1, 0, -1):
            above = self.stack[i].tag
            if tag in ENDS_AT.get(above, ()):
                return self._pop(above)
            if above in LISTS or above in BLOCK_TAGS:
                return None
        return None

    def start(self, tag: str, rest: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br" or tag in CELL_TAGS:
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        self._end_implied(tag)
        outer = self.stack[-1]
        new = _Element(tag, outer.clutter, outer.region, outer.link or tag == "a")
        clutter, header = _named(rest) if rest and tag not in ("html", "body") else (False, False)
        if tag == "article" or tag == "main":
            new.region = max(outer.region, 2 if tag == "article" else 1)
            # Some sites wrap the whole page in one form.
            new.clutter = clutter or (outer.clutter and outer.tag != "form")
        elif clutter or tag in CLUTTER_TAGS or ((header or tag == "header") and not outer.region):
            new.clutter = True
        self.stack.append(new)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.open_tags.get(tag):
            self._pop(tag)


def _named(rest: str) -> tuple[bool, bool]:
    """Whether an element's attributes name it clutter, or a header."""
    if _HIDDEN.search(rest):
        return True, False
    clutter = header = False
    for names in _NAMES.findall(rest):
        for name in names.strip("\"'").split():
            words = [word.lower() for word in _NAME_PARTS.findall(name)]
            if ABSENCE_WORDS.isdisjoint(words):
                clutter |= not CLUTTER_WORDS.isdisjoint(words)
                header |= not HEADER_WORDS.isdisjoint(words)
    return clutter, header


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without those that the markup names clutter."""
    reader, at = _Reader(), 0
    while found := _TAG.search(html, at):
        reader.text(html[at : found.start()])
        at = found.end()
        tag = (found["name"] or found["name2"] or "").lower()
        if not tag:
            continue
        if found["end"] or found["end2"]:
            reader.end(tag)
        elif tag in RAW_TAGS:
            close = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
        else:
            reader.start(tag, found["rest"] or found["rest2"] or "")
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks


def first_label(block: Block) -> bool | None:
    """Whether a block alone is text (True), clutter (False) or undecided (None)."""
    words = _WORDS.findall(block.text.lower())
    stops = sum(word in STOP_WORDS for word in words)
    long, running = len(block.text) >= LONG_CHARS, stops >= STOP_SHARE * len(words) > 0
    if block.linked > LINK_SHARE * len(block.text):
        return long and running and block.region > 0
    return True if long and (running or block.region) else None


def settle(labels: list[bool | None], default: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one (text, if two are equally near)."""
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    out, following = [], None
    for i in range(len(labels) - 1, -1, -1):
        following = (i, labels[i]) if labels[i] is not None else following
        near = [(abs(i - at), not label) for at, label in filter(None, (before[i], following))]
        out.append(not min(near)[1] if near else default)
    return out[::-1]


def main_text(html: str | None) -> str:
    """The article text of one page, its blocks joined by an empty line; empty if there is none."""
    blocks = read_blocks(html or "")
    sizes = [0, 0, 0]
    for block in blocks:
        sizes[block.region] += len(block.text)
    # Articles inside <main> may also be teasers beside the real text.
    region = 2 if sizes[2] and sizes[2] >= sizes[1] else 1 if sizes[1] else 0
    blocks = [block for block in blocks if block.region >= region]
    kept = settle([first_label(block) for block in blocks], default=region > 0)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points.

    Reads the columns ``page_id``, ``url`` and ``html``; others are ignored. A
    null or empty page, or one without an article, has an empty text. Repeated
    rows are kept, each page is read on its own and whole at any length, and an
    empty table gives an empty one.
    """
    ids = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                       pa.array([len(text) for text in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    id_type, url_type = (ids.schema[name].dataType.simpleString() for name in ("page_id", "url"))
    return ids.mapInArrow(run, f"page_id {id_type}, url {url_type}, text string, n_chars long")
