"""Parse an HTML page into text blocks, each with features derived from its tag path."""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main nav section td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_TABLE_ROW_TAGS = {"tbody", "tfoot", "tr"}
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": _BLOCK_TAGS,
    "td": {"td", "th", *_TABLE_ROW_TAGS},
    "th": {"td", "th", *_TABLE_ROW_TAGS},
    "tr": _TABLE_ROW_TAGS,
}

# Tags and class, id or role keywords that indicate main content or boilerplate.
_MAIN_TAGS = frozenset(["article", "main"])
_MAIN_WORDS = frozenset("article articlebody entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAMING_ATTRIBUTES = frozenset(["class", "id", "itemprop", "role"])
# Classes such as has-sidebar describe the page layout, not the element's role.
_STATE_CLASS = re.compile(r"\b(?:has|no|with)[-_]\S*")
# On an article, classes such as category-social describe the topic, not the element's role.
_TOPIC_CLASS = re.compile(r"\b(?:category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tag path bitmask: generic tags hash to the low bits, semantic tags and attribute words to the remaining bits.
TAG_BITS, PATH_BITS = 24, 56


class Block(NamedTuple):
    """The text between two block boundaries, with its structural features.

    ``path`` is a bitmask of hashed ancestor tags and attribute words, and ``tag`` is the bit of the nearest block
    element. ``container`` identifies the element that groups the block with its siblings.
    ``in_furniture`` is true inside a boilerplate element.
    """

    text: str
    link_share: float
    path: int
    tag: int
    container: int
    in_main: bool
    in_furniture: bool


def text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Block elements and line breaks end a block. Comments, scripts, styles, controls and hidden elements are skipped.
    Malformed markup is tolerated: unclosed elements end with their parent, and unmatched end tags are ignored.
    An element that wraps both the main content and the rest of the page, such as a form, is never boilerplate.
    """
    parser = _BlockParser()
    blocks = parser.read(html)
    if (
        all(block.in_furniture for block in blocks)
        and len({block.in_main for block in blocks}) == 2
    ):
        return _BlockParser(wrappers=parser.shared_scopes).read(html)
    return blocks


class _Scope(NamedTuple):
    """An open block element, with its stack depth, its children's container id and a template block (``blank``)."""

    name: str
    depth: int
    child_container: int
    blank: Block


class _BlockParser(HTMLParser):
    """Parser for a single page.

    ``shared_scopes`` counts the scopes that enclose every block. The outermost ``wrappers`` scopes are never
    marked as boilerplate.
    """

    def __init__(self, wrappers: int = 0) -> None:
        super().__init__()
        self.shared_scopes = self._lasting_scopes = sys.maxsize
        self._wrappers = wrappers
        self._blocks: list[Block] = []
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._scopes = [_Scope("", -1, 0, Block("", 0.0, 0, 0, 0, False, False))]
        self._unread_from: int | None = None
        self._containers = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._scopes[-1].name, ()
        ) and not self._stays_unread(tag):
            self._close_down_to(self._scopes[-1].depth)
        if self._unread_from is None:
            if tag in _BLOCK_TAGS:
                self._end_block()
                self._scopes.append(self._scope_of(tag, attrs))
            elif tag in ("br", "hr"):
                self._end_block()
            if tag in _SKIPPED_TAGS or (
                attrs and tag not in _VOID_TAGS and _is_hidden(dict(attrs))
            ):
                self._unread_from = len(self._stack)
        if tag not in _VOID_TAGS:
            self._stack.append(tag)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth] != tag:
                depth -= 1
            self._close_down_to(depth)

    def handle_data(self, data: str) -> None:
        if self._unread_from is None:
            self._parts.append(data)
            if self._open["a"]:
                self._link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat marked sections as comments, as browsers do. The base class raises on unrecognised ones."""
        return self.parse_bogus_comment(i, report)

    def _stays_unread(self, tag: str) -> bool:
        """Return whether this start tag opens a child of a skipped element within the current scope."""
        inner_tags = (
            self._stack[depth]
            for depth in range(self._scopes[-1].depth + 1, len(self._stack))
        )
        return any(
            (name in _BLOCK_TAGS or name in _SKIPPED_TAGS)
            and tag not in _IMPLICITLY_CLOSED_BY.get(name, ())
            for name in inner_tags
        )

    def _end_block(self) -> None:
        if self._parts:
            raw_text = "".join(self._parts)
            if text := " ".join(raw_text.split()):
                self._blocks.append(
                    Block(
                        text,
                        self._link_chars / len(raw_text),
                        *self._scopes[-1].blank[2:],
                    )
                )
                self.shared_scopes = self._lasting_scopes = min(
                    self._lasting_scopes, len(self._scopes)
                )
            self._parts, self._link_chars = [], 0

    def _close_down_to(self, depth: int) -> None:
        while self._scopes[-1].depth >= depth:
            self._end_block()
            self._scopes.pop()
        if self._blocks:
            self._lasting_scopes = min(self._lasting_scopes, len(self._scopes))
        while len(self._stack) > depth:
            self._open[self._stack.pop()] -= 1
        if self._unread_from is not None and self._unread_from >= depth:
            self._unread_from = None

    def _scope_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Scope:
        parent = self._scopes[-1]
        words = (
            _extract_attribute_words(tag, attrs)
            if attrs and tag not in ("body", "html")
            else set()
        )
        is_semantic = tag in _MAIN_TAGS or tag in _BOILERPLATE_TAGS
        tag_bit = 1 << zlib.crc32(b"div" if is_semantic else tag.encode()) % TAG_BITS
        path = parent.blank.path | tag_bit
        for name in words | {tag} if is_semantic else words:
            path |= 1 << (TAG_BITS + zlib.crc32(name.encode()) % (PATH_BITS - TAG_BITS))
        is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_exempt = tag == "main" or len(self._scopes) < self._wrappers
        in_boilerplate = not is_exempt and (parent.blank.in_furniture or is_boilerplate)
        in_main = (
            parent.blank.in_main
            or tag in _MAIN_TAGS
            or not words.isdisjoint(_MAIN_WORDS)
        )
        self._containers += 1
        child_container = (
            self._containers if tag in _CONTAINER_TAGS else parent.child_container
        )
        template = Block(
            "", 0.0, path, tag_bit, parent.child_container, in_main, in_boilerplate
        )
        return _Scope(tag, len(self._stack), child_container, template)


def _extract_attribute_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    attribute_text = " ".join(
        value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
    )
    if tag == "article":
        attribute_text = _TOPIC_CLASS.sub("", attribute_text)
    return {
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
