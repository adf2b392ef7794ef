"""Parse an HTML page into a tree of block elements and their text, tolerating malformed markup as browsers do."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Tag names grouped by their role in the HTML standard.
_NON_VISIBLE_TAGS = "script style title textarea noscript iframe".split()
_EMBEDDED = frozenset("svg template video audio object canvas".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_PARTS = frozenset("html head body".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p li dt dd tr pre blockquote caption figcaption address summary".split()
)
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table td th ul".split()
)
_CONTROLS = frozenset("button label select".split())
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS | _CONTROLS

# Class and id tokens commonly used to mark adverts.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)

# Open elements that each start tag implicitly closes. Open paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS | {"p"}, _HEADINGS),
}

# Splitting on this pattern alternates text with four capture groups: non-visible tag, slash, tag and attributes.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <!\[CDATA\[[^<]*?\]\]>
    | <({"|".join(_NON_VISIBLE_TAGS)})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME = re.compile(r"[a-z][a-z_-]*")

# A numeric character reference outside the Unicode range, which can exceed Python's integer conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{20,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``node`` is a hash of its DOM path and is stable across the pages of a site."""

    node: int
    tag: str
    names: tuple[str, ...]
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Page:
    """Elements in document order (parents first), and each text block paired with its containing element."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def text_hash(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(markup: str, site: str) -> Page:
    """Parse HTML, stripping inline tags, decoding character references and collapsing whitespace within each block.

    Graphics, templates, media fallback content and inline adverts are skipped without splitting the enclosing block.
    """
    builder = _TreeBuilder(site)
    parts = _MARKUP.split(markup)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


class _TreeBuilder:
    def __init__(self, site: str):
        self._current = Element(text_hash(site), "body", (), None)
        self.page = Page([self._current], [])
        self._text: list[str] = []
        self._open: Counter[str] = Counter()
        self._siblings: Counter[tuple] = Counter()
        # Root tag of the subtree being skipped, and counts of the open tags in that subtree.
        self._skipping: str | None = None
        self._skipped: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if not self._skipping:
            self._text.append(
                html.unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
                if "&" in text
                else text
            )

    def end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self._current.texts.append(text)
            self.page.blocks.append((self._current, text))
        self._text.clear()

    def open(self, tag: str, attributes: str) -> None:
        if (
            self._skipping
            and self._skipping not in _EMBEDDED
            and self._is_ended_by(tag)
        ):
            self._skipping = None
        if self._skipping:
            self._skipped[tag] += _has_content(tag, attributes)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCKS:
            self.end_block()
            while self._is_ended_by(tag):
                self._leave()
            self._enter(tag, _parse_identifiers(attributes))
        elif (tag in _EMBEDDED or _is_advert(tag, attributes)) and _has_content(
            tag, attributes
        ):
            self._skipping, self._skipped = tag, Counter([tag])

    def close(self, tag: str) -> None:
        if self._skipping and self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipping]:
                self._skipping = None
        elif self._open[tag]:
            self._skipping = None
            self.end_block()
            while self._leave() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _is_ended_by(self, tag: str) -> bool:
        if self._current.tag == "p":
            return tag in _BLOCKS and tag not in _CONTROLS
        return self._current.tag in _IMPLIED_END_TAGS.get(tag, ())

    def _enter(self, tag: str, identifiers: tuple[str, ...]) -> None:
        parent = self._current
        path_segment = " ".join((tag, *identifiers))
        # Matching sibling containers are distinguished by position, whereas matching paragraphs share a node hash.
        if tag in _CONTAINERS:
            self._siblings[parent, path_segment] += 1
            path_segment += str(self._siblings[parent, path_segment])
        self._current = Element(
            text_hash(path_segment, parent.node), tag, identifiers, parent
        )
        self._open[tag] += 1
        parent.children.append(self._current)
        self.page.elements.append(self._current)

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _has_content(tag: str, attributes: str) -> bool:
    return tag not in _VOID and not (tag in _EMBEDDED and attributes.endswith("/"))


def _is_advert(tag: str, attributes: str) -> bool:
    return tag not in _DOCUMENT_PARTS and not ADVERT_WORDS.isdisjoint(
        _parse_identifiers(attributes)
    )


@lru_cache(maxsize=4096)
def _parse_identifiers(attributes: str) -> tuple[str, ...]:
    """Return an element's class, id and role tokens, dropping digits because they vary between pages."""
    return tuple(
        sorted(
            set(_NAME.findall(" ".join(_NAMING_ATTRIBUTE.findall(attributes)).lower()))
        )
    )
