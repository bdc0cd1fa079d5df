"""Parse HTML into block elements and paragraphs, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from panelspark.llm.corpus import WHITESPACE_PATTERN
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)


def names(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of names."""
    return frozenset(text.split())


# HTML tags grouped by rendering behaviour, and tags implicitly closed by a sibling of the same type.
HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = names("area base col embed img input link meta param source track wbr")
_INLINE_TAGS = names(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rt ruby s
    samp small span strike strong sub sup time tt u var"""
)
_IGNORED_TAGS = names(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)
_SCOPE_BY_TAG = {
    "li": "ul ol",
    "dt": "dl",
    "dd": "dl",
    "td": "table",
    "th": "table",
    "tr": "table",
}

# Tags, roles and class name keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = names("aside dialog footer header menu nav")
_BOILERPLATE_WORDS = names(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget"""
)
_ARTICLE_WORDS = names("article body content entry main post story text")
_LAYOUT_WORDS = names("container grid layout page site wrap wrapper")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches a comment, raw text element, tag or declaration. As in a browser, unterminated markup
# extends to the end of the page, so parsing never fails or rescans input.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?![^\s/>]) .*? (?:</\1\s*>|\Z)
    | <(?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_WHITESPACE_RUN_PATTERN = re.compile(WHITESPACE_PATTERN + "+")


@dataclass(eq=False, slots=True)
class Block:
    """A block element with flags inferred from its markup. ``is_furniture`` marks boilerplate."""

    tag: str
    parent: Block | None = None
    classes: str = ""
    is_furniture: bool = False
    is_article: bool = False
    is_layout: bool = False
    has_end_tag: bool = False


class Paragraph(NamedTuple):
    """Text between block boundaries or line breaks, with its link character count."""

    block: Block
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    in_link: bool = False
    unread: bool = False


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


def _extract_attribute_hints(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        word.lower() for word in _CLASS_WORD.findall(_MODIFIER_CLASS.sub("", labels))
    }


class PageTree:
    """A page's parsed ``blocks`` and ``paragraphs`` in document order (parents before children)."""

    def __init__(self, html: str) -> None:
        self.blocks = [Block("html")]
        self.paragraphs: list[Paragraph] = []
        self._open = [_OpenElement("html", self.blocks[0])]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._link_chars = 0
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["rest"])
        self._add_text(html[offset:])
        self._end_paragraph()

    def _end_paragraph(self) -> None:
        if self._pieces:
            text = _WHITESPACE_RUN_PATTERN.sub(" ", "".join(self._pieces)).strip(" ")
            if text.strip():
                link_chars = min(self._link_chars, len(text))
                self.paragraphs.append(
                    Paragraph(self._open[-1].block, text, link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tag: str, scope: str = "") -> None:
        """Close the innermost ``tag`` and its descendants, unless a ``scope`` tag is open in it."""
        depth = self._depths[tag][-1]
        if depth and all(
            self._depths[scope_tag][-1] < depth for scope_tag in scope.split()
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and raw_attrs.endswith("/"):
            return
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block and not any(
            self._depths[name][-1] for name in ("button", "select", "svg")
        ):
            self._end_paragraph()
            if tag != "br":
                self._close("p", "noscript object template")
            if tag in _SCOPE_BY_TAG:
                self._close(tag, _SCOPE_BY_TAG[tag])
        if tag in ("br", "hr", "html", "head", "body"):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        _, block, in_link, is_ignored = self._open[-1]
        if tag in HEADING_TAGS or block.tag in HEADING_TAGS:
            # A heading's id is a slug of its text (e.g. "side-effects"), not a role hint.
            attributes.pop("id", None)
        hints = _extract_attribute_hints(attributes) if attributes else set()
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or tag == "form" or bool(hints & _BOILERPLATE_WORDS)
        )
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or is_boilerplate
            and not is_block
        )
        if is_block and not is_ignored:
            is_article = tag in ("article", "main") or bool(hints & _ARTICLE_WORDS)
            roles = is_boilerplate, is_article, bool(hints & _LAYOUT_WORDS)
            block = Block(tag, block, attributes.get("class", ""), *roles)
            self.blocks.append(block)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, block, in_link or "href" in attributes, is_ignored)
        )

    def _end(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        closes_blocks = (
            depth and self._open[depth - 1].block is not self._open[-1].block
        )
        if closes_blocks and tag in _INLINE_TAGS:
            return
        if closes_blocks:
            self._end_paragraph()
            self._open[depth].block.has_end_tag = True
        self._close(tag)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.unread:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if element.in_link else 0
