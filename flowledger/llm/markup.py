"""Parse possibly malformed HTML into a tree of block elements and their visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

# Text in more deeply nested elements is assigned to their ancestor at this depth.
MAX_DEPTH = 100

# HTML tags grouped by rendering: block-level, not rendered as text, and void (no content).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open block elements that each start tag implicitly closes. Every block tag also closes an open `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}
# Match a comment, declaration, raw text element or tag. Each may extend to the end of input, which avoids rescanning.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|textarea|title)(?=[\s>]){_ATTRIBUTES}(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A span of text between block boundaries or line breaks, with the number of its characters inside links."""

    position: int
    text: str
    linked: int


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    blocks: list[Block] = field(default_factory=list)
    children: list[Element] = field(default_factory=list)

    def walk(self) -> Iterator[Element]:
        yield self
        for child in self.children:
            yield from child.walk()


class _OpenTag(NamedTuple):
    """An open tag, the block element its text belongs to, and whether that text is hidden or inside a link."""

    tag: str
    element: Element
    unseen: bool
    linked: bool


class Page:
    """A parsed page: its `root` element, its `blocks` in document order, its `title` and the targets of its `links`.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = Element("body", {})
        self.blocks: list[Block] = []
        self.links: list[str] = []
        self.title = ""
        self._open = [_OpenTag("", self.root, False, False)]
        self._open_blocks = [self.root]
        self._open_tags: dict[str, list[_OpenTag]] = defaultdict(list)
        self._pending: list[str] = []
        self._linked = 0
        text, *parts = _MARKUP.split(html)
        self._add_text(text)
        for raw_tag, raw_text, tag, attributes, text in batched(parts, 5):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif (
                raw_tag
                and raw_tag.lower() == "title"
                and not self.title
                and not self._open_tags["svg"]
            ):
                self.title = " ".join(unescape(raw_text[1:]).split())
            if text:
                self._add_text(text)
        self._end_block()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in ("html", "head", "body")
            or tag in HIDDEN_TAGS
            and raw_attributes.endswith("/")
        ):
            return
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_parent_visible = not self._open[-1].unseen
        if is_parent_visible and (tag in BLOCK_TAGS or tag in ("br", "hr")):
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and (
            is_parent_visible
            or not any(self._open_tags[container] for container in HIDDEN_TAGS)
        ):
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(innermost)
        if tag == "a":
            self._end_tag("a")
        if is_link := tag == "a" and bool(attributes.get("href")):
            self.links.append(attributes["href"])
        parent = self._open[-1]
        if (
            tag in BLOCK_TAGS
            and not parent.unseen
            and len(self._open_blocks) <= MAX_DEPTH
        ):
            self._open_blocks.append(Element(tag, attributes))
            parent.element.children.append(self._open_blocks[-1])
        is_hidden = (
            parent.unseen
            or tag in HIDDEN_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        self._open.append(
            _OpenTag(tag, self._open_blocks[-1], is_hidden, parent.linked or is_link)
        )
        self._open_tags[tag].append(self._open[-1])

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        for _, element, is_hidden, in_link in self._open_tags[tag][-1:]:
            # A plain formatting tag opened outside the current block must not close that block.
            if (
                tag in BLOCK_TAGS
                or is_hidden
                or in_link
                or element is self._open_blocks[-1]
            ):
                self._close(tag)

    def _add_text(self, escaped_text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pending.append(unescape(escaped_text))
            if in_link:
                self._linked += len(self._pending[-1].strip())

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed tags nested inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
                self._open_blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag].pop()

    def _end_block(self) -> None:
        if not self._pending:
            return
        text = "".join(self._pending).strip()
        # The ASCII space is the only printable whitespace, so this check lets most blocks skip the split and join.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            self.blocks.append(
                Block(len(self.blocks), text, min(self._linked, len(text)))
            )
            self._open_blocks[-1].blocks.append(self.blocks[-1])
        self._pending, self._linked = [], 0


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
