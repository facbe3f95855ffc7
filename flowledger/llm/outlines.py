"""Page outlines: block trees with repeated siblings collapsed and boilerplate flagged from the markup."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from flowledger.llm.markup import Block, Element, Page

# Tags, ARIA roles and id or class keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)

# Classes that describe the page's topic or layout rather than the element, such as `has-sidebar`.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Node:
    """A single element or, if `repeated`, several structurally identical siblings with their text blocks merged."""

    tag: str
    name: str
    chrome: bool
    repeated: bool
    blocks: list[Block]
    children: list[Node]

    @property
    def label(self) -> tuple[str, str, bool]:
        """The key that must match for two nodes to be aligned."""
        return self.tag, self.name, self.chrome

    def walk(self, into_chrome: bool = True) -> Iterator[Node]:
        yield self
        for child in self.children:
            if into_chrome or not child.chrome:
                yield from child.walk(into_chrome)


def outline(html: str) -> Node:
    page = Page(html)
    return _collapse_element(page.root, sum(len(block.text) for block in page.blocks))[
        1
    ]


def serialise_outline(root: Node) -> bytes:
    """Serialise an outline as compressed JSON to reduce shuffle size."""
    return zlib.compress(
        json.dumps(
            root, default=lambda node: [*vars(node).values()], ensure_ascii=False
        ).encode(),
        1,
    )


def unpacked(data: bytes) -> Node:
    def build_node(fields: list) -> Node:
        *scalar_fields, blocks, children = fields
        return Node(
            *scalar_fields,
            [Block(*block) for block in blocks],
            [build_node(child) for child in children],
        )

    return build_node(json.loads(zlib.decompress(data)))


def _collapse_element(element: Element, page_chars: int) -> tuple[tuple, Node]:
    """Return an element's structure key and outline node, merging structurally identical children."""
    children: dict[tuple, Node] = {}
    for structure_key, child in (
        _collapse_element(child, page_chars) for child in element.children
    ):
        first_match = children.setdefault(structure_key, child)
        if first_match is not child:
            first_match.repeated = True
            for target, source in zip(first_match.walk(), child.walk()):
                target.blocks += source.blocks
    names = (
        element.attributes.get("class") or element.attributes.get("id") or ""
    ).split()
    name = re.sub(r"\d+", "", names[0]) if names else ""
    node = Node(
        element.tag,
        name,
        _is_boilerplate(element, page_chars),
        False,
        [*element.blocks],
        [*children.values()],
    )
    return (node.label, *children), node


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Return whether an element is marked as boilerplate, excluding main content wrappers such as some forms."""
    names = " ".join(filter(None, map(element.attributes.get, ("id", "class", "role"))))
    words = (
        map(str.lower, _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", names)))
        if names
        else ()
    )
    if element.tag not in BOILERPLATE_TAGS and BOILERPLATE_WORDS.isdisjoint(words):
        return False
    if element.tag not in ("div", "form", "section", "article", "main"):
        return True
    subtree = list(element.walk())
    subtree_chars = sum(
        len(block.text) for descendant in subtree for block in descendant.blocks
    )
    tags = {descendant.tag for descendant in subtree}
    return not (
        "main" in tags or {"h1", "p"} <= tags and 2 * subtree_chars > page_chars
    )
