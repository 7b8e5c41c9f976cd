"""A lenient, linear-time HTML parser that builds a tree of block elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements. All other elements start a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup "
    "svg time tt u var wbr".split()
)

# Void elements, which have no content, and document-level wrapper elements.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Elements whose content is neither markup nor visible page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element, or a decoded text node if `tag` is empty.

    `end` is the index just past the node's last descendant in the page's node list.
    """

    tag: str
    parent: "Node | None"
    position: int
    attributes: str = ""
    text: str = ""
    end: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return bool(self.tag) and self.tag not in _INLINE


def parse(page: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with the root body node.

    Comments, scripts and styles are dropped, and unmatched end tags are ignored. An unclosed
    element extends to the end of its parent, or of the enclosing paragraph or item.
    """
    nodes = [Node("body", None, 0)]
    stack = nodes.copy()
    block_stack = nodes.copy()
    open_tags = Counter()

    def add_node(tag: str, attributes: str = "", text: str = "") -> Node:
        node = Node(tag, stack[-1], len(nodes), attributes, text, len(nodes) + 1)
        stack[-1].children.append(node)
        nodes.append(node)
        return node

    def close_element(tag: str) -> None:
        while True:
            node = stack.pop()
            node.end = len(nodes)
            open_tags[node.tag] -= 1
            if node is block_stack[-1]:
                block_stack.pop()
            if node.tag == tag:
                return

    parts = _MARKUP.split("<body>" + page.removeprefix("\ufeff"))
    for is_end_tag, name, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if name and (tag := name.lower()) not in _DOCUMENT_TAGS:
            if not is_end_tag:
                if tag == "a" and open_tags[tag]:
                    close_element(tag)
                while tag not in _INLINE and block_stack[-1].tag in (
                    "p",
                    *_IMPLIED_END_TAGS.get(tag, ()),
                ):
                    close_element(block_stack[-1].tag)
                node = add_node(tag, attributes)
                if tag not in _VOID and not (tag != "a" and attributes.endswith("/")):
                    stack.append(node)
                    open_tags[tag] += 1
                    if tag not in _INLINE:
                        block_stack.append(node)
            elif open_tags[tag]:
                close_element(tag)
        if text:
            add_node("", text=html.unescape(text))
    close_element("body")
    return nodes
