"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag, few of them in links. Each node gets a density score from those
counts, and the container with the largest sum of child densities is the main content node. The
minimum density on the path from that node to the body is the threshold for additional content.

Density cannot distinguish a long reader comment or a cookie notice from prose, so elements marked
as boilerplate by their tag, role, class or id are excluded from the sums and never selected.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickerloom.llm.dom import HEADINGS, Node, parse

# Minimum density sum for an additional content container, as a fraction of the largest sum.
PART_SHARE = 0.25

# A container with multiple links is a menu if at least this fraction of its text is link text.
MENU_LINK_SHARE = 0.7

# Block elements that can be part of an article but never its container.
_TEXT_BLOCK_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)

# Boilerplate markers: tags, ARIA roles, and words within a class or an id.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb pagination masthead footer sidebar widget related "
    "notice cookie consent banner popup modal newsletter subscribe signup share social "
    "ad advert advertisement advertising promo sponsor sponsored comment reply replies".split()
)

# A header inside one of these elements, or named with one of these words, is article content.
_CONTENT_WORDS = frozenset("article main section post entry story".split())

_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Names such as "has-sidebar" or "tag-advertising" describe an element's content, not its role.
_MODIFIER_WORDS = frozenset("has no with without tag category".split())


def extract_main_text(pages: DataFrame, use_labels: bool = True) -> DataFrame:
    """Replace `html` with `text`, the page's main content, one line per block in document order.

    Character references are decoded once, and Unicode whitespace and line breaks within a block
    collapse to one space. If `use_labels` is false, boilerplate markers are ignored and only
    density is used.

    Null or empty HTML and boilerplate-only pages produce an empty string. Pages of any length or
    depth are parsed in full, and malformed markup never raises. Ties between containers go to the
    innermost, then the first. Rows are processed independently without a shuffle, so duplicates
    are preserved. Other columns pass through, but an existing `text` column is overwritten.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", use_labels) for page in batch), pa.string()
        )

    return pages.withColumn("text", arrow_udf(extract, "string")("html")).drop("html")


def main_text(page: str, use_labels: bool = True) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse(page)
    scores = _Densities(nodes, use_labels)
    fragments = [
        fragment for subtree in scores.content() for fragment in scores.pieces(subtree)
    ]
    lines = (" ".join(line.split()) for line in "".join(fragments).split("\n"))
    return "\n".join(filter(None, lines))


class _Densities:
    """Text densities of a page's nodes, with the underlying counts indexed by node position."""

    def __init__(self, nodes: list[Node], use_labels: bool) -> None:
        self.nodes, self.use_labels = nodes, use_labels
        self.chars = [len(" ".join(node.text.split())) for node in nodes]
        self.tags, self.link_chars, self.links = ([0] * len(nodes) for _ in range(3))
        self.holds_title = [node.tag in ("h1", "main") for node in nodes]
        for node in reversed(nodes[1:]):
            pos = node.position
            parent_pos = node.parent.position
            if node.tag == "a" and "href" in node.attributes.lower():
                self.link_chars[pos], self.links[pos] = self.chars[pos], 1
            self.chars[parent_pos] += self.chars[pos]
            self.tags[parent_pos] += self.tags[pos] + bool(node.tag)
            self.link_chars[parent_pos] += self.link_chars[pos]
            self.links[parent_pos] += self.links[pos]
            self.holds_title[parent_pos] |= self.holds_title[pos]

        # Map each non-boilerplate node to its outermost enclosing <article>, if any.
        self.article: dict[Node, Node | None] = {nodes[0]: None}
        self.in_content = [node.tag in _CONTENT_WORDS for node in nodes]
        for node in nodes[1:]:
            self.in_content[node.position] |= self.in_content[node.parent.position]
            if node.parent in self.article and not (
                node.tag and self._is_furniture(node)
            ):
                is_article = use_labels and node.tag == "article"
                self.article[node] = self.article[node.parent] or (
                    node if is_article else None
                )

        self.density = {
            node: self._composite_density(node.position) for node in self.article
        }
        self.sums = {
            node: sum(self.density.get(child, 0) for child in node.children)
            for node in self.article
            if node.is_block and node.tag not in _TEXT_BLOCK_TAGS
        }

    def _composite_density(self, pos: int) -> float:
        """Compute characters per tag, penalized for links. Denominator counts are floored at 1."""
        if not (chars := self.chars[pos]):
            return 0.0
        tags = self.tags[pos] or 1
        links = self.links[pos] or 1
        link_chars = self.link_chars[pos] or 1
        expected_link_chars = self.link_chars[0] / self.chars[0] * chars
        base = math.log(
            chars / (chars - link_chars or 1) * link_chars
            + expected_link_chars
            + math.e
        )
        return chars / tags * math.log(chars / link_chars * tags / links, base)

    def _is_furniture(self, node: Node) -> bool:
        pos = node.position
        is_link_heavy = (
            self.links[pos] > 1
            and self.link_chars[pos] >= MENU_LINK_SHARE * self.chars[pos]
        )
        non_link_chars, page_non_link_chars = (
            self.chars[i] - self.link_chars[i] for i in (pos, 0)
        )
        has_most_text = 2 * non_link_chars > page_non_link_chars
        if (
            is_link_heavy
            and node.is_block
            and node.tag not in ("p", *HEADINGS)
            and not has_most_text
        ):
            return True
        if not self.use_labels:
            return False
        label = _classify_element(node.tag, node.attributes)
        if label is None or (label == "header" and self.in_content[pos]):
            return False
        # Some sites wrap the whole page in a form, or in a layout that is named after its sidebar.
        return label == "sure" or not (has_most_text and self.holds_title[pos])

    def content(self) -> Iterator[Node]:
        """Yield the selected content subtrees in document order."""
        best_in_subtree: dict[Node, Node] = {}
        for node in reversed(self.article):
            candidates = [
                best_in_subtree[child]
                for child in node.children
                if child in best_in_subtree
            ]
            if candidates := candidates + [node] * (node in self.sums):
                best_in_subtree[node] = max(candidates, key=self.sums.get)
        main_node = node = best_in_subtree[self.nodes[0]]
        threshold = self.density[main_node]
        while node := node.parent:
            threshold = min(threshold, self.density[node])

        subtrees, stack = set(), [self.nodes[0]]
        while stack:
            node = stack.pop()
            if node in best_in_subtree and self.density[node] >= threshold:
                if (
                    self.sums[best_in_subtree[node]]
                    >= PART_SHARE * self.sums[main_node]
                ):
                    subtrees.add(best_in_subtree[node])
                    stack += node.children
        if article := self.article[main_node]:
            subtrees = {article}
        else:
            subtrees |= self._companions(subtrees, threshold)
        prev_end = 0
        for subtree in sorted(subtrees, key=lambda node: node.position):
            if subtree.position >= prev_end:
                prev_end = subtree.end
                yield subtree

    def _companions(self, subtrees: set[Node], threshold: float) -> set[Node]:
        """Return the preceding titles and sibling text blocks of the selected subtrees.

        Text blocks directly under the body must also meet the density threshold.
        """
        last_pos_by_parent = {}
        for node in sorted(subtrees, key=lambda node: node.position):
            while (
                node.parent
                and self.chars[node.parent.position] == self.chars[node.position]
            ):
                node = node.parent
            last_pos_by_parent[node.parent] = node.position
        last_pos_by_parent.pop(None, None)

        def is_content_sibling(node: Node, last_pos: int) -> bool:
            is_nested = node.parent.parent is not None
            is_title = node.tag in HEADINGS or (
                is_nested and self.holds_title[node.position]
            )
            is_dense = is_nested or self.density[node] >= threshold
            return (is_title and node.position < last_pos) or (
                node.tag in _TEXT_BLOCK_TAGS and is_dense
            )

        return {
            node
            for parent, last_pos in last_pos_by_parent.items()
            for node in parent.children
            if node in self.density and is_content_sibling(node, last_pos)
        }

    def pieces(self, subtree: Node) -> Iterator[str]:
        """Yield a subtree's non-boilerplate text fragments, with newlines only between blocks."""
        block_ends = set()
        for node in self.nodes[subtree.position : subtree.end]:
            if node.is_block:
                block_ends.add(node.end)
            if node.is_block or node.position in block_ends:
                yield "\n"
            if node in self.article:
                yield " " if node.tag == "br" else node.text.replace("\n", " ")


def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify an element as boilerplate ('sure' or 'likely'), a 'header', or neither (None)."""
    if tag in _BOILERPLATE_TAGS:
        return "sure"
    names = []
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
        if is_hidden or attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
            return "sure"
        # Ignore heading and paragraph ids, which are generated from their text.
        names = [
            *attrs.get("class", "").split(),
            "" if tag in _TEXT_BLOCK_TAGS else attrs.get("id", ""),
        ]
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    words = [
        word
        for tokens in tokenized
        if _MODIFIER_WORDS.isdisjoint(tokens)
        for word in tokens
    ]
    if tag == "form" or _BOILERPLATE_WORDS & {
        *words,
        *(word.removesuffix("s") for word in words),
    }:
        return "likely"
    return (
        "header"
        if "header" in (tag, *words) and _CONTENT_WORDS.isdisjoint(words)
        else None
    )
