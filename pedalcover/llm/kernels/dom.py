"""Parse HTML into a tree of block elements, removing elements whose markup identifies them as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count
from operator import attrgetter
from typing import Self

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p"}
ROOT_TAGS = frozenset(["html", "head", "body"])

# Elements with optional end tags that each start tag implicitly closes. Any block tag closes a paragraph.
IMPLIED_ENDS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Elements and ARIA roles that never contain the article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Words that indicate boilerplate, may indicate it, or describe layout. A class name counts as boilerplate
# only if it consists entirely of these words: share-buttons does, but share-price and comments-open do not.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs footer masthead nav navbar newsletter pagination "
    "popup promo sidebar signup sponsored subscribe".split()
)
AMBIGUOUS_WORDS = frozenset(
    "banner comment comments consent cookie cookies menu modal navigation notice related replies share sharing "
    "social sponsor widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons inner js left links list main page panel "
    "post posts primary right section site slot stories top unit wrap wrapper".split()
)

# Label for blocks that consist mostly of links.
LINKS_LABEL = "a"

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python limits the digits in int conversion, so overlong character references are shortened to an equivalent.
_OVERLONG_CHAR_REF = re.compile(r"&#([0-9]{10,})")


@dataclass(eq=False)
class Node:
    """A container with `children`, or a leaf with the `texts` of consecutive sibling blocks that share a label.

    The label has the form `tag.class`, using the first class.
    """

    label: str
    texts: list[str] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)
    suspect: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator[Self]:
        """Traverse the subtree in document order (pre-order). When reversed, each node follows its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def totals(self, metric: Callable[[Self], int]) -> dict[Self, int]:
        """Return the subtree sum of `metric` for this node and each of its descendants."""
        sums = {}
        for node in reversed(list(self.walk())):
            sums[node] = metric(node) + sum(map(sums.get, node.children))
        return sums

    def packed(self) -> list:
        return [[node.label, node.texts, len(node.children)] for node in self.walk()]

    @classmethod
    def unpacked(cls, packed: list) -> Node:
        stack = []
        for label, texts, num_children in reversed(packed):
            stack.append(cls(label, texts, [stack.pop() for _ in range(num_children)]))
        return stack[0]


@dataclass
class _OpenElement:
    tag: str
    node: Node
    hidden: bool = False
    in_article: bool = False
    link: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack = [_OpenElement("", Node("body"))]
        self.open_tags = Counter()
        self.open_blocks = [""]
        self.link_numbers = count(1)
        self.pieces, self.links = [], Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self.open_blocks[-1] in ("p", *IMPLIED_ENDS.get(tag, "").split()):
                self.handle_endtag(self.open_blocks[-1])
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS and tag not in ROOT_TAGS:
            self._open(tag, {name: (value or "").lower() for name, value in attrs})

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        parent, role = self.stack[-1], attrs.get("role")
        semantic_tag = (
            role
            if role in ("article", "main")
            else "article" if attrs.get("itemprop") == "articlebody" else tag
        )
        names = attrs.get("class", "").split()
        # Ids inside an article are generated from the author's headings, so they do not indicate boilerplate.
        if tag not in PROSE_TAGS and (
            not parent.in_article or attrs.get("id") == "comments"
        ):
            names += attrs.get("id", "").split()
        names = [words for name in names if (words := re.findall("[a-z]+", name))]
        is_suspect = tag == "form" or any(
            _is_boilerplate_name(words, tag) for words in names
        )
        is_suspect = is_suspect or not parent.in_article and _is_site_header(tag, names)
        is_hidden = (
            parent.hidden
            or tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or "hidden" in attrs
        )
        is_hidden = is_hidden or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        element = _OpenElement(
            tag,
            parent.node,
            is_hidden,
            parent.in_article or semantic_tag in ("article", "main"),
        )
        element.link = (
            next(self.link_numbers) if tag == "a" and "href" in attrs else parent.link
        )
        if tag in BLOCK_TAGS:
            element.node = Node(
                f"{semantic_tag}.{names[0][0]}" if names else semantic_tag,
                suspect=is_suspect,
            )
            parent.node.children.append(element.node)
            self.open_blocks.append(tag)
        else:
            element.hidden |= (
                is_suspect and not self.open_tags["pre"] and not self.open_tags["code"]
            )
        self.stack.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            if self.stack[-1].tag in BLOCK_TAGS:
                self.end_block()
                self.open_blocks.pop()
            self.open_tags[self.stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden:
            self.pieces.append(data)
            if self.stack[-1].link:
                self.links[self.stack[-1].link] += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush buffered text to a node. Link-dense text gets LINKS_LABEL if it has 3+ links or is outside prose."""
        if text := " ".join("".join(self.pieces).split()):
            is_sentence = self.open_tags["h1"] or self.pieces[-1].strip() in (
                ".",
                "!",
                "?",
            )
            is_link_list = not is_sentence and (
                len(self.links) > 2 or self.open_blocks[-1] not in PROSE_TAGS
            )
            label = (
                LINKS_LABEL
                if is_link_list and 2 * self.links.total() > len(text)
                else "text"
            )
            self.stack[-1].node.children.append(Node(label, [text]))
        self.pieces.clear()
        self.links.clear()


def parse(html: str) -> Node:
    """Parse any string as HTML into a block tree, with no limit on nesting depth."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:9]}", html)
    )
    builder.close()
    builder.end_block()
    root = builder.stack[0].node
    _drop_boilerplate(root)
    _merge_sibling_blocks(root)
    return root


def _is_boilerplate_name(words: list[str], tag: str) -> bool:
    """Check whether a class name or id indicates boilerplate.

    On an inline element, heading or table cell, a single ambiguous word more likely describes the content.
    """
    keywords = set(words) - LAYOUT_WORDS
    is_container = (
        tag in BLOCK_TAGS and tag not in HEADING_TAGS and tag not in ("td", "th")
    )
    vocabulary = (
        BOILERPLATE_WORDS | AMBIGUOUS_WORDS
        if is_container or len(words) > 1
        else BOILERPLATE_WORDS
    )
    return bool(keywords) and keywords <= vocabulary


def _is_site_header(tag: str, names: list[list[str]]) -> bool:
    is_header = (
        tag == "header"
        or tag in BLOCK_TAGS
        and any(set(words) - LAYOUT_WORDS == {"header"} for words in names)
    )
    return is_header and all(
        {"article", "entry", "post", "story"}.isdisjoint(words) for words in names
    )


def _drop_boilerplate(root: Node) -> None:
    """Remove suspected boilerplate elements unless they contain the article (e.g. a form wrapping the page)."""
    content_chars = {}
    max_suspect_chars = {}
    subtree_tags = {}
    for node in reversed(list(root.walk())):
        content_chars[node], max_suspect_chars[node], subtree_tags[node] = (
            sum(map(len, node.texts)),
            0,
            {node.tag},
        )
        for child in node.children:
            content_chars[node] += 0 if child.suspect else content_chars[child]
            max_suspect_chars[node] = max(
                max_suspect_chars[node], max_suspect_chars[child]
            )
            subtree_tags[node] |= subtree_tags[child]
        if node.suspect:
            max_suspect_chars[node] = max(max_suspect_chars[node], content_chars[node])

    def contains_article(candidate: Node, outside: int) -> bool:
        tags = subtree_tags[candidate]
        has_article_markup = (
            {"h1", "p"} <= tags or "main" in tags or "article" in tags and not outside
        )
        return has_article_markup and max_suspect_chars[candidate] > outside

    chars_outside = {root: content_chars[root]}
    for node in filter(attrgetter("children"), root.walk()):
        outside = chars_outside[node] + node.suspect * content_chars[node]
        node.children = [
            child
            for child in node.children
            if not child.suspect or contains_article(child, outside)
        ]
        chars_outside |= dict.fromkeys(node.children, outside)


def _merge_sibling_blocks(root: Node) -> None:
    """Remove empty elements and merge consecutive sibling blocks with the same label into one node."""
    for node in reversed([node for node in root.walk() if node.children]):
        children = []
        for child in node.children:
            if (
                child.texts
                and children
                and children[-1].texts
                and children[-1].label == child.label
            ):
                children[-1].texts += child.texts
            elif child.texts or child.children:
                children.append(child)
        node.children = children
        if (
            len(children) == 1
            and children[0].label in ("text", LINKS_LABEL)
            and node is not root
        ):
            node.label = LINKS_LABEL if children[0].label == LINKS_LABEL else node.label
            node.texts, node.children = children[0].texts, []
