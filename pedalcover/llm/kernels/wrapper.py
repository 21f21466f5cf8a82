"""Wrapper induction: infer a site's shared page template using simple tree matching (Yang, 1991)."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Generator, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import xxhash

from pedalcover.llm.kernels.dom import HEADING_TAGS, LINKS_LABEL, Node

# Text is boilerplate if it appears in a slot on this fraction of the pages with that slot, and on enough pages.
# The minimum page count is higher inside an <article> element, since two articles may share a line.
CONSTANT_SHARE = 0.8
MIN_PAGES, MIN_PAGES_IN_ARTICLE = 2, 5

# A slot holds rotating boilerplate, such as ads, if it appears on this many pages and most of its text recurs.
MIN_PAGES_OF_ROTATION = 10

# A page with more overlap than this with an earlier page is a near-duplicate, so it is not evidence of a template.
COPY_SHARE, COPY_SHARE_OF_ARTICLE = 0.9, 0.5

# Fraction of the text an element needs to qualify as the article, with and without a tag or title hint.
SUGGESTED_SHARE, DOMINANT_SHARE = 0.25, 0.7

# With at least this many child pairs, NumPy fills the DP table faster than a loop. The matching is the same.
_MIN_PAIRS_TO_VECTORIZE = 400

# Linked list of matched children: (previous pairs, slot child index, node child index, nested pairs).
Pairs = tuple["Pairs", int, int, "Pairs"] | None

# A matching coroutine yields each subtree pair it depends on and receives that pair's score and matched children.
Step = Generator[tuple[Node, Node], tuple[int, Pairs], tuple[int, Pairs]]


@dataclass(eq=False)
class Slot(Node):
    """A wrapper node that counts the trees containing it, both in total and per text value."""

    texts: Counter = field(default_factory=Counter)
    trees: int = 0


def match_trees(slot: Node, node: Node) -> tuple[int, Pairs]:
    """Find the maximum matching that preserves labels, ancestry and order. Nodes that share a text count twice.

    Subtrees that differ only in texts absent from the other tree are interned as one node, and results are
    memoized per interned pair. An explicit stack replaces recursion, so trees can be arbitrarily deep.
    """
    interner = _SubtreeInterner()
    shared_texts = _collect_texts(slot) & _collect_texts(node)
    pair = interner.of(slot, shared_texts), interner.of(node, shared_texts)
    cache = {}
    stack = [(pair, _match_subtree(*pair, interner))]
    result = None
    while stack:
        try:
            pair = stack[-1][1].send(result)
        except StopIteration as stop:
            result = cache[stack.pop()[0]] = stop.value
        else:
            if (result := cache.get(pair)) is None:
                stack.append((pair, _match_subtree(*pair, interner)))
    return result


class _SubtreeInterner:
    """Store one canonical node per distinct subtree. `shapes` maps each to its text-free equivalent."""

    def __init__(self) -> None:
        self._nodes: dict[tuple, Node] = {}
        self.shapes: dict[Node, Node] = {}

    def of(self, root: Node, texts: set[str]) -> Node:
        """Return the interned form of a tree, retaining only the given texts."""
        interned = {}
        for node in reversed(list(root.walk())):
            children = [interned[child] for child in node.children]
            interned[node] = canonical = self._node(
                node.label, sorted(texts.intersection(node.texts)), children
            )
            shape = self._node(
                node.label, [], [self.shapes[child] for child in children]
            )
            self.shapes[canonical] = self.shapes[shape] = shape
        return interned[root]

    def _node(self, label: str, texts: list[str], children: list[Node]) -> Node:
        return self._nodes.setdefault(
            (label, *texts, *children), Node(label, texts, children)
        )


def _match_subtree(slot: Node, node: Node, interner: _SubtreeInterner) -> Step:
    if slot.label != node.label:
        return 0, None
    if len(slot.children) * len(node.children) < _MIN_PAIRS_TO_VECTORIZE:
        score, pairs = yield from _match_children_loop(slot.children, node.children)
    else:
        score, pairs = yield from _match_children_vectorized(
            slot.children, node.children, interner
        )
    return score + 1 + (not set(node.texts).isdisjoint(slot.texts)), pairs


def _match_children_loop(slots: list[Node], nodes: list[Node]) -> Step:
    dp_row = [(0, None)] * (len(nodes) + 1)
    for i, slot in enumerate(slots):
        diagonal = dp_row[0]
        for j, node in enumerate(nodes):
            score, child_pairs = (
                (yield slot, node) if slot.label == node.label else (0, None)
            )
            candidate = (
                (diagonal[0] + score, (diagonal[1], i, j, child_pairs))
                if score
                else diagonal
            )
            diagonal, dp_row[j + 1] = dp_row[j + 1], max(
                dp_row[j + 1], dp_row[j], candidate, key=itemgetter(0)
            )
    return dp_row[-1]


def _match_children_vectorized(
    slots: list[Node], nodes: list[Node], interner: _SubtreeInterner
) -> Step:
    """Match children by filling the dynamic programming table one row at a time.

    Each cell stores two backtracking bits: whether its score requires its slot, and whether it requires its node.
    When a slot and a node share no text, the score depends only on their shapes.
    """
    unique_nodes, node_codes = _factorize_nodes(nodes)
    shapes, shape_codes = _factorize_nodes(
        [interner.shapes[node] for node in unique_nodes]
    )
    codes_by_text = defaultdict(set)
    scores_by_shape = {}
    for code, node in enumerate(unique_nodes):
        for text in _collect_texts(node):
            codes_by_text[text].add(code)

    dp_row = np.zeros(len(nodes) + 1, np.int32)
    backpointers = []
    for slot in slots:
        if (shape := interner.shapes[slot]) not in scores_by_shape:
            scores_by_shape[shape] = np.zeros(len(shapes), np.int32)
            for code, node_shape in enumerate(shapes):
                scores_by_shape[shape][code], _ = yield shape, node_shape
        scores = scores_by_shape[shape][shape_codes]
        for code in {
            code
            for text in _collect_texts(slot)
            for code in codes_by_text.get(text, ())
        }:
            scores[code], _ = yield slot, unique_nodes[code]
        prev_row = dp_row[1:].copy()
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(prev_row, dp_row[:-1] + scores[node_codes])
        )
        backpointers.append(
            np.packbits(
                [dp_row[1:] > prev_row, dp_row[1:] > dp_row[:-1]],
                axis=1,
                bitorder="little",
            )
        )

    pairs = None
    for i, j in reversed(_backtrack(backpointers, len(nodes))):
        pairs = pairs, i, j, (yield slots[i], nodes[j])[1]
    return int(dp_row[-1]), pairs


def _backtrack(backpointers: list[np.ndarray], width: int) -> list[tuple[int, int]]:
    matches = []
    i = len(backpointers) - 1
    j = width - 1
    while i >= 0 and j >= 0:
        needs_slot, needs_node = backpointers[i][:, j // 8] >> j % 8 & 1
        if not needs_slot:
            i -= 1
        elif not needs_node:
            j -= 1
        else:
            matches.append((i, j))
            i, j = i - 1, j - 1
    return matches


def _factorize_nodes(nodes: list[Node]) -> tuple[list[Node], np.ndarray]:
    """Return the distinct nodes and each input node's index into that list."""
    code_by_node = {}
    codes = [code_by_node.setdefault(node, len(code_by_node)) for node in nodes]
    return list(code_by_node), np.array(codes)


def _collect_texts(root: Node) -> set[str]:
    return {text for node in root.walk() for text in node.texts}


def serialize_tree(tree: Node) -> str:
    return json.dumps(tree.packed(), ensure_ascii=False, separators=(",", ":"))


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash. Pages are ordered by the hash of their serialized tree."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def distinctive_texts(page: Node, article: Node | None) -> tuple[set[str], float]:
    """Return a page's identifying texts and the shared character count above which it is a near-duplicate."""
    texts = {
        text
        for node in (article or page).walk()
        if node.label != LINKS_LABEL
        for text in node.texts
    }
    return texts, (COPY_SHARE_OF_ARTICLE if article else COPY_SHARE) * sum(
        map(len, texts)
    )


def align(trees: Sequence[Node]) -> tuple[Node, list[list[int]]]:
    """Merge trees into a wrapper that can itself be aligned, and return it with each input node's slot index.

    Nodes and slots are indexed in traversal order. The wrapper retains only texts found in at least half of a slot's
    trees, as anchors for the next alignment. A slot therefore has at most twice as many texts as those trees average.
    """
    wrapper, slot_by_node = Slot("body"), {}
    for tree in trees:
        stack = [(wrapper, tree, match_trees(wrapper, tree)[1])]
        while stack:
            slot, node, pairs = stack.pop()
            slot_by_node[node] = slot
            stack += _merge_into_slot(slot, node, pairs)
    slot_indices = {slot: index for index, slot in enumerate(wrapper.walk())}
    anchors = {
        slot: sorted(text for text, n in slot.texts.items() if 2 * n >= slot.trees)
        for slot in slot_indices
    }
    merged = Node.unpacked(
        [[slot.label, anchors[slot], len(slot.children)] for slot in slot_indices]
    )
    return merged, [
        [slot_indices[slot_by_node[node]] for node in tree.walk()] for tree in trees
    ]


def _merge_into_slot(
    slot: Slot, node: Node, pairs: Pairs
) -> list[tuple[Slot, Node, Pairs]]:
    """Add a node to its slot's counts and assign each child a slot, creating new slots for unmatched children."""
    slot.trees += 1
    slot.texts.update(set(node.texts))
    matches = {}
    while pairs:
        pairs, i, j, child_pairs = pairs
        matches[j] = i, child_pairs
    merged, assignments, next_index = [], [], 0
    for j, child in enumerate(node.children):
        i, child_pairs = matches.get(j, (None, None))
        if i is None:
            merged.append(Slot(child.label))
        else:
            merged += slot.children[next_index : i + 1]
            next_index = i + 1
        assignments.append((merged[-1], child, child_pairs))
    slot.children = merged + slot.children[next_index:]
    return assignments


def _prose_chars(node: Node, texts: list[str]) -> int:
    return 0 if node.label == LINKS_LABEL else sum(map(len, texts))


def _has_title(root: Node) -> bool:
    return any(node.tag == "h1" for node in root.walk())


def find_article_element(page: Node) -> Node | None:
    """Return the largest <article> element (the first on ties), or None if there is none or it looks like a teaser."""
    chars = page.totals(lambda node: _prose_chars(node, node.texts))
    article = max(
        (node for node in reversed(chars) if node.tag == "article"),
        key=chars.get,
        default=None,
    )
    return (
        article
        if article
        and (_has_title(article) or chars[article] >= SUGGESTED_SHARE * chars[page])
        else None
    )


def content(
    page: Node, article: Node | None, variable_texts: dict[Node, list[str]]
) -> list[str]:
    """Extract the article's title and text blocks, given each node's non-template texts in document order.

    A template heading is retained if it introduces variable text. Without an <article> element, links
    before the title or after the last prose block are treated as navigation and dropped.
    """
    region = article or _find_main_element(page, variable_texts)
    blocks = [node for node in region.walk() if node.texts]
    if not article:
        prose_indices = [
            i
            for i, node in enumerate(blocks)
            if _prose_chars(node, variable_texts[node])
        ]
        title_index = next((i for i in prose_indices if blocks[i].tag == "h1"), 0)
        span = range(prose_indices[0], prose_indices[-1] + 1) if prose_indices else ()
        blocks = [
            blocks[i] for i in span if i > title_index or blocks[i].label != LINKS_LABEL
        ]
    content_texts, precedes_content = {}, False
    for node in reversed(blocks):
        content_texts[node] = (
            node.texts
            if precedes_content and node.tag in HEADING_TAGS - {"h1"}
            else variable_texts[node]
        )
        precedes_content = bool(content_texts[node]) and node.tag not in HEADING_TAGS
    if not _has_title(region):
        content_texts |= {
            node: texts for node, texts in variable_texts.items() if node.tag == "h1"
        }
    return [text for node in variable_texts for text in content_texts.get(node, ())]


def _find_main_element(root: Node, variable_texts: dict[Node, list[str]]) -> Node:
    """Descend into the child with the title and body, or the most variable text, until siblings also contain prose."""
    char_counts = root.totals(lambda node: _prose_chars(node, variable_texts[node]))
    block_counts = root.totals(
        lambda node: len(variable_texts[node]) * (node.label != LINKS_LABEL)
    )
    title_counts = root.totals(
        lambda node: len(variable_texts[node]) * (node.tag == "h1")
    )

    def is_likely_main(child: Node) -> bool:
        has_title_and_body = block_counts[child] > 2 and title_counts[child] > 0
        return (
            child.tag == "main"
            or has_title_and_body
            and char_counts[child] >= SUGGESTED_SHARE * char_counts[root]
        )

    while children := [child for child in root.children if char_counts[child]]:
        best = max(
            children, key=lambda child: (is_likely_main(child), char_counts[child])
        )
        sibling_tags = {child.tag for child in children if child is not best}
        has_sibling_prose = best.tag != "main" and sibling_tags & (
            {"p", "h2", "h3"} | {best.tag} & {"section"}
        )
        if (
            best.texts
            or has_sibling_prose
            or not (
                is_likely_main(best)
                or char_counts[best] >= DOMINANT_SHARE * char_counts[root]
            )
        ):
            break
        root = best
    return root
