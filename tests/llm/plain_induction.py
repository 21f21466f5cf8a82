"""In-memory reference implementation of wrapper induction over all pages of a host."""

from __future__ import annotations

from collections import Counter, defaultdict

from pedalcover.llm.kernels import wrapper
from pedalcover.llm.kernels.dom import parse


def extract_blocks(*htmls: str) -> list[list[str]]:
    """Extract each page's content blocks. Duplicates are detected by comparing each page with all earlier ones."""
    pages = [parse(html) for html in htmls]
    slots = {
        page: dict(zip(page.walk(), slot_ids))
        for page, slot_ids in zip(pages, wrapper.align(pages)[1])
    }
    seen_texts = []
    slot_counts = Counter()
    text_counts_by_slot = defaultdict(Counter)
    for page in sorted(
        pages, key=lambda page: wrapper.text_hash(wrapper.serialize_tree(page))
    ):
        texts, max_overlap = wrapper.distinctive_texts(
            page, wrapper.find_article_element(page)
        )
        if all(
            sum(map(len, texts & previous_texts)) <= max_overlap
            for previous_texts in seen_texts
        ):
            slot_counts.update(slots[page].values())
            for node, slot in slots[page].items():
                text_counts_by_slot[slot].update(set(node.texts))
        seen_texts.append(texts)

    def is_template(slot: int, text: str, in_article: bool) -> bool:
        text_counts = text_counts_by_slot[slot]
        is_constant = text_counts[text] >= 0.8 * slot_counts[slot]
        if in_article:
            return is_constant and text_counts[text] >= 5
        is_rotating = (
            slot_counts[slot] >= 10
            and 2 * sum(n for n in text_counts.values() if n > 1) > text_counts.total()
        )
        return text_counts[text] >= 2 and (is_constant or is_rotating)

    results = []
    for page in pages:
        article = wrapper.find_article_element(page)
        article_nodes = set(article.walk()) if article else set()
        non_template_texts = {
            node: [
                text
                for text in node.texts
                if not is_template(slot, text, node in article_nodes)
            ]
            for node, slot in slots[page].items()
        }
        results.append(wrapper.content(page, article, non_template_texts))
    return results
