"""A word-level suffix automaton (Blumer et al., 1985) over passages from multiple documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

# Terminates each passage. Words are never empty, so matches cannot cross passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, longest string length and smallest containing document id."""

    edges: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[Any]

    @classmethod
    def of(cls, passages: Iterable[tuple[Any, bytes]]) -> SuffixAutomaton:
        """Build the automaton from (document id, text) pairs."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_docs = [None]
        last = 0
        for doc_id, text in sorted(set(passages)):
            for word in (*text.split(), _SEPARATOR):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_docs.append(first_docs[target])
                links[last] = links[target] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
        return cls(edges, links, lengths, first_docs)

    def matching_statistics(self, words: Sequence[bytes], doc_id: Any) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with ids less than `doc_id`."""
        edges, links, lengths, first_docs = self
        match_lengths, state, match_length = [], 0, 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_docs[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths
