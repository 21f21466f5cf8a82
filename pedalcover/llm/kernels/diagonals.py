"""Detect periodic runs in a word sequence using online dynamic programming over sparse diagonals.

When a text is compared with itself, word i matches each earlier occurrence j on the diagonal with lag i - j.
A diagonal with m consecutive matches spans m + lag words with period lag. Only diagonals that match at the
current word are tracked, and a diagonal that is long enough when it ends is reported as a run.

Larger lags require longer diagonals, so a more distant occurrence must match a wider context (the preceding
words) to become a candidate. This keeps the diagonals sparse even in a text with only two distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pedalcover.llm.kernels.words import merge_spans

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Growth factor of the context width from one lag band to the next.
_WIDENING_FACTOR = 4


class Run(NamedTuple):
    start: int
    length: int
    period: int


class RunRule(NamedTuple):
    """Thresholds for a run: at least `min_words` words and at least `min_repeats` repetitions of its period."""

    min_words: int
    min_repeats: int

    def matches_needed(self, lag: int) -> int:
        return max(self.min_words, self.min_repeats * lag) - lag

    @property
    def fewest_matches(self) -> int:
        return min(map(self.matches_needed, range(1, self.min_words + 1)))


class Band(NamedTuple):
    """A range of lags. `gaps` is a hash chain: each word's distance to the previous occurrence of its context."""

    shortest: int
    longest: int
    gaps: Sequence[int]


def find_runs_in_texts(
    word_ids: np.ndarray, text_ids: np.ndarray, rule: RunRule
) -> Iterator[Run]:
    """Yield the runs in concatenated texts, where `text_ids` gives the index of each word's text.

    A word's narrowest context is the hash of the n-gram ending at it, where n is the minimum number of matches
    for any run. Every word of a run is part of such an n-gram that repeats in its text, so other words are skipped.
    """
    width = rule.fewest_matches
    contexts = _widen_contexts(
        text_ids.astype(np.uint64) << np.uint64(32) | word_ids.astype(np.uint64),
        1,
        width,
    )
    order = np.argsort(contexts)
    duplicates = np.flatnonzero(np.diff(contexts[order]) == 0)
    ngram_ends = np.union1d(order[duplicates], order[duplicates + 1])
    ngram_ends = ngram_ends[ngram_ends >= width - 1]
    ngram_ends = ngram_ends[text_ids[ngram_ends] == text_ids[ngram_ends - width + 1]]
    bands = list(lag_bands(contexts, ngram_ends, rule))

    # Leave a one-position gap between texts so that their spans are not merged.
    positions = np.arange(len(word_ids)) + text_ids
    starts, stops = merge_spans(
        positions[ngram_ends] - width + 1, positions[ngram_ends] + 1
    )
    for start, stop in zip(
        np.searchsorted(positions, starts).tolist(),
        np.searchsorted(positions, stops).tolist(),
    ):
        if stop - start >= rule.min_words:
            span_bands = [
                Band(min_lag, max_lag, gaps[start:stop])
                for min_lag, max_lag, gaps in bands
            ]
            for run in follow_diagonals(
                word_ids[start:stop].tolist(), span_bands, rule
            ):
                yield run._replace(start=start + run.start)


def lag_bands(
    contexts: np.ndarray, positions: np.ndarray, rule: RunRule
) -> Iterator[Band]:
    """Yield bands by increasing lag, given the narrowest contexts and the sorted positions where they may repeat.

    A band's context matches throughout the last period required by any of its lags. With `min_repeats == 2`,
    that period is the whole diagonal, so all lags share one band.
    """
    min_lag = 1
    width = rule.fewest_matches
    sentinel = len(contexts)
    while len(positions) and min_lag * rule.min_repeats <= len(contexts):
        order = positions[np.argsort(contexts[positions], kind="stable")]
        duplicates = np.flatnonzero(np.diff(contexts[order]) == 0)
        gaps = np.full(len(contexts), sentinel, np.int32)
        gaps[order[duplicates + 1]] = order[duplicates + 1] - order[duplicates]
        max_lag = (
            _WIDENING_FACTOR * width // (rule.min_repeats - 2)
            if rule.min_repeats > 2
            else sentinel
        )
        yield Band(min_lag, max_lag, memoryview(gaps))
        positions = np.union1d(order[duplicates], order[duplicates + 1])
        contexts = _widen_contexts(contexts, width, _WIDENING_FACTOR)
        min_lag = max_lag + 1
        width = _WIDENING_FACTOR * width


def follow_diagonals(
    words: Sequence[int], bands: Sequence[Band], rule: RunRule
) -> Iterator[Run]:
    """Yield each run as soon as the word following it has been read.

    Earlier occurrences are looked up by context hash and verified by comparing words, so hash collisions only
    affect performance. When tracking of a diagonal starts late, its earlier matches are counted by scanning back.

    Larger lags are not added inside a run, which avoids quadratic time on highly repetitive text. No run is
    missed: two runs overlap by less than the sum of their periods (Fine and Wilf, 1965), so each longer period
    has a word at which no shorter period has occurred three times. A shorter period may have occurred twice at
    every word, so with `min_repeats == 2` the end of a run also lifts the lag limit set by shorter periods.
    """
    min_matches = [
        rule.matches_needed(lag) for lag in range(len(words) // rule.min_repeats + 1)
    ]
    matches: dict[int, int] = {}
    for place, word in enumerate(words):
        lags, lag_limit = list(matches), min(place, len(min_matches) - 1)
        if periods := [lag for lag in lags if matches[lag] >= min_matches[lag]]:
            ended = [lag for lag in periods if words[place - lag] != word]
            yield from _runs_ending_at(place, ended, matches)
            max_ended_lag = max(ended, default=0) if rule.min_repeats == 2 else 0
            lag_limit = min(
                (
                    lag - 1
                    for lag in periods
                    if lag > max_ended_lag and lag not in ended
                ),
                default=lag_limit,
            )
        for min_lag, max_lag, gaps in bands:
            if min_lag > lag_limit or (lag := gaps[place]) > lag_limit:
                break
            while lag <= max_lag and lag <= lag_limit:
                if lag >= min_lag:
                    lags.append(lag)
                lag += gaps[place - lag]
        matches = {
            lag: (
                matches[lag] + 1
                if lag in matches
                else _backward_match_length(words, place, lag)
            )
            for lag in lags
            if words[place - lag] == word
        }
    yield from _runs_ending_at(
        len(words),
        [lag for lag, count in matches.items() if count >= min_matches[lag]],
        matches,
    )


def _widen_contexts(contexts: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Combine each `width`-word context hash with the preceding ones into a hash covering `factor * width` words."""
    # Seed each width separately. With a zero seed, a single word surrounded by word id 0 would collide at many offsets.
    hashes = np.full_like(contexts, width) * _HASH_MULTIPLIER
    for offset in range(0, min(factor * width, len(contexts)), width):
        hashes[offset:] ^= contexts[: len(contexts) - offset]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _backward_match_length(words: Sequence[int], place: int, lag: int) -> int:
    start = place
    while start > lag and words[start - 1] == words[start - 1 - lag]:
        start -= 1
    return place - start + 1


def _runs_ending_at(stop: int, lags: list[int], matches: dict[int, int]) -> list[Run]:
    """Return one run per length, using the smallest lag, since multiples of a period span the same words."""
    period_by_length = {matches[lag] + lag: lag for lag in sorted(lags, reverse=True)}
    return [
        Run(stop - length, length, period)
        for length, period in period_by_length.items()
    ]
