from __future__ import annotations

import random
from itertools import groupby, product

import numpy as np
import pytest

from pedalcover.llm.kernels import diagonals
from pedalcover.llm.kernels.diagonals import (
    Band,
    RunRule,
    follow_diagonals,
    lag_bands,
    find_runs_in_texts,
)
from pedalcover.llm.periodic_runs import collapse_periodic_runs
from pedalcover.llm.queries import periodic_run_report
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
    random_text,
    split_words,
)

RESULT_COLUMNS = ("n_words", "runs", "n_dropped", "collapsed_text")
RULES = [
    RunRule(6, 4),
    RunRule(1, 2),
    RunRule(3, 3),
    RunRule(12, 2),
    RunRule(12, 3),
    RunRule(1, 5),
]


def reference_runs(words, rule=RULES[0]):
    """Find periodic runs by brute force, comparing the text with itself at every lag."""
    periods = {}
    for lag in range(len(words), 0, -1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[lag:])
        ):
            count = len(list(group))
            if is_match:
                periods[start, count + lag] = lag
            start += count
    runs = [
        (*span, lag)
        for span, lag in periods.items()
        if span[1] >= max(rule.min_words, rule.min_repeats * lag)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def random_nested_repeats(chance, depth=3):
    """Generate nested periodic runs that may start or end with a partial period."""
    if not depth:
        return [chance.randrange(3)]
    words = []
    for _ in range(chance.randint(1, 3)):
        pattern = random_nested_repeats(chance, chance.randrange(depth))[:30]
        words += (pattern * 8)[
            chance.randrange(len(pattern)) : chance.randint(
                len(pattern), 8 * len(pattern)
            )
        ]
    return words


def build_exhaustive_band(words):
    """Build a single band that covers every earlier occurrence of each word, regardless of preceding context."""
    last_seen, gaps = {}, []
    for position, word in enumerate(words):
        gaps.append(position - last_seen.get(word, -len(words)))
        last_seen[word] = position
    return [Band(1, len(words), gaps)]


def find_runs(words, rule=RULES[0]):
    return sorted(
        find_runs_in_texts(np.array(words), np.zeros(len(words), np.int64), rule)
    )


def self_similar(chance, length):
    """Generate a sequence with repeats at every scale, many just below the threshold for a run."""
    previous, words = [0], [1]
    while len(words) < length:
        previous, words = words, words * chance.randint(1, 4) + previous
    return words[:length]


@pytest.mark.parametrize("rule", RULES)
def test_all_short_binary_sequences_match_brute_force(rule):
    for words in product(range(2), repeat=13):
        assert sorted(
            follow_diagonals(words, build_exhaustive_band(words), rule)
        ) == sorted(reference_runs(words, rule))


@pytest.mark.parametrize("rule", RULES)
def test_nested_runs_match_brute_force_even_if_all_context_hashes_collide(rule):
    rng = random.Random(33)
    texts, expected, offset = [random_nested_repeats(rng) for _ in range(400)], [], 0
    for words in texts:
        runs = sorted(reference_runs(words, rule))
        colliding_bands = list(
            lag_bands(np.zeros(len(words), np.uint64), np.arange(len(words)), rule)
        )
        assert sorted(follow_diagonals(words, colliding_bands, rule)) == runs
        expected += [(offset + start, length, period) for start, length, period in runs]
        offset += len(words)
    text_indices = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    assert (
        sorted(find_runs_in_texts(np.concatenate(texts), text_indices, rule))
        == expected
    )


def test_run_is_yielded_as_soon_as_it_ends():
    words = [1, 2] * 4 + list(range(3, 100))
    truncated_bands = [
        band._replace(gaps=band.gaps[:9]) for band in build_exhaustive_band(words)
    ]
    assert next(follow_diagonals(words, truncated_bands, RULES[0])) == (0, 8, 2)


@pytest.mark.parametrize("rule", RULES)
def test_long_periods_containing_shorter_runs_match_brute_force(rule):
    rng = random.Random(36)
    band_boundaries = (85, 86, 128, 129, 160, 161)
    for period in (*range(1, 45), *band_boundaries):
        for words in (
            random_nested_repeats(rng) * period,
            self_similar(rng, 2 * period),
            [0] * (period - 1) + [1],
        ):
            phase = rng.randrange(period)
            length = rule.min_repeats * period + rng.choice([-1, 0, 0, 1])
            words = (words[-period:] * 8)[phase : phase + length] + [
                rng.randrange(3)
            ] * rng.randrange(9)
            assert find_runs(words, rule) == sorted(reference_runs(words, rule))


ADVERSARIAL_TEXT_GENERATORS = {
    "two words in no order": lambda chance, n: chance.choices(range(2), k=n),
    "phrases in no order": lambda chance, n: [
        7 * p + w for p in chance.choices(range(3), k=n // 7) for w in range(7)
    ],
    "a long period of short runs": lambda chance, n: chance.choices(range(2), k=n // 4)
    * 4,
    "a run that ends in another": lambda chance, n: ([1] + [0] * (n // 8)) * 4
    + [0] * (n // 2),
    "self-similar": self_similar,
}


@pytest.mark.parametrize("kind", ADVERSARIAL_TEXT_GENERATORS)
def test_word_reads_scale_near_linearly_with_text_length(kind, monkeypatch):
    read_counts = []

    class ReadCountingList(list):
        def __getitem__(self, index):
            read_counts[-1] += 1
            return super().__getitem__(index)

    monkeypatch.setattr(
        diagonals,
        "follow_diagonals",
        lambda words, *args: follow_diagonals(ReadCountingList(words), *args),
    )
    for length in (2000, 32_000):
        read_counts.append(0)
        assert find_runs(ADVERSARIAL_TEXT_GENERATORS[kind](random.Random(37), length))
    assert read_counts[1] < 2 * 16 * read_counts[0]


def test_collapsed_documents_match_brute_force(spark):
    rng = random.Random(34)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            "aAé"[n] for n in random_nested_repeats(rng)
        )
        for _ in range(150)
    ]
    rows = [
        *enumerate([*texts, "a a a", "a a a", "a a a a a", "a a a a a a"]),
        *EDGE_CASE_DOCUMENTS,
    ]
    for (_, text), actual in zip(
        rows,
        collect_in_input_order(
            collapse_periodic_runs(make_documents_df(spark, rows)), *RESULT_COLUMNS
        ),
        strict=True,
    ):
        words = split_words(text)
        runs = reference_runs(words)
        dropped = {
            position
            for start, length, period in runs
            for position in range(start + period, start + length)
        }
        assert actual[:3] == (len(words), runs, len(dropped))
        assert split_words(actual.collapsed_text) == [
            word for position, word in enumerate(words) if position not in dropped
        ]
        assert runs or actual.collapsed_text == text


def test_very_long_texts_are_searched_without_truncation(spark):
    passage = random_text(random.Random(35), 50_000)
    cases = [
        ("la " * 500_000, [(0, 500_000, 1)], "la"),
        (
            "la " * 100_000 + "di " + "la " * 100_000,
            [(0, 100_000, 1), (100_001, 100_000, 1)],
            "la di la",
        ),
        ("so " + "on and " * 100_000 + "on", [(1, 200_001, 2)], "so on and"),
        (f"{passage} " * 4 + "end", [(0, 200_000, 50_000)], f"{passage} end"),
    ]
    collapsed = collapse_periodic_runs(
        make_documents_df(spark, enumerate(text for text, *_ in cases))
    )
    actual = [
        (row.runs, split_words(row.collapsed_text))
        for row in collect_in_input_order(collapsed, *RESULT_COLUMNS)
    ]
    assert actual == [
        (runs, split_words(expected_text)) for _, runs, expected_text in cases
    ]


def test_report_shows_earliest_longest_run(spark):
    docs = make_documents_df(
        spark, [(1, "x " * 6 + "a b " * 4 + "a " + "c " * 9), (2, None)]
    )
    assert sorted(row[:6] for row in periodic_run_report(docs).collect()) == [
        (1, 3, 6, 9, 2, 4500),
        (2, 0, *[None] * 4),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_in_input_order(
            collapse_periodic_runs(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
    assert collect_in_input_order(
        collapse_periodic_runs(make_documents_df(spark, [(1, None)])), *RESULT_COLUMNS
    ) == [(0, [], 0, None)]
