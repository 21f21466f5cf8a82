from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pedalcover.llm import substring_dedup
from pedalcover.llm.kernels.suffix_automaton import SuffixAutomaton
from pedalcover.llm.substring_dedup import AutomatonSizes, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    expand_spans,
    make_documents_df,
    collect_in_input_order,
    random_text,
    split_words,
)

RESULT_COLUMNS = ("n_words", "removed_spans", "kept_text")


def find_duplicate_word_indices(rows, min_words):
    ngrams_per_doc = [
        (
            [
                tuple(words[start : start + min_words])
                for start in range(len(words) - min_words + 1)
            ]
            if doc_id is not None
            else []
        )
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows)
    ]
    min_id_by_ngram = {}
    for (doc_id, _), ngrams in zip(rows, ngrams_per_doc):
        for ngram in ngrams:
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    return [
        sorted(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if min_id_by_ngram[ngram] < doc_id
                for offset in range(min_words)
            }
        )
        for (doc_id, _), ngrams in zip(rows, ngrams_per_doc)
    ]


def assert_equals_brute_force(spark, rows, min_words, sizes):
    deduplicated = collect_in_input_order(
        remove_repeated_spans(make_documents_df(spark, rows), min_words, sizes=sizes),
        *RESULT_COLUMNS,
    )
    for (_, text), actual, removed_indices in zip(
        rows, deduplicated, find_duplicate_word_indices(rows, min_words), strict=True
    ):
        words = split_words(text)
        assert (actual.n_words, expand_spans(actual.removed_spans)) == (
            len(words),
            removed_indices,
        )
        assert split_words(actual.kept_text) == [
            words[i] for i in sorted(set(range(len(words))) - set(removed_indices))
        ]
        assert removed_indices or actual.kept_text == text


@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("abc", max_size=12))),
    st.text("abcd"),
    st.integers(0, 5),
)
def test_matching_statistics_returns_longest_matches_in_earlier_documents(
    passages, query, doc_id
):
    automaton = SuffixAutomaton.of(
        (source_doc_id, " ".join(text).encode()) for source_doc_id, text in passages
    )
    earlier_text = "|".join(
        text for source_doc_id, text in passages if source_doc_id < doc_id
    )
    expected_lengths = [
        max(n for n in range(end + 1) if query[end - n : end] in earlier_text)
        for end in range(1, len(query) + 1)
    ]
    assert (
        automaton.matching_statistics([letter.encode() for letter in query], doc_id)
        == expected_lengths
    )


def test_edge_cases_and_injected_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = random_text(rng, 13)
    long_text = random_text(rng, 450_000)
    rows = [
        (n, f"{random_text(rng, n % 20)}\n{boilerplate} {random_text(rng, n % 7)}")
        for n in range(100, 160)
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text[-400:]} {long_text[:900]}"),
        (4, long_text[70_000:71_000]),
    ]
    rows += [
        (7, " ".join(boilerplate.split()[:12])),
        (8, "again " * 40),
        (9, "again " * 13),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_equals_brute_force(spark, rows, 13, AutomatonSizes())


def test_matches_brute_force_with_signature_collisions_and_shards_over_broadcast_limit(
    spark, no_broadcast
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(60), random_text(rng, rng.randrange(40), vocabulary=4))
        for _ in range(50)
    ]
    small_sizes = AutomatonSizes(
        shard_bytes=300, broadcast_bytes=700, stream_bytes=200, signature_bits=13
    )
    assert_equals_brute_force(spark, rows, 5, small_sizes)


def test_frequent_signature_triggers_skew_join(
    spark, no_broadcast, configure, monkeypatch, capsys
):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure(f"spark.sql.adaptive.{setting}", 4000)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.shuffle.partitions", 32)
    staged_dfs = []
    original_stage_table = substring_dedup.stage_table
    monkeypatch.setattr(
        substring_dedup,
        "stage_table",
        lambda df: staged_dfs.append(df) or original_stage_table(df),
    )

    text_expr = (
        "binary(IF(id % 3 = 0, 'all rights reserved', concat('this is ', id))) AS text"
    )
    passages = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", "xxhash64(id) AS variant", "0L AS start", text_expr
    )
    substring_dedup._find_shared_passages(
        passages, substring_dedup._signature_runs(passages, 3, 3, 0, 64), 3
    )
    routes = staged_dfs[-1]
    assert sorted(row.doc_id for row in routes.collect()) == list(range(0, 30_000, 3))
    routes.explain()
    assert "skew=true" in capsys.readouterr().out


def test_handles_empty_input_and_rejects_zero_min_words(spark):
    assert (
        collect_in_input_order(
            remove_repeated_spans(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
    with pytest.raises(ValueError):
        remove_repeated_spans(make_documents_df(spark, []), min_words=0)
