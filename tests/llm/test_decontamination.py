from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pedalcover.llm import decontamination
from pedalcover.llm.decontamination import mark_contamination
from pedalcover.llm.kernels.fm_index import FMIndex, suffix_array
from pedalcover.operators.staging import releasing_working_folders
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    expand_spans,
    make_documents_df,
    collect_in_input_order,
    random_text,
)
from tests.metering import new_folders

RESULT_COLUMNS = ("n_words", "hit_spans", "item_ids", "clean_text")
BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_hits(words, items, ngram_size):
    hit_positions, matched_ids = set(), set()
    for item_id, text in items:
        item_words = reference_words(text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return hit_positions, sorted(map(str, matched_ids - {None}))


symbols = st.sampled_from([1, 2, 3, 70_000])


@given(
    st.lists(symbols, max_size=150),
    st.lists(symbols, min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_search_matches_brute_force(text, phrase, sample_rate):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, np.int64), sample_rate)
    query = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (low,), (high,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "block_bytes": 200}],
    ids=["one block", "many blocks"],
)
def test_decontamination_matches_brute_force(spark, sizes):
    rng = random.Random(8)
    items = [(n, random_text(rng, 12, vocabulary=4)) for n in range(7, 13)]
    items += [
        (20, "FILED twice!"),
        (20, "FILED twice!"),
        (None, "another text"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "ÜBER ALL"), (24, "ends here starts here")]
    rows = [(n, random_text(rng, rng.randrange(60), vocabulary=4)) for n in range(80)]
    rows += [(90 + n, "starts here ends here") for n in range(9)]
    rows += [
        (99, f"{random_text(rng, 30_000)} {items[0][1].upper().replace(' ', ', ')}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        5,
        **sizes,
    )
    for (_, text), result in zip(
        rows, collect_in_input_order(marked_df, *RESULT_COLUMNS), strict=True
    ):
        words = reference_words(text)
        hit_positions, item_ids = reference_hits(words, items, 5)
        assert (result.n_words, expand_spans(result.hit_spans), result.item_ids) == (
            len(words),
            sorted(hit_positions),
            item_ids,
        )
        assert reference_words(result.clean_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or result.clean_text == text


def test_reuses_shard_index_across_blocks_without_staging_documents(
    spark, monkeypatch, written_plans
):
    indexed_symbol_count = spark.sparkContext.accumulator(0)

    def build_index_and_count(symbols):
        indexed_symbol_count.add(len(symbols))
        return FMIndex(symbols)

    monkeypatch.setattr(decontamination, "FMIndex", build_index_and_count)
    rng = random.Random(28)
    items = [(n, random_text(rng, 20)) for n in range(300)]
    rows = [
        (n, f"{random_text(rng, 30)} {items[n][1]} {items[-n - 1][1]}")
        for n in range(100)
    ]
    sizes = {"shard_bytes": 300, "block_bytes": 900}
    marked_df = mark_contamination(
        make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items), **sizes
    )
    actual = [
        (row.hit_spans, set(row.item_ids))
        for row in collect_in_input_order(marked_df, *RESULT_COLUMNS)
    ]
    assert actual == [([(30, 70)], {str(n), str(299 - n)}) for n in range(100)]
    assert indexed_symbol_count.value == 100 * (70 + 1)
    assert len(written_plans) == 1 and "doc_id" not in written_plans[0]


def test_cleanup_retains_benchmark_blocks_for_new_executors(spark, shared):
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, random_text(random.Random(n), 20)) for n in range(20)],
    )
    with new_folders(shared) as remaining_dirs, releasing_working_folders(spark):
        mark_contamination(
            make_documents_df(spark, [(1, "a b")]), benchmark_df, block_bytes=900
        ).collect()
    assert remaining_dirs == ["phrases"]


def test_empty_inputs_report_no_contamination(spark):
    assert (
        collect_in_input_order(
            mark_contamination(
                make_documents_df(spark, []),
                make_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
            ),
            *RESULT_COLUMNS,
        )
        == []
    )
    marked_df = mark_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_in_input_order(marked_df, *RESULT_COLUMNS) == [
        (2, [], [], "a b"),
        (0, [], [], None),
    ]
