from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcover.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from pedalcover.llm.kernels.skip_list import SkipList
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
    random_text,
)

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "fim_text")
UNIT_PATTERNS = {
    "word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "char": r"(?s).",
}


def reference_fim_transform(doc_id, text, unit):
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 40:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.lists(st.integers(0, 9), max_size=600), st.integers(0, 99))
def test_skip_list_offsets_match_prefix_sums(widths, seed):
    offsets = SkipList(np.array(widths, np.int64), seed).chars_before(
        np.arange(len(widths) + 1)
    )
    assert offsets.tolist() == [0, *accumulate(widths)]


def test_skip_list_levels_span_full_list_and_upper_levels_are_sparse():
    levels = SkipList(np.full(100_000, 3)).lanes
    assert {(level.units.sum(), level.chars.sum()) for level in levels} == {
        (100_001, 300_000)
    }
    assert 4 < len(levels) < 12 and len(levels[3].units) < 400


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_fim_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(36)
    fragments = [
        *" \n\r\t\xa0\x00é\U0001f6b2<>PSM",
        "word",
        "e\u0301",
        "  ",
        "<P",
        "M>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    rows = [
        *enumerate(
            [*texts, "has <M> in it", random_text(rng, 300_000), "\U0001f6b2" * 600_000]
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    transformed_df = fill_in_middle(
        make_documents_df(spark, rows), 90, 40, unit, seed=7
    )
    restored_df = transformed_df.withColumn(
        "restored", restore_text(F.col("fim_text"), F.col("form"))
    )
    actual = collect_in_input_order(restored_df, *RESULT_COLUMNS, "restored")
    assert actual == [
        (*reference_fim_transform(doc_id, text or "", unit), text or "")
        for doc_id, text in rows
    ]
    assert min(Counter(row.form for row in actual).values()) > 50 and any(
        row.middle_chars == 0 for row in actual
    )


def test_handles_custom_sentinels_and_output_column_name_collision(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    # The last byte is intentionally invalid UTF-8.
    docs_df = spark.range(40).selectExpr(
        "string(id) AS name", "concat('a <P> b c', string(x'ff')) AS form"
    )
    transformed_df = fill_in_middle(
        docs_df, 100, sentinels=sentinels, id_column="name", text_column="form"
    )
    restored_text = restore_text(F.col("fim_text"), F.col("form"), sentinels)
    assert set(
        transformed_df.select(
            F.col("fim_text").contains("<|mid|>"), restored_text
        ).collect()
    ) == {(True, "a <P> b c\ufffd")}


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")]
)
def test_rejects_overlapping_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*markers)


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_in_input_order(
            fill_in_middle(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
    assert collect_in_input_order(
        fill_in_middle(make_documents_df(spark, [(1, None)])), *RESULT_COLUMNS
    ) == [(0, "plain", None, None, "")]
