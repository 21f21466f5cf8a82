from __future__ import annotations

import random
import re
from collections import defaultdict

from pedalcover.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    min_doc_id,
    collect_in_input_order,
)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def assert_equals_brute_force(spark, rows, block_chars):
    results = collect_in_input_order(
        mark_exact_duplicates(make_documents_df(spark, rows), block_chars=block_chars),
        *RESULT_COLUMNS,
    )
    groups = defaultdict(list)
    for (doc_id, text), result in zip(rows, results, strict=True):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append((doc_id, result))
    for members in groups.values():
        keep_id = min_doc_id(doc_id for doc_id, _ in members)
        assert {(result.keep_id, result.group_size) for _, result in members} == {
            (keep_id, len(members))
        }
        assert [doc_id for doc_id, result in members if result.kept] == [keep_id]


def test_dedup_matches_brute_force_on_skewed_reordered_blocks_and_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(3)
    blocks = ["a" * 16, "b" * 16, "\U0001f6b2" * 16, "a", " ", "\t\n"]
    rows = [(n, "".join(rng.choices(blocks, k=rng.randrange(6)))) for n in range(400)]
    rows += [(n, "one text that a third of all rows hold") for n in range(400, 600)]
    assert_equals_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, block_chars=16)


def test_compares_long_texts_in_full_with_one_shuffle_and_no_python_udfs(
    spark, configure, written_plans
):
    configure("spark.sql.shuffle.partitions", 2)
    text = "".join(f"{n} " for n in range(300_000))
    rows = [(1, text + "x"), (2, text + "y"), (3, text.replace(" ", "\r\n") + "x")]
    rows += [(n, str(n)) for n in range(4, 40)]
    assert_equals_brute_force(spark, rows, block_chars=1_000_000)
    assert (
        len(re.findall(r"\bExchange hashpartitioning\(symbol", written_plans[0])) == 1
    )
    assert not re.search("Python|Arrow|Pandas", "".join(written_plans))


def test_no_shuffle_after_joining_dedup_results_to_documents(spark, no_broadcast):
    deduplicated_df = mark_exact_duplicates(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).where("kept")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_in_input_order(
            mark_exact_duplicates(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
