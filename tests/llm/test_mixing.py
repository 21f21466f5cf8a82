from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pedalcover.llm.mixing import (
    cyclic_weights,
    letter_ratio,
    expand_mix_plan,
    plan_mix,
)
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
    random_text,
    split_words,
)

RESULT_COLUMNS = ("size", "source_size", "target", "copies")
SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget_ratio, max_epochs):
    capped = set()
    while True:
        budget = budget_ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def test_sources_meet_targets_with_full_epochs_and_one_partial_epoch(spark):
    rng = random.Random(9)
    sources = ["hot"] * 12 + [
        "Z",
        "é",
        "\U0001f6b2",
        "\uffff",
        "\uffff",
        None,
        None,
        None,
    ]
    rows = [
        (n, random_text(rng, rng.randrange(1, 80)), rng.choice(sources))
        for n in range(900)
    ]
    rows += [
        (900, random_text(rng, 20_000), "long"),
        (901, None, "blank"),
        *((*row, "hot") for row in EDGE_CASE_DOCUMENTS),
    ]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    plan_df = plan_mix(
        docs_df,
        cyclic_weights(docs_df, (5, 2, 1)),
        1.5,
        2,
        quality=letter_ratio(F.col("text")),
    )
    results = collect_in_input_order(plan_df, *RESULT_COLUMNS)
    results_by_source = defaultdict(list)
    for (_, text, source), result in zip(rows, results, strict=True):
        assert result.size == len(split_words(text))
        results_by_source[source].append(result)

    sizes = {
        source: sum(result.size for result in group)
        for source, group in results_by_source.items()
    }
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], (5, 2, 1) * 3))
    targets = reference_targets(sizes, weights, 1.5, 2)
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] > 0 for source in sizes)
        < len(sizes) - 1
    )
    for source, group in results_by_source.items():
        target, epochs = targets[source], targets[source] // max(sizes[source], 1)
        assert all(
            result[1:3] == (sizes[source], pytest.approx(target)) for result in group
        )
        assert {result.copies for result in group} <= {epochs, min(epochs + 1, 2)}
        sampled_size = sum(result.size * result.copies for result in group)
        assert abs(sampled_size - target) <= max(result.size for result in group) / 2
    expected_rows = [
        (row_no, epoch)
        for row_no, result in enumerate(results)
        for epoch in range(result.copies)
    ]
    assert (
        sorted(expand_mix_plan(plan_df).select("row_no", "epoch").collect())
        == expected_rows
    )


def test_sampled_documents_match_sort_and_prefix_sum_reference(spark):
    rng = random.Random(29)
    rows = [
        (n, random_text(rng, rng.randrange(1, 40)), rng.choice("aab"))
        for n in range(600)
    ]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    weights = {"a": 1.0, "b": 0.8}
    plan_df = plan_mix(
        docs_df,
        make_df(spark, WEIGHT_SCHEMA, weights.items()),
        1.1,
        2,
        quality=F.expr("doc_id % 3"),
        seed=5,
    )
    content_hash = F.xxhash64("source", F.lit(False), "text", F.lit(False))
    hashes = {
        n: rest
        for n, *rest in docs_df.select(
            "doc_id", content_hash, F.xxhash64(F.lit(5), "doc_id", content_hash)
        ).collect()
    }

    def sampling_key(n):
        uniform = (hashes[n][1] % 2**64 // 2**12 + 0.5) / 2**52
        return -math.log(uniform) / (n % 3) if n % 3 else math.inf, hashes[n][0], n

    sizes = {
        source: {
            n: len(text.split()) for n, text, doc_source in rows if doc_source == source
        }
        for source in weights
    }
    targets = reference_targets(
        {s: sum(sizes[s].values()) for s in sizes}, weights, 1.1, 2
    )
    expected_copies = {}
    for source, doc_sizes in sizes.items():
        epochs, remaining = divmod(targets[source], sum(doc_sizes.values()))
        for n in sorted(doc_sizes, key=sampling_key):
            expected_copies[n], remaining = (
                epochs + (doc_sizes[n] / 2 < remaining),
                remaining - doc_sizes[n],
            )
    assert [
        result.copies for result in collect_in_input_order(plan_df, *RESULT_COLUMNS)
    ] == [expected_copies[n] for n in range(600)]
    assert set(expected_copies.values()) == {0, 1, 2}


def test_sampling_is_quality_weighted_and_independent_of_partitioning(
    spark, no_broadcast
):
    rows = [(n, "one word each", "web") for n in range(6000)] + [(-1, "", "unweighted")]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    weights_df = make_df(spark, WEIGHT_SCHEMA, [("web", 1.0), ("absent", 9.0)])
    quality = F.expr("array(1D, 4D, NULL, 1D, 4D, double('nan'))[pmod(row_no, 6)]")
    plans = [
        collect_in_input_order(
            plan_mix(df, weights_df, 0.1, quality=quality), *RESULT_COLUMNS
        )
        for df in (docs_df, docs_df.coalesce(1))
    ]
    assert plans[0] == plans[1]
    n_low_quality, n_high_quality, n_unscored = (
        sum(result.copies for result in plans[0][offset::3]) for offset in range(3)
    )
    assert (n_low_quality + n_high_quality, n_unscored) == (600, 0)
    assert 1 - n_high_quality / 2000 == pytest.approx(
        (1 - n_low_quality / 2000) ** 4, abs=0.06
    )


def test_empty_input_returns_empty_result(spark):
    docs_df = make_documents_df(spark, [], SCHEMA)
    assert (
        collect_in_input_order(
            plan_mix(docs_df, cyclic_weights(docs_df, (1,))), *RESULT_COLUMNS
        )
        == []
    )
