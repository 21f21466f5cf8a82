from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from pedalcover.llm import hamming
from pedalcover.llm.simhash import mark_near_duplicates
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    min_doc_id,
    collect_in_input_order,
    random_text,
)

RESULT_COLUMNS = ("fingerprint", "component_id", "kept")


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (2000, random_text(rng, 70_000)),
        (2001, "One"),
        (2002, "ONE"),
        (2003, "two words"),
    ]
    for cluster in range(6):
        words = random_text(rng, 300).split()
        for member in range(10):
            words[rng.randrange(300)] = "changed"
            rows.append((100 * cluster - member, " ".join(words)))
    marked = collect_in_input_order(
        mark_near_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    )

    fingerprints = [reference_simhash(text) for _, text in rows]
    assert [actual.fingerprint % 2**64 for actual in marked] == fingerprints
    component_ids = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    groups = defaultdict(list)
    assert len(set(component_ids.values())) < len(set(fingerprints)) - 20
    for (doc_id, _), actual, fingerprint in zip(rows, marked, fingerprints):
        groups[component_ids[fingerprint]].append((doc_id, actual))
    for members in groups.values():
        canonical_id = min_doc_id(doc_id for doc_id, _ in members)
        assert {actual.component_id for _, actual in members} == {canonical_id}
        assert [doc_id for doc_id, actual in members if actual.kept] == [canonical_id]


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 2), (7, 4), (0, None)]
)
def test_spanning_edges_match_all_pairs_components_with_fewer_edges(
    spark, distance, partitions
):
    rng = random.Random(5)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    cluster_center = rng.getrandbits(64)
    fingerprints = {
        0,
        *(flip_random_bits(cluster_center, rng.randrange(5)) for _ in range(300)),
    }
    for _ in range(200):
        outlier = rng.getrandbits(64)
        fingerprints |= {
            outlier,
            flip_random_bits(outlier, distance),
            flip_random_bits(outlier, distance + 1),
        }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = hamming.find_spanning_edges(df, distance, partitions, 64).collect()
    expected = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )
    assert len(edges) <= 0.7 * len(expected)


def test_threshold_allocation_minimizes_cost_without_missing_edges():
    costs = np.random.default_rng(6).random((3, 6, 50)).cumsum(axis=1)
    actual = hamming.allocate_thresholds(costs) + 1
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query in range(50):
        assert tuple(actual[:, query]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )


def test_correlated_bits_share_a_partition():
    signs = np.tile(np.random.default_rng(7).choice([-1, 1], (500, 4)), 16)
    groups = hamming.group_correlated_bits(signs.T @ signs, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_larger_tables_use_fewer_bit_partitions():
    assert [
        hamming.choose_partition_count(n_rows, 4) for n_rows in (10**4, 10**8, 10**11)
    ] == [5, 3, 2]


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_in_input_order(
            mark_near_duplicates(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
