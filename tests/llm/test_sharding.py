from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalcover.llm.sharding import (
    CommunicationMatrix,
    shuffle_into_shards,
    write_shards,
)
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
)


def build_transfer_matrix(send_counts, receive_counts, seed):
    matrix = CommunicationMatrix(np.array(send_counts), np.array(receive_counts), seed)
    return np.array([matrix.line(sender) for sender in range(len(send_counts))])


def all_slots(n_rows, n_shards):
    return sorted((row % n_shards, row // n_shards) for row in range(n_rows))


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_rows_form_matrix_with_exact_marginals(scale):
    send_counts = [scale * n for n in (5, 0, 1, 30, 4)]
    receive_counts = [scale * n for n in (10, 10, 0, 20)]
    matrix = build_transfer_matrix(send_counts, receive_counts, seed=-3)
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        send_counts,
        receive_counts,
    )
    assert matrix.min() >= 0


def test_matrix_follows_hypergeometric_distribution():
    observed = Counter(
        build_transfer_matrix([2, 3, 4], [4, 5], seed)[1, 0] for seed in range(3000)
    )
    for count in range(4):
        probability = math.comb(4, count) * math.comb(5, 3 - count) / math.comb(9, 3)
        assert observed[count] / 3000 == pytest.approx(probability, abs=0.025)


@pytest.mark.parametrize("shards", [3, 40])
def test_edge_case_rows_get_unique_slots(spark, shards):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "long " * 500_000)]
    sharded = shuffle_into_shards(make_documents_df(spark, rows), shards)
    assert sorted(collect_in_input_order(sharded, "shard", "slot")) == all_slots(
        len(rows), shards
    )
    assert Counter(map(tuple, sharded.select("doc_id", "text").collect())) == Counter(
        rows
    )


def test_shard_assignments_match_reference_shuffle_with_same_matrix(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    n_senders, n_shards, rows_per_sender = 3, 9, 100
    row_ids = [
        sender << 33 | row
        for sender in range(n_senders)
        for row in range(rows_per_sender)
    ]
    sort_keys = [
        F.xxhash64(F.lit(f"{step} 4"), "place") for step in ("sender", "receiver")
    ]
    row_ids_df = make_df(spark, "place bigint", zip(row_ids))
    sender_keys, receiver_keys = (
        dict(row_ids_df.select("place", key).collect()) for key in sort_keys
    )

    shard_buffers = [[] for _ in range(n_shards)]
    shard_sizes = [
        len(range(shard, n_senders * rows_per_sender, n_shards))
        for shard in range(n_shards)
    ]
    for sender, transfer_counts in enumerate(
        build_transfer_matrix([rows_per_sender] * n_senders, shard_sizes, seed=4)
    ):
        sender_rows = range(sender * rows_per_sender, (sender + 1) * rows_per_sender)
        permuted = sorted(sender_rows, key=lambda row: sender_keys[row_ids[row]])
        for rank, row, shard in zip(
            sender_rows,
            permuted,
            np.repeat(range(n_shards), transfer_counts),
            strict=True,
        ):
            shard_buffers[shard].append((receiver_keys[row_ids[rank]], row))
    expected = [
        (row, n, slot)
        for n, buffer in enumerate(shard_buffers)
        for slot, (_, row) in enumerate(sorted(buffer))
    ]
    df = spark.range(n_senders * rows_per_sender, numPartitions=n_senders)
    assert sorted(shuffle_into_shards(df, n_shards, seed=4).collect()) == sorted(
        expected
    )


def test_order_is_random_reproducible_and_preserved_on_write(spark, tmp_path):
    df = spark.range(20_003, numPartitions=5)
    sharded = shuffle_into_shards(df, 7)
    write_shards(sharded, str(tmp_path / "shards"))
    assignments = sorted(
        spark.read.parquet(str(tmp_path / "shards"))
        .select("id", "shard", "slot")
        .collect()
    )
    assert sorted(row[1:] for row in assignments) == all_slots(20_003, 7)
    assert assignments == sorted(shuffle_into_shards(df, 7).collect())
    assert assignments != sorted(shuffle_into_shards(df, 7, seed=1).collect())

    ids, shard, slot = np.array(assignments).T
    shuffled_ids = ids[np.lexsort([slot, shard])]
    for x, y in [
        (ids, shard),
        (ids, slot),
        (shuffled_ids[:-1], shuffled_ids[1:]),
        (shard[:-1], shard[1:]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_in_input_order(
            shuffle_into_shards(make_documents_df(spark, []), 4), "shard", "slot"
        )
        == []
    )
