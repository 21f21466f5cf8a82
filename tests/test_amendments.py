"""Tests for reading the amended crash history. All crash reports are synthetic."""

from __future__ import annotations

import pytest

from pedalcover.jobs.amendments import (
    read_current_crashes,
    merge_amendments,
    store_crash_history,
)
from pedalcover.operators.bloom import FILTER_LIMIT_SETTING
from tests.building import make_crash, make_df
from tests.comparing import assert_same_rows
from tests.metering import metered


def apply_amendment_batches(spark, output_dir, stored_ids, *batches):
    """Seed the history, merge batches of (collision_id, amendment_id, withdrawn) and return the current ID pairs."""
    store_crash_history(
        make_df(
            spark,
            "crashes",
            [
                {**make_crash(), "collision_id": collision_id}
                for collision_id in stored_ids
            ],
        ),
        str(output_dir),
    )
    for batch in batches:
        rows = [
            {
                **make_crash(),
                "collision_id": collision_id,
                "amendment_id": amendment_id,
                "withdrawn": withdrawn,
            }
            for collision_id, amendment_id, withdrawn in batch
        ]
        merge_amendments(make_df(spark, "crash_amendments", rows), str(output_dir))
    return read_current_crashes(spark, str(output_dir)).select(
        "collision_id", "amendment_id"
    )


def test_rows_without_an_amendment_are_not_shuffled(spark, tmp_path, either_join):
    current_df = apply_amendment_batches(
        spark,
        tmp_path,
        range(500),
        [(0, 1, False), (1, 2, True)],
        [(0, 3, None), (900, 4, False)],
    )
    with metered(spark) as metrics:
        assert_same_rows(
            current_df, [(0, 3), (900, 4), *((n, None) for n in range(2, 500))]
        )
    assert metrics.rows_shuffled < 50


def test_saturated_bloom_filter_does_not_drop_collisions(
    spark, tmp_path, no_broadcast, configure
):
    configure(FILTER_LIMIT_SETTING, 80)
    current_df = apply_amendment_batches(
        spark, tmp_path, range(600), [(n, n, True) for n in range(500)]
    )
    assert_same_rows(current_df, [(n, None) for n in range(500, 600)])


@pytest.mark.parametrize(
    ("stored_ids", "batch", "expected"),
    [
        ([1, 1, 2, 2], [(2, 7, False)] * 2, [(1, None), (2, 7)]),
        ([1, None], [(None, 7, False)], [(1, None), (None, 7)]),
        ([1], [(None, 7, False), (None, 8, False)], [(1, None), (None, 8)]),
        ([], [(1, 7, None)], [(1, 7)]),
        ([1, 1], [], [(1, None)] * 2),
    ],
)
def test_handles_duplicate_ids_null_ids_and_empty_tables(
    spark, tmp_path, stored_ids, batch, expected
):
    assert_same_rows(
        apply_amendment_batches(spark, tmp_path, stored_ids, batch), expected
    )
