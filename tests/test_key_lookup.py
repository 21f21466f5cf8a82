from __future__ import annotations

import random

import pytest

from pedalcover.operators.joins import semi_join_on_key
from pedalcover.operators.staging import materialize
from pedalcover.streaming.running import get_bike_collision_ids
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.metering import metered

INT64_BOUNDS = [-(2**63), 2**63 - 1]


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [7, 7, None],
        [*INT64_BOUNDS, -1, 0],
        random.Random(40).sample(range(-3000, 3000), 500),
    ],
    ids=["none", "null", "repeated", "extreme", "scattered"],
)
def test_key_lookup_matches_semi_join(spark, either_join, wanted):
    rows = [
        (key, f"row {key}") for key in [*range(-2000, 2000), 7, None, *INT64_BOUNDS]
    ]
    df = make_df(spark, "id bigint, value string", rows)
    keys_df = make_df(spark, "id bigint", [(key,) for key in wanted])
    expected = [row for row in rows if row[0] is not None and row[0] in wanted]
    assert_same_rows(materialize(semi_join_on_key(df, keys_df, "id")), expected)


def test_late_report_does_not_trigger_full_vehicle_scan(spark, tmp_path, either_join):
    path = str(tmp_path / "vehicles")
    num_files = 40
    num_vehicles = 400_000
    ids_df = spark.range(num_vehicles, numPartitions=num_files)
    ids_df.selectExpr(
        "id AS collision_id", "IF(id % 2 = 0, 'Bike', 'Sedan') AS vehicle_type"
    ).write.parquet(path)
    reported_ids = [2, *range(num_vehicles - 50, num_vehicles)]
    reports_df = make_df(
        spark, "collision_id bigint", [(collision_id,) for collision_id in reported_ids]
    )
    with metered(spark) as metrics:
        actual = get_bike_collision_ids(reports_df, lambda: spark.read.parquet(path))
        assert_same_rows(
            actual,
            [(collision_id,) for collision_id in reported_ids if collision_id % 2 == 0],
        )
    assert max(metrics.rows_read_by_stage) <= 2 * num_vehicles / num_files
    assert metrics.rows_shuffled < 10 * len(reported_ids)
