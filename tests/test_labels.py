"""Tests for proximity labels with crash data scaled 100x, within the trips' year or across other years."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalcover.operators.bloom import FILTER_LIMIT_SETTING
from pedalcover.operators.joins import BROADCAST_LIMIT_SETTING
from pedalcover.operators.labels import with_nearby_crashes
from pedalcover.operators.staging import materialize, get_table_size, stage_table
from pedalcover.operators.trips import with_parsed_times
from pedalcover.plans.study import Study
from tests.metering import metered

ENDPOINT_COLUMNS = [
    ("start_lat", "start_lng", "started_at"),
    ("end_lat", "end_lng", "ended_at"),
]

# Timestamp expressions for the synthetic copies of each crash. The trip data ends in early 2026.
COPY_TIMESTAMP_EXPRS = {
    "other years": "crash_dt + make_ym_interval(IF(copy = 0, 0, copy + 1))",
    "same year": "crash_dt + make_dt_interval(pmod(dayofyear(crash_dt) + 3 * copy, 365) - dayofyear(crash_dt))",
}


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def trips(study):
    parsed_df = with_parsed_times(study.trips, "started_at", "ended_at")
    return stage_table(parsed_df.withColumn("row_no", F.monotonically_increasing_id()))


@pytest.fixture(scope="module")
def crashes(study):
    original_df = materialize(
        study.bike_crashes.select("latitude", "longitude", "crash_dt")
    )
    copies_df = original_df.withColumn("copy", F.expr("explode(sequence(0, 99))"))
    scaled_dfs = {
        name: materialize(copies_df.withColumn("crash_dt", F.expr(expr)))
        for name, expr in COPY_TIMESTAMP_EXPRS.items()
    }
    return {"given": original_df, **scaled_dfs}


@pytest.fixture
def staged(monkeypatch, trips):
    """Capture the DataFrames checkpointed during the test."""
    checkpointed_dfs = []
    original_checkpoint = type(trips).checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(trips), "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def reference_crash_counts(trips, crashes):
    """Count crashes within 250 m and 30 minutes of either trip endpoint by brute force, using chord distance."""

    def to_cartesian(lat, lng):
        lat, lng = np.radians(lat), np.radians(lng)
        return 6371000 * np.stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1
        )

    table = crashes.orderBy("crash_dt").toArrow()
    counts = {}
    crash_points = to_cartesian(
        table["latitude"].to_numpy(), table["longitude"].to_numpy()
    )
    crash_times = table["crash_dt"].to_numpy()
    window = np.timedelta64(30, "m")
    max_chord = 2 * 6371000 * np.sin(250 / 2 / 6371000)
    for trip in trips.collect():
        nearby_indices = set()
        for lat, lng, timestamp in (
            [trip[name] for name in endpoint] for endpoint in ENDPOINT_COLUMNS
        ):
            if None not in (lat, lng, timestamp):
                start = np.searchsorted(crash_times, np.datetime64(timestamp) - window)
                stop = np.searchsorted(
                    crash_times, np.datetime64(timestamp) + window, "right"
                )
                distances = np.linalg.norm(
                    crash_points[start:stop] - to_cartesian(lat, lng), axis=1
                )
                nearby_indices.update(start + np.flatnonzero(distances <= max_chord))
        counts[trip.row_no] = len(nearby_indices)
    return counts


def collect_crash_counts(labelled_df):
    return dict(labelled_df.select("row_no", "crashes_near").collect())


@pytest.mark.parametrize("growth", COPY_TIMESTAMP_EXPRS)
def test_labels_match_brute_force_for_both_join_strategies(
    trips, crashes, growth, either_join
):
    expected = reference_crash_counts(trips, crashes[growth])
    assert collect_crash_counts(with_nearby_crashes(trips, crashes[growth])) == expected
    assert (expected == reference_crash_counts(trips, crashes["given"])) == (
        growth == "other years"
    )


@pytest.mark.parametrize(
    "bytes_per_crash",
    [800, 400, 200],
    ids=["fine cells", "wider cells", "widest cells"],
)
def test_trips_are_not_shuffled_when_crashes_fit_broadcast_limit(
    trips, crashes, configure, staged, capsys, bytes_per_crash
):
    scaled_crashes = crashes["same year"]
    configure(
        BROADCAST_LIMIT_SETTING, bytes_per_crash * get_table_size(scaled_crashes).rows
    )
    rows_shuffled = []
    for trips_df in (trips.union(trips), trips):
        with metered(trips.sparkSession) as metrics:
            labelled_df = with_nearby_crashes(trips_df, scaled_crashes)
            actual = collect_crash_counts(labelled_df)
        rows_shuffled.append(metrics.rows_shuffled)
    assert actual == reference_crash_counts(trips, scaled_crashes)
    assert rows_shuffled[0] == rows_shuffled[1] and not any(
        "started_at" in df.columns for df in staged
    )
    labelled_df.explain()
    assert len(re.findall("FileScan", capsys.readouterr().out)) == 1


def test_false_positives_do_not_grow_with_crash_count(
    trips, crashes, no_broadcast, staged
):
    candidate_counts = {}
    tolerance = get_table_size(trips).rows / 500
    for growth, crashes_df in crashes.items():
        staged.clear()
        matched_count = (
            with_nearby_crashes(trips, crashes_df).filter("crashes_near > 0").count()
        )
        (endpoint_row_count,) = (
            df.count()
            for df in staged
            if set(df.columns) == {*ENDPOINT_COLUMNS[0], *ENDPOINT_COLUMNS[1]}
        )
        (full_row_count,) = (df.count() for df in staged if "ride_id" in df.columns)
        assert (
            matched_count <= full_row_count <= matched_count + tolerance
            and endpoint_row_count <= 4 * matched_count + tolerance
        )
        candidate_counts[growth] = endpoint_row_count
    assert candidate_counts["other years"] <= candidate_counts["given"] + tolerance


@pytest.mark.parametrize(
    ("bytes_per_crash", "most_let_through"), [(30, 0.03), (13, 0.07), (7, 0.15)]
)
def test_bloom_filter_too_small_for_fine_cells_still_prunes_trips(
    trips, crashes, no_broadcast, configure, staged, bytes_per_crash, most_let_through
):
    scaled_crashes = crashes["other years"]
    configure(
        FILTER_LIMIT_SETTING, bytes_per_crash * get_table_size(scaled_crashes).rows
    )
    assert collect_crash_counts(
        with_nearby_crashes(trips, scaled_crashes)
    ) == reference_crash_counts(trips, scaled_crashes)
    (candidate_count,) = (
        df.count()
        for df in staged
        if set(df.columns) == {*ENDPOINT_COLUMNS[0], *ENDPOINT_COLUMNS[1]}
    )
    assert candidate_count < most_let_through * get_table_size(trips).rows


def test_saturated_bloom_filter_does_not_change_labels(
    trips, crashes, no_broadcast, configure
):
    configure(FILTER_LIMIT_SETTING, 0)
    assert collect_crash_counts(
        with_nearby_crashes(trips, crashes["given"])
    ) == reference_crash_counts(trips, crashes["given"])


def test_only_if_predicate_applies_to_each_crash(trips, crashes, either_join):
    scaled_crashes = crashes["same year"]
    condition = "month(crash_dt) < 4 OR minute(crash_dt) = 0"
    assert collect_crash_counts(
        with_nearby_crashes(trips, scaled_crashes, only_if=condition)
    ) == reference_crash_counts(trips, scaled_crashes.filter(condition))
