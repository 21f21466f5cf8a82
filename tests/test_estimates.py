"""Tests comparing histograms, kernel density estimates and sketches with exact computations."""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pytest

from pedalcover.operators.distributions import histogram, kernel_density
from pedalcover.plans import pricing, trips
from pedalcover.reports.trips import estimate_distinct_counts
from tests.building import make_df, read_table_rows, make_trip
from tests.comparing import assert_same_rows, run_sql


def group_rows(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_matches_exact_kde(curves_df, samples):
    """Assert that each curve uses the expected grid and matches the exact KDE to within 0.1% of its peak."""
    points_by_group = group_rows((*row[:-3], row[-3:]) for row in curves_df.collect())
    assert set(points_by_group) == {
        key for key, values in samples.items() if len(set(values)) > 1
    }
    for key, points in points_by_group.items():
        values = np.array(samples[key])
        indices, x, density = map(np.array, zip(*sorted(points), strict=True))
        span = np.ptp(values)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        unique_values, weights = np.unique(values, return_counts=True)
        kernels = np.exp(-(((x[:, None] - unique_values) / bandwidth) ** 2) / 2)
        exact_density = (
            kernels @ weights / (len(values) * bandwidth * np.sqrt(2 * np.pi))
        )
        assert indices.tolist() == list(range(1000))
        assert x == pytest.approx(
            np.linspace(values.min() - span / 2, values.max() + span / 2, 1000)
        )
        assert density.min() >= 0
        assert np.abs(density - exact_density).max() <= 0.001 * exact_density.max()


def test_density_of_smooth_spiky_and_degenerate_groups(spark):
    rng = np.random.default_rng(5)
    samples = {
        ("four",): [1.0, 2.0, 3.0, 10.0],
        ("smooth",): rng.lognormal(2, 1, 5000).tolist(),
        ("outlier",): [*rng.normal(0, 1e-3, 20_000).round(4).tolist(), 500.0],
        (None,): [1e9, 1e9 + 1, 1e9 + 1],
        ("constant",): [3.0, 3.0],
    }
    rows = [(*key, value) for key, values in samples.items() for value in values] + [
        ("four", None)
    ]
    assert_matches_exact_kde(
        kernel_density(make_df(spark, "key string, v double", rows), ["key"], "v"),
        samples,
    )


def test_duration_density(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rider_type_filter = "member_casual IN ('casual', 'member')"
    clean_trips = run_sql("explore_trips", data_dir).filter(rider_type_filter)
    priced_trips = run_sql("station_trips", data_dir).filter(
        f"{rider_type_filter} AND duration_min BETWEEN 0 AND 60"
    )
    samples = [
        *clean_trips.select("'clean', member_casual, duration_min").fetchall(),
        *priced_trips.select("'priced', member_casual, duration_min").fetchall(),
    ]
    assert_matches_exact_kde(
        trips.duration_density(spark, data_dir), group_rows(samples)
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (pricing.trip_risk_density, "trip_risk_score"),
        (pricing.premium_density, "premium_usd"),
    ],
)
def test_densities_of_priced_trips(spark, data_root, query, column):
    data_dir = str(data_root / "sf0.01")
    priced_trips = run_sql("priced_trips", data_dir).filter(
        "member_casual IN ('casual', 'member')"
    )
    assert_matches_exact_kde(
        query(spark, data_dir),
        group_rows(priced_trips.select(f"member_casual, {column}").fetchall()),
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [1.0, 2.0, 3.0, 10.0, None],
            [(1, 1.0, 4.0, 3), (2, 4.0, 7.0, 0), (3, 7.0, 10.0, 1)],
        ),
        ([0.0, 0.1, 0.3], [(1, 0.0, 0.1, 1), (2, 0.1, 0.2, 1), (3, 0.2, 0.3, 1)]),
        (
            [2.0, 2.0],
            [(1, 1.5, 11 / 6, 0), (2, 11 / 6, 13 / 6, 2), (3, 13 / 6, 2.5, 0)],
        ),
    ],
)
def test_histogram(spark, values, expected):
    assert_same_rows(
        histogram(make_df(spark, "v double", [(v,) for v in values]), "v", bins=3),
        expected,
    )


def test_approx_quartiles_are_observed_durations_within_rank_tolerance(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    samples = group_rows(
        run_sql("explore_trips", data_dir)
        .select("month, member_casual, duration_min")
        .fetchall()
    )
    actual_rows = trips.approx_duration_quartiles(spark, data_dir).collect()
    assert len(actual_rows) == len(samples)
    for row in actual_rows:
        durations = sorted(samples[row.month, row.member_casual])
        assert row.trip_count == len(durations)
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = range(
                bisect.bisect_left(durations, estimate) + 1,
                bisect.bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.005 * len(durations) + 1
                for rank in ranks
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    rides = read_table_rows(data_root / "sf0.1", "trips")
    rides_by_file = group_rows(
        (source_file, ride)
        for ride in rides
        for source_file in (ride["source_file"], None)
    )
    actual_rows = trips.approx_monthly_distincts(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert len(actual_rows) == len(rides_by_file)
    distinct_keys = (
        ["ride_id"],
        ["start_station_id"],
        ["start_station_id", "end_station_id"],
    )
    for source_file, row_count, *estimates in actual_rows:
        assert row_count == len(rides_by_file[source_file,])
        for columns, estimate in zip(distinct_keys, estimates, strict=True):
            distinct_values = {
                tuple(ride[column] for column in columns)
                for ride in rides_by_file[source_file,]
            }
            assert estimate == pytest.approx(
                sum(None not in value for value in distinct_values), rel=0.05, abs=2
            )


def test_distinct_counts_include_empty_strings_and_avoid_composite_key_collisions(
    spark,
):
    rides = [
        make_trip("AB", "C", ride_id=""),
        make_trip("A", "BC", ride_id=None),
        make_trip("A", end_station_id=None, ride_id=""),
    ]
    actual_df = estimate_distinct_counts(make_df(spark, "trips", rides))
    assert_same_rows(
        actual_df,
        [(source_file, 3, 1, 2, 2) for source_file in ("202506-tripdata.zip", None)],
    )
    assert_same_rows(
        estimate_distinct_counts(make_df(spark, "trips", [])), [(None, 0, 0, 0, 0)]
    )
