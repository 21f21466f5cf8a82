"""Tests for the walk-forward backtest on the sample tables, against a SQL model fitted on prior months."""

from __future__ import annotations

import math
from statistics import fmean

from pedalcover.plans.pricing import walk_forward_backtest
from pedalcover.sources.schemas import TRIP_COLUMNS
from tests.building import add_file, make_bike_crash, read_table_rows, make_trip
from tests.comparing import assert_same_rows, run_sql
from tests.metering import metered


def test_backtest_month_matches_model_fitted_on_prior_months(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"

    def fetch_rows(source_dir, query_name, columns, condition="true"):
        return (
            run_sql(query_name, str(source_dir))
            .filter(condition)
            .select(columns)
            .fetchall()
        )

    raw_trip_columns = ", ".join(
        f"{name}::VARCHAR" if name.endswith("_at") else name
        for name in (*TRIP_COLUMNS, "source_file")
    )
    add_file(
        tmp_path,
        "trips",
        fetch_rows(
            data_dir, "parsed_trips", raw_trip_columns, "started_at < '2025-08-01'"
        ),
    )
    training_crash_ids = fetch_rows(
        data_dir, "preprocess_crashes", "collision_id", "crash_dt < '2025-08-01'"
    )
    training_crashes = [
        row
        for row in read_table_rows(data_dir, "crashes")
        if (row["collision_id"],) in training_crash_ids
    ]
    add_file(tmp_path, "crashes", training_crashes)
    add_file(tmp_path, "crash_vehicles", read_table_rows(data_dir, "crash_vehicles"))
    add_file(tmp_path, "crash_amendments", [])
    station_scores = dict(
        fetch_rows(tmp_path, "score_stations", "station_id, risk_score")
    )
    temporal_multipliers = dict(
        fetch_rows(
            tmp_path,
            "temporal_multipliers",
            "(hour_of_day, day_of_week), temporal_multiplier",
        )
    )
    rider_multipliers = dict(
        fetch_rows(
            tmp_path,
            "rider_multipliers",
            "member_casual, coalesce(rider_multiplier, 1)",
        )
    )
    ((risk_lower_bound, risk_span),) = fetch_rows(
        tmp_path, "raw_risk_range", "lo, span"
    )

    august_filter = "date_trunc('month', started_at) = '2025-08-01'"
    feature_columns = (
        "start_station_id, member_casual, (hour_of_day, day_of_week), has_start"
    )
    rides = fetch_rows(data_dir, "parsed_trips", feature_columns, august_filter)
    risks = [
        station_scores[station_id]
        * temporal_multipliers[time_slot]
        * rider_multipliers[rider_type]
        for station_id, rider_type, time_slot, has_start in rides
        if has_start
        and station_id in station_scores
        and rider_type in rider_multipliers
    ]
    premiums_cents = [
        math.floor(
            min(200, max(50, 50 + 150 * (risk - risk_lower_bound) / risk_span))
            + 0.5
            + 1e-7
        )
        for risk in risks
    ]
    august_df = (
        walk_forward_backtest(spark, str(data_dir))
        .filter("test_month = 8")
        .drop("proximal_trips", "auc")
    )
    assert_same_rows(
        august_df,
        [
            (
                8,
                len(station_scores),
                len(rides),
                len(premiums_cents),
                fmean(premiums_cents) / 100,
            )
        ],
    )


def test_training_trips_are_not_rescanned_for_each_month(spark, tmp_path):
    """Use synthetic rides. D and E have null names and merge into one station; F's name tie-break merges it into A."""
    january = "2025-01-03 16:00:00"
    march = "2025-03-07 16:00:00"
    station_a_name = make_trip("A")["start_station_name"]
    rides = [
        *[make_trip("A", "A", at=january, ride_id="repeated")] * 2000,
        make_trip("B", "B", at="2024-12-06 16:00:00", ride_id=None),
        *(
            make_trip(at=january, start_station_id=station_id, start_station_name=None)
            for station_id in ("D", "E", None)
        ),
        *(
            make_trip(
                at=january, ride_id="tie", start_station_id="F", start_station_name=name
            )
            for name in (station_a_name, "zz")
        ),
        *(make_trip(station_id, station_id, at=march) for station_id in "ABC"),
        make_trip("A", "A", at=march, member_casual=None),
        make_trip(started_at="unreadable"),
    ]
    add_file(tmp_path, "trips", rides)
    add_file(tmp_path, "crashes", [make_bike_crash("A", "01/03/2025")])
    add_file(tmp_path, "crash_vehicles", [])
    with metered(spark) as metrics:
        backtest_df = walk_forward_backtest(spark, str(tmp_path))
    empty_month_stats = (0, 0, None, 0, None)
    expected = [
        (2, 3, *empty_month_stats),
        (3, 3, 4, 2, (2.0 + 0.5) / 2, 0, None),
        *((month, 4, *empty_month_stats) for month in range(4, 13)),
    ]
    assert_same_rows(backtest_df, expected)
    assert sum(row_count >= 2000 for row_count in metrics.rows_read_by_stage) <= 5
