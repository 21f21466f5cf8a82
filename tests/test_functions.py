from __future__ import annotations

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcover.functions import geo, times
from pedalcover.operators import crashes, trips
from tests.building import (
    INF,
    NAN,
    make_bike_crash,
    make_crash,
    make_df,
    great_circle_m,
    make_trip,
)


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def parse_iso_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_parse_trip_time_accepts_only_one_format(spark):
    """Compare with a strict reference parser on strings one or two edits away from a valid timestamp."""

    def generate_edits(text: str, alphabet: str) -> set[str]:
        return {
            text[:position] + char + text[position + delete_count :]
            for position in range(len(text) + 1)
            for char in ["", *alphabet]
            for delete_count in (0, 1)
        }

    valid_timestamps = [
        "2025-03-09 02:30:07",
        "2024-02-29 23:59:59.25",
        "2025-11-02 01:30:00.123456789",
    ]
    candidates = {
        edit
        for text in valid_timestamps
        for edit in generate_edits(text, "069 -:.TZ+\n\t\x00٣é")
    }
    candidates |= {
        second_edit
        for text in valid_timestamps[:2]
        for first_edit in generate_edits(text, "1 -:.")
        for second_edit in generate_edits(first_edit, "1 -:.Z+")
    }
    candidates = sorted(
        {
            *candidates,
            "0000-01-01 00:00:00",
            "0000-00-00 00:00:00",
            "2025-01-01 24:00:00",
            "now",
            "",
        }
    )
    parsed_df = make_df(spark, "text string", [(text,) for text in candidates]).select(
        "text", times.parse_trip_time("text")
    )
    assert dict(parsed_df.collect()) == {
        text: parse_iso_timestamp(text) for text in candidates
    }


def test_durations_are_whole_wall_clock_seconds(spark):
    cases = [
        ("2025-01-01 00:00:00.9", "2025-01-01 00:01:00.1", 59 / 60),
        ("2025-01-01 00:01:00.1", "2025-01-01 00:00:00.9", -59 / 60),
        ("2025-03-09 02:30:00", "2025-03-09 03:10:00", 40),
        ("2025-11-02 00:50:00", "2025-11-02 02:10:00", 80),
        ("n/a", "2025-01-01 00:00:00", None),
    ]
    rides_df = make_df(
        spark,
        "trips",
        [make_trip(started_at=start, ended_at=end) for start, end, _ in cases],
    )
    assert values(trips.with_duration(rides_df), "duration_min") == [
        minutes for *_, minutes in cases
    ]


def test_clean_trips_requires_coordinates_and_duration_of_1_to_180_minutes(spark):
    rides = [
        make_trip(minutes=seconds / 60, ride_id=str(seconds))
        for seconds in (59.999, 60, 10800.999, 10801)
    ]
    rides += [
        make_trip(end_lat=NAN),
        make_trip(start_lng=None),
        make_trip(end_lat=0.0, ride_id="zero"),
    ]
    assert values(trips.clean_trips(make_df(spark, "trips", rides)), "ride_id") == [
        "60",
        "10800.999",
        "zero",
    ]


@pytest.mark.parametrize("stored_as", ["string", "timestamp_ntz", "timestamp"])
def test_with_features_accepts_string_and_timestamp_columns(spark, stored_as):
    start_times = ["06:59", "07:00", "09:59", "10:00", "19:59", "20:00"]
    rider_types = ["casual", "Casual", "member", None, "casual ", "casual"]
    rides_df = make_df(
        spark,
        "trips",
        [
            make_trip(at=f"2025-06-08 {t}:00", rider=r)
            for t, r in zip(start_times, rider_types, strict=True)
        ],
    )
    features_df = trips.with_features(
        rides_df.withColumn("started_at", rides_df.started_at.cast(stored_as))
    )
    assert values(features_df, "is_rush_hour") == [0, 1, 1, 0, 1, 0]
    assert values(features_df, "user_type_encoded") == [1, 0, 0, None, 0, 1]
    assert set(
        features_df.select("day_of_week", "month", "duration_min").collect()
    ) == {(7, 6, 10)}


def test_union_monthly_trips_matches_columns_by_name_and_keeps_duplicates(spark):
    month_df = make_df(spark, "trips", [make_trip()])
    union_df = trips.union_monthly_trips(
        [month_df, month_df.select(*reversed(month_df.columns))]
    )
    assert union_df.collect() == 2 * month_df.collect()


def test_crash_timestamp_parsing(spark):
    cases = [
        ("06/06/2025", "0:34", datetime(2025, 6, 6, 0, 34)),
        ("06/06/2025", "08:01", datetime(2025, 6, 6, 8, 1)),
        ("06/06/2025", None, datetime(2025, 6, 6)),
        ("03/09/2025", "2:30", datetime(2025, 3, 9, 2, 30)),
        ("03/09/2025", "23:59", datetime(2025, 3, 9, 23, 59)),
        *(
            ("06/06/2025", time, None)
            for time in ("25:61", "24:00", "12:34:56", "8:1", "8:01\n", "", "7.45")
        ),
        *(
            (day, "8:01", None)
            for day in ("02/30/2025", "13/01/2025", "2025-03-04", "6/6/2025", None)
        ),
    ]
    crashes_df = make_df(
        spark, "crashes", [make_crash("A", day, time) for day, time, _ in cases]
    )
    assert values(crashes.with_crash_timestamp(crashes_df), "crash_dt") == [
        timestamp for *_, timestamp in cases
    ]


def test_only_exploration_keeps_invalid_times_and_bounding_box_is_inclusive(spark):
    latitudes = [40.4, 40.95, 40.951, 0.0, None, NAN]
    crashes_df = make_df(
        spark,
        "crashes",
        [make_crash(time="25:61"), *(make_crash(latitude=lat) for lat in latitudes)],
    )
    empty_bike_ids_df = make_df(spark, "collision_id bigint", [])
    assert values(crashes.clean_crashes(crashes_df, empty_bike_ids_df), "latitude") == [
        40.4,
        40.95,
    ]
    assert values(
        crashes.clean_dated_crashes(crashes_df, empty_bike_ids_df), "hour_of_day"
    ) == [None, 16, 16]


def test_vehicle_narrow_and_broad_bike_flags(spark):
    vehicles = [
        (1, "Bike"),
        (1, "Bike"),
        (2, "MOTORBIKE"),
        (3, "E-Bik"),
        (4, None),
        (99, "Bicycle"),
    ]
    rows = [
        *(make_crash(collision_id=collision_id) for collision_id in (1, 2, 3)),
        make_crash(
            collision_id=4,
            vehicle_type_1=None,
            cyclists_injured=None,
            cyclists_killed=None,
        ),
        make_crash(collision_id=5, vehicle_type_2="bicycle"),
        make_crash(collision_id=6, vehicle_type_1="E-Bik"),
        make_crash(collision_id=7, cyclists_injured=None, cyclists_killed=1),
        make_crash(collision_id=8, vehicle_type_1="hit a\ncyclist"),
    ]
    bike_ids_df = crashes.bike_collision_ids(make_df(spark, "crash_vehicles", vehicles))
    flagged_df = crashes.with_scoring_flags(
        crashes.with_bike_flags(make_df(spark, "crashes", rows), bike_ids_df)
    )
    assert flagged_df.count() == len(rows)
    expected = {
        "has_bike_vehicle": {1, 2},
        "is_bike_narrow": {1, 2, 8},
        "is_bike_crash": {1, 2, 5, 6, 7, 8},
    }
    for flag, expected_ids in expected.items():
        assert dict(flagged_df.select("collision_id", flag).collect()) == {
            n: n in expected_ids for n in range(1, 9)
        }


def test_scoring_flags_work_without_a_vehicle_table(spark):
    crashes_df = make_df(spark, "crashes", [make_bike_crash(), make_crash()])
    assert values(crashes.with_scoring_flags(crashes_df), "is_bike_narrow") == [
        True,
        False,
    ]


def test_web_mercator_projection(spark):
    coordinates = [
        (40.73, -73.99),
        (90.0, 1.0),
        (0.0, 1.0),
        (1.0, NAN),
        (INF, 1.0),
        (None, 1.0),
    ]
    points = crashes.project_to_web_mercator(
        make_df(spark, "latitude double, longitude double", coordinates)
    ).collect()
    assert [point.latitude for point in points] == [40.73, 90.0]
    assert (points[0].x, points[0].y) == pytest.approx(
        (-8236529.124, 4972597.927), abs=1e-3
    )
    assert points[1].y is None


def test_distances(spark):
    rides = [
        make_trip(end="A", end_lat=41.70),
        make_trip(end="A"),
        make_trip(end_lng=INF),
        make_trip(start_lat=NAN),
    ]
    distances_km = values(
        trips.with_distance(make_df(spark, "trips", rides)), "distance_km"
    )
    assert distances_km == [pytest.approx(111.194927), 0, None, None]


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(*2 * [st.floats(-90, 90), st.floats(-180, 180)]),
        min_size=50,
        max_size=50,
    )
)
def test_tangent_plane_distance_never_exceeds_great_circle_distance(spark, pairs):
    pairs_df = make_df(spark, "a double, b double, c double, d double", pairs)
    centre = (-33.9, 151.2)
    result_df = pairs_df.select(
        geo.great_circle_m("a", "b", "c", "d"),
        *geo.tangent_plane("a", "b", centre),
        *geo.tangent_plane("c", "d", centre),
    )
    for pair, (distance, x1, y1, x2, y2) in zip(
        pairs, result_df.collect(), strict=True
    ):
        assert distance == pytest.approx(great_circle_m(*pair), abs=0.5)
        assert ((x1 - x2) ** 2 + (y1 - y2) ** 2) ** 0.5 <= distance + 1e-6
