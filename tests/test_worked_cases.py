"""Test the pilot, network and weather reports on a small synthetic dataset against hand-calculated values.

In 2025, station A has two bicycle crashes and B has one nearby, so the local scores are 0.6 for A, 0.3 for B
and the floor of 0.1 for C. Rides go from A to B and from B to C; the ride from C ends at an unknown station.
All rides last ten minutes and start on a Friday at 16:00, so the premium depends only on the station:

    station   risk score              premium
    A         0.7 * 0.6 + 0.3 * 0.3   $2.00
    B         0.7 * 0.3 + 0.3 * 0.1   $0.50 + $1.50 * 0.14 / 0.41 = $1.01
    C         0.1                     $0.50
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from pedalcover.operators.hotspots import find_hotspots
from pedalcover.plans.catalog import QUERIES
from tests.building import (
    NAN,
    STATION_COORDS,
    add_file,
    make_bike_crash,
    make_crash,
    make_df,
    make_trip,
)
from tests.comparing import assert_same_rows

START = datetime(2025, 6, 6, 16)
METRES_PER_DEGREE = 6371000 * math.pi / 180


def at(minutes):
    return START + timedelta(minutes=minutes)


def north_of(station, metres):
    return (
        STATION_COORDS[station][0] + metres / METRES_PER_DEGREE,
        STATION_COORDS[station][1],
    )


def make_claim(
    claim_id, policy_id, status, payout_cents, incident_at=None, coords=(None, None)
):
    incident = {
        "incident_at": incident_at,
        "incident_lat": coords[0],
        "incident_lng": coords[1],
    }
    return {
        "claim_id": claim_id,
        "policy_id": policy_id,
        "claim_status": status,
        "payout_cents": payout_cents,
        **incident,
    }


SAMPLE_TABLES = {
    "trips": [
        make_trip("A", "B", "casual", ride_id="a1"),
        make_trip("A", "B", "casual", ride_id="a2", at="2025-06-13 16:00:00"),
        make_trip("B", "C", ride_id="b1"),
        make_trip(
            "C", "X", ride_id="c1", at="2025-06-20 16:00:00", end_station_name="Dock B"
        ),
    ],
    "crashes": [
        make_bike_crash("A"),
        make_bike_crash("A"),
        make_bike_crash("B", "06/13/2025", latitude=north_of("B", 90)[0]),
        make_crash("C", "06/06/2023"),
        make_crash("B", "06/06/2022"),
    ],
    "crash_vehicles": [],
    "weather_hours": [
        (at(0), 20.0, 0.0),
        (at(30), NAN, 2.0),
        (at(7 * 1440), 20.0, 0.0),
        (at(14 * 1440), NAN, NAN),
    ],
    "ride_policies": [
        *[(1, "a1", at(-1), 100)] * 2,
        (2, "b1", at(-1), None),
        (3, None, at(60_000), 0),
    ],
    "ride_claims": [
        make_claim(1, 1, "paid", 50, at(5), north_of("A", -100)),
        make_claim(2, 1, "open", None, at(200), north_of("A", -300)),
        make_claim(3, 2, "denied", 0, None, STATION_COORDS["B"]),
        make_claim(4, 9, "paid", 7000, at(5)),
    ],
    "ride_tracks": [
        ("a1", at(0), *STATION_COORDS["A"]),
        ("a1", at(5), *STATION_COORDS["A"]),
        ("a1", at(5), *north_of("A", 1)),
        ("a1", at(70), *north_of("A", 1000)),
        ("a1", at(71), *north_of("B", 90)),
        ("b1", at(0), 0.0, 0.0),
    ],
}

NO_CRASH = (0, 0, 0, 0.1)
ONE_CRASH = (1, 1, 0, 0.3)
TWO_CRASHES = (2, 2, 0, 0.6)
ASSUMED_PREMIUM = 9.6 * 1.3775
ASSUMED_CLAIMS = 9.6 * 335 * 5000 / 4
ASSUMED_NET = 0.7 * ASSUMED_PREMIUM - ASSUMED_CLAIMS - 200_000
OBSERVED_NET = 0.7 * 36.12 - 6 - 200_000

EXPECTED = {
    "multi_hop_station_risk": [
        ("A", 0.6, 0.51, 0.42 + 0.3 * 0.24),
        ("B", 0.3, 0.24, 0.24),
        ("C", 0.1, 0.1, 0.1),
    ],
    "station_identity_groups": [
        ("A", "A", 1, 1),
        ("B", "B", 2, 1),
        ("X", "B", 2, 1),
        ("C", "C", 1, 1),
    ],
    "yearly_station_risk": [
        *[
            ("A", 2022, *NO_CRASH, None),
            ("B", 2022, 1, 0, 0, 0.2, None),
            ("C", 2022, *NO_CRASH, None),
        ],
        *[
            ("A", 2023, *NO_CRASH, 0.1),
            ("B", 2023, *NO_CRASH, 0.2),
            ("C", 2023, 1, 0, 0, 0.2, 0.1),
        ],
        *[
            ("A", 2025, *TWO_CRASHES, None),
            ("B", 2025, *ONE_CRASH, None),
            ("C", 2025, *NO_CRASH, None),
        ],
    ],
    # A ground distance of 90 metres is 119 metres in the Mercator projection.
    "radius_sensitivity": [
        (
            station,
            metric,
            radius,
            *(
                NO_CRASH
                if (station, metric, radius) == ("B", "mercator", 100)
                else exposure
            ),
        )
        for station, exposure in {
            "A": TWO_CRASHES,
            "B": ONE_CRASH,
            "C": NO_CRASH,
        }.items()
        for metric in ("mercator", "ground")
        for radius in (100, 250, 500)
    ],
    "weather_multipliers": [
        (True, False, 1, 2, 5840.0),
        (False, False, 1, 1, 2920.0),
        (None, None, 8758, 0, 0.0),
    ],
    "price_trips_with_weather": [
        ("a1", at(0), True, False, 5840.0, 2.0, 2.0),
        ("a2", at(7 * 1440), False, False, 2920.0, 2.0, 1.25),
        ("b1", at(0), True, False, 5840.0, 1.01, 1.21),
        ("c1", at(14 * 1440), None, None, 1.0, 0.5, 0.5),
    ],
    "opt_in_monitor": [
        ("High", "rest", "casual", 2, 1, 0.5, 0.3, 0.5 / 0.3),
        ("Medium", "rest", "member", 1, 1, 1.0, 0.1, 10.0),
        ("Low", "rest", "member", 1, 0, 0.0, 0.1, 0.0),
    ],
    "pilot_loss_ratio": [
        (date(2025, 6, 1), 2, 100, 3, 1, 50, 0.5, 0.5),
        (date(2025, 7, 1), 1, 0, 0, 0, 0, 0.0, None),
    ],
    "premium_adequacy": [
        (2.0, 1, 1, 1, 2.0, 0.5, 1.0, 0.25),
        (1.0, 1, 0, 0, 1.01, 0.0, 0.0, 0.0),
    ],
    "recalibrated_economics": [
        (
            *(
                "assumed",
                0.3,
                0.1,
                1.3775,
                418_750.0,
                None,
                9.6,
                ASSUMED_PREMIUM,
                ASSUMED_CLAIMS,
                ASSUMED_NET,
            ),
            *(ASSUMED_CLAIMS / ASSUMED_PREMIUM, ASSUMED_NET / ASSUMED_PREMIUM),
        ),
        (
            "observed",
            0.5,
            0.5,
            1.505,
            0.25,
            1,
            24.0,
            36.12,
            6.0,
            OBSERVED_NET,
            6 / 36.12,
            OBSERVED_NET / 36.12,
        ),
    ],
    "claim_location_check": [
        (1, "a1", 100.0, "plausible"),
        (2, "a1", 300.0, "implausible"),
        (3, "b1", None, "no_track"),
        (4, None, None, "no_location"),
    ],
    "route_risk": [("a1", 3, 3, 0, 2, 1.0), ("b1", 0, 0, 0, 0, None)],
    "prefill_claim_intake": [
        (1, "a1", at(0), at(10), "A", True, at(5), *STATION_COORDS["A"]),
        (2, "a1", at(0), at(10), "A", False, at(71), *north_of("B", 90)),
        (3, "b1", at(0), at(10), "B", None, None, None, None),
        (4, *[None] * 8),
    ],
    "track_exposure_map": [
        (0, 1, 1.0, 2, 2.0),
        (1, 0, 0.0, 0, None),
        (0, 0, 0.0, 1, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    for table, rows in SAMPLE_TABLES.items():
        add_file(data_dir, table, rows)

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).drop("cell_x", "cell_y").collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_cells_that_tie_at_the_threshold_are_all_dense(spark):
    """Three of 20 cells tie at the threshold of 5 (the 18th lowest count). Two are diagonal to the cell with 9."""
    dense_cells = [(1, 1, 9, 3), (0, 0, 5, 1), (2, 0, 5, 0), (7, 7, 5, 5)]
    cells = [*dense_cells, *((x, 8, 4, 0) for x in range(16))]
    grid = make_df(
        spark,
        "cell_x bigint, cell_y bigint, crash_count bigint, cyclist_casualties bigint",
        cells,
    )
    stations = make_df(
        spark, "latitude double, longitude double", [(0.001, 0.001), (0.001, 0.003)]
    )
    assert_same_rows(
        find_hotspots(grid, stations),
        [(0, 0, 3, 19, 4, 4 / 19, 1), (7, 7, 1, 5, 5, 1.0, 0)],
    )


def test_backtest_prices_each_month_using_only_prior_data(spark, tmp_path):
    """Before March, only A has a crash. By April, B has more crashes and C, first seen in March, is a known station."""
    fridays = {1: "03", 3: "07", 4: "04"}
    routes = {1: ["AA", "BB"], 3: ["AA", "BB", "BB", "CC"], 4: ["AA", "BB", "CC"]}
    add_file(
        tmp_path,
        "trips",
        [
            make_trip(*r, at=f"2025-0{m}-{fridays[m]} 16:00:00")
            for m in routes
            for r in routes[m]
        ],
    )
    add_file(
        tmp_path,
        "crashes",
        [
            make_bike_crash(s, f"0{m}/{fridays[m]}/2025")
            for s, m in zip("ABBB", (1, 3, 3, 4))
        ],
    )
    add_file(tmp_path, "crash_vehicles", [])
    empty_month_metrics = (0, 0, None, 0, None)
    assert_same_rows(
        QUERIES["walk_forward_backtest"](spark, str(tmp_path)),
        [
            (2, 2, *empty_month_metrics),
            (3, 2, 4, 3, (2.0 + 0.5 + 0.5) / 3, 2, 0.0),
            (4, 3, 3, 3, (1.1 + 2.0 + 0.5) / 3, 1, 1.0),
            *((month, 3, *empty_month_metrics) for month in range(5, 13)),
        ],
    )
