"""End-to-end pricing tests on a small station network with hand-computed expected values."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pedalcover.config import (
    GROUND,
    Assumptions,
    BoundingBox,
    CrashScope,
    ScoringRules,
    Tariff,
)
from pedalcover.jobs import amendments, explore, preprocess, pricing, scoring
from pedalcover.jobs.layout import Output
from pedalcover.operators import multipliers, portfolio, station_risk, stations
from pedalcover.operators.pricing import PricingModel, premium_cents
from pedalcover.operators.trips import route_counts
from pedalcover.sources.folders import Folder
from tests.building import (
    FRIDAY_16,
    MONDAY_8,
    NAN,
    make_bike_crash,
    make_crash,
    make_df,
    make_trip,
)
from tests.comparing import assert_same_rows

TRIPS = [
    make_trip("A", "B", "casual", FRIDAY_16, 20, ride_id="1"),
    make_trip("A", "B", "member", FRIDAY_16, 10, ride_id="2"),
    make_trip("A", "C", "member", MONDAY_8, 6, ride_id="3"),
    make_trip("B", "A", "casual", MONDAY_8, 12, ride_id="4"),
    make_trip("C", "unknown", "member", "2025-06-03 03:00:00", 8, ride_id="5"),
]
CRASHES = [
    make_bike_crash("A", cyclists_injured=2, persons_injured=2, collision_id=1),
    make_bike_crash("A", cyclists_killed=1, collision_id=2),
    make_crash("A", collision_id=3),
    make_crash("A", collision_id=4),
    make_crash("B", collision_id=5),
    make_bike_crash("elsewhere", "06/02/2025", "8:30", collision_id=6),
    make_bike_crash("C", "06/06/2024", collision_id=7),
    make_crash("B", collision_id=8),
]
VEHICLES = [(5, "Bicycle"), (5, "Sedan")]


def score(spark, output_dir, scope=CrashScope(), rules=ScoringRules()):
    trips = make_df(spark, "trips", TRIPS)
    crash_dfs = make_df(spark, "crashes", CRASHES), make_df(
        spark, "crash_vehicles", VEHICLES
    )
    preprocess.preprocess(trips, *crash_dfs, output_dir, scope)
    return scoring.score_stations(trips, output_dir, rules)


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked-example"))
    score(spark, folder)
    pricing.fit_model(
        make_df(spark, "trips", [*TRIPS, make_trip("D"), make_trip(start_lat=None)]),
        folder,
    )
    return folder


def test_station_scores(spark, output_dir):
    snapshot = Output.STATION_RISK.store(spark, output_dir).latest()
    assert_same_rows(
        snapshot.read("station_risk").drop("name", "latitude", "longitude"),
        [
            ("A", 4, 2, 3, 2, 1.5, 0.5, 0.5, 1.0, 0.7 / 3, 0.77),
            ("B", 2, 1, 0, 0, 0.0, 0.0, 0.5, 0.3, 1.0, 0.51),
            ("C", 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.1, 0.1, 0.1),
        ],
    )
    assert snapshot.figures["thresholds"] == pytest.approx(
        {"local_p25": 0.2, "local_p75": 0.65, "blended_p25": 0.305, "blended_p75": 0.64}
    )


def test_jobs_report_their_row_counts(spark, output_dir):
    def get_metrics(output, *names):
        return [
            output.store(spark, output_dir).latest().figures[name] for name in names
        ]

    assert get_metrics(
        Output.CLEAN_CRASHES, "rows_read", "rows_clean", "rows_bicycle"
    ) == [8, 7, 4]
    assert get_metrics(Output.STATIONS, "stations") == [3]
    assert get_metrics(
        Output.PRICING_MODEL, "trips_with_start", "trips_at_stations"
    ) == [6, 5]


def test_premiums(spark, output_dir):
    snapshot = pricing.save_premiums(make_df(spark, "trips", TRIPS), output_dir)
    columns = (
        "ride_id",
        "temporal_multiplier",
        "rider_multiplier",
        "trip_risk_raw",
        "premium_usd",
    )
    assert_same_rows(
        snapshot.read("priced_trips").select(*columns),
        [
            ("1", 126.0, 1.6, 155.232, 2.00),
            ("2", 126.0, 0.8, 77.616, 1.25),
            ("3", 42.0, 0.8, 25.872, 0.75),
            ("4", 42.0, 1.6, 34.272, 0.83),
            ("5", 0.0, 0.8, 0.0, 0.50),
        ],
    )
    assert (
        snapshot.read("factor_matrices")
        .filter("measure = 'avg_premium' AND hour_of_day = 16")
        .first()
        .fri
        == 1.625
    )
    metrics = pricing.report_portfolio(
        spark, output_dir, 6, Assumptions(member_opt_in=0.2)
    ).figures
    assert (metrics["member_opt_in"], metrics["insured_trips"]) == pytest.approx(
        (0.2, (0.6 + 0.6) * 2)
    )


def test_rate_card_matches_model_premiums(spark, output_dir):
    rate_card = pricing.publish_rate_card(spark, output_dir).read("rate_card")
    assert rate_card.count() == 3 * 168 * 2
    friday_rates = rate_card.filter(
        "hour_of_day = 16 AND day_of_week = 5 AND station_id = 'A'"
    )
    assert dict(friday_rates.select("member_casual", "premium_usd").collect()) == {
        "casual": 2.0,
        "member": 1.25,
    }


def test_new_trips_are_priced_or_quarantined(spark, output_dir):
    new_trips = [
        make_trip("B", ride_id="ordinary"),
        make_trip("A", started_at="soon", ride_id="unreadable start"),
        make_trip("A", start_lng=NAN, rider="staff", ride_id="undocked"),
        make_trip("D", rider="staff", ride_id="new dock"),
        make_trip("A", rider="staff", ride_id="new type"),
        make_trip("A", rider=None, ride_id="no type"),
    ]
    snapshot = pricing.price_new_trips(make_df(spark, "trips", new_trips), output_dir)
    assert dict(
        snapshot.read("priced_trips").select("ride_id", "premium_usd").collect()
    ) == {
        "ordinary": 1.00,
        "unreadable start": 0.51,
    }
    assert dict(snapshot.read("quarantine").select("ride_id", "outcome").collect()) == {
        "undocked": "no_start",
        "new dock": "unknown_station",
        "new type": "unknown_rider_type",
        "no type": "unknown_rider_type",
    }

    with pytest.raises(ValueError, match="unknown rider type"):
        pricing.price_new_trips(
            make_df(spark, "trips", new_trips), output_dir, strict=True
        )
    assert (
        Output.NEW_PREMIUMS.store(spark, output_dir).latest().number == snapshot.number
    )
    assert pricing.price_new_trips(
        make_df(spark, "trips", new_trips[:4]), output_dir, strict=True
    ).figures == {
        "priced_trips": 2,
        "quarantine": 2,
    }
    with pytest.raises(PySparkException, match="unknown rider type: staff"):
        pricing.load_model(spark, output_dir).price(
            make_df(spark, "trips", new_trips[4:5])
        ).collect()


def test_risk_outside_fitted_range_is_clipped_to_tariff_bounds(spark, output_dir):
    tariff = Tariff(base_usd=1.0, loading_usd=2.0, min_usd=0.9, max_usd=3.5)
    model = replace(
        pricing.load_model(spark, output_dir),
        raw_low=25.872,
        raw_high=77.616,
        tariff=tariff,
    )
    priced_df = model.price(make_df(spark, "trips", TRIPS)).select(
        "ride_id", "premium_usd"
    )
    assert dict(priced_df.collect()) == {
        "1": 3.5,
        "2": 3.0,
        "3": 1.0,
        "4": 1.32,
        "5": 0.9,
    }


def test_premium_cents_rounds_half_up_and_propagates_null(spark):
    scores = make_df(spark, "score double", [(0.75,), (0.01,), (0.35,), (None,)])
    assert [
        row[0] for row in scores.select(premium_cents(F.col("score"))).collect()
    ] == [163, 52, 103, None]


def test_uniform_risk_yields_base_premium(spark):
    trips = make_df(
        spark,
        "trips",
        [make_trip(a, b) for a, b in ["AB"] * 3 + ["AC"] * 7 + ["BC"] * 6 + ["CD"]],
    )
    no_crashes = make_df(spark, "crashes", []).withColumn(
        "crash_dt", F.lit(None).cast("timestamp_ntz")
    )
    scores = station_risk.score_stations(
        stations.build_stations(trips), no_crashes, route_counts(trips)
    )
    model = PricingModel.fit(
        trips, scores, multipliers.temporal_multipliers(no_crashes)
    )
    assert model.price(trips).select(
        "trip_risk_raw", "premium_usd"
    ).distinct().collect() == [(0.1, 0.5)]


def test_crash_scope_and_scoring_rules_are_configurable(spark, tmp_path):
    scope = CrashScope(2024, BoundingBox(40.75, 40.8, -74.0, -73.9))
    rules = ScoringRules(
        bike_crash_weight=0.5, all_crash_weight=0.1, floor=0.2, local_weight=0.5
    )
    scores = score(spark, str(tmp_path), scope, rules).read("station_risk")
    assert_same_rows(
        scores.select("station_id", "risk_score"),
        [("A", 0.1 + 1 / 6), ("B", 0.2), ("C", 0.6)],
    )


@pytest.mark.parametrize(
    ("rules", "inside"), [(ScoringRules(), 1), (ScoringRules(metric=GROUND), 2)]
)
def test_mercator_radius_covers_less_than_ground_radius(spark, rules, inside):
    crashes = make_df(
        spark,
        "crashes",
        [make_crash("B", latitude=40.73 + step) for step in (0.0015, 0.002, 0.0025)],
    )
    station_df = make_df(
        spark,
        "station_id string, latitude double, longitude double",
        [("B", 40.73, -73.99)],
    )
    assert (
        station_risk.join_crashes_to_stations(crashes, station_df, rules).count()
        == inside
    )


def test_station_ids_with_same_name_are_merged(spark):
    def make_trip_from(station_id, name, lat, ride_id):
        return make_trip(
            start_station_id=station_id,
            start_station_name=name,
            start_lat=lat,
            ride_id=ride_id,
        )

    trips = [
        make_trip_from("5000.10", "Pier", 40.0, "b"),
        make_trip_from("5000.10", "Renamed", 41.0, "c"),
        make_trip_from("5000.10", "Aardvark", 47.0, None),
        make_trip_from("5000.1", None, 42.0, "a"),
        make_trip_from("5000.1", "Pier", 44.0, "a"),
        make_trip_from("7", None, 1.0, "d"),
        make_trip_from("8", None, 2.0, "e"),
        make_trip_from("9", "pier", NAN, "f"),
    ]
    stations_df = stations.build_stations(make_df(spark, "trips", trips))
    assert_same_rows(
        stations_df, [("Pier", "5000.1", 42.0, -74.0), (None, "7", 1.5, -74.0)]
    )


def test_fixed_tier_thresholds(spark):
    scores = make_df(spark, "risk_score double", [(0.329,), (0.33,), (0.66 - 1e-12,)])
    assert [row.tier for row in station_risk.with_tiers(scores).collect()] == [
        "Low",
        "Medium",
        "High",
    ]


def test_multipliers_accept_separate_date_and_hour(spark, tmp_path):
    crashes = make_df(
        spark, "crashes", [*CRASHES, make_bike_crash(time="noon", cyclists_injured=4)]
    )
    snapshot = explore.explore_crashes(
        crashes, make_df(spark, "crash_vehicles", VEHICLES), str(tmp_path)
    )
    assert snapshot.figures == {
        "bike_crashes": 5,
        "cyclists_injured": 6,
        "cyclists_killed": 1,
    }
    multipliers_df = multipliers.temporal_multipliers(
        snapshot.read("dated_bike_crashes")
    )
    assert multipliers_df.count() == 168
    assert_same_rows(
        multipliers_df.filter("temporal_multiplier != 0"),
        [(16, 5, 3, 126.0), (8, 1, 1, 42.0)],
    )


def test_trip_exploration_reports_each_filter(spark, tmp_path):
    trips = [
        *TRIPS,
        make_trip(minutes=0.5),
        make_trip(minutes=500, end_lat=None),
        make_trip(end_lat=None),
    ]
    snapshot = explore.explore_trips(make_df(spark, "trips", trips), str(tmp_path))
    assert list(snapshot.figures.values()) == [8, 2, 1, 5]
    assert set(snapshot.tables) == {"clean_trips", *explore.TRIP_REPORTS}
    assert_same_rows(
        snapshot.read("rider_segments"),
        [("casual", 2, 0.4, 16.0, 10.0), ("member", 3, 0.6, 8.0, 10.0)],
    )


def test_build_stations_rejects_empty_trips(spark, tmp_path):
    with pytest.raises(ValueError, match="no trips"):
        preprocess.build_stations(make_df(spark, "trips", []), str(tmp_path))


def test_portfolio_economics_for_large_city(spark):
    volumes = make_df(
        spark,
        "total_trips bigint, casual_trips bigint, member_trips bigint, avg_premium double, months bigint",
        [(9_300_000, 1_515_900, 7_784_100, 0.71, 12)],
    )
    economics = portfolio.compute_economics(volumes).first()
    assert (
        economics.insured_trips,
        economics.written_premium,
        economics.claims_cost,
        economics.net,
    ) == pytest.approx((1_233_180, 875_557.80, 222_105.00, 190_785.46), abs=0.01)
    assert (
        economics.loss_ratio,
        economics.combined_ratio,
        economics.margin,
    ) == pytest.approx((0.2537, 0.5821, 0.2179), abs=1e-4)
    with pytest.raises(ValueError, match="payout"):
        portfolio.compute_economics(volumes, vary={"payout": [1.0]})


def make_amendment(amendment_id, record, withdrawn=False):
    return {**record, "amendment_id": amendment_id, "withdrawn": withdrawn}


def test_amendments_merge_out_of_order_and_risk_refresh_is_atomic(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    score(spark, output_dir)
    amendments.store_crash_history(make_df(spark, "crashes", CRASHES), output_dir)
    newer = [
        make_amendment(20, CRASHES[0], withdrawn=True),
        make_amendment(
            21, make_crash("C", collision_id=3, borough=None), withdrawn=None
        ),
        make_amendment(22, make_crash("C", collision_id=50)),
        make_amendment(23, make_crash(collision_id=51), withdrawn=True),
    ]
    older = [
        make_amendment(10, CRASHES[0]),
        make_amendment(11, CRASHES[2], True),
        make_amendment(12, make_crash(collision_id=51)),
    ]
    merge_metrics = [
        amendments.merge_amendments(
            make_df(spark, "crash_amendments", batch), output_dir
        ).figures
        for batch in (2 * newer, older, newer + older)
    ]
    assert [metrics["collisions_changed"] for metrics in merge_metrics] == [4, 0, 0]
    current_crashes = amendments.read_current_crashes(spark, output_dir)
    assert sorted(row.collision_id for row in current_crashes.collect()) == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        50,
    ]
    assert current_crashes.filter("collision_id = 3").select(
        "borough", "amendment_id"
    ).first() == (None, 21)

    def raise_interrupted(*_):
        raise InterruptedError

    vehicles = make_df(spark, "crash_vehicles", VEHICLES)
    risk_store = Output.STATION_RISK.store(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", raise_interrupted)
        scoring.refresh_station_risk(current_crashes, vehicles, output_dir)
    assert (
        risk_store.read("station_risk")
        .filter("station_id = 'A'")
        .first()
        .accident_count
        == 4
    )

    changes = scoring.refresh_station_risk(current_crashes, vehicles, output_dir).read(
        "changes"
    )
    assert_same_rows(
        changes.select(changes.columns[:3]), [("A", 4, 2), ("B", 2, 2), ("C", 0, 2)]
    )
    assert (
        risk_store.read("station_risk")
        .filter("station_id = 'A'")
        .first()
        .accident_count
        == 2
    )
