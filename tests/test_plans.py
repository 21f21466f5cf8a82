"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pedalcover.operators import labels, station_risk, trips
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize
from pedalcover.operators.stations import filter_priceable_trips
from pedalcover.plans import pricing
from pedalcover.plans.study import Study
from pedalcover.reports import premiums
from pedalcover.reports import trips as trip_reports
from tests.comparing import assert_same_rows
from tests.metering import metered


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df) -> str:
        df.explain()
        plan_text = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan_text)
        return plan_text

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange", plan_text))


def parse_scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text).group(1)
        )
    )


def test_pricing_scans_trips_once_without_shuffle(study, plan):
    plan_text = plan(study.priced_trips)
    assert (plan_text.count("FileScan"), count_shuffles(plan_text)) == (1, 0)


def test_premium_report_prunes_columns_and_shuffles_only_aggregates(study, plan):
    plan_text = plan(premiums.factor_decomposition(study.priced_trips))
    assert parse_scanned_columns(plan_text) == {
        "started_at",
        "start_station_id",
        "start_lat",
        "start_lng",
        "member_casual",
    }
    assert count_shuffles(plan_text) == 1
    assert "partial_avg" in plan_text


def test_cleaning_parses_each_timestamp_once(study, plan):
    plan_text = plan(trip_reports.top_start_stations(trips.clean_trips(study.trips)))
    assert plan_text.count("as timestamp_ntz") == 2
    assert "TakeOrderedAndProject" in plan_text


def test_year_and_bounding_box_filters_are_pushed_down_to_crash_scan(study, plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan(study.clean_crashes)
    ).group(1)
    assert "StringEndsWith(crash_date,/2025)" in pushed_filters
    assert "GreaterThanOrEqual(latitude,40.4)" in pushed_filters


def test_radius_join_does_not_shuffle_crashes(study, plan):
    plan_text = plan(
        station_risk.join_crashes_to_stations(study.clean_crashes, study.stations)
    )
    assert count_shuffles(plan_text) == 0


def test_lookup_over_broadcast_limit_is_shuffled_and_salted_only_when_skewed(
    study, plan, no_broadcast
):
    station_plan = plan(
        filter_priceable_trips(study.trips, study.stations).select("member_casual")
    )
    assert re.search(r"hashpartitioning\(start_station_id.*_salt", station_plan)
    assert parse_scanned_columns(station_plan) == {
        "start_station_id",
        "start_lat",
        "start_lng",
        "member_casual",
    }

    ride_plan = plan(
        lookup_join(study.trips, study.ride_outcomes, ["ride_id"], ["paid_cents"])
    )
    assert count_shuffles(ride_plan) == 2
    assert "_salt" not in ride_plan and "Broadcast" not in ride_plan


def test_labelling_shuffles_only_trips_with_nearby_crashes(spark, data_root, request):
    study = Study(spark, str(data_root / "sf0.01"))
    crashes = materialize(study.bike_crashes)
    backdated_trips = study.trips.withColumns(
        {
            column: F.overlay(column, F.lit("19"), 1)
            for column in ("started_at", "ended_at")
        }
    )

    def label_trips(trips_df):
        with metered(spark) as metrics:
            labelled_rows = (
                labels.with_nearby_crashes(trips_df, crashes)
                .select("ride_id", "crashes_near")
                .collect()
            )
        return [row for row in labelled_rows if row.crashes_near], metrics.rows_shuffled

    broadcast_matches, _ = label_trips(study.trips)
    request.getfixturevalue("no_broadcast")
    (shuffle_matches, rows_shuffled), (union_matches, union_rows_shuffled) = (
        label_trips(study.trips),
        label_trips(study.trips.union(backdated_trips)),
    )
    assert broadcast_matches
    assert_same_rows(shuffle_matches, broadcast_matches)
    assert_same_rows(union_matches, broadcast_matches)
    assert union_rows_shuffled - rows_shuffled < backdated_trips.count() / 50


@pytest.mark.parametrize("query", [pricing.price_trips, pricing.portfolio_economics])
def test_pricing_from_raw_tables_scans_trips_four_times(spark, data_root, query):
    study = Study(spark, str(data_root / "sf0.01"))
    with metered(spark) as metrics:
        query(spark, study.data_dir).collect()
    assert metrics.rows_read_by_stage.count(study.trips.count()) == 4
