"""Test the fitted tariff against its estimating equations, which have a unique positive solution."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from pedalcover.ml.tariff import (
    SHARED_FACTORS,
    STATION_FACTOR,
    fit_tariff,
    train_tariff,
    with_tariff_rate,
)
from pedalcover.plans.study import Study
from tests.building import make_df
from tests.comparing import assert_same_rows, run_sql

FACTORS = (STATION_FACTOR, *SHARED_FACTORS)
SCHEMA = "{} string, {} int, {} int, {} string, {} string, has_paid_claim int".format(
    *FACTORS
)


def assert_satisfies_estimating_equations(tariff, rides):
    """Assert that the tariff solves the estimating equations. Each ride holds five factor levels and a label."""
    multipliers = {(row.factor, row.level): row.multiplier for row in tariff}
    base_rate = sum(ride[-1] for ride in rides) / len(rides)
    trips = Counter()
    claims = Counter()
    fitted = Counter()
    for *values, label in rides:
        levels = [
            (factor, None if value is None else str(value))
            for factor, value in zip(FACTORS, values)
        ]
        trips.update(levels)
        claims.update(dict.fromkeys(levels, label))
        fitted.update(
            dict.fromkeys(levels, base_rate * math.prod(map(multipliers.get, levels)))
        )
    expected = [
        (
            *key,
            trips[key],
            claims[key],
            base_rate,
            claims[key] + 1 - fitted[key],
            fitted[key],
        )
        for key in trips
    ]
    assert_same_rows(tariff, expected)
    assert min(multipliers.values()) > 0


def test_pilot_tariff_satisfies_estimating_equations(spark, data_root, tmp_path):
    study = Study(spark, str(data_root / "sf0.01"))
    ride_by_policy = dict(
        study.table("ride_policies").select("policy_id", "ride_id").collect()
    )
    paid_claim_rides = {
        ride_by_policy.get(row.policy_id)
        for row in study.table("ride_claims").collect()
        if row.claim_status == "paid"
    }
    priced_trips = (
        run_sql("priced_trips", study.data_dir)
        .filter("started_at IS NOT NULL")
        .select("ride_id", *FACTORS)
    )
    insured_rides = set(ride_by_policy.values()) - {None}
    rides = [
        (*levels, int(ride_id in paid_claim_rides))
        for ride_id, *levels in priced_trips.fetchall()
        if ride_id in insured_rides
    ]
    saved = train_tariff(study.priced_trips, study.ride_outcomes, str(tmp_path))
    assert_satisfies_estimating_equations(saved.read("tariff").collect(), rides)


def test_fit_converges_with_collinear_factors(spark, no_broadcast):
    rng = random.Random(41)
    rides = [
        ("hub", 8, 1, "casual", None, int(rng.random() < 0.6)) for _ in range(6000)
    ]
    rides += [
        (str(rng.randrange(40)), 17, 5, "member", "", int(rng.random() < 0.01))
        for _ in range(6000)
    ]
    assert_satisfies_estimating_equations(
        fit_tariff(make_df(spark, SCHEMA, rides)).collect(), rides
    )


def test_known_effect_is_recovered_and_applied_to_new_rides(spark):
    claims_by_bike = {"classic": 50, "electric": 150}
    rides = [
        (station, 8, 1, None, bike, int(n < claims_by_bike[bike]))
        for station in "AB"
        for bike in claims_by_bike
        for n in range(1000)
    ]
    new_rides = make_df(
        spark,
        SCHEMA,
        [("A", 8, 1, None, bike, 0) for bike in claims_by_bike]
        + [("new", 0, 7, "new", "new", 0)],
    )
    rated = with_tariff_rate(
        new_rides, fit_tariff(make_df(spark, SCHEMA, rides))
    ).select("rideable_type", "claim_rate")
    assert dict(rated.collect()) == pytest.approx(
        {"classic": 0.05, "electric": 0.15, "new": 0.1}, rel=0.01
    )


def test_tariff_is_empty_without_rides_and_neutral_without_claims(spark):
    assert fit_tariff(make_df(spark, SCHEMA, [])).collect() == []
    tariff = fit_tariff(
        make_df(spark, SCHEMA, [("A", 8, 1, "member", None, 0)])
    ).collect()
    assert [row[2:] for row in tariff] == [(1, 0, 0.0, 1.0, 0.0)] * 5
