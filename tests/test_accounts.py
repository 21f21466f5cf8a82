"""Tests for policy reconciliation and claim reserves, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pedalcover.jobs.sales import reconcile_policies
from pedalcover.operators.accounts import estimate_ibnr_reserves
from pedalcover.plans.study import Study
from tests.building import FRIDAY_16, add_file, make_df, make_trip
from tests.comparing import assert_same_rows


def test_reconciliation_assigns_first_matching_exception_and_builds_statement(
    spark, tmp_path, either_join
):
    start = datetime.fromisoformat(FRIDAY_16)
    one_microsecond = timedelta(microseconds=1)
    rides = [make_trip(ride_id=ride_id) for ride_id in ("fine", "late", "free")] + [
        make_trip(ride_id="undocked", start_lat=None)
    ]
    for table, rows in {"trips": rides, "crashes": [], "crash_vehicles": []}.items():
        add_file(tmp_path, table, rows)
    policy_rows = [
        *[(1, "fine", start, 99)] * 2,
        (2, "fine", start, 99),
        (3, "late", start + one_microsecond, None),
        (4, "undocked", start, None),
        (5, "free", start, None),
        *[
            (6, None, datetime(2025, 5, 31), 100),
            (7, None, datetime(2025, 5, 1), 100),
            (8, "unknown", start, 0),
        ],
    ]
    study = Study(spark, str(tmp_path))
    for policies in ([(9, None, start, 1)], policy_rows):
        commit = reconcile_policies(
            make_df(spark, "ride_policies", policies),
            study.trips,
            study.model,
            str(tmp_path),
        )

    exceptions = {
        2: "double_cover",
        3: "bought_late",
        4: "unpriced",
        5: "charge_missing",
    }
    assert_same_rows(
        commit.read("quarantine").select("policy_id", "outcome"),
        [*exceptions.items(), *((policy_id, "no_ride") for policy_id in (6, 7, 8))],
    )
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    assert commit.read("policies").filter("policy_id = 1").collect() == [
        (1, "fine", june, start, 99, 50, 49, "matched")
    ]
    assert_same_rows(
        commit.read("statement").filter("charged_cents > 0"),
        [
            (may, "no_ride", 2, 200, 40.0),
            (june, "double_cover", 1, 99, 19.8),
            (june, "matched", 1, 99, 19.8),
        ],
    )


def test_ibnr_applies_historical_development_factors_to_recent_months(
    spark, either_join
):
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)

    def make_timestamp(month):
        return datetime(month.year, month.month, 28)

    policy_rows = [(1, "a", make_timestamp(november), 1000)] * 2 + [
        (2, "b", make_timestamp(december), 1000),
        (3, "c", make_timestamp(january), None),
    ]
    payments = [
        (1, november, 100),
        (1, december, 100),
        (1, january, 50),
        (2, november, 300),
        (2, january, 100),
    ]
    payments += [
        (3, january, 80),
        (3, date(2025, 3, 1), 70),
        (3, january, None),
        (99, january, 500),
    ]
    claims = [
        (claim_id, policy_id, make_timestamp(month), None, None, None, "paid", cents)
        for claim_id, (policy_id, month, cents) in enumerate(payments)
    ]
    claims.append((50, 1, make_timestamp(december), None, None, None, "denied", 900))
    # Development factors: (200 + 400) / (100 + 300) from lag 0 to 1, and 250 / 200 from lag 1 to 2.
    assert_same_rows(
        estimate_ibnr_reserves(
            make_df(spark, "ride_policies", policy_rows),
            make_df(spark, "ride_claims", claims),
        ),
        [
            (november, 2, 1000, 250, 1.0, 0.0, 0.25, 0),
            (december, 1, 1000, 400, 1.25, 100.0, 0.5, 0),
            (january, 0, 0, 80, 1.875, 70.0, None, 70),
        ],
    )
