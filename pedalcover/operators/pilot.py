"""Analysis of the pilot's policies and claims against the business case assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CASUAL, MEMBER, Assumptions
from pedalcover.functions import geo, times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double
from pedalcover.operators import portfolio
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.nearest import nearest_distances
from pedalcover.operators.staging import materialize
from pedalcover.operators.tracks import with_latest_fix
from pedalcover.operators.trips import with_parsed_times

PLAUSIBLE_DISTANCE_M = 250.0

_IS_PAID = "claim_status = 'paid'"


def insured_ride_ids(policies: DataFrame) -> DataFrame:
    """Return the distinct ride_id values that have a policy."""
    return policies.select("ride_id").dropna().distinct()


def ride_outcomes(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate has_paid_claim, paid_cents and open_claims per insured ride_id across all its policies."""
    loss_exprs = {
        "paid": f"sum(coalesce(payout_cents, 0)) FILTER (WHERE {_IS_PAID})",
        "unsettled": "count_if(claim_status = 'open')",
    }
    policy_rides = (
        policies.filter("ride_id IS NOT NULL").select("policy_id", "ride_id").distinct()
    )
    return (
        lookup_join(
            policy_rides,
            claims.groupBy("policy_id").agg(*aliased_exprs(**loss_exprs)),
            ["policy_id"],
            list(loss_exprs),
            "left",
        )
        .groupBy("ride_id")
        .agg(
            *aliased_exprs(
                has_paid_claim="int(count(paid) > 0)",
                paid_cents="coalesce(sum(paid), 0)",
                open_claims="coalesce(sum(unsettled), 0)",
            )
        )
    )


def premium_adequacy(
    priced_trips: DataFrame, outcomes: DataFrame, band_cents: int = 25
) -> DataFrame:
    """Aggregate the claim costs of insured rides by model premium band.

    If the formula prices risk correctly, the loss ratio is roughly constant across bands. Duplicate
    rides are counted once, at their highest premium. Open claims have no payout yet,
    so the loss ratio of a band with open claims is a lower bound.
    """
    outcome_columns = ["has_paid_claim", "paid_cents", "open_claims"]
    rides = (
        lookup_join(priced_trips, outcomes, ["ride_id"], outcome_columns)
        .groupBy("ride_id", *outcome_columns)
        .agg(*aliased_exprs(cents="max(premium_cents)"))
    )
    bands = rides.groupBy(
        F.expr(f"(cents - pmod(cents, {int(band_cents)})) / 100 AS band_from_usd")
    ).agg(
        *aliased_exprs(
            insured_rides="count(*)",
            rides_with_paid_claim="sum(has_paid_claim)",
            open_claims="sum(open_claims)",
            model_premium_usd="sum(cents) / 100",
            paid_usd="sum(paid_cents) / 100",
        )
    )
    return bands.selectExpr(
        "*",
        "rides_with_paid_claim / insured_rides AS claim_frequency",
        "try_divide(paid_usd, model_premium_usd) AS loss_ratio",
    )


def opt_in_rates(
    priced_trips: DataFrame,
    tiers: DataFrame,
    policies: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute the share of rides that were insured, per station tier, daypart and rider type."""
    valid_trips = priced_trips.filter("started_at IS NOT NULL")
    trips_with_tier = lookup_join(
        valid_trips, tiers, {"start_station_id": "station_id"}, ["tier"]
    )
    trips_with_cover = lookup_join(
        trips_with_tier,
        insured_ride_ids(policies),
        ["ride_id"],
        {"cover": "ride_id"},
        "left",
    )
    rider_type = F.col("member_casual")
    assumed_rate = F.when(rider_type == CASUAL, double(assumptions.casual_opt_in)).when(
        rider_type == MEMBER, double(assumptions.member_opt_in)
    )
    return (
        trips_with_cover.groupBy(
            "tier", times.daypart("hour_of_day").alias("daypart"), "member_casual"
        )
        .agg(*aliased_exprs(trip_count="count(*)", insured_trips="count(cover)"))
        .withColumns(
            {
                "opt_in_rate": F.expr("insured_trips / trip_count"),
                "assumed_rate": assumed_rate,
            }
        )
        .withColumn("rate_ratio", F.try_divide("opt_in_rate", "assumed_rate"))
    )


def recalibrated_economics(
    priced_trips: DataFrame,
    outcomes: DataFrame,
    months: int,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute the business case both as assumed and with the pilot's opt-in rates, premiums and losses.

    The observed case compares the losses of insured rides with their own mean premium. Open claims
    have not been paid yet, so they are reported separately in open_claims.
    """
    trips_with_outcomes = lookup_join(
        priced_trips, outcomes, ["ride_id"], ["paid_cents", "open_claims"], "left"
    )
    # Deduplicate rides before summing so that each payout is counted once.
    losses = trips_with_outcomes.filter("paid_cents != 0 OR open_claims > 0").select(
        "ride_id", "paid_cents", "open_claims"
    )
    paid_cents, open_claims = (
        total or 0 for total in losses.distinct().groupBy().sum().first()
    )
    build_opt_in_sql = (
        "avg(int(paid_cents IS NOT NULL)) FILTER (WHERE member_casual = '{}')".format
    )
    observed_exprs = {
        "casual_opt_in": build_opt_in_sql(CASUAL),
        "member_opt_in": build_opt_in_sql(MEMBER),
        "loss_per_trip": f"try_divide({paid_cents} / 100, count(paid_cents))",
        "insured_premium": "avg(premium_cents) FILTER (WHERE paid_cents IS NOT NULL) / 100",
        "open_claims": f"{open_claims}L",
    }
    volumes = materialize(
        portfolio.aggregate_trip_volumes(trips_with_outcomes, months, **observed_exprs)
    )
    assumed_case = portfolio.compute_economics(
        volumes.drop(*observed_exprs), assumptions
    )
    observed_case = portfolio.compute_economics(
        volumes.withColumn("avg_premium", F.col("insured_premium")), assumptions
    )
    return assumed_case.selectExpr("'assumed' AS basis", "*").unionByName(
        observed_case.selectExpr("'observed' AS basis", "*").drop("insured_premium"),
        allowMissingColumns=True,
    )


def loss_ratios(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute claim frequency and loss ratio per sale month, attributing each claim to its policy's month."""
    sales = policies.selectExpr(
        "policy_id", "trunc(date(bought_at), 'MM') AS sale_month", "charged_cents"
    ).distinct()
    losses = claims.groupBy("policy_id").agg(
        *aliased_exprs(
            claims="count(*)",
            paid=f"count_if({_IS_PAID})",
            payout=f"sum(payout_cents) FILTER (WHERE {_IS_PAID})",
        )
    )
    return (
        sales.join(losses, "policy_id", "left")
        .groupBy("sale_month")
        .agg(
            *aliased_exprs(
                policy_count="count(*)",
                premium_cents="coalesce(sum(charged_cents), 0)",
                claim_count="coalesce(sum(claims), 0)",
                paid_claims="coalesce(sum(paid), 0)",
                paid_cents="coalesce(sum(payout), 0)",
            )
        )
        .selectExpr(
            "*",
            "paid_claims / policy_count AS claim_frequency",
            "try_divide(paid_cents, premium_cents) AS loss_ratio",
        )
    )


def check_claim_locations(
    claims: DataFrame,
    policies: DataFrame,
    tracks: DataFrame,
    max_distance_m: float = PLAUSIBLE_DISTANCE_M,
) -> DataFrame:
    """Classify each claim by the distance from its reported location to the ride's nearest GPS fix."""
    incidents = claims.selectExpr(
        "claim_id",
        "policy_id",
        "incident_lat AS place_lat",
        "incident_lng AS place_lng",
    )
    incidents = _with_insured_ride(incidents, policies)

    has_location = geo.is_geocoded("place_lat", "place_lng")
    distances = nearest_distances(
        incidents.filter(has_location).filter("ride_id IS NOT NULL"),
        tracks.filter(geo.is_geocoded("latitude", "longitude")),
        "ride_id",
    )
    verdict = (
        F.when(~has_location, "no_location")
        .when(F.isnull("nearest_fix_m"), "no_track")
        .when(F.col("nearest_fix_m") <= max_distance_m, "plausible")
        .otherwise("implausible")
    )
    join_keys = ["ride_id", "place_lat", "place_lng"]
    incidents_with_distance = lookup_join(
        incidents, distances, join_keys, {"nearest_fix_m": "nearest_m"}, "left"
    )
    return incidents_with_distance.select(
        "claim_id", "ride_id", "nearest_fix_m", verdict.alias("verdict")
    )


def build_claim_intake_records(
    claims: DataFrame, policies: DataFrame, trips: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Enrich each claim with its ride, the ride's timestamps, and the last GPS fix at or before the incident.

    Rides are deduplicated by keeping the row with the latest ended_at. Columns without a match are null.
    """
    incidents = _with_insured_ride(
        claims.select("claim_id", "policy_id", "incident_at"), policies
    )
    ride_ids = materialize(incidents.select("ride_id").distinct())
    trip_columns = ["started_at", "ended_at", "start_station_id"]
    latest_first = "(isnull(end_us), -end_us, isnull(start_us), -start_us, isnull(start_station_id), start_station_id)"
    to_epoch_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {})".format
    )
    latest_trips = (
        with_parsed_times(
            lookup_join(trips, ride_ids, ["ride_id"], how="semi"),
            "started_at",
            "ended_at",
        )
        .select(
            "ride_id",
            *trip_columns,
            *aliased_exprs(
                start_us=to_epoch_micros("started_at"),
                end_us=to_epoch_micros("ended_at"),
            ),
        )
        .groupBy("ride_id")
        .agg(F.min_by(F.struct(*trip_columns), F.expr(latest_first)).alias("trip"))
        .select("ride_id", "trip.*")
    )
    fixes = lookup_join(
        tracks.filter(geo.is_geocoded("latitude", "longitude")),
        ride_ids,
        ["ride_id"],
        how="semi",
    )
    return lookup_join(
        with_latest_fix(incidents, fixes, "incident_at"),
        latest_trips,
        ["ride_id"],
        trip_columns,
        "left",
    ).selectExpr(
        "claim_id",
        "ride_id",
        *trip_columns,
        "int(incident_at >= started_at) + int(incident_at <= ended_at) = 2 AS during_ride",
        "fix.recorded_at AS fix_at",
        "fix.latitude AS fix_lat",
        "fix.longitude AS fix_lng",
    )


def _with_insured_ride(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the ride_id of each claim's policy, or null if unknown, and materialize the result."""
    claimed_policies = lookup_join(
        policies, claims.select("policy_id").distinct(), ["policy_id"], how="semi"
    )
    policy_rides = claimed_policies.select("policy_id", "ride_id").distinct()
    return materialize(
        lookup_join(claims, policy_rides, ["policy_id"], ["ride_id"], "left")
    )
