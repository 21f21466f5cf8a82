"""Match streaming bicycle crashes to nearby rides, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcover.config import CrashScope, Proximity
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import all_finite
from pedalcover.operators.crashes import clean_crashes
from pedalcover.operators.joins import prune_partitions
from pedalcover.operators.labels import join_endpoints_to_crashes, explode_endpoints
from pedalcover.operators.staging import materialize
from pedalcover.sources.store import PendingSnapshot
from pedalcover.streaming.running import (
    TableLoader,
    get_bike_collision_ids,
    commit_batches,
    combine_and_upsert,
)

_DAY_S = int(timedelta(days=1).total_seconds())
_IS_RIDE = "ride_id IS NOT NULL"
_IS_CRASH = "collision_id IS NOT NULL"


def match_crashes_to_rides(
    trips: DataFrame,
    crashes: DataFrame,
    load_vehicles: TableLoader,
    folder: str,
    scope: CrashScope = CrashScope(),
    proximity: Proximity = Proximity(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `matches` table: one row per ride and crash near its start or end, partitioned by crash_day.

    Either side can arrive months late, so a stream-stream join could never evict a ride from executor
    state. Instead, both streams are persisted to the `arrivals` table, partitioned by day. Each batch is
    joined with itself and with the other side's stored rows from the surrounding days.
    """
    endpoints = explode_endpoints(trips.filter(_IS_RIDE), "ride_id").filter(
        all_finite("latitude", "longitude")
    )

    def update_matches(pending: PendingSnapshot, batch_df: DataFrame) -> None:
        crash_reports = materialize(batch_df.filter(_IS_CRASH).select(crashes.columns))
        bike_crashes = clean_crashes(
            crash_reports, get_bike_collision_ids(crash_reports, load_vehicles), scope
        ).filter("is_bike_crash")
        crash_sites = bike_crashes.selectExpr(
            "collision_id", "crash_dt AS passed_at", "latitude", "longitude"
        )
        new_events = (
            batch_df.filter(_IS_RIDE)
            .select(endpoints.columns)
            .unionByName(crash_sites, allowMissingColumns=True)
        )
        new_events = materialize(
            new_events.withColumn(
                "day_no", F.floor(times.epoch_seconds("passed_at") / _DAY_S)
            )
        )
        new_rides = new_events.filter(_IS_RIDE)
        new_crashes = new_events.filter(_IS_CRASH)
        if "arrivals" in pending.tables:
            existing_crashes = _read_arrivals_in_window(
                pending, new_rides, proximity
            ).filter(_IS_CRASH)
            existing_rides = _read_arrivals_in_window(
                pending, new_crashes, proximity
            ).filter(_IS_RIDE)
            pairs = _join_rides_to_crashes(
                new_rides, new_crashes.union(existing_crashes), proximity
            ).union(_join_rides_to_crashes(existing_rides, new_crashes, proximity))
        else:
            pairs = _join_rides_to_crashes(new_rides, new_crashes, proximity)
        pending.append("arrivals", new_events, ["day_no"])
        keys = ["ride_id", "collision_id", "crash_day"]
        agg_exprs = {
            "crash_dt": "max(crash_dt)",
            "at_start": "bool_or(at_start)",
            "at_end": "bool_or(at_end)",
        }
        combine_and_upsert(
            pending,
            "matches",
            pairs.groupBy(*keys).agg(*aliased_exprs(**agg_exprs)),
            keys,
            "crash_day",
            **agg_exprs,
        )

    return commit_batches(
        endpoints.unionByName(crashes, allowMissingColumns=True),
        folder,
        update_matches,
        every,
    )


def _join_rides_to_crashes(
    rides: DataFrame, crashes: DataFrame, proximity: Proximity
) -> DataFrame:
    crash_sites = crashes.selectExpr(
        "collision_id", "passed_at AS crash_dt", "latitude", "longitude"
    )
    return join_endpoints_to_crashes(
        rides.drop("collision_id"), crash_sites, ["collision_id"], proximity
    ).selectExpr(
        "ride_id",
        "collision_id",
        "crash_dt",
        "date(crash_dt) AS crash_day",
        "is_start AS at_start",
        "NOT is_start AS at_end",
    )


def _read_arrivals_in_window(
    pending: PendingSnapshot, new_events: DataFrame, proximity: Proximity
) -> DataFrame:
    """Read the daily `arrivals` partitions that may overlap the time window of any new event."""
    window_days = proximity.window_s // _DAY_S + 1
    days = new_events.selectExpr(
        f"explode(sequence(day_no - {window_days}, day_no + {window_days})) AS day_no"
    )
    return prune_partitions(pending.read("arrivals"), days, "day_no")
