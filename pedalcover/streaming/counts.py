"""Streaming counts. No watermarks are used, because late data must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcover.config import Assumptions, CrashScope
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.crashes import clean_crashes
from pedalcover.operators.grids import WEEK_CELL
from pedalcover.operators.joins import prune_partitions
from pedalcover.operators.multipliers import week_cell_counts, week_multipliers
from pedalcover.operators.staging import materialize
from pedalcover.operators.trips import is_casual, with_start_parts
from pedalcover.sources.store import PendingSnapshot
from pedalcover.streaming.running import (
    TableLoader,
    get_bike_collision_ids,
    commit_batches,
    combine_and_upsert,
)


def count_departures(
    trips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `departures` table: total, casual and rush-hour departures per station and day.

    Streaming state holds one row per station and day, regardless of trip volume.
    """
    keys = ["start_station_id", "ride_day"]
    counts = (
        with_start_parts(trips.filter("start_station_id IS NOT NULL"))
        .filter("started_at IS NOT NULL")
        .withColumn("ride_day", F.to_date("started_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_casual() == 1).alias("casual_departures"),
            F.count_if(times.is_rush_hour("hour_of_day")).alias("rush_departures"),
        )
    )

    def upsert_departures(pending: PendingSnapshot, updated_counts: DataFrame) -> None:
        pending.upsert("departures", updated_counts, keys)

    return commit_batches(counts, folder, upsert_departures, every, mode="update")


def track_temporal_multipliers(
    crashes: DataFrame,
    load_vehicles: TableLoader,
    folder: str,
    scope: CrashScope = CrashScope(),
    every: str | None = None,
) -> StreamingQuery:
    """Rewrite the 168 hour-of-week rows of `multipliers` after each micro-batch of crash reports.

    Each crash is classified using the vehicle records available when it arrives.
    """

    def update_multipliers(pending: PendingSnapshot, batch_df: DataFrame) -> None:
        counts = week_cell_counts(
            clean_crashes(
                batch_df, get_bike_collision_ids(batch_df, load_vehicles), scope
            ).filter("is_bike_crash")
        )
        if "multipliers" in pending.tables:
            counts = counts.union(pending.read("multipliers").select(counts.columns))
        totals = counts.groupBy(*WEEK_CELL).agg(
            *aliased_exprs(accident_count="sum(accident_count)")
        )
        # Materialize first so that computing the batch is not subject to the broadcast timeout.
        pending.replace("multipliers", week_multipliers(materialize(totals)))

    return commit_batches(crashes, folder, update_multipliers, every)


def track_premium_ledger(
    policies: DataFrame,
    folder: str,
    partner_rate: float = Assumptions.partner_rate,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `ledger` table: policies sold, premium and the operator's share per day.

    A sale can be redelivered at any time, so deduplication needs every policy counted so far.
    These are stored in the `sales` table rather than in executor state, which would grow unbounded.
    Duplicates share the original's sale day, so each batch reads only the partitions for its own days.
    """

    def update_ledger(pending: PendingSnapshot, batch_df: DataFrame) -> None:
        sales = materialize(batch_df.distinct())
        if "sales" in pending.tables:
            existing_sales = prune_partitions(pending.read("sales"), sales, "sale_day")
            sales = materialize(sales.join(existing_sales, "policy_id", "anti"))
        pending.append("sales", sales, ["sale_day"])
        daily_totals = sales.groupBy("sale_day").agg(
            *aliased_exprs(
                policy_count="count(*)", premium_cents="coalesce(sum(charged_cents), 0)"
            )
        )
        combine_and_upsert(
            pending,
            "ledger",
            daily_totals,
            ["sale_day"],
            policy_count="sum(policy_count)",
            premium_cents="sum(premium_cents)",
            partner_share_usd=f"{partner_rate}D * sum(premium_cents) / 100",
        )

    sales_stream = policies.selectExpr(
        "policy_id", "date(bought_at) AS sale_day", "charged_cents"
    )
    return commit_batches(sales_stream, folder, update_ledger, every)
