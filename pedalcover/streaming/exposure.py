"""Incrementally update each station's crash exposure as reports are added, corrected and withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcover.config import CrashScope, ScoringRules
from pedalcover.functions.bicycles import is_bike_vehicle
from pedalcover.operators import station_risk as risk
from pedalcover.operators.crashes import (
    init_crash_history,
    bike_collision_ids,
    effective_amendments,
    filter_timestamped_crashes,
    with_bike_flags,
    with_id_range,
)
from pedalcover.operators.joins import prune_partitions, lookup_join
from pedalcover.operators.staging import materialize
from pedalcover.sources.store import PendingSnapshot, TableStore
from pedalcover.streaming.running import commit_batches, combine_and_upsert

_CRASH_KEY = ["collision_id"]
_PARTITIONED_CRASH_KEY = ["collision_id", "id_range"]


def track_station_exposure(
    amendments: DataFrame,
    crashes: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    folder: str,
    arriving_vehicles: DataFrame | None = None,
    scope: CrashScope = CrashScope(),
    rules: ScoringRules = ScoringRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `exposure` table, along with the amended crash `history` and its `bike_ids`.

    The first run bootstraps from the stored crashes and vehicles, which are never read again. Exposure is
    additive, so each batch retracts the old version of a changed collision and adds the new one, writing
    only the stations near either version. A collision changes through an amendment or a bicycle record in
    the `arriving_vehicles` stream, which may duplicate stored records. Arrival order does not affect the result.

    `history` and `bike_ids` share a partition key, and each batch reads only the partitions of its collisions.
    """
    stations = materialize(stations)

    def aggregate_exposure(flagged_crashes: DataFrame, weight_expr: str) -> DataFrame:
        terms = {
            name: f"{weight_expr} * bigint({term})"
            for name, term in risk.EXPOSURE_TERMS.items()
        }
        return risk.aggregate_crashes_by_station(
            filter_timestamped_crashes(flagged_crashes.filter("NOT withdrawn"), scope),
            stations,
            rules,
            terms,
        )

    def apply_changes(pending: PendingSnapshot, batch_df: DataFrame) -> None:
        batch_df = materialize(with_id_range(batch_df))
        batch_amendments = batch_df.filter("amendment_id IS NOT NULL")
        bicycles = batch_df.filter("amendment_id IS NULL")
        new_bike_ids = (
            bicycles.select(_PARTITIONED_CRASH_KEY)
            .distinct()
            .join(_saved(pending, "bike_ids", bicycles), _CRASH_KEY, "anti")
        )
        new_bike_ids = materialize(new_bike_ids)
        affected_keys = materialize(
            new_bike_ids.union(
                batch_amendments.select(_PARTITIONED_CRASH_KEY)
            ).distinct()
        )
        history, existing_bike_ids = (
            materialize(
                lookup_join(
                    _saved(pending, table, affected_keys),
                    affected_keys,
                    _CRASH_KEY,
                    how="semi",
                )
            )
            for table in ("history", "bike_ids")
        )
        amended_crashes = pending.upsert(
            "history",
            with_id_range(effective_amendments(batch_amendments, history)),
            _CRASH_KEY,
        )
        pending.append("bike_ids", new_bike_ids)

        old_versions = lookup_join(
            history,
            new_bike_ids.union(amended_crashes.select(_PARTITIONED_CRASH_KEY)),
            _CRASH_KEY,
            how="semi",
        )
        new_versions = amended_crashes.unionByName(
            lookup_join(old_versions, amended_crashes, _CRASH_KEY, how="anti")
        )
        retractions = with_bike_flags(old_versions, existing_bike_ids).withColumn(
            "sign", F.lit(-1)
        )
        deltas = retractions.unionByName(
            with_bike_flags(
                new_versions, existing_bike_ids.union(new_bike_ids)
            ).withColumn("sign", F.lit(1))
        )
        combine_and_upsert(
            pending,
            "exposure",
            aggregate_exposure(deltas, "sign"),
            ["station_id"],
            **risk.EXPOSURE_SUMS,
        )

    store = TableStore(stations.sparkSession, folder)
    if not store.exists():
        with store.commit() as pending:
            history = pending.replace(
                "history", with_id_range(init_crash_history(crashes)), ["id_range"]
            )
            bike_ids = pending.replace(
                "bike_ids", with_id_range(bike_collision_ids(vehicles)), ["id_range"]
            )
            initial_exposure = aggregate_exposure(
                with_bike_flags(history, bike_ids), "1"
            )
            pending.replace(
                "exposure",
                risk.with_exposure(stations.select("station_id"), initial_exposure),
            )
    if arriving_vehicles is not None:
        bicycles = arriving_vehicles.filter(is_bike_vehicle()).select(_CRASH_KEY)
        amendments = amendments.unionByName(bicycles, allowMissingColumns=True)
    return commit_batches(amendments, folder, apply_changes, every)


def _saved(pending: PendingSnapshot, table: str, collisions: DataFrame) -> DataFrame:
    return prune_partitions(pending.read(table), collisions, "id_range")
