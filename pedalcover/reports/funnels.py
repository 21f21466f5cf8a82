"""Row counts after each cleaning step, computed in a single pass over the table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CrashScope
from pedalcover.functions import geo
from pedalcover.functions.numbers import all_present
from pedalcover.operators.crashes import with_bike_flags, with_crash_timestamp
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize
from pedalcover.operators.trips import (
    COORDINATES,
    has_plausible_duration,
    has_start,
    with_duration,
)


def build_funnel(
    df: DataFrame, filters_by_consumer: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return row counts per consumer and step, applying each consumer's filters cumulatively in order."""
    steps = []
    for consumer, filters in filters_by_consumer.items():
        cumulative_predicate = F.lit(True)
        previous_count = F.lit(None).cast("bigint")
        for step_no, (step, predicate) in enumerate(
            {"loaded": cumulative_predicate, **filters}.items()
        ):
            cumulative_predicate &= predicate
            retained_count = F.count_if(cumulative_predicate)
            fields = {
                "consumer": F.lit(consumer),
                "step_no": F.lit(step_no),
                "step": F.lit(step),
                "rows_kept": retained_count,
                "rows_removed": previous_count - retained_count,
                "removed_share": F.try_divide(
                    previous_count - retained_count, previous_count
                ),
            }
            steps.append(
                F.struct(*(value.alias(name) for name, value in fields.items()))
            )
            previous_count = retained_count
    return df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def build_trip_funnel(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the trip filter funnels for exploration, flows and pricing."""
    stations = materialize(stations)
    for endpoint in ("start", "end"):
        trips = lookup_join(
            trips,
            stations,
            {f"{endpoint}_station_id": "station_id"},
            {f"known_{endpoint}": "station_id"},
            "left",
        )
    return build_funnel(
        with_duration(trips),
        {
            "exploration": {
                "duration": has_plausible_duration(),
                "coordinates": all_present(*COORDINATES),
            },
            "flows": {
                "both_ids": F.isnotnull("start_station_id")
                & F.isnotnull("end_station_id"),
                "known_stations": F.isnotnull("known_start") & F.isnotnull("known_end"),
            },
            "pricing": {
                "start_present": has_start(),
                "known_station": F.isnotnull("known_start"),
            },
        },
    )


def build_crash_funnel(
    crashes: DataFrame, bike_ids: DataFrame, scope: CrashScope = CrashScope()
) -> DataFrame:
    """Build the filter funnel from the full collision history to the bicycle crashes in scope."""
    filters = {
        "readable": F.isnotnull("crash_dt"),
        "in_year": (
            F.lit(True) if scope.year is None else F.year("crash_dt") == scope.year
        ),
        "geocoded": all_present("latitude", "longitude"),
        "in_box": geo.in_box("latitude", "longitude", scope.box),
        "bicycle": F.col("is_bike_crash"),
    }
    flagged_crashes = with_crash_timestamp(with_bike_flags(crashes, bike_ids))
    return build_funnel(flagged_crashes, {"crashes": filters}).drop(
        "consumer", "removed_share"
    )
