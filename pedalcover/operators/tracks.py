"""Time-series operations on GPS tracks.

A device that never stops reporting can cause extreme skew on one ride_id, so windows over fixes are
partitioned by ride and hour. The last fix from earlier hours is carried forward into each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.functions import times
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize

_SECONDS_PER_HOUR = 3600


def build_legs(tracks: DataFrame) -> DataFrame:
    """Pair consecutive GPS fixes per ride_id as `origin` and `fix` structs of recorded_at, latitude and longitude."""
    return (
        _with_previous_fix(_deduplicate_fixes(tracks))
        .filter("previous IS NOT NULL")
        .selectExpr("ride_id", "previous AS origin", "fix")
    )


def with_latest_fix(
    events: DataFrame, tracks: DataFrame, timestamp_col: str
) -> DataFrame:
    """As-of join each event to its ride's latest `fix` struct at or before `timestamp_col`, with no age limit."""
    event_times = (
        events.select("ride_id", F.col(timestamp_col).alias("moment"))
        .dropna()
        .distinct()
    )
    timeline = _with_previous_fix(
        _deduplicate_fixes(tracks).unionByName(event_times, allowMissingColumns=True)
    )
    join_keys = {"ride_id": "ride_id", timestamp_col: "moment"}
    return lookup_join(
        events, timeline.filter("fix IS NULL"), join_keys, {"fix": "previous"}, "left"
    )


def _deduplicate_fixes(tracks: DataFrame) -> DataFrame:
    """Keep one `fix` per ride_id and timestamp, breaking ties by smallest latitude, then longitude."""
    valid_tracks = tracks.dropna(subset=["ride_id", "recorded_at"])
    fix = F.struct("recorded_at", "latitude", "longitude")
    return valid_tracks.groupBy("ride_id", F.col("recorded_at").alias("moment")).agg(
        F.min(fix).alias("fix")
    )


def _with_previous_fix(timeline: DataFrame) -> DataFrame:
    """Add the ride's `previous` fix. Rows with a null fix sort after a fix with the same timestamp."""
    partition_cols = ["ride_id", "hour_no"]
    rows = materialize(
        timeline.withColumn(
            "hour_no", F.floor(times.epoch_seconds("moment") / _SECONDS_PER_HOUR)
        )
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    prior_hours_window = (
        Window.partitionBy("ride_id").orderBy("hour_no").rowsBetween(*frame_bounds)
    )
    prior_rows_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("moment", F.isnull("fix"))
        .rowsBetween(*frame_bounds)
    )
    last_fixes = rows.groupBy(*partition_cols).agg(F.max("fix").alias("last_fix"))
    carryover_fixes = last_fixes.select(
        *partition_cols, F.max("last_fix").over(prior_hours_window).alias("handed")
    ).filter("handed IS NOT NULL")
    return rows.join(carryover_fixes, partition_cols, "left").select(
        *timeline.columns,
        F.coalesce(F.max("fix").over(prior_rows_window), "handed").alias("previous"),
    )
