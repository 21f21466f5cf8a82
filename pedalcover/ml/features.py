"""Features available at the start of a ride, derived from crashes before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CASUAL, GROUND, Proximity, ScoringRules
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.grids import WEEK_CELL, fill_grid, number_range, week_cells
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.multipliers import week_cell_counts
from pedalcover.operators.staging import materialize
from pedalcover.operators.station_risk import aggregate_crashes_by_station

ELECTRIC_BIKE = "electric_bike"

STATION_FEATURES = ("station_crashes", "destination_crashes", "station_time_lift")
RIDE_FEATURES = ("is_casual", "is_electric")
PROXIMITY_FEATURES = (*STATION_FEATURES, "hour_rate", "season_rate", *RIDE_FEATURES)

_BAND_HOURS = 6

# Pseudo-count that shrinks estimates based on few crashes toward the citywide pattern.
_PRIOR_CRASHES = 20


def ride_features() -> dict[str, Column]:
    """Return RIDE_FEATURES as 0/1 indicator columns. An unknown rider or bike type maps to 0."""
    return {
        "is_casual": F.expr(f"double(member_casual <=> '{CASUAL}')"),
        "is_electric": F.expr(f"double(rideable_type <=> '{ELECTRIC_BIKE}')"),
    }


def station_features(
    stations: DataFrame,
    known_crashes: DataFrame,
    routes: DataFrame,
    cutoff: date,
    proximity: Proximity = Proximity(),
) -> DataFrame:
    """Compute log-scaled STATION_FEATURES per station, six-hour band and fold.

    Training labels are derived from the same crashes that are counted here. To avoid target leakage,
    each month of the cutoff year is a fold, and its rides get out-of-fold counts.
    """
    stations = materialize(stations)
    key_columns = ["station_id", "band", "fold"]
    keyed_crashes = known_crashes.withColumns(
        _band_and_fold_columns("crash_dt", cutoff)
    )
    scoring_rules = ScoringRules(proximity.radius_m, GROUND)
    counts = materialize(
        aggregate_crashes_by_station(
            keyed_crashes, stations, scoring_rules, {"count": "1"}, ["band", "fold"]
        )
    )

    station_totals = counts.groupBy("station_id").agg(
        *aliased_exprs(at_end="sum(count)")
    )
    destinations = (
        lookup_join(
            routes, station_totals, {"end_station_id": "station_id"}, ["at_end"], "left"
        )
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            *aliased_exprs(
                at_ends="sum(trip_count * coalesce(at_end, 0)) / sum(trip_count)"
            )
        )
    )
    bands = number_range(stations.sparkSession, "band", 0, 24 // _BAND_HOURS - 1)
    city_shares = fill_grid(
        bands, counts.groupBy("band").agg(*aliased_exprs(pairs="sum(count)"))
    ).selectExpr("band", "(pairs + 1) / sum(pairs + 1) OVER () AS city_share")

    def out_of_fold_count_sql(*keys: str) -> str:
        partition_keys = ", ".join(keys)
        return f"sum(count) OVER (PARTITION BY {partition_keys}) - sum(count) OVER (PARTITION BY {partition_keys}, fold)"

    lift_sql = (
        f"(in_band / city_share + {_PRIOR_CRASHES}) / (all_day + {_PRIOR_CRASHES})"
    )
    return (
        stations.select("station_id")
        .join(destinations, "station_id", "left")
        .selectExpr("*", f"explode(sequence(0, {24 // _BAND_HOURS - 1})) AS band")
        .selectExpr("*", "explode(sequence(0, 12)) AS fold")
        .join(counts, key_columns, "left")
        .fillna(0, ["count"])
        .join(F.broadcast(city_shares), "band")
        .select(
            "*",
            *aliased_exprs(
                all_day=out_of_fold_count_sql("station_id"),
                in_band=out_of_fold_count_sql("station_id", "band"),
            ),
        )
        .selectExpr(
            *key_columns,
            "round(log1p(all_day), 1) AS station_crashes",
            "round(log1p(coalesce(at_ends, all_day)), 1) AS destination_crashes",
            f"round(ln({lift_sql}), 1) AS station_time_lift",
        )
    )


def hour_features(known_crashes: DataFrame) -> DataFrame:
    """Compute hour_rate, the log crash rate per hour and day of week, pooled within weekdays and weekends."""
    hourly_counts = fill_grid(
        week_cells(known_crashes.sparkSession), week_cell_counts(known_crashes)
    )
    pooled_mean_sql = (
        "avg(accident_count) OVER (PARTITION BY hour_of_day, day_of_week > 5)"
    )
    rate_sql = f"({pooled_mean_sql} + 0.5) / (avg(accident_count) OVER () + 0.5)"
    return hourly_counts.selectExpr(
        *WEEK_CELL, f"round(ln({rate_sql}), 1) AS hour_rate"
    )


def season_features(known_crashes: DataFrame, cutoff: date) -> DataFrame:
    """Compute season_rate, the log crash rate per month, from the complete years before the cutoff year."""
    past_crashes = known_crashes.filter(F.year("crash_dt") < cutoff.year)
    monthly_counts = fill_grid(
        number_range(known_crashes.sparkSession, "month", 1, 12),
        past_crashes.groupBy(F.month("crash_dt").alias("month")).count(),
    )
    rate_sql = f"(count + {_PRIOR_CRASHES}) / (avg(count) OVER () + {_PRIOR_CRASHES})"
    return monthly_counts.selectExpr(
        "month", f"round(ln({rate_sql}), 1) AS season_rate"
    )


def with_proximity_features(
    rides: DataFrame,
    station_lookup: DataFrame,
    hour_lookup: DataFrame,
    season_lookup: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Add PROXIMITY_FEATURES using the three feature tables. `rides` must have the `with_start_parts` columns."""
    keyed_rides = rides.withColumns(
        {**_band_and_fold_columns("started_at", cutoff), **ride_features()}
    )
    join_keys = {"start_station_id": "station_id", "band": "band", "fold": "fold"}
    with_station_features = lookup_join(
        keyed_rides, station_lookup, join_keys, STATION_FEATURES
    ).drop("band", "fold")
    with_hour_features = lookup_join(
        with_station_features, hour_lookup, WEEK_CELL, ["hour_rate"]
    )
    return lookup_join(with_hour_features, season_lookup, ["month"], ["season_rate"])


def _band_and_fold_columns(timestamp_column: str, cutoff: date) -> dict[str, Column]:
    return {
        "band": F.expr(f"int(hour({timestamp_column}) div {_BAND_HOURS})"),
        "fold": F.expr(
            f"IF(year({timestamp_column}) >= {cutoff.year}, month({timestamp_column}), 0)"
        ),
    }
