"""Temporal, rider and weather risk multipliers for trips. Each averages about 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.grids import (
    WEEK_CELL,
    days_in_year,
    fill_grid,
    number_range,
    week_cells,
)
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.quantiles import exact_quantiles, median, with_overall_group
from pedalcover.operators.trips import with_duration

RIDER_COLUMNS = (
    "member_casual",
    "trip_count",
    "median_min",
    "overall_median_min",
    "rider_multiplier",
)
WEATHER_FLAGS = ("is_wet", "is_freezing")


def week_cell_counts(bike_crashes: DataFrame) -> DataFrame:
    """Compute accident_count for each hour and weekday with at least one crash.

    The input must have either crash_dt, or a crash_day date and a separate nullable hour_of_day.
    """
    day_column = "crash_day" if "crash_day" in bike_crashes.columns else "crash_dt"
    hour = (
        F.col("hour_of_day")
        if "hour_of_day" in bike_crashes.columns
        else F.hour("crash_dt")
    )
    cells = bike_crashes.select(hour.cast("int"), times.day_of_week(day_column)).toDF(
        *WEEK_CELL
    )
    return (
        cells.dropna()
        .groupBy(*WEEK_CELL)
        .agg(*aliased_exprs(accident_count="count(*)"))
    )


def week_multipliers(counts: DataFrame) -> DataFrame:
    """Divide the count in each of the 168 cells by the mean. Empty cells count as low risk, not average."""
    return fill_grid(week_cells(counts.sparkSession), counts).withColumn(
        "temporal_multiplier",
        F.expr("try_divide(accident_count, avg(accident_count) OVER ())"),
    )


def temporal_multipliers(bike_crashes: DataFrame) -> DataFrame:
    """Compute the multiplier for each hour of the week. A value of 2 means twice the mean crash count."""
    return week_multipliers(week_cell_counts(bike_crashes))


def duration_counts(
    trips: DataFrame, by: Sequence[str], range_columns: Sequence[str] = ()
) -> DataFrame:
    """Count `trips` per segment and duration_min, with min_NAME and max_NAME for each of `range_columns`.

    Durations are whole seconds, so the result has a few thousand rows per segment.
    """
    range_exprs = {
        f"{agg}_{name}": f"{agg}({name})"
        for name in range_columns
        for agg in ("min", "max")
    }
    return (
        with_duration(trips)
        .groupBy(*by, "duration_min")
        .agg(*aliased_exprs(trips="count(*)", **range_exprs))
    )


def duration_medians(
    counts: DataFrame, by: Sequence[str], range_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate duration_counts per segment into trip_count, all_trips, and exact median_min and overall_median_min."""
    range_aggs = [(agg, name) for name in range_columns for agg in ("min", "max")]
    medians = exact_quantiles(
        with_overall_group(counts, by),
        ["is_total", *by],
        {"median_min": median("duration_min")},
        weight="trips",
        trip_count="sum(trips)",
        **{f"{agg}_{name}": f"{agg}({agg}_{name})" for agg, name in range_aggs},
    )
    medians_with_overall = with_group_aggregates(
        medians,
        overall_median_min="max(IF(is_total, median_min, NULL))",
        all_trips="max(trip_count)",
    )
    return medians_with_overall.filter("NOT is_total").drop("is_total")


def rider_multipliers(
    trips: DataFrame, by: Sequence[str] = ("member_casual",)
) -> DataFrame:
    """Divide each segment's median duration by the overall median. Time in traffic is a proxy for exposure."""
    return rider_multipliers_from_counts(duration_counts(trips, by), by)


def rider_multipliers_from_counts(
    counts: DataFrame, by: Sequence[str], range_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute rider_multipliers from the output of duration_counts."""
    return (
        duration_medians(counts, by, range_columns)
        .withColumn(
            "rider_multiplier", F.try_divide("median_min", "overall_median_min")
        )
        .drop("all_trips")
    )


def hourly_weather(observations: DataFrame, year: int = MODEL_YEAR) -> DataFrame:
    """Return is_wet and is_freezing for every hour_no of the year, or null for hours without a reading."""
    flags = observations.groupBy(
        times.hour_of_year("observed_at", year).alias("hour_no")
    ).agg(
        *aliased_exprs(
            is_wet="bool_or(nanvl(precipitation_mm, NULL) > 0)",
            is_freezing="bool_or(nanvl(temperature_c, NULL) <= 0)",
        )
    )
    return fill_grid(
        number_range(
            observations.sparkSession, "hour_no", 0, 24 * days_in_year(year) - 1
        ),
        flags,
    )


def weather_multipliers(
    bike_crashes: DataFrame, weather: DataFrame, year: int = MODEL_YEAR
) -> DataFrame:
    """Divide the hourly crash rate for each hourly_weather condition by the rate for the whole year."""
    counts = bike_crashes.groupBy(
        times.hour_of_year("crash_dt", year).alias("hour_no")
    ).count()
    condition_totals = (
        fill_grid(weather, counts)
        .groupBy(*WEATHER_FLAGS)
        .agg(*aliased_exprs(hour_count="count(*)", bike_crashes="sum(count)"))
    )
    yearly_rate = "sum(bike_crashes) OVER () / sum(hour_count) OVER ()"
    return condition_totals.withColumn(
        "weather_multiplier",
        F.expr(f"try_divide(bike_crashes / hour_count, {yearly_rate})"),
    )


def with_weather(
    trips: DataFrame, weather: DataFrame, year: int = MODEL_YEAR
) -> DataFrame:
    """Add the weather flags for the hour of each trip's parsed started_at. Flags are null outside the year."""
    trips_with_hour = trips.withColumn(
        "hour_no", times.hour_of_year("started_at", year)
    )
    return lookup_join(
        trips_with_hour, weather, ["hour_no"], WEATHER_FLAGS, "left"
    ).drop("hour_no")
