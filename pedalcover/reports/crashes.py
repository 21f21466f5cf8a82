"""Reports on bicycle crash times, locations and casualties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.crashes import with_scoring_flags
from pedalcover.operators.grids import calendar_days, fill_grid, pivot_by_weekday


def casualty_totals(bike_crashes: DataFrame) -> DataFrame:
    """Return a single row with the total crashes, cyclists injured and cyclists killed."""
    return bike_crashes.agg(
        *aliased_exprs(
            bike_crashes="count(*)",
            cyclists_injured="coalesce(sum(cyclists_injured), 0)",
            cyclists_killed="coalesce(sum(cyclists_killed), 0)",
        )
    )


def by_borough(bike_crashes: DataFrame) -> DataFrame:
    """Count crashes by borough, grouping null boroughs under UNKNOWN."""
    return _count_crashes_by(bike_crashes.fillna("UNKNOWN", ["borough"]), "borough")


def by_hour(dated_bike_crashes: DataFrame) -> DataFrame:
    """Count crashes by hour of day, excluding those with an unparseable time."""
    return _count_crashes_by(
        dated_bike_crashes.filter("hour_of_day IS NOT NULL"), "hour_of_day"
    )


def by_weekday(dated_bike_crashes: DataFrame) -> DataFrame:
    """Count crashes by day of week and add day labels. Days with no crashes are omitted."""
    return _count_crashes_by(dated_bike_crashes, "day_of_week").select(
        "day_of_week", times.day_label("day_of_week").alias("day_label"), "crash_count"
    )


def bike_test_agreement(clean_crashes: DataFrame) -> DataFrame:
    """Count crashes and cyclist casualties per combination of the three bicycle flags (at most four occur)."""
    flag_cols = ("has_bike_vehicle", "is_bike_narrow", "is_bike_crash")
    return (
        with_scoring_flags(clean_crashes)
        .groupBy(*flag_cols)
        .agg(
            *aliased_exprs(
                crash_count="count(*)", cyclist_casualties="sum(cyclist_casualties)"
            )
        )
        .selectExpr(
            *flag_cols,
            "crash_count",
            "crash_count / sum(crash_count) OVER () AS share",
            "cyclist_casualties",
        )
    )


def temporal_matrix(temporal_multipliers: DataFrame) -> DataFrame:
    """Pivot the temporal multipliers into a 24x7 hour-by-weekday matrix with the overall min and max."""
    day_cols_sql = ", ".join(label.lower() for label in times.DAY_LABELS)
    return pivot_by_weekday(temporal_multipliers, "temporal_multiplier").selectExpr(
        "*",
        f"min(least({day_cols_sql})) OVER () AS min_multiplier",
        f"max(greatest({day_cols_sql})) OVER () AS max_multiplier",
    )


def daily_risk_index(
    bike_crashes: DataFrame, clean_trips: DataFrame, year: int = MODEL_YEAR
) -> DataFrame:
    """Return each day's bicycle crash count, its ratio to the year's daily mean, and crashes per 1,000 trips."""
    days = calendar_days(bike_crashes.sparkSession, year)
    for df, timestamp_col, count_col in (
        (bike_crashes, "crash_dt", "bike_crashes"),
        (clean_trips, "started_at", "trip_count"),
    ):
        event_dates = df.selectExpr(f"date({timestamp_col}) AS calendar_day")
        dates_in_year = event_dates.filter(F.year("calendar_day") == year)
        counts = dates_in_year.groupBy("calendar_day").agg(
            F.count("*").alias(count_col)
        )
        days = fill_grid(days, counts)
    return days.selectExpr(
        "*",
        "try_divide(bike_crashes, avg(bike_crashes) OVER ()) AS daily_multiplier",
        "try_divide(1000 * bike_crashes, trip_count) AS crashes_per_1000_trips",
    )


def _count_crashes_by(crashes: DataFrame, group_col: str) -> DataFrame:
    return crashes.groupBy(group_col).agg(F.count("*").alias("crash_count"))
