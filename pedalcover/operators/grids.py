"""Small fixed-size dimension tables, such as the hours of a week, used to fill gaps in reports.

Their size does not depend on the data, so they are safe to broadcast and to use in unpartitioned windows.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.times import DAY_LABELS

WEEK_CELL = ("hour_of_day", "day_of_week")


def number_range(spark: SparkSession, name: str, first: int, last: int) -> DataFrame:
    """Return a single int column with the values from `first` to `last`, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).selectExpr(
        f"int(id) AS {name}"
    )


def week_cells(spark: SparkSession) -> DataFrame:
    """Return all 168 combinations of hour_of_day and day_of_week."""
    return number_range(spark, "hour_of_day", 0, 23).selectExpr(
        "hour_of_day", "explode(sequence(1, 7)) AS day_of_week"
    )


def days_in_year(year: int) -> int:
    return 366 if calendar.isleap(year) else 365


def calendar_days(spark: SparkSession, year: int) -> DataFrame:
    """Return one row per calendar_day of the year."""
    days = number_range(spark, "day_no", 0, days_in_year(year) - 1)
    return days.selectExpr(
        f"date_add(make_date({int(year)}, 1, 1), day_no) AS calendar_day"
    )


def fill_grid(grid: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left-join aggregates whose keys lie within the grid onto it, filling missing bigint counts with 0."""
    join_keys = [name for name in grid.columns if name in aggregates.columns]
    count_columns = [
        name
        for name, dtype in aggregates.dtypes
        if dtype == "bigint" and name not in join_keys
    ]
    return grid.join(F.broadcast(aggregates), join_keys, "left").fillna(
        0, count_columns
    )


def pivot_by_weekday(cells: DataFrame, value_column: str) -> DataFrame:
    """Pivot to one row per hour in the input, with columns mon to sun. Missing cells are null."""
    day_exprs = {
        label.lower(): f"max({value_column}) FILTER (WHERE day_of_week = {day_number})"
        for day_number, label in enumerate(DAY_LABELS, start=1)
    }
    return (
        cells.filter("hour_of_day IS NOT NULL")
        .groupBy("hour_of_day")
        .agg(*aliased_exprs(**day_exprs))
    )
