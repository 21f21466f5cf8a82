"""Wall-clock time expressions, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for trip timestamps and for the date and time fields of collision reports.
TRIP_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?+\z"
CRASH_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"
CRASH_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d\z"

DAY_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
LAST_EARLY_HOUR = 9


def parse_trip_time(timestamp_col: str) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS with optional fractional seconds; null for invalid input."""
    return F.expr(
        f"CASE WHEN {timestamp_col} RLIKE r'{TRIP_TIME_PATTERN}' THEN try_cast({timestamp_col} AS TIMESTAMP_NTZ) END"
    )


def crash_day(date_col: str) -> Column:
    """Parse MM/DD/YYYY; null for other formats and nonexistent dates."""
    iso_date = f"concat_ws('-', substr({date_col}, 7, 4), substr({date_col}, 1, 2), substr({date_col}, 4, 2))"
    return F.expr(
        f"CASE WHEN {date_col} RLIKE r'{CRASH_DATE_PATTERN}' THEN try_cast({iso_date} AS DATE) END"
    )


def parse_crash_minute(time_col: str) -> Column:
    """Parse H:MM as minutes since midnight. Null input defaults to midnight; invalid input returns null."""
    return F.expr(f"""CASE WHEN {time_col} IS NULL THEN 0
                 WHEN {time_col} RLIKE r'{CRASH_TIME_PATTERN}'
                 THEN try_cast(substring_index({time_col}, ':', 1) AS INT) * 60
                      + try_cast(right({time_col}, 2) AS INT)
            END""")


def parse_crash_timestamp(date_col: str, time_col: str) -> Column:
    """Combine a report's date and time into a timestamp; null if either fails to parse."""
    midnight = crash_day(date_col).cast("timestamp_ntz")
    return midnight + F.expr("INTERVAL 1 MINUTE") * parse_crash_minute(time_col)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from start to end, truncated toward zero.

    Uses subtraction because timestampdiff would convert both timestamps using the session time zone.
    """
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, for time bucketing."""
    return elapsed_seconds("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp_col)


def within_seconds_sql(left: str, right: str, seconds: int) -> str:
    """Build a SQL predicate that is true if two timestamps are at most `seconds` apart, at sub-second precision."""
    return f"abs({left} - {right}) <= INTERVAL {int(seconds)} SECONDS"


def day_of_week(timestamp_col: str) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({timestamp_col}) + 1")


def day_label(weekday_col: str) -> Column:
    return F.expr(f"element_at(array{DAY_LABELS}, {weekday_col})")


def hour_of_year(timestamp_col: str, year: int) -> Column:
    """Return wall-clock hours since the start of the given year; null for timestamps in other years."""
    return F.expr(
        f"CASE WHEN year({timestamp_col}) = {int(year)} "
        f"THEN (dayofyear({timestamp_col}) - 1) * 24 + hour({timestamp_col}) END"
    )


def is_rush_hour(hour_col: str) -> Column:
    return F.expr(f"{hour_col} IN {RUSH_HOURS}")


def daypart(hour_col: str) -> Column:
    """Return 'early' through LAST_EARLY_HOUR, 'rest' after it, and null for a null hour."""
    return F.expr(
        f"CASE WHEN {hour_col} <= {LAST_EARLY_HOUR} THEN 'early' "
        f"WHEN {hour_col} > {LAST_EARLY_HOUR} THEN 'rest' END"
    )
