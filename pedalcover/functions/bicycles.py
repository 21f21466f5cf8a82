"""Three null-safe predicates for bicycle involvement. Missing data evaluates to false.

Vehicle types are free text, so keywords are matched as substrings. This matches "E-Bike",
but also "Motorbike", a known false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bicycle keywords for the vehicle table, station scoring and the broad predicate, respectively.
VEHICLE_KEYWORDS = ("bicycle", "bike")
NARROW_KEYWORDS = ("BIKE", "BICYCLE", "CYCLIST")
BROAD_KEYWORDS = ("BIKE", "BICYCLE", "CYCLIST", "E-BIK")


def _contains_any(column: str, keywords: Sequence[str]) -> Column:
    return F.expr(
        f"{column} IS NOT NULL AND {column} RLIKE '(?iu){'|'.join(keywords)}'"
    )


def is_bike_vehicle() -> Column:
    """True if a row of the vehicle table describes a bicycle."""
    return _contains_any("vehicle_type", VEHICLE_KEYWORDS)


def is_bike_narrow() -> Column:
    """Narrow predicate for station scoring: true if the vehicle table or the first vehicle indicates a bicycle."""
    return F.expr("has_bike_vehicle IS TRUE") | _contains_any(
        "vehicle_type_1", NARROW_KEYWORDS
    )


def is_bike_crash() -> Column:
    """Broad predicate: true if any vehicle is a bicycle, or a cyclist was injured or killed."""
    return (
        F.expr(
            "(has_bike_vehicle OR cyclists_injured > 0 OR cyclists_killed > 0) IS TRUE"
        )
        | _contains_any("vehicle_type_1", BROAD_KEYWORDS)
        | _contains_any("vehicle_type_2", BROAD_KEYWORDS)
    )


def cyclist_casualties() -> Column:
    """Return the number of cyclists injured or killed, treating null counts as zero."""
    return F.expr("coalesce(cyclists_injured, 0) + coalesce(cyclists_killed, 0)")
