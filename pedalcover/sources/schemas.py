"""Input table schemas and the column layouts of their source files."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """A table column and its header name in the landed CSV files."""

    name: str
    type: str
    header: str


TRIP_FIELDS = tuple(
    Field(name, data_type, header=name)
    for name, data_type in (
        ("ride_id", "string"),
        ("rideable_type", "string"),
        ("started_at", "string"),
        ("ended_at", "string"),
        ("start_station_name", "string"),
        ("start_station_id", "string"),
        ("end_station_name", "string"),
        ("end_station_id", "string"),
        ("start_lat", "double"),
        ("start_lng", "double"),
        ("end_lat", "double"),
        ("end_lng", "double"),
        ("member_casual", "string"),
    )
)

# Header mappings for the police exports, in crash table column order.
CRASH_FIELDS = (
    Field("collision_id", "bigint", "COLLISION_ID"),
    Field("crash_date", "string", "CRASH DATE"),
    Field("crash_time", "string", "CRASH TIME"),
    Field("borough", "string", "BOROUGH"),
    Field("latitude", "double", "LATITUDE"),
    Field("longitude", "double", "LONGITUDE"),
    Field("persons_injured", "bigint", "NUMBER OF PERSONS INJURED"),
    Field("persons_killed", "bigint", "NUMBER OF PERSONS KILLED"),
    Field("cyclists_injured", "bigint", "NUMBER OF CYCLIST INJURED"),
    Field("cyclists_killed", "bigint", "NUMBER OF CYCLIST KILLED"),
    Field("vehicle_type_1", "string", "VEHICLE TYPE CODE 1"),
    Field("vehicle_type_2", "string", "VEHICLE TYPE CODE 2"),
    Field("contributing_factor_1", "string", "CONTRIBUTING FACTOR VEHICLE 1"),
)

VEHICLE_FIELDS = (
    Field("collision_id", "bigint", "COLLISION_ID"),
    Field("vehicle_type", "string", "VEHICLE_TYPE"),
)

TRIP_COLUMNS = tuple(field.name for field in TRIP_FIELDS)
CRASH_COLUMNS = tuple(field.name for field in CRASH_FIELDS)
VEHICLE_COLUMNS = tuple(field.name for field in VEHICLE_FIELDS)


def _to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


TABLE_SCHEMAS = {
    "trips": f"{_to_ddl(TRIP_FIELDS)}, source_file string",
    "crashes": _to_ddl(CRASH_FIELDS),
    "crash_vehicles": _to_ddl(VEHICLE_FIELDS),
    "crash_amendments": f"amendment_id bigint, {_to_ddl(CRASH_FIELDS)}, withdrawn boolean",
    "weather_hours": "observed_at timestamp_ntz, temperature_c double, precipitation_mm double",
    "ride_policies": (
        "policy_id bigint, ride_id string, bought_at timestamp_ntz, charged_cents bigint"
    ),
    "ride_claims": (
        "claim_id bigint, policy_id bigint, reported_at timestamp_ntz, incident_at timestamp_ntz, "
        "incident_lat double, incident_lng double, claim_status string, payout_cents bigint"
    ),
    "ride_tracks": "ride_id string, recorded_at timestamp_ntz, latitude double, longitude double",
}
