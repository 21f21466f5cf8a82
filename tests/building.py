"""Builders for small test inputs. All rides, crashes, policies and files are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import math
import random
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcover.sources.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

# Three stations, kilometres apart.
STATION_COORDS = {"A": (40.70, -74.00), "B": (40.73, -73.99), "C": (40.76, -73.95)}

FRIDAY_16 = "2025-06-06 16:00:00"
MONDAY_8 = "2025-06-02 08:00:00"

_id_counter = itertools.count(1)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. `schema` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_make_arrow_table(spark_schema, rows), spark_schema)


def add_file(data_dir: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never sees a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = _make_arrow_table(StructType.fromDDL(TABLE_SCHEMAS[table]), rows)
    pq.write_table(arrow_table, table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def make_trip(
    start: str = "A",
    end: str = "B",
    rider: str | None = "member",
    at: str = FRIDAY_16,
    minutes: float = 10,
    **overrides: object,
) -> dict:
    row = {
        "ride_id": f"R{next(_id_counter):06d}",
        "rideable_type": "classic_bike",
        "started_at": at,
        "ended_at": str(datetime.fromisoformat(at) + timedelta(minutes=minutes)),
        "member_casual": rider,
        "source_file": "202506-tripdata.zip",
    }
    for endpoint, station in (("start", start), ("end", end)):
        lat, lng = STATION_COORDS.get(station, (40.80, -73.90))
        row |= {
            f"{endpoint}_station_name": f"Dock {station}",
            f"{endpoint}_station_id": station,
        }
        row |= {f"{endpoint}_lat": lat, f"{endpoint}_lng": lng}
    return row | overrides


def make_crash(
    near: str = "A",
    date: str | None = "06/06/2025",
    time: str | None = "16:05",
    **overrides: object,
) -> dict:
    lat, lng = STATION_COORDS.get(near, (40.90, -73.70))
    row = {
        "collision_id": next(_id_counter),
        "crash_date": date,
        "crash_time": time,
        "borough": "HARBOUR",
        "latitude": lat,
        "longitude": lng,
        "persons_injured": 0,
        "persons_killed": 0,
        "cyclists_injured": 0,
        "cyclists_killed": 0,
        "vehicle_type_1": "Sedan",
        "vehicle_type_2": None,
        "contributing_factor_1": None,
    }
    return row | overrides


def make_bike_crash(*args: str | None, **overrides: object) -> dict:
    return make_crash(*args, **{"vehicle_type_1": "Bike", **overrides})


def csv_bytes(
    header: Sequence[str], rows: Iterable[Sequence], line_terminator: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue().encode()


def zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_landing_files(landing_dir: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def great_circle_m(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """Compute the distance in metres from the chord length, independently of the haversine formula under test."""

    def to_unit_vector(lat: float, lng: float) -> tuple[float, float, float]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371000
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lng1), to_unit_vector(lat2, lng2)) / 2,
            )
        )
    )


_NON_NULLABLE_COLUMNS = {
    "source_file",
    "collision_id",
    "amendment_id",
    "observed_at",
    "policy_id",
    "bought_at",
    "claim_id",
    "reported_at",
    "recorded_at",
}
_SKEWED_COLUMNS = {
    "trips": (
        "start_station_id",
        "start_station_name",
        "start_lat",
        "start_lng",
        "ride_id",
    ),
    "crashes": ("latitude", "longitude"),
    "crash_vehicles": ("collision_id",),
    "crash_amendments": ("collision_id",),
    "ride_policies": ("ride_id",),
    "ride_claims": ("policy_id",),
    "ride_tracks": ("ride_id",),
}
_ROW_KEYS = {
    "crashes": "collision_id",
    "ride_claims": "claim_id",
    "crash_amendments": "amendment_id",
    "ride_policies": "policy_id",
}


def write_adversarial_copy(source: Path, target: Path) -> None:
    """Copy the input tables, injecting skew and dirty data without violating their data contracts.

    About a third of each table shares one hot key. Values are replaced with nulls, NaNs, infinities or
    malformed strings, and rows are duplicated where the table allows it.
    """
    rng = random.Random(7)
    hot_ride_id = read_table_rows(source, "ride_tracks")[0]["ride_id"]
    for table in TABLE_SCHEMAS:
        rows = read_table_rows(source, table)
        if table in _ROW_KEYS:
            rows = list({row[_ROW_KEYS[table]]: row for row in rows}.values())
        template_row = next(
            row
            for row in rows
            if all(row[name] for name in _SKEWED_COLUMNS.get(table, ()))
        )
        hot_key = {
            name: hot_ride_id if name == "ride_id" else template_row[name]
            for name in _SKEWED_COLUMNS.get(table, ())
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key)
            for name, value in row.items():
                is_required = name in _NON_NULLABLE_COLUMNS or (table, name) == (
                    "ride_tracks",
                    "ride_id",
                )
                if not is_required and rng.random() < 0.01:
                    row[name] = _corrupt_value(value, rng)
        if table not in ("crashes", "ride_claims"):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            add_file(target, table, rows[part::3])


def _corrupt_value(value: object, rng: random.Random) -> object:
    if isinstance(value, float):
        return rng.choice([None, NAN, NAN, INF, -INF, 0.0, -value, 95.0])
    if isinstance(value, str):
        return rng.choice(
            [
                None,
                "",
                f"{value} ",
                f"{value}\n",
                value.swapcase(),
                f"\U0001f6b2{value}",
            ]
        )
    return None


def _make_arrow_table(
    spark_schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
