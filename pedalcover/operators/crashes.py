"""Cleaning, flagging and amending collision records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CrashScope
from pedalcover.functions import bicycles, geo, times
from pedalcover.operators.bloom import BloomFilter
from pedalcover.operators.columns import with_columns_once
from pedalcover.operators.joins import get_broadcast_limit, lookup_join
from pedalcover.operators.staging import materialize, get_table_size
from pedalcover.sources.schemas import CRASH_COLUMNS


def bike_collision_ids(vehicles: DataFrame) -> DataFrame:
    """Return the distinct IDs of collisions with a bicycle among their vehicles."""
    return vehicles.filter(bicycles.is_bike_vehicle()).select("collision_id").distinct()


def bike_ids_in_scope(
    crashes: DataFrame, vehicles: DataFrame, scope: CrashScope = CrashScope()
) -> DataFrame:
    """Like bike_collision_ids, but prune nearly all out-of-scope collisions before the shuffle.

    Vehicle records have no date or location, so they are filtered by the in-scope collision IDs: with a semi join
    if the IDs fit the broadcast limit, and with a Bloom filter otherwise.
    """
    in_scope_ids = materialize(_filter_to_scope(crashes, scope).select("collision_id"))
    key = F.col("collision_id").cast("long")
    if get_table_size(in_scope_ids).bytes <= get_broadcast_limit(vehicles):
        return bike_collision_ids(
            lookup_join(vehicles, in_scope_ids, ["collision_id"], how="semi")
        )
    return bike_collision_ids(
        BloomFilter.of(in_scope_ids, key, get_table_size(in_scope_ids).rows).keep(
            vehicles, key
        )
    )


def with_bike_flags(crashes: DataFrame, bike_ids: DataFrame) -> DataFrame:
    """Add has_bike_vehicle, based on bike_collision_ids, and the broader is_bike_crash flag."""
    joined = lookup_join(
        crashes,
        bike_ids,
        ["collision_id"],
        {"has_bike_vehicle": "collision_id"},
        "left",
    )
    flagged = joined.withColumn(
        "has_bike_vehicle", F.expr("has_bike_vehicle IS NOT NULL")
    )
    return flagged.withColumn("is_bike_crash", bicycles.is_bike_crash())


def with_crash_timestamp(crashes: DataFrame) -> DataFrame:
    """Add crash_dt. A missing time defaults to midnight; an unparseable date or time yields null."""
    return with_columns_once(
        crashes, {"crash_dt": times.parse_crash_timestamp("crash_date", "crash_time")}
    )


def filter_timestamped_crashes(
    crashes: DataFrame, scope: CrashScope = CrashScope()
) -> DataFrame:
    """Return the in-scope crashes with a non-null crash_dt."""
    return with_crash_timestamp(_filter_to_scope(crashes, scope)).filter(
        "crash_dt IS NOT NULL"
    )


def clean_crashes(
    crashes: DataFrame, bike_ids: DataFrame, scope: CrashScope = CrashScope()
) -> DataFrame:
    """Return the model's input crashes: in scope, with a valid timestamp and bicycle flags."""
    return with_bike_flags(filter_timestamped_crashes(crashes, scope), bike_ids).select(
        *crashes.columns, "has_bike_vehicle", "crash_dt", "is_bike_crash"
    )


def clean_dated_crashes(
    crashes: DataFrame, bike_ids: DataFrame, scope: CrashScope = CrashScope()
) -> DataFrame:
    """Like clean_crashes, but keep crashes with an unparseable time and set their hour_of_day to null."""
    flagged = with_bike_flags(_filter_to_scope(crashes, scope), bike_ids)
    parsed = with_columns_once(flagged, {"crash_day": times.crash_day("crash_date")})
    return parsed.filter("crash_day IS NOT NULL").withColumns(
        {
            "hour_of_day": (times.parse_crash_minute("crash_time") / 60).cast("int"),
            "day_of_week": times.day_of_week("crash_day"),
        }
    )


def with_scoring_flags(crashes: DataFrame) -> DataFrame:
    """Add is_bike_narrow and cyclist_casualties, and fill null persons_injured with 0.

    Crashes that were not joined to a vehicle table are classified from their own text fields only.
    """
    if "is_bike_narrow" in crashes.columns:
        return crashes
    if "has_bike_vehicle" not in crashes.columns:
        crashes = crashes.withColumn("has_bike_vehicle", F.lit(False))
    return crashes.withColumns(
        {
            "is_bike_narrow": bicycles.is_bike_narrow(),
            "cyclist_casualties": bicycles.cyclist_casualties(),
            "persons_injured": F.expr("coalesce(persons_injured, 0)"),
        }
    )


def project_to_web_mercator(locations: DataFrame) -> DataFrame:
    """Filter crashes or stations to geocoded rows and add Web Mercator x and y coordinates."""
    return locations.filter(geo.is_geocoded("latitude", "longitude")).withColumns(
        {"x": geo.mercator_x("longitude"), "y": geo.mercator_y("latitude")}
    )


def with_id_range(df: DataFrame) -> DataFrame:
    """Add id_range, the partition column for collision tables.

    Collision IDs are assigned in reporting order, so collisions from the same period share a range. The
    modulo bounds the number of partitions, however sparse the IDs are.
    """
    return df.withColumn("id_range", F.expr("int(pmod(collision_id div 65536, 1024))"))


def init_crash_history(crashes: DataFrame) -> DataFrame:
    """Initialise an amendable crash history, in which withdrawn records are soft-deleted."""
    return crashes.selectExpr(
        *CRASH_COLUMNS, "bigint(NULL) AS amendment_id", "false AS withdrawn"
    )


def filter_active_crashes(history: DataFrame) -> DataFrame:
    """Return the history records that have not been withdrawn."""
    return history.filter("NOT withdrawn").select(*CRASH_COLUMNS, "amendment_id")


def effective_amendments(amendments: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest amendment per collision in the history schema, if newer than any already applied."""
    fields = ", ".join(
        [*CRASH_COLUMNS[1:], "amendment_id", "withdrawn IS TRUE AS withdrawn"]
    )
    latest_amendments = (
        amendments.groupBy("collision_id")
        .agg(F.expr(f"max_by(struct({fields}), amendment_id) AS newest"))
        .select("collision_id", "newest.*")
    )
    applied_amendments = history.filter("amendment_id IS NOT NULL").selectExpr(
        "collision_id", "amendment_id AS applied_id"
    )
    joined = latest_amendments.join(applied_amendments, "collision_id", "left")
    return joined.filter("applied_id IS NULL OR amendment_id > applied_id").drop(
        "applied_id"
    )


def _filter_to_scope(crashes: DataFrame, scope: CrashScope) -> DataFrame:
    """Filter by bounding box and year. Both predicates use stored columns, so they push down and avoid most parsing."""
    in_bounds = crashes.filter(geo.in_box("latitude", "longitude", scope.box))
    if scope.year is None:
        return in_bounds
    return in_bounds.filter(F.col("crash_date").endswith(f"/{scope.year:04d}"))
