"""Trip reports by rider type, time, start station and duration. `clean` is always the output of clean_trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import RIDER_TYPES
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.distributions import kernel_density
from pedalcover.operators.joins import with_group_aggregates
from pedalcover.operators.multipliers import duration_counts, duration_medians
from pedalcover.operators.quantiles import exact_quantiles, median
from pedalcover.operators.ranking import top_k
from pedalcover.operators.staging import materialize
from pedalcover.operators.trips import with_duration

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def rider_segments(clean: DataFrame) -> DataFrame:
    """Return the trip count, share of all trips and median duration per rider type."""
    group_cols = ["member_casual"]
    return duration_medians(duration_counts(clean, group_cols), group_cols).selectExpr(
        "member_casual",
        "trip_count",
        "trip_count / all_trips AS share",
        "median_min",
        "overall_median_min",
    )


def trip_profile(clean: DataFrame, slot: str) -> DataFrame:
    """Return each rider type's trip distribution over `slot`: hour_of_day, day_of_week or month.

    Every rider type gets a row for every slot value present in the data. There are at most 24 such values.
    """
    counts = with_group_aggregates(
        clean.groupBy("member_casual", slot).count(), slots=f"collect_set({slot})"
    )
    counts_by_rider_type = counts.groupBy("member_casual", "slots").agg(
        *aliased_exprs(
            trips=f"map_from_entries(collect_list(struct({slot}, count)))",
            total="sum(count)",
        )
    )
    return counts_by_rider_type.selectExpr("*", f"explode(slots) AS {slot}").selectExpr(
        slot,
        "member_casual",
        f"coalesce(try_element_at(trips, {slot}), 0) AS trip_count",
        "trip_count / total AS share",
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Return trip_profile by day of week, with a day label column."""
    return trip_profile(clean, "day_of_week").select(
        "day_of_week",
        times.day_label("day_of_week").alias("day_label"),
        "member_casual",
        "trip_count",
        "share",
    )


def top_start_stations(clean: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k start station names by trip count. Null names form their own group."""
    counts = clean.groupBy("start_station_name").agg(
        *aliased_exprs(trip_count="count(*)")
    )
    return top_k(
        counts, [F.desc("trip_count"), F.asc_nulls_last("start_station_name")], k
    )


def station_activity(clean: DataFrame) -> DataFrame:
    """Return the trip count, casual rate, median coordinates and map marker radius per named start station."""
    location_counts = (
        clean.filter("start_station_name IS NOT NULL")
        .groupBy("start_station_name", "start_lat", "start_lng")
        .agg(
            *aliased_exprs(
                trips="count(*)",
                rides="count(ride_id)",
                typed="count(is_casual)",
                casual="sum(is_casual)",
            )
        )
    )
    stations = exact_quantiles(
        location_counts,
        ["start_station_name"],
        {"latitude": median("start_lat"), "longitude": median("start_lng")},
        weight="trips",
        trip_count="sum(rides)",
        casual_rate="try_divide(sum(casual), sum(typed))",
    )
    return with_group_aggregates(
        stations.filter("casual_rate IS NOT NULL"), most="max(trip_count)"
    ).selectExpr(
        "start_station_name",
        "trip_count",
        "casual_rate",
        "latitude",
        "longitude",
        "3 + try_divide(12 * trip_count, most) AS marker_radius",
    )


def duration_density(
    clean: DataFrame, priced: DataFrame, longest_min: float = 60.0
) -> DataFrame:
    """Return a kernel density estimate of trip duration per rider type, for both clean and priced trips."""
    populations = {
        "clean": clean,
        "priced": with_duration(priced).filter(
            F.col("duration_min").between(0, longest_min)
        ),
    }
    clean_durations, priced_durations = (
        trips.select(F.lit(name).alias("population"), "member_casual", "duration_min")
        for name, trips in populations.items()
    )
    durations = clean_durations.union(priced_durations).filter(
        F.col("member_casual").isin(*RIDER_TYPES)
    )
    return kernel_density(durations, ["population", "member_casual"], "duration_min")


def estimate_duration_quartiles(clean: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate duration quartiles per month and rider type, with a relative rank error of at most 1/accuracy."""
    quartiles = clean.groupBy("month", "member_casual").agg(
        F.count("*").alias("trip_count"),
        F.percentile_approx("duration_min", [0.25, 0.5, 0.75], accuracy).alias("cuts"),
    )
    return quartiles.selectExpr(
        "month",
        "member_casual",
        "trip_count",
        "cuts[0] AS p25",
        "cuts[1] AS p50",
        "cuts[2] AS p75",
    )


def estimate_distinct_counts(trips: DataFrame) -> DataFrame:
    """Estimate distinct rides, start stations and routes per archive and overall (null source_file).

    Builds HyperLogLog sketches per archive in a single pass, then merges them for the overall row.
    """
    columns_by_metric = {
        "distinct_rides": ["ride_id"],
        "distinct_start_stations": ["start_station_id"],
        "distinct_flows": ["start_station_id", "end_station_id"],
    }
    sketch_exprs = {}
    for name, columns in columns_by_metric.items():
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        hash_sql = f"IF({not_null_sql}, xxhash64({', '.join(columns)}), NULL)"
        sketch_exprs[name] = f"hll_sketch_agg({hash_sql}, {_SKETCH_BITS})"
    per_file = materialize(
        trips.groupBy("source_file").agg(
            *aliased_exprs(row_count="count(*)", **sketch_exprs)
        )
    )
    overall = per_file.agg(
        *aliased_exprs(
            source_file="string(NULL)",
            row_count="coalesce(sum(row_count), 0)",
            **{name: f"hll_union_agg({name})" for name in columns_by_metric},
        )
    )
    return per_file.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns_by_metric}
    )
