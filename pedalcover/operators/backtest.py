"""Walk-forward backtest of the pricing model, using only the data available before each test month."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR, ScoringRules, Tariff
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.distributions import roc_curve
from pedalcover.operators.grids import WEEK_CELL
from pedalcover.operators.labels import with_nearby_crashes
from pedalcover.operators.multipliers import temporal_multipliers
from pedalcover.operators.pricing import PricingModel, risk_counts
from pedalcover.operators.staging import (
    TableSize,
    run_concurrently,
    materialize,
    new_scratch_folder,
    get_table_size,
    with_size,
    write_table,
)
from pedalcover.operators.station_risk import score_stations
from pedalcover.operators.stations import (
    aggregate_dock_variants,
    merge_docks,
    build_start_docks,
)
from pedalcover.operators.trips import has_start, route_counts, union_monthly_trips

_TEST_MONTHS = range(2, 13)
_ROUTE_KEY = ("start_station_id", "end_station_id")

# Limit concurrency because each running fit holds its query plans and broadcast tables in driver memory.
_MAX_CONCURRENT_FITS = 3

# The ride columns required for training and evaluation.
_RIDE_COLUMNS = (
    "ride_id",
    "started_at",
    "ended_at",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_id",
    "member_casual",
    "accident_proximal",
)


def run_walk_forward_backtest(
    trips: DataFrame,
    crashes: DataFrame,
    year: int = MODEL_YEAR,
    rules: ScoringRules = ScoringRules(),
    tariff: Tariff = Tariff(),
) -> DataFrame:
    """Return metrics per test_month from February on, each from a model fitted on earlier trips and cleaned crashes.

    auc is the probability that a ride with a nearby bicycle crash has a higher premium than one without. Trips are
    parsed and labelled once. Stations, route counts and risk counts each take one pass for all months. These and
    the crashes are staged in monthly partitions, so each fit reads only its training data and never scans trips.
    """
    spark = trips.sparkSession
    crashes = materialize(crashes)
    month_no_sql = (
        f"greatest(12 * (year({{0}}) - {year}) + month({{0}}), 0) AS month_no".format
    )
    labelled_trips = with_nearby_crashes(trips, crashes.filter("is_bike_crash")).filter(
        f"year(started_at) <= {year}"
    )
    trips_by_month = _materialize_by_month(
        labelled_trips.selectExpr(*_RIDE_COLUMNS, month_no_sql("started_at"))
    )
    training_filter = f"month_no < {max(_TEST_MONTHS)}"
    training_trips = trips_by_month.filter(training_filter)
    stations = _materialize_by_month(_stations_before_each_month(training_trips))
    routes = _materialize_by_month(_running_route_counts(training_trips))
    training_crashes = _materialize_by_month(
        crashes.selectExpr("*", month_no_sql("crash_dt")).filter(training_filter)
    )

    def fit_station_scores(month: int) -> DataFrame:
        training_stations = stations.filter(f"month_no = {month}").drop("month_no")
        training_routes = _filter_before_month(routes, month).selectExpr(
            *_ROUTE_KEY, f"trips_before_{month} AS trip_count"
        )
        return materialize(
            score_stations(
                training_stations,
                _filter_before_month(training_crashes, month),
                training_routes,
                rules,
            )
        )

    def fit_temporal_multipliers(month: int) -> DataFrame:
        return materialize(
            temporal_multipliers(
                _filter_before_month(training_crashes, month).filter("is_bike_crash")
            )
        )

    scores = _map_test_months(spark, fit_station_scores)
    multipliers = _map_test_months(spark, fit_temporal_multipliers)
    counts = _materialize_by_month(
        _risk_counts_before_each_month(training_trips, scores, multipliers)
    )

    def evaluate_month(month: int) -> DataFrame:
        training_counts = counts.filter(f"month_no = {month}").drop("month_no")
        model = PricingModel.fit(
            _filter_before_month(trips_by_month, month),
            scores[month],
            multipliers[month],
            tariff,
            training_counts,
        )
        # Unpriced rides get a null label, so they are included in row counts but excluded from the ROC rates.
        quotes = model.quote(trips_by_month.filter(f"month_no = {month}")).selectExpr(
            "premium_cents",
            "IF(premium_cents IS NOT NULL, accident_proximal, NULL) AS label",
        )
        priced_count_sql = "sum(row_count) FILTER (WHERE premium_cents IS NOT NULL)"
        metrics = aliased_exprs(
            test_month=str(month),
            station_count=f"{get_table_size(model.stations).rows}L",
            trip_count="coalesce(sum(row_count), 0)",
            priced_trips=f"coalesce({priced_count_sql}, 0)",
            avg_premium=f"sum(premium_cents * row_count) / {priced_count_sql} / 100",
            proximal_trips="coalesce(sum(positives), 0)",
            auc="max(auc)",
        )
        return materialize(roc_curve(quotes, "premium_cents", "label").agg(*metrics))

    return union_monthly_trips(_map_test_months(spark, evaluate_month).values())


def _map_test_months(
    spark: SparkSession, func: Callable[[int], DataFrame]
) -> dict[int, DataFrame]:
    tasks = (partial(func, month) for month in _TEST_MONTHS)
    tables = (
        table
        for batch in batched(tasks, _MAX_CONCURRENT_FITS)
        for table in run_concurrently(spark, *batch)
    )
    return dict(zip(_TEST_MONTHS, tables, strict=True))


def _filter_before_month(df: DataFrame, month: int) -> DataFrame:
    return df.filter(f"month_no < {month}")


def _explode_test_months(df: DataFrame) -> DataFrame:
    """Replicate each row for every test_month after its month_no. All rows must precede the last test month."""
    later_months_sql = (
        f"sequence(greatest(month_no + 1, {min(_TEST_MONTHS)}), {max(_TEST_MONTHS)})"
    )
    return df.selectExpr("*", f"explode({later_months_sql}) AS test_month")


def _stations_before_each_month(trips: DataFrame) -> DataFrame:
    """Build the stations for each test month from earlier trips, with the test month stored as month_no."""
    # Include the test month in the dock ID and name so that docks are located and merged separately per month.
    dock_key = F.struct("test_month", "start_station_id")
    name_key = F.struct("start_station_id.test_month", "name")
    variants = write_table(
        aggregate_dock_variants(trips, ["month_no"]),
        new_scratch_folder(trips.sparkSession, "backtest"),
    )
    training_starts, training_variants = (
        _explode_test_months(df).withColumn("start_station_id", dock_key)
        for df in (trips.filter(has_start()), variants)
    )
    size = get_table_size(variants)
    num_months = len(_TEST_MONTHS)
    docks = build_start_docks(
        training_starts,
        with_size(
            training_variants,
            TableSize(num_months * size.rows, num_months * size.bytes),
        ),
    )
    return merge_docks(docks.withColumn("name", name_key)).selectExpr(
        "name.name",
        "station_id.start_station_id AS station_id",
        "latitude",
        "longitude",
        "name.test_month AS month_no",
    )


def _risk_counts_before_each_month(
    trips: DataFrame,
    scores: Mapping[int, DataFrame],
    multipliers: Mapping[int, DataFrame],
) -> DataFrame:
    """Compute risk_counts of the trips before each test month (stored as month_no), using that month's factors."""
    all_scores, all_multipliers = (
        union_monthly_trips(
            table.withColumn("test_month", F.lit(month))
            for month, table in tables.items()
        )
        for tables in (scores, multipliers)
    )
    # Spark builds a much smaller hash table when the combined join keys fit in eight bytes.
    all_multipliers = all_multipliers.withColumns(
        {name: F.col(name).cast("smallint") for name in WEEK_CELL}
    )
    counts = risk_counts(
        _explode_test_months(trips), all_scores, all_multipliers, ["test_month"]
    )
    return counts.withColumnRenamed("test_month", "month_no")


def _running_route_counts(trips: DataFrame) -> DataFrame:
    """Return one row per route, with the month_no of its first trip and trips_before_N for each test month N."""
    cumulative_aggs = {
        f"trips_before_{month}": f"sum(IF(month_no < {month}, trip_count, 0))"
        for month in _TEST_MONTHS
    }
    routes = (
        route_counts(trips, ["month_no"])
        .groupBy(*_ROUTE_KEY)
        .agg(*aliased_exprs(first_month="min(month_no)", **cumulative_aggs))
    )
    return routes.withColumnRenamed("first_month", "month_no")


def _materialize_by_month(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet partitioned by month_no, without a shuffle."""
    path = new_scratch_folder(df.sparkSession, "backtest")
    df.write.partitionBy("month_no").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
