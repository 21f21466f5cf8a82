"""Compare every query that has an exact result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

from pedalcover.operators.quantiles import GROUP_LIMIT_SETTING
from pedalcover.plans import sql
from pedalcover.plans.catalog import QUERIES
from pedalcover.sources.schemas import TABLE_SCHEMAS
from tests.building import add_file, make_trip, write_adversarial_copy
from tests.comparing import assert_matches_sql

EXACT_QUERIES = [name for name in QUERIES if sql.is_defined(name)]


def compare_all(spark, names: list[str], data_dir) -> dict[str, Future]:
    """Compare each query with its reference SQL and return the futures by query name.

    Queries run concurrently because scheduling overhead dominates on small tables.
    """

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, str(data_dir)), name, str(data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def hostile_dir(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_copy(data_root / "sf0.01", folder)
    return folder


@pytest.fixture(scope="module")
def on_hostile_tables(spark, hostile_dir):
    return compare_all(spark, EXACT_QUERIES, hostile_dir)


@pytest.fixture(scope="module")
def on_barren_tables(spark, tmp_path_factory):
    """Run the comparisons on a single undocked trip, with no stations, crashes or priced trips."""
    folder = tmp_path_factory.mktemp("barren")
    undocked_trip = make_trip(
        start_station_id=None, end_station_id=None, start_lat=None
    )
    for table in TABLE_SCHEMAS:
        add_file(folder, table, [undocked_trip] if table == "trips" else [])
    return compare_all(spark, EXACT_QUERIES, folder)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_skewed_and_malformed_data(on_hostile_tables, name):
    on_hostile_tables[name].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_near_empty_input(on_barren_tables, name):
    on_barren_tables[name].result()


def test_queries_match_sql_with_no_broadcast_and_zero_group_limit(
    spark, hostile_dir, no_broadcast, configure
):
    configure(GROUP_LIMIT_SETTING, 0)
    names = [
        "formula_validation",
        "opt_in_monitor",
        "trip_risk_summary",
        "station_identity_groups",
        "crash_hotspots",
        "claim_location_check",
        "stream_ride_quotes",
    ]
    for comparison in compare_all(spark, names, hostile_dir).values():
        comparison.result()


def test_queries_match_sql_after_repeated_shuffle_output_loss(
    spark, hostile_dir, either_join
):
    """Simulate executor loss by unregistering its map output, as Spark does when an executor dies."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    names = [
        "crash_proximity_labels",
        "risk_concentration",
        "merge_crash_amendments",
        "rider_multipliers",
    ]
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(compare_all, spark, names, hostile_dir)
        while wait([future], timeout=1.5).not_done:
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
    for comparison in future.result().values():
        comparison.result()
