"""Test streaming jobs against their batch results, using shuffled input and two injected failures."""

from __future__ import annotations

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pedalcover.plans.study import Study
from pedalcover.sources.folders import Folder
from pedalcover.sources.store import TableStore
from pedalcover.sources.tables import read_table, stream_table
from pedalcover.streaming import counts, exposure, matches, quotes
from tests.building import (
    STATION_COORDS,
    add_file,
    make_bike_crash,
    make_crash,
    make_df,
    read_table_rows,
    make_trip,
)
from tests.comparing import assert_matches_sql

NUM_DELIVERIES = 3

# Query name -> (streaming input tables, output table, function that starts the job).
JOBS = {
    "stream_station_departures": (
        ["trips"],
        "departures",
        lambda study, output_dir, trips: counts.count_departures(trips, output_dir),
    ),
    "stream_temporal_multipliers": (
        ["crashes"],
        "multipliers",
        lambda study, output_dir, crashes: counts.track_temporal_multipliers(
            crashes, vehicles(study), output_dir
        ),
    ),
    "stream_premium_ledger": (
        ["ride_policies"],
        "ledger",
        lambda study, output_dir, policies: counts.track_premium_ledger(
            policies, output_dir
        ),
    ),
    "stream_station_exposure": (
        ["crash_amendments", "crash_vehicles"],
        "exposure",
        lambda study, output_dir, amendments, vehicle_stream: exposure.track_station_exposure(
            amendments,
            study.table("crashes"),
            study.table("crash_vehicles").filter("collision_id % 2 = 0"),
            study.stations,
            output_dir,
            vehicle_stream,
        ),
    ),
    "stream_crash_trip_matches": (
        ["trips", "crashes"],
        "matches",
        lambda study, output_dir, trips, crashes: matches.match_crashes_to_rides(
            trips, crashes, vehicles(study), output_dir
        ),
    ),
}


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study(spark, str(data_root / "sf0.01"))


def vehicles(study):
    return partial(study.table, "crash_vehicles")


def corrupt_other_partitions(output_dir, table, *preserved_partitions):
    """Corrupt a saved table's files outside the given partitions, so that any read of them fails."""
    files = Path(output_dir, table).glob("batch=*/*=*/*.parquet")
    files_to_corrupt = [
        path
        for path in files
        if path.parent.name.partition("=")[2] not in preserved_partitions
    ]
    assert files_to_corrupt
    for path in files_to_corrupt:
        path.write_bytes(b"not to be opened")


def deliver(data_root, input_dir, table, delivery_index):
    rows = read_table_rows(data_root / "sf0.01", table)
    random.Random(8).shuffle(rows)
    add_file(input_dir, table, rows[delivery_index::NUM_DELIVERIES])


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, study, data_root, tmp_path, monkeypatch, name
):
    input_tables, output_table, start_job = JOBS[name]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    create_text = Folder.create_text

    def run():
        start_job(
            study,
            output_dir,
            *(stream_table(spark, str(input_dir), table) for table in input_tables),
        ).awaitTermination()

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        create_text(*args)
        raise InterruptedError

    for delivery_index, failure_hook in enumerate(
        [None, fail_before_commit, fail_after_commit]
    ):
        for table in input_tables:
            deliver(data_root, input_dir, table, delivery_index)
        if failure_hook:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Folder, "create_text", failure_hook)
                run()
        committed = (
            TableStore(spark, output_dir).latest()
            if failure_hook is fail_after_commit
            else None
        )
        run()
    assert TableStore(spark, output_dir).latest() == committed
    assert_matches_sql(
        TableStore(spark, output_dir).read(output_table).drop("crash_day"),
        name,
        study.data_dir,
    )


def test_quotes_are_idempotent_on_batch_replay(spark, study, data_root, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def run():
        trips = stream_table(spark, str(input_dir), "trips", files_per_batch=1)
        quotes.quote_rides(trips, study.model, str(output_dir)).awaitTermination()

    deliver(data_root, input_dir, "trips", 0)
    run()
    # Without its entry in the checkpoint commit log, Spark treats the batch as incomplete and replays it.
    for entry in (output_dir / "_checkpoint" / "commits").iterdir():
        entry.unlink()
    deliver(data_root, input_dir, "trips", 1)
    deliver(data_root, input_dir, "trips", 2)
    run()
    assert_matches_sql(
        quotes.read_quotes(spark, str(output_dir)), "stream_ride_quotes", study.data_dir
    )


def test_match_across_midnight_is_updated_when_ride_is_resubmitted(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")

    def run(trips, crashes):
        add_file(input_dir, "trips", trips)
        add_file(input_dir, "crashes", crashes)
        streams = [
            stream_table(spark, str(input_dir), table) for table in ("trips", "crashes")
        ]
        matches.match_crashes_to_rides(
            *streams, lambda: make_df(spark, "crash_vehicles", []), output_dir
        ).awaitTermination()
        return (
            TableStore(spark, output_dir)
            .read("matches")
            .drop("crash_dt", "crash_day")
            .collect()
        )

    late_night_ride = {"at": "2025-06-06 23:50:00", "ride_id": "r"}
    assert run([make_trip("A", "B", **late_night_ride)], []) == []
    assert run([], [make_bike_crash("A", "06/07/2025", "0:20", collision_id=9)]) == [
        ("r", 9, True, False)
    ]
    assert run([make_trip("B", "A", **late_night_ride)], []) == [("r", 9, True, True)]


def test_batch_writes_only_changed_date_partitions(spark, data_root, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    policies = read_table_rows(data_root / "sf0.001", "ride_policies")
    for delivery in (policies, [*policies[:50], {**policies[0], "policy_id": -1}]):
        add_file(input_dir, "ride_policies", delivery)
        counts.track_premium_ledger(
            stream_table(spark, str(input_dir), "ride_policies"), output_dir
        ).awaitTermination()
    assert (
        spark.read.parquet(
            TableStore(spark, output_dir).latest().paths("ledger")[-1]
        ).count()
        == 1
    )


def test_batch_prunes_unrelated_date_partitions(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    matches_dir = str(tmp_path / "matches")
    ledger_dir = str(tmp_path / "ledger")
    add_file(input_dir, "crash_vehicles", [])

    def run(*days):
        add_file(
            input_dir,
            "trips",
            [
                make_trip(at=f"2025-06-{day} 16:00:00", ride_id=f"r{day}")
                for day in days
            ],
        )
        add_file(
            input_dir,
            "crashes",
            [make_bike_crash("A", f"06/{day}/2025") for day in days],
        )
        add_file(
            input_dir,
            "ride_policies",
            [(day, "r", datetime(2025, 6, day), 99) for day in days],
        )
        trips, crashes, policies = (
            stream_table(spark, str(input_dir), t)
            for t in ("trips", "crashes", "ride_policies")
        )
        queries = [
            matches.match_crashes_to_rides(
                trips, crashes, vehicles(Study(spark, str(input_dir))), matches_dir
            ),
            counts.track_premium_ledger(policies, ledger_dir),
        ]
        for query in queries:
            query.awaitTermination()

    run(10, 18, 20)
    corrupt_other_partitions(
        matches_dir,
        "arrivals",
        str((datetime(2025, 6, 20) - datetime(1970, 1, 1)).days),
    )
    corrupt_other_partitions(matches_dir, "matches", "2025-06-20")
    corrupt_other_partitions(ledger_dir, "sales", "2025-06-20")
    run(20)
    assert (
        TableStore(spark, matches_dir)
        .read("matches")
        .filter("crash_day = DATE '2025-06-20'")
        .count()
        == 2
    )
    assert [
        row.policy_count
        for row in TableStore(spark, ledger_dir).read("ledger").collect()
    ] == [1, 1, 1]


def test_running_streams_pick_up_vehicles_added_after_start(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    trigger_interval = "200 milliseconds"
    output_dirs = {
        name: str(tmp_path / name) for name in ("multipliers", "matches", "exposure")
    }
    for table, rows in {
        "crash_vehicles": [],
        "crashes": [],
        "crash_amendments": [],
        "trips": [make_trip("A")],
    }.items():
        add_file(input_dir, table, rows)
    stream = partial(stream_table, spark, str(input_dir))
    read_vehicles = partial(read_table, spark, str(input_dir), "crash_vehicles")
    history = make_df(
        spark,
        "crashes",
        [make_crash("A", collision_id=1), make_crash("A", collision_id=10**6)],
    )
    stations = make_df(
        spark,
        "station_id string, latitude double, longitude double",
        [("A", *STATION_COORDS["A"])],
    )
    vehicle_stream = stream("crash_vehicles")
    queries = [
        counts.track_temporal_multipliers(
            stream("crashes"),
            read_vehicles,
            output_dirs["multipliers"],
            every=trigger_interval,
        ),
        matches.match_crashes_to_rides(
            stream("trips"),
            stream("crashes"),
            read_vehicles,
            output_dirs["matches"],
            every=trigger_interval,
        ),
        exposure.track_station_exposure(
            stream("crash_amendments"),
            history,
            read_vehicles(),
            stations,
            output_dirs["exposure"],
            vehicle_stream,
            every=trigger_interval,
        ),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        corrupt_other_partitions(output_dirs["exposure"], "history", "0")
        add_file(input_dir, "crash_vehicles", [(1, "Bike"), (2, "Bike")])
        add_file(input_dir, "crashes", [make_crash("A", collision_id=2)])
        withdrawal = make_crash("A", collision_id=1, amendment_id=2, withdrawn=True)
        add_file(
            input_dir,
            "crash_amendments",
            [make_crash("A", collision_id=2, amendment_id=1), withdrawal],
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    outputs = {
        name: TableStore(spark, output_dir).read(name).collect()
        for name, output_dir in output_dirs.items()
    }
    assert sum(row.accident_count for row in outputs["multipliers"]) == 1
    assert [row.collision_id for row in outputs["matches"]] == [2]
    assert outputs["exposure"] == [("A", 2, 1, 0, 0)]


def test_amending_oldest_and_newest_collisions_reads_only_their_partitions(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    oldest_id, *_, newest_id = collision_ids = [
        1 + 65536 * id_range for id_range in range(5)
    ]
    add_file(
        input_dir, "crashes", [make_crash("A", collision_id=n) for n in collision_ids]
    )
    stations = [(name, *STATION_COORDS[name]) for name in "AB"]
    stations = make_df(
        spark, "station_id string, latitude double, longitude double", stations
    )

    def run(amendment_rows, vehicle_rows):
        add_file(input_dir, "crash_amendments", amendment_rows)
        add_file(input_dir, "crash_vehicles", vehicle_rows)
        static_dfs = (
            read_table(spark, str(input_dir), table)
            for table in ("crashes", "crash_vehicles")
        )
        amendment_stream, vehicle_stream = (
            stream_table(spark, str(input_dir), t)
            for t in ("crash_amendments", "crash_vehicles")
        )
        exposure.track_station_exposure(
            amendment_stream, *static_dfs, stations, output_dir, vehicle_stream
        ).awaitTermination()
        return sorted(
            row[:3] for row in TableStore(spark, output_dir).read("exposure").collect()
        )

    assert run([], [(n, "Bike") for n in collision_ids if n != newest_id]) == [
        ("A", 5, 4),
        ("B", 0, 0),
    ]
    for table in ("history", "bike_ids"):
        corrupt_other_partitions(output_dir, table, "0", "4")
    for path in (input_dir / "crash_vehicles.parquet").iterdir():
        path.write_bytes(b"not to be opened")
    location_amendments = [
        make_crash("B", collision_id=n, amendment_id=n) for n in (oldest_id, newest_id)
    ]
    assert run(location_amendments, []) == [("A", 3, 3), ("B", 2, 1)]
    assert run(
        [], [(oldest_id, "Bike"), (newest_id, "E-Bike"), (newest_id, "Bike")]
    ) == [("A", 3, 3), ("B", 2, 2)]


def test_skewed_station_is_quoted_by_multiple_tasks_without_broadcast(
    spark, study, tmp_path, request, configure
):
    model = study.model
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    skewed_station_id = model.stations.first().station_id
    request.getfixturevalue("no_broadcast")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(8):
        add_file(
            input_dir, "trips", [make_trip(start_station_id=skewed_station_id)] * 50
        )
    quotes.quote_rides(
        stream_table(spark, str(input_dir), "trips"), model, str(output_dir)
    ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in output_dir.glob("quotes/*/*.parquet")
    ]
    assert max(rows_per_task) < sum(rows_per_task) == 400
