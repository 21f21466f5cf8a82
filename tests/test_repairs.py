"""Test the trip repair job against hand-computed expected results."""

from __future__ import annotations

from pedalcover.jobs.repair import repair_trips
from pedalcover.sources.schemas import TRIP_COLUMNS
from pedalcover.sources.tables import read_table
from tests.building import NAN, STATION_COORDS, add_file, make_df, make_trip
from tests.comparing import assert_same_rows
from tests.metering import metered


def test_deduplication_keeps_top_ranked_record_and_quarantines_the_rest(
    spark, tmp_path, either_join
):
    july_source = {"source_file": "202507-tripdata.zip"}
    trips = [
        *[
            make_trip(ride_id="refiled", minutes=30),
            make_trip(ride_id="refiled", minutes=5, **july_source),
        ],
        *[
            make_trip(ride_id="corrected", minutes=20),
            make_trip(ride_id="corrected", ended_at="unreadable"),
        ],
        *[
            make_trip(ride_id="located", end_lat=NAN),
            make_trip(ride_id="located", end_lat=None),
            make_trip(ride_id="located"),
        ],
        *[make_trip(ride_id="repeated")] * 300,
        *[make_trip(ride_id=None)] * 2,
    ]
    repair_trips(
        make_df(spark, "trips", [make_trip(ride_id="of an earlier run")] * 2),
        str(tmp_path),
    )
    snapshot = repair_trips(make_df(spark, "trips", trips), str(tmp_path))
    assert set(TRIP_COLUMNS) < set(snapshot.read("rides").columns)
    assert_same_rows(
        snapshot.read("rides")
        .filter("end_lat IS NOT NULL")
        .selectExpr("ride_id", "minute(ended_at)", "filing_count"),
        [
            ("refiled", 5, 2),
            ("corrected", 20, 2),
            ("located", 10, 3),
            ("repeated", 10, 300),
            *[(None, 10, 1)] * 2,
        ],
    )
    assert_same_rows(
        snapshot.read("superseded_filings").selectExpr(
            "ride_id", "minute(ended_at)", "copies"
        ),
        [
            ("refiled", 30, 1),
            ("corrected", None, 1),
            ("located", 10, 2),
            ("repeated", 10, 299),
        ],
    )
    assert snapshot.figures["rides"] + snapshot.figures["superseded_filings"] == len(
        trips
    )


def test_trip_endpoints_resolve_to_stations_by_first_matching_rule(
    spark, tmp_path, either_join
):
    lat, lng = STATION_COORDS["A"]

    def make_undocked_trip(ride_id, degrees_east):
        return make_trip(
            ride_id=ride_id, start_station_id=None, start_lng=lng + degrees_east
        )

    trips = [
        make_trip("A", "A", ride_id="docked"),
        make_trip(ride_id="renumbered", start_station_id="A2", end_station_id="A2"),
        make_trip(
            ride_id="twin",
            start_station_id="T",
            start_station_name="Twin of A",
            end_lat=lat,
            end_lng=lng,
        ),
        make_undocked_trip("249 m", 0.00224),
        make_undocked_trip("251 m", 0.00226),
        make_trip(
            ride_id="far off",
            start_station_id="Z",
            start_station_name="Z",
            start_lat=0.0,
            start_lng=0.0,
        ),
        make_trip(
            ride_id="outside the box",
            start_station_id=None,
            start_lat=0.0,
            start_lng=0.0,
        ),
    ]
    snapshot = repair_trips(make_df(spark, "trips", trips), str(tmp_path))
    assert_same_rows(
        snapshot.read("rides").select(
            "ride_id", "start_station", "start_match", "end_station", "end_match"
        ),
        [
            ("docked", "A", "id", "A", "id"),
            ("renumbered", "A", "alias", "A", "alias"),
            ("twin", "T", "id", "A", "nearest"),
            ("249 m", "A", "nearest", None, "none"),
            ("251 m", None, "none", None, "none"),
            ("far off", "Z", "id", None, "none"),
            ("outside the box", None, "none", None, "none"),
        ],
    )
    assert (snapshot.figures["start_id"], snapshot.figures["end_none"]) == (3, 4)


def test_duplicate_and_unmatched_trips_are_repaired_without_extra_full_scans(
    spark, tmp_path
):
    dirty_trips = [make_trip(ride_id="both", start_station_id=None)] * 2 + [
        make_trip(ride_id=None, start_station_id=None)
    ] * 2
    add_file(
        tmp_path,
        "trips",
        [*dirty_trips, *(make_trip("A", "A", ride_id=f"{n:04d}") for n in range(400))],
    )
    with metered(spark) as metrics:
        snapshot = repair_trips(
            read_table(spark, str(tmp_path), "trips"), str(tmp_path / "output")
        )
    assert sum(rows_read >= 400 for rows_read in metrics.rows_read_by_stage) == 5
    nearest_matches = snapshot.read("rides").filter("start_match = 'nearest'")
    assert_same_rows(
        nearest_matches.select("ride_id", "filing_count"),
        [("both", 2), (None, 1), (None, 1)],
    )
    assert_same_rows(
        snapshot.read("superseded_filings").select("ride_id", "copies"), [("both", 1)]
    )


def test_empty_input_produces_empty_tables(spark, tmp_path):
    snapshot = repair_trips(make_df(spark, "trips", []), str(tmp_path))
    added_columns = [
        "source_file",
        "filing_count",
        "start_station",
        "end_station",
        "start_match",
        "end_match",
    ]
    assert snapshot.read("rides").columns == [*TRIP_COLUMNS, *added_columns]
    assert (
        snapshot.read("rides").count()
        == snapshot.read("superseded_filings").count()
        == 0
    )
