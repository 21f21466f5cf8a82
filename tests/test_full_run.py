from __future__ import annotations

import os

import pytest

from pedalcover.config import Assumptions, FileNames
from pedalcover.jobs.full_run import BatchPipeline, full_run
from pedalcover.jobs.layout import Output
from pedalcover.jobs.study_reports import SORTED_REPORTS, unpivot_reports
from pedalcover.sources.folders import Folder
from pedalcover.sources.schemas import CRASH_FIELDS, TRIP_COLUMNS, VEHICLE_FIELDS
from tests.building import (
    add_file,
    make_bike_crash,
    csv_bytes,
    write_landing_files,
    make_trip,
    zip_bytes,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.plain_reading import read_landed_files, read_archives, read_exports


@pytest.fixture(scope="module")
def files(data_root):
    """Return the landing files plus an export of duplicate crashes, with and without their IDs."""
    landing_files = read_landed_files(
        data_root / "sf0.01", "trip_archives", "collision_exports"
    )
    duplicates = read_exports(landing_files, "crashes.csv", CRASH_FIELDS)[:400]
    rows = duplicates[:200] + [(None, *row[1:]) for row in duplicates[200:]]
    return {
        **landing_files,
        "repeats/crashes.csv": csv_bytes(
            [field.header for field in CRASH_FIELDS], rows
        ),
    }


def get_latest_commits(spark, output_dir):
    stores = {output: output.store(spark, output_dir) for output in Output}
    return {
        output: store.latest().number
        for output, store in stores.items()
        if store.exists()
    }


def compute_metrics_with_sql(data_dir):
    for name, (*_, key_columns) in SORTED_REPORTS.items():
        report = run_sql(name, data_dir)
        column_types = dict(zip(report.columns, report.types, strict=True))
        measures = [
            column
            for column in column_types
            if column_types[column] != "VARCHAR" and column not in key_columns
        ]
        rows = [
            dict(zip(report.columns, row, strict=True)) for row in report.fetchall()
        ]
        rows.sort(
            key=lambda row: [
                (row[column] is not None, row[column]) for column in key_columns
            ]
        )
        for row_number, row in enumerate(rows, 1):
            row_key = "|".join(
                "null" if row[column] is None else str(row[column])
                for column in key_columns
            )
            yield from (
                (
                    name,
                    row_number,
                    row_key,
                    m,
                    None if row[m] is None else float(row[m]),
                )
                for m in measures
            )


def test_interrupted_run_resumes_and_reruns_only_stale_stages(
    spark, tmp_path, files, monkeypatch
):
    landing_dir = write_landing_files(tmp_path / "landing", files)
    output_dir = str(tmp_path / "out")
    original_create_text = Folder.create_text

    def fail_on_station_risk_commit(folder, name, text):
        if folder.uri.endswith("/out/station_risk/_commits"):
            raise InterruptedError
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_on_station_risk_commit)
        full_run(spark, landing_dir, output_dir)
    assert Output.STATIONS in get_latest_commits(spark, output_dir)
    assert Output.STATION_RISK not in get_latest_commits(spark, output_dir)

    baseline_metrics = full_run(spark, landing_dir, output_dir).figures
    baseline_commits = get_latest_commits(spark, output_dir)
    assert set(baseline_commits.values()) == {1}
    assert {Output.TRIP_EXPLORATION, Output.CRASH_EXPLORATION} < set(baseline_commits)
    assert baseline_metrics["months"] == 12

    reference_dir = tmp_path / "tables"
    add_file(reference_dir, "trips", [row[:-1] for row in read_archives(files)[0]])
    add_file(reference_dir, "crashes", read_exports(files, "crashes.csv", CRASH_FIELDS))
    add_file(
        reference_dir,
        "crash_vehicles",
        read_exports(files, "vehicles.csv", VEHICLE_FIELDS),
    )
    add_file(reference_dir, "crash_amendments", [])
    scores_df = Output.STATION_RISK.store(spark, output_dir).read("station_risk")
    factors_df = Output.PREMIUMS.store(spark, output_dir).read("factor_decomposition")
    assert_matches_sql(scores_df, "score_stations", str(reference_dir))
    assert_matches_sql(factors_df, "factor_decomposition", str(reference_dir))

    manifest = read_archives(files)[1]
    expected_quarantine_counts = {
        "rejected_records": sum(row[4] for row in manifest),
        "damaged_files": sum(not row[1] for row in manifest),
    }
    assert baseline_metrics["quarantined"]["trips"] == expected_quarantine_counts
    reports_commit = Output.STUDY_REPORTS.store(spark, output_dir).latest()
    assert all(
        reports_commit.stored_rows(name)
        for name in ("crash_heat_grid", "duration_density", "premium_density")
    )
    assert_same_rows(
        unpivot_reports(reports_commit), compute_metrics_with_sql(str(reference_dir))
    )
    assert [
        row.hour_of_day for row in reports_commit.read("crashes_by_hour").collect()
    ] == sorted(
        hour for hour, _ in run_sql("crashes_by_hour", str(reference_dir)).fetchall()
    )

    assert full_run(spark, landing_dir, output_dir).figures == baseline_metrics
    assert get_latest_commits(spark, output_dir) == baseline_commits

    higher_payout_metrics = full_run(
        spark, landing_dir, output_dir, assumptions=Assumptions(payout_usd=10_000)
    ).figures
    assert higher_payout_metrics["claims_cost"] == pytest.approx(
        2 * baseline_metrics["claims_cost"]
    )
    assert get_latest_commits(spark, output_dir) == {
        **baseline_commits,
        Output.PORTFOLIO: 2,
    }

    write_landing_files(
        tmp_path / "landing",
        {"late/vehicles.csv": b"COLLISION_ID,VEHICLE_TYPE\n1,Bike\n"},
    )
    full_run(spark, landing_dir, output_dir)
    unchanged_outputs = {
        output
        for output, commit_number in get_latest_commits(spark, output_dir).items()
        if commit_number == 1
    }
    assert unchanged_outputs == {
        Output.TRIPS,
        Output.CRASHES,
        Output.STATIONS,
        Output.TRIP_EXPLORATION,
    }


def test_missing_input_source_fails_before_writing_output(spark, tmp_path, files):
    files_without_vehicles = {
        path: content
        for path, content in files.items()
        if not path.endswith("vehicles.csv")
    }
    with pytest.raises(FileNotFoundError, match="vehicles.csv"):
        full_run(
            spark,
            write_landing_files(tmp_path / "landing", files_without_vehicles),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_revises_rates_incrementally_with_custom_file_patterns(spark, tmp_path):
    """Only station A has a crash, so its local score is 1 and the rest score 0.1. All other factors are constant."""
    landing_dir = tmp_path / "landing"
    file_patterns = FileNames("rides-{year}-*.zip", "police*.csv", "units.csv")
    pipeline = BatchPipeline(
        spark, str(landing_dir), str(tmp_path / "out"), names=file_patterns
    )

    def write_trip_archive(month, *routes):
        rides_csv = csv_bytes(
            TRIP_COLUMNS,
            [[make_trip(*route)[name] for name in TRIP_COLUMNS] for route in routes],
        )
        write_landing_files(
            landing_dir,
            {f"rides-2025-{month}.zip": zip_bytes({"rides.csv": rides_csv})},
        )

    crashes_csv = csv_bytes(
        [field.header for field in CRASH_FIELDS],
        [make_bike_crash("A", cyclists_injured=1).values()],
    )
    write_landing_files(
        landing_dir,
        {"police 1.csv": crashes_csv, "units.csv": b"COLLISION_ID,VEHICLE_TYPE\n"},
    )
    assert pipeline.revise_rates().read("revision").collect() == []

    write_trip_archive("jan", "AA", "BB", "DD")
    assert_same_rows(
        pipeline.revise_rates().read("revision"),
        [
            (station_id, None, score, 1, 0, 0, 0, 0, 0)
            for station_id, score in {"A": 1.0, "B": 0.1, "D": 0.1}.items()
        ],
    )

    # Zero out the ingested files, preserving their sizes and timestamps, to verify that they are not read again.
    for ingested_file in landing_dir.iterdir():
        stat = ingested_file.stat()
        ingested_file.write_bytes(bytes(stat.st_size))
        os.utime(ingested_file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    write_trip_archive("feb", "BA", "CC")
    revision_commit = pipeline.revise_rates()
    assert_same_rows(
        revision_commit.read("revision"),
        [
            ("A", 1.0, 1.0, 1, 1, 200, 200, 0, 0),
            ("B", 0.1, 0.7 * 0.1 + 0.3 * 0.55, 2, 2, 100, 2 * 73, 2, 0),
            ("C", None, 0.1, 1, 0, 0, 0, 0, 0),
            ("D", 0.1, 0.1, 1, 1, 50, 50, 0, 0),
        ],
    )
    baseline_commits = get_latest_commits(spark, pipeline.output_dir)
    assert (
        pipeline.revise_rates().tables
        == Output.RATE_REVISION.store(spark, pipeline.output_dir)
        .as_of(revision_commit.number)
        .tables
    )
    assert get_latest_commits(spark, pipeline.output_dir) == baseline_commits
