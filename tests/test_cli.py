from __future__ import annotations

import json

import pytest

from pedalcover.cli import main
from tests.building import write_landing_files
from tests.plain_reading import read_landed_files


@pytest.fixture
def run(spark, capsys):
    def invoke(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return invoke


def figures(output: str) -> dict:
    return json.loads(output.splitlines()[-1])


def test_jobs_run_in_sequence_with_shared_output_dir(run, data_root, tmp_path):
    output_args = ("--output", tmp_path / "out")
    path_args = ("--data", data_root / "sf0.001", *output_args)
    assert figures(run("preprocess", *path_args))["stations"] > 0
    assert (
        "risk_map"
        in figures(run("score", *path_args, "--radius-m", 300, "--metric", "ground"))[
            "tables"
        ]
    )
    assert figures(run("price", *path_args, "--max-usd", 1.75))["max_premium"] == 1.75
    assert (
        figures(run("portfolio", *path_args, "--claim-rate", 0.25))["claim_count"]
        == 167.5
    )
    assert figures(run("rate-card", *output_args))["rates"] % (2 * 168) == 0
    assert figures(run("amend", *path_args))["collisions_changed"] > 0
    assert figures(run("refresh", *path_args))["rules"]["radius_m"] == 300
    run("stream", "ledger", *path_args)
    assert (
        figures(run("compact", "live/ledger", "sales", *output_args))["batch_id"] == 0
    )
    assert figures(run("repair", *path_args))["start_nearest"] > 0
    assert (
        figures(run("reconcile", *path_args, "--partner-rate", 0.25))["quarantine"] > 0
    )
    assert "partner_share_usd" in run("show", "live/ledger", "ledger", *output_args)

    landing_dir = write_landing_files(
        tmp_path / "landing", read_landed_files(data_root / "sf0.001", "trip_archives")
    )
    assert (
        figures(run("price-new", "--landing", landing_dir, *output_args))[
            "priced_trips"
        ]
        > 0
    )


def test_jobs_default_to_ingested_tables_without_data_dir(run, data_root, tmp_path):
    files = read_landed_files(
        data_root / "sf0.001", "trip_archives", "collision_exports"
    )
    path_args = (
        "--landing",
        write_landing_files(tmp_path / "landing", files),
        "--output",
        tmp_path / "out",
    )
    load_metrics = figures(run("load-new-trips", *path_args))
    run("ingest-collisions", *path_args)
    assert (
        json.loads(run("explore", *path_args[2:]).splitlines()[0])["rows_read"]
        == load_metrics["trips"]
    )


def test_query_exports_to_parquet_and_requires_data_dir(
    spark, run, data_root, tmp_path
):
    run(
        "query",
        "temporal_multipliers",
        "--data",
        data_root / "sf0.001",
        "--to",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168
    with pytest.raises(SystemExit, match="--data"):
        run("query", "temporal_multipliers")
