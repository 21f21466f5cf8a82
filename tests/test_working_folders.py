from __future__ import annotations

import zipfile
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from pedalcover.cli import main
from pedalcover.operators.staging import (
    run_concurrently,
    measure_table,
    releasing_working_folders,
    new_scratch_folder,
    stage_table,
    write_table,
)
from pedalcover.sources.landing import SPLIT_BYTES_SETTING, CsvLoader, list_files
from pedalcover.sources.schemas import Field
from pedalcover.sources.store import TableStore
from tests.building import write_landing_files, zip_bytes
from tests.metering import new_folders


def test_context_cleans_up_only_its_own_staged_tables(spark, shared, tmp_path):
    existing_df = stage_table(spark.range(1))
    with new_folders(shared) as remaining, releasing_working_folders(spark):
        staged_df = stage_table(spark.range(2))
        run_concurrently(
            spark, partial(stage_table, staged_df), partial(measure_table, staged_df)
        )
        saved_df = write_table(staged_df, str(tmp_path / "saved"))
        scratch_df = write_table(staged_df, new_scratch_folder(spark, "lasting"))
        with ThreadPoolExecutor() as pool:
            other_thread_df = pool.submit(stage_table, spark.range(3)).result()
    assert remaining == ["lasting", "table"]
    assert [
        df.count() for df in (existing_df, saved_df, scratch_df, other_thread_df)
    ] == [1, 2, 2, 3]


def test_nested_context_preserves_outer_tables_and_cleanup_runs_on_error(spark, shared):
    with new_folders(shared) as remaining, pytest.raises(
        KeyError
    ), releasing_working_folders(spark):
        outer_df = stage_table(spark.range(2))
        with new_folders(shared) as inner_remaining, releasing_working_folders(spark):
            stage_table(outer_df)
        assert not inner_remaining and stage_table(outer_df).count() == 2
        raise KeyError
    assert not remaining


def test_load_removes_extracted_files_and_preserves_archive(
    spark, shared, tmp_path, configure
):
    configure(SPLIT_BYTES_SETTING, 1000)
    archive = zip_bytes(
        {"big.csv": b"ride_id\n" + b"7\n" * 5000 + b"1,2\n"}, zipfile.ZIP_STORED
    )
    files = list_files(spark, write_landing_files(tmp_path, {"big.zip": archive}))
    with new_folders(shared) as remaining:
        loader = CsvLoader(files, [Field("ride", "bigint", "ride_id")], archives=True)
    assert remaining == ["load"] and (tmp_path / "big.zip").read_bytes() == archive
    assert (loader.records.rows.count(), loader.rejected_records().count()) == (5000, 1)


def test_cli_command_leaves_only_output_tables(spark, shared, data_root, tmp_path):
    with new_folders(shared) as remaining:
        main(
            ["repair", "--data", str(data_root / "sf0.001"), "--output", str(tmp_path)]
        )
    assert not remaining
    assert TableStore(spark, str(tmp_path / "repaired_trips")).read("rides").collect()
