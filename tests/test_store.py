from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from pedalcover.jobs.compaction import compact_table
from pedalcover.operators.joins import prune_partitions
from pedalcover.sources.store import TableStore
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.metering import metered

SCHEMA = "key int, value string"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def test_missing_store_or_table_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.commit():
        pass
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_replace_keeps_previous_snapshots_readable(spark, store):
    with store.commit() as txn:
        txn.replace("rows", make_df(spark, SCHEMA, [(1, "old")]))
        txn.replace("untouched", make_df(spark, SCHEMA, []))
    previous_snapshot = store.latest()
    with store.commit() as txn:
        txn.replace("rows", make_df(spark, SCHEMA, [(2, "new")]))
        txn.figures = {"note": "größe"}
    assert store.read("rows").collect() == [(2, "new")]
    assert previous_snapshot.read("rows").collect() == [(1, "old")]
    assert store.read("untouched").dtypes == [("key", "int"), ("value", "string")]
    assert store.latest().figures == {"note": "größe"}
    assert spark.read.parquet(*store.latest().paths("rows")).count() == 1


def test_interrupted_commit_has_no_effect_and_can_be_retried(spark, store):
    df = make_df(spark, SCHEMA, [(1, "a")])
    with store.commit() as txn:
        txn.append("rows", df)
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.append("rows", df)
        raise InterruptedError
    assert store.read("rows").count() == 1
    with store.commit() as txn:
        txn.append("rows", df.select("value", "key"))
    assert store.read("rows").collect() == [(1, "a"), (1, "a")]


def test_conflicting_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.commit(), store.commit():
        pass
    assert store.latest().number == 1


def test_append_rejects_schema_mismatch(spark, store):
    with store.commit() as txn:
        txn.append("rows", make_df(spark, SCHEMA, []))
        with pytest.raises(ValueError, match="columns"):
            txn.append("rows", make_df(spark, "key bigint, value string", []))


def test_compacting_small_appends_preserves_all_rows(spark, store):
    with store.commit() as txn:
        for i in range(10):
            assert (
                txn.append("rows", make_df(spark, SCHEMA, [(i % 2, "a")])).count() == 1
            )
    assert_same_rows(store.read("rows"), 5 * [(0, "a"), (1, "a")])
    assert len(compact_table(store, "rows").paths("rows")) == 1
    assert_same_rows(store.read("rows"), 5 * [(0, "a"), (1, "a")])


@pytest.mark.parametrize("base_rows", [4, 400])
def test_upserts_keep_the_latest_row_before_and_after_compaction(
    spark, store, base_rows
):
    expected = dict.fromkeys(range(base_rows), "base")
    with store.commit() as txn:
        txn.replace("rows", make_df(spark, SCHEMA, expected.items()))
    for i in range(11):
        changes = {i % 3: f"update {i}", 1000 + i: None}
        expected |= changes
        with store.commit() as txn:
            txn.upsert(
                "rows", make_df(spark, SCHEMA, [(i % 3, "superseded at once")]), ["key"]
            )
            txn.upsert("rows", make_df(spark, SCHEMA, changes.items()), ["key"])
        if i == 8:
            assert_same_rows(
                compact_table(store, "rows").read("rows"), expected.items()
            )
    snapshot = store.latest()
    assert snapshot.number == 13
    assert len(snapshot.paths("rows")) == 5
    assert_same_rows(snapshot.read("rows"), expected.items())


def test_upsert_overrides_replace_in_same_commit(spark, store):
    with store.commit() as txn:
        for value in "abc":
            txn.upsert("rows", make_df(spark, SCHEMA, [(1, value)]), ["key"])
        txn.replace("rows", make_df(spark, SCHEMA, [(1, "replaced")]))
        txn.upsert("rows", make_df(spark, SCHEMA, [(1, "last")]), ["key"])
    assert store.read("rows").collect() == [(1, "last")]


def test_partition_discovery_and_pruning(spark, store, capsys):
    schema = "day date, key int, value string"
    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    for rows in (
        [],
        [(monday, 1, "old"), (tuesday, 2, "old"), (None, 3, "old")],
        [(monday, 1, "new")],
        [],
    ):
        with store.commit() as txn:
            txn.upsert(
                "rows", make_df(spark, schema, rows), ["key"], partition_by=["day"]
            )
        assert store.read("rows").dtypes == [
            ("day", "date"),
            ("key", "int"),
            ("value", "string"),
        ]
    assert_same_rows(
        store.read("rows"), [(monday, 1, "new"), (tuesday, 2, "old"), (None, 3, "old")]
    )
    assert not any(
        "day=" in commit.read_text()
        for commit in Path(store.folder, "_commits").glob("*.json")
    )

    pruned_df = prune_partitions(
        store.read("rows"), make_df(spark, "day date", [(monday,)]), "day"
    )
    pruned_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*2025-06-02", capsys.readouterr().out)
    with metered(spark) as metrics:
        assert pruned_df.collect() == [(monday, 1, "new")]
    assert sum(metrics.rows_read_by_stage) == 2
