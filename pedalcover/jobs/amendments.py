"""Merge corrected, late-arriving and withdrawn reports into the stored crash history.

The history tracks each collision's latest amendment, including withdrawals, so an older amendment
that arrives out of order has no effect.

Rows are stored in input order, since partitioning by id_range would require a full shuffle and sort.
If the export is in report order, Parquet data skipping still prunes the ranges that a merge does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs.layout import Output
from pedalcover.operators.bloom import anti_join_on_key
from pedalcover.operators.crashes import (
    init_crash_history,
    effective_amendments,
    filter_active_crashes,
    with_id_range,
)
from pedalcover.operators.joins import prune_partitions
from pedalcover.operators.staging import get_table_size
from pedalcover.sources.store import Snapshot

# id_range is derived from collision_id. Including it in the key lets filters on it be pushed below the batch merge.
_MERGE_KEY = ("id_range", "collision_id")


def store_crash_history(crashes: DataFrame, output_dir: str) -> Snapshot:
    """Overwrite the history with a full export, which is expected to have one row per collision."""
    with Output.CRASH_HISTORY.store(crashes.sparkSession, output_dir).commit() as txn:
        txn.replace("history", with_id_range(init_crash_history(crashes)))
        txn.figures = {"collisions_changed": txn.stored_rows("history")}
    return txn


def merge_amendments(amendments: DataFrame, output_dir: str) -> Snapshot:
    """Upsert amendments, including withdrawals, into the history. Only changed rows are written."""
    with Output.CRASH_HISTORY.store(
        amendments.sparkSession, output_dir
    ).commit() as txn:
        history = prune_partitions(
            txn.read("history"), with_id_range(amendments), "id_range"
        )
        changes = txn.upsert(
            "history",
            with_id_range(effective_amendments(amendments, history)),
            _MERGE_KEY,
        )
        txn.figures = {"collisions_changed": get_table_size(changes).rows}
    return txn


def read_current_crashes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current version of each active collision, with the amendment_id that last changed it.

    For unamended rows, only the IDs are shuffled. If the export has duplicate or null IDs, this falls back
    to the store's merge-on-read, which ranks all rows.
    """
    snapshot = Output.CRASH_HISTORY.store(spark, output_dir).latest()
    history = snapshot.read("history")
    if len(snapshot.paths("history")) > 1:
        base_df, changes = (
            snapshot.read_batches("history", batch_slice)
            for batch_slice in (slice(1), slice(1, None))
        )
        if _has_unique_collision_ids(base_df):
            history = anti_join_on_key(base_df, changes, "collision_id").unionByName(
                changes
            )
    return filter_active_crashes(history)


def _has_unique_collision_ids(crashes: DataFrame) -> bool:
    counts = crashes.groupBy("collision_id").count()
    return not counts.filter("count > 1 OR collision_id IS NULL").count()
