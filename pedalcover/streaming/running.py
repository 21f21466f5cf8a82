"""Shared streaming helpers for starting queries and merging micro-batches into stored tables.

Each job keeps its checkpoint and tables in one directory. A micro-batch updates its tables in a single
commit that records the batch ID, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.crashes import bike_collision_ids
from pedalcover.operators.joins import prune_partitions, lookup_join, semi_join_on_key
from pedalcover.operators.staging import materialize
from pedalcover.sources.store import PendingSnapshot, TableStore

# Reads a table's current contents. A reused DataFrame would keep its original file listing and miss new files.
TableLoader = Callable[[], DataFrame]


def commit_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[PendingSnapshot, DataFrame], object],
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch atomically to the store in `folder`.

    `trigger_interval` is a duration such as "1 minute". If unset, the query processes available data and stops.
    """
    store = TableStore(stream.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.exists() and store.latest().figures.get("batch_id") == batch_id:
            # Consume the replayed batch anyway, or the query's state will not advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as pending:
            process_batch(pending, batch_df)
            pending.figures = {"batch_id": batch_id}

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def combine_and_upsert(
    pending: PendingSnapshot,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
    **agg_exprs: str,
) -> None:
    """Aggregate updates with the existing rows for their keys and upsert the result. Updates must be unique by key.

    `partition_col` is a key column that partitions the table. If set, only the affected partitions are read.
    """
    if table in pending.tables:
        updates_df = materialize(updates_df)
        existing_df = pending.read(table)
        if partition_col:
            existing_df = prune_partitions(existing_df, updates_df, partition_col)
        updates_df = updates_df.union(
            lookup_join(existing_df, updates_df, keys, how="semi").select(
                updates_df.columns
            )
        )
    pending.upsert(
        table,
        updates_df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs)),
        keys,
        [partition_col] if partition_col else [],
    )


def get_bike_collision_ids(crashes: DataFrame, load_vehicles: TableLoader) -> DataFrame:
    """Return IDs of the given crashes that involve a bicycle. The scan is pruned by ID, even for late reports."""
    return bike_collision_ids(
        semi_join_on_key(load_vehicles(), crashes, "collision_id")
    )
