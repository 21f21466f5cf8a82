"""Compact the small files that a table accumulates from many small batches."""

from __future__ import annotations

from pedalcover.sources.store import Snapshot, TableStore


def compact_table(store: TableStore, table_name: str) -> Snapshot:
    """Rewrite a table's current rows as one batch. The job that writes to the store must not be running."""
    with store.commit() as txn:
        txn.replace(
            table_name, txn.read(table_name), txn.tables[table_name].partition_by
        )
    return txn
