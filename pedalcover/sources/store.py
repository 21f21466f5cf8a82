"""Atomic multi-table storage: Parquet directories published through a single commit file.

A job writes each table to a new directory NAME/batch=..., then commits a small JSON manifest listing the
current batches of its tables. A failed job leaves the previous snapshot readable, reruns do not duplicate
data, and files are never deleted or overwritten. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalcover.operators.staging import (
    TableSize,
    WrittenTable,
    run_concurrently,
    get_table_size,
    with_size,
    write_table,
)
from pedalcover.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """Table metadata. A table is the union of its batches; if it has keys, only the latest row per key is read."""

    schema: dict[str, Any]
    partition_by: list[str]
    keys: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    rows: int = 0
    bytes: int = 0


@dataclass
class Snapshot:
    """The tables of a store as of one commit, along with the metrics reported by the job."""

    spark: SparkSession
    folder: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table. Filters on partition columns benefit from partition pruning."""
        if name not in self.tables:
            raise FileNotFoundError(f"{self.folder} holds no table {name!r}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        read_options = (
            {"basePath": f"{self.folder}/{name}"}
            if table.keys or table.partition_by
            else {}
        )
        reader = self.spark.read.schema(
            StructType([*schema]).add("batch", "string")
        ).options(**read_options)
        df = reader.parquet(*self.paths(name))
        if not table.keys or len(table.batches) == 1:
            return with_size(
                df.select(schema.names), TableSize(table.rows, table.bytes)
            )
        row_num = F.row_number().over(
            Window.partitionBy(*table.partition_by, *table.keys).orderBy(
                F.desc("batch")
            )
        )
        return df.withColumn("batch", row_num).filter("batch = 1").select(schema.names)

    def read_batches(self, name: str, batch_slice: slice) -> DataFrame:
        """Read a slice of a table's batches, indexed from the oldest."""
        sliced_table = replace(
            self.tables[name], batches=self.tables[name].batches[batch_slice]
        )
        return replace(self, tables={name: sliced_table}).read(name)

    def stored_rows(self, name: str) -> int:
        """Return the table's physical row count, including rows superseded by upserts."""
        return self.tables[name].rows

    def paths(self, name: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [f"{self.folder}/{batch}" for batch in self.tables[name].batches]


@dataclass
class PendingSnapshot(Snapshot):
    """An uncommitted snapshot, visible only to its writer."""

    _writes: Iterator[int] = field(default_factory=count, compare=False, repr=False)

    def new_path(self, name: str) -> str:
        """Return a unique batch path relative to the store. Paths sort in creation order."""
        return f"{name}/batch={self.number:09d}-{next(self._writes):06d}-{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        rows: DataFrame | WrittenTable,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table and return the saved rows. Data already written to a `new_path` is registered in place."""
        return self._add(name, None, rows, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame | WrittenTable]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *entry) for entry in tables.items())
        )

    def derive(
        self,
        source: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Concurrently compute and replace several tables derived from one source."""

        def build_table(name: str) -> None:
            self.replace(name, transforms[name](source))

        run_concurrently(
            self.spark, *(partial(build_table, name) for name in transforms)
        )

    def append(
        self,
        name: str,
        rows: DataFrame | WrittenTable,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append to a table and return only the newly saved rows. `partition_by` applies only to new tables."""
        return self._add(name, self.tables.get(name), rows, partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert rows by key (merge-on-read). Keys must be unique within a batch and must not change partition."""
        saved_df = self.append(name, rows, partition_by)
        self.tables[name] = replace(self.tables[name], keys=list(keys))
        return saved_df

    def _add(
        self,
        name: str,
        table: Table | None,
        rows: DataFrame | WrittenTable,
        partition_by: Sequence[str],
    ) -> DataFrame:
        df = rows.rows if isinstance(rows, WrittenTable) else rows
        table = table or Table(df.schema.jsonValue(), list(partition_by))
        expected_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if expected_dtypes != dict(df.dtypes):
            raise ValueError(
                f"table {name!r} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        path = (
            rows.path
            if isinstance(rows, WrittenTable)
            else f"{self.folder}/{self.new_path(name)}"
        )
        saved_df = (
            df
            if isinstance(rows, WrittenTable)
            else write_table(df, path, table.partition_by)
        )
        size = get_table_size(saved_df)
        batches = [*table.batches, path.removeprefix(f"{self.folder}/")]
        if size.rows or not table.batches:
            table = replace(
                table,
                batches=batches,
                rows=table.rows + size.rows,
                bytes=table.bytes + size.bytes,
            )
        self.tables[name] = table
        return saved_df


class TableStore:
    """A versioned store for one job's tables, rooted at a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._commits = Folder(spark, f"{self.folder}/_commits")

    def exists(self, version: int = 1) -> bool:
        """Return whether the given version exists or, by default, whether anything has been committed."""
        return self._commits.has(_commit_name(version))

    def latest(self) -> Snapshot:
        """Find the latest snapshot by binary search, as versions are contiguous. Later commits leave it readable."""
        if not self.exists():
            raise FileNotFoundError(
                f"nothing has been saved in {self.folder}; run its job first"
            )
        upper_bound = 2
        while self.exists(upper_bound):
            upper_bound *= 2
        return self.as_of(
            bisect_left(
                range(1, upper_bound),
                True,
                key=lambda version: not self.exists(version),
            )
        )

    def as_of(self, version: int) -> Snapshot:
        """Return the snapshot at the given commit version."""
        manifest = json.loads(self._commits.read_text(_commit_name(version)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self.spark, self.folder, version, tables, manifest["figures"])

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def commit(self) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it atomically if the block exits without an error."""
        previous = self.latest() if self.exists() else Snapshot(self.spark, self.folder)
        pending = PendingSnapshot(
            self.spark,
            self.folder,
            previous.number + 1,
            previous.tables,
            previous.figures,
        )
        yield pending
        tables = {name: asdict(table) for name, table in pending.tables.items()}
        manifest = json.dumps(
            {"figures": pending.figures, "tables": tables}, default=str
        )
        self._commits.create_text(_commit_name(pending.number), manifest)
        log.info(
            "saved %s (commit %d): %s", self.folder, pending.number, pending.figures
        )


def _commit_name(version: int) -> str:
    return f"{version:09d}.json"
