"""Materialize intermediate results to shared storage and collect size metrics in the same pass.

Staged data is stored under spark.checkpoint.dir, so it survives executor loss.
The recorded size later determines whether a table can be broadcast. Jobs use `releasing_working_folders`
to delete their staged tables once their results are saved.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pedalcover.functions.naming import aliased_exprs

log = logging.getLogger(__name__)

_WORD_BYTES = 8


@dataclass(frozen=True)
class TableSize:
    """Row count and uncompressed bytes of a table."""

    rows: int
    bytes: int


@dataclass(frozen=True)
class WrittenTable:
    """A Parquet path and the DataFrame that reads it, with its size recorded."""

    path: str
    rows: DataFrame

    def select(self, *columns: str) -> WrittenTable:
        return WrittenTable(
            self.path, with_size(self.rows.select(*columns), get_table_size(self.rows))
        )


_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pedalcover-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a scratch path registered for cleanup by the innermost `releasing_working_folders` block, if any."""
    folder = new_scratch_folder(spark, label)
    _working_folders.get([]).append(folder)
    return folder


@contextmanager
def releasing_working_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the working folders created in the block, including its staged Parquet tables.

    The shared folder and anything written by earlier code or another job's thread are left intact.
    DataFrames that read the deleted tables become invalid, so save any results before the block exits.
    """
    created_folders: list[str] = []
    token = _working_folders.set(created_folders)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for folder in created_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            try:
                path.getFileSystem(
                    spark._jsparkSession.sessionState().newHadoopConf()
                ).delete(path, True)
            except Py4JJavaError as exc:
                log.warning("could not remove %s: %s", folder, exc.java_exception)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame unless it is already staged or saved."""
    return measure(frame)[0]


def measure(frame: DataFrame, **totals: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global SQL aggregates in the same pass."""
    if frame in _sizes:
        return frame, (
            frame.agg(*aliased_exprs(**totals)).first().asDict() if totals else {}
        )
    shared_folder(frame.sparkSession)
    return _store_with_metrics(frame, totals, lambda observed: observed.checkpoint())


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back with its size recorded."""
    if not partition_by:
        return _store_with_metrics(frame, {}, partial(_read_back, path))[0]

    def write_partitioned(observed: DataFrame) -> DataFrame:
        observed.write.partitionBy(*partition_by).parquet(path)
        return (
            frame.sparkSession.read.schema(frame.schema)
            .parquet(path)
            .select(frame.columns)
        )

    # Rebalance to avoid small files while still letting multiple tasks write a large partition.
    return _store_with_metrics(
        frame.hint("rebalance", *partition_by), {}, write_partitioned
    )[0]


def write_split(
    frame: DataFrame, condition: str, path: str
) -> tuple[WrittenTable, WrittenTable]:
    """Write the rows that match a SQL condition and the remaining rows as two tables in a new folder, in one pass."""
    tagged = frame.selectExpr("*", f"IF({condition}, 'yes', 'no') AS side")
    matched_size_exprs = {
        "rows": "count_if(side = 'yes')",
        "bytes": f"coalesce(sum(IF(side = 'yes', {_row_bytes_sql(tagged)}, 0)), 0)",
    }

    def write_partitioned(observed: DataFrame) -> DataFrame:
        observed.write.partitionBy("side").parquet(path)
        return observed

    def load_partition(side: str, size: TableSize) -> WrittenTable:
        folder = f"{path}/side={side}"
        reader = frame.sparkSession.read.schema(frame.schema)
        rows = (
            reader.parquet(folder) if size.rows else _read_back(folder, frame.limit(0))
        )
        return WrittenTable(folder, with_size(rows, size))

    stored, metrics = _store_with_metrics(tagged, matched_size_exprs, write_partitioned)
    matched = TableSize(**metrics)
    total = get_table_size(stored)
    return load_partition("yes", matched), load_partition(
        "no", TableSize(total.rows - matched.rows, total.bytes - matched.bytes)
    )


def stage_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that readers get column pruning and accurate statistics.

    Use this in loops: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    return write_table(frame, new_working_folder(frame.sparkSession, "table"))


def measure_table(frame: DataFrame, **totals: str) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame as Parquet and compute global SQL aggregates in the same pass."""
    return _store_with_metrics(
        frame,
        totals,
        partial(_read_back, new_working_folder(frame.sparkSession, "table")),
    )


def get_table_size(frame: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame produced by `materialize`, `measure` or a table reader."""
    return _sizes[frame]


def with_size(frame: DataFrame, size: TableSize) -> DataFrame:
    """Register a DataFrame as already materialized, with a previously measured size as its upper bound."""
    _sizes[frame] = size
    return frame


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so that their short stages can use otherwise idle executors."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _read_back(path: str, frame: DataFrame) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _store_with_metrics(
    frame: DataFrame, totals: dict[str, str], store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, Any]]:
    metric_exprs = aliased_exprs(
        _rows="count(*)", _bytes=f"sum({_row_bytes_sql(frame)})", **totals
    )
    observation = Observation()
    stored = store(frame.observe(observation, *metric_exprs))
    metrics = dict(observation.get)
    return (
        with_size(stored, TableSize(metrics.pop("_rows"), metrics.pop("_bytes") or 0)),
        metrics,
    )


def _row_bytes_sql(frame: DataFrame) -> str:
    return " + ".join(
        [
            f"{_WORD_BYTES}L",
            *(_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema),
        ]
    )


def _bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        return f"{_WORD_BYTES} * (1 + coalesce(array_size({value}), 0))"
    return str(_WORD_BYTES)
