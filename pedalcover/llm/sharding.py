"""Uniform random shuffle into shards of exact sizes (Gustedt, "Randomized permutations in a coarse grained
parallel environment", 2003).

Each partition is permuted locally. A matrix of row counts from each source partition to each target is
sampled from the multivariate hypergeometric distribution, the rows are exchanged in one shuffle, and each
target is permuted again. Targets are sections of shards, so no task holds a whole shard. The full matrix
is never materialised: each task derives its own matrix row from the seed and the partition row counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.llm.rows import stage_rows, unique_column_name
from pedalcover.operators.joins import get_shuffle_partitions
from pedalcover.operators.staging import get_table_size

# monotonically_increasing_id stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33

# Sections are hash partitioned, so each task needs several to keep the load balanced.
_SECTIONS_PER_TASK = 8


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with row sums `sent` and column sums `received`."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def line(self, sender: int) -> np.ndarray:
        """Compute one matrix row by bisecting the senders. All tasks draw the same sample for a given range."""
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = draw_without_replacement(
                rng, counts, int(self.sent[low:mid].sum())
            )
            low, high, counts = (
                (low, mid, left_counts)
                if sender < mid
                else (mid, high, counts - left_counts)
            )
        return counts


def draw_without_replacement(
    rng: np.random.Generator, category_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's limit of one billion items.

    Bernoulli sampling gives a uniform subset of approximately the requested size. Adding or removing
    a few uniformly chosen items corrects the size while preserving uniformity.
    """
    sampled_counts = rng.binomial(
        category_counts, sample_size / max(int(category_counts.sum()), 1)
    )
    shortfall = sample_size - int(sampled_counts.sum())
    cumulative_counts = np.cumsum(
        category_counts - sampled_counts if shortfall > 0 else sampled_counts
    )
    categories = np.searchsorted(
        cumulative_counts,
        rng.choice(int(cumulative_counts[-1]), abs(shortfall), replace=False),
        "right",
    )
    return sampled_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(category_counts)
    )


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, section_bytes: int = 64 << 20
) -> DataFrame:
    """Add shard (zero-based) and slot (the row's position in its shard, consecutive from 0).

    Shard sizes differ by at most one row, with the larger shards first. The result is deterministic for a
    given seed, input partitioning and row order. The local permutation is staged before counts are sampled,
    so a retried task routes every row to the same target. One count per partition is collected to the driver.

    Column values are never inspected: duplicate rows and rows with null, empty or very long text each get
    their own slot. With fewer rows than shards, the trailing shards are empty. Empty input returns an empty
    result. Existing shard and slot columns are replaced; all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_column = unique_column_name(df, "_place")
    target_column = unique_column_name(df, "_target")
    numbered = df.withColumn(row_id_column, F.monotonically_increasing_id())
    permuted = stage_rows(
        numbered.sortWithinPartitions(
            _random_key(seed, "sender", row_id_column)
        ).withColumn(row_id_column, F.monotonically_increasing_id())
    )

    counts = dict(
        permuted.groupBy(F.shiftright(row_id_column, _ROW_BITS)).count().collect()
    )
    partition_sizes = np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )
    n_sections = max(
        get_table_size(permuted).bytes / section_bytes,
        _SECTIONS_PER_TASK * get_shuffle_partitions(df),
    )
    route_udf = _build_router(
        partition_sizes, n_shards, math.ceil(n_sections / n_shards), seed
    )

    section_window = Window.partitionBy(target_column).orderBy(
        _random_key(seed, "receiver", row_id_column), row_id_column
    )
    result_columns = {
        "shard": F.col(target_column)["shard"],
        "slot": F.col(target_column)["first_slot"]
        + F.row_number().over(section_window)
        - 1,
    }
    return (
        permuted.withColumn(target_column, route_udf(row_id_column))
        .withColumns(result_columns)
        .drop(row_id_column, target_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _random_key(seed: int, phase: str, row_id_column: str) -> Column:
    return F.xxhash64(F.lit(f"{phase} {seed}"), row_id_column)


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total along a new last axis into parts that differ by at most one."""
    return (totals[..., None] + np.arange(n_parts)[::-1]) // n_parts


def _build_router(
    partition_sizes: np.ndarray, n_shards: int, sections_per_shard: int, seed: int
) -> Callable[..., Column]:
    """Build a UDF that maps a row's id in its permuted partition to its target section."""

    @F.arrow_udf("struct<shard: int, first_slot: bigint>")
    def route_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        section_sizes = _split_evenly(
            _split_evenly(partition_sizes.sum(), n_shards), sections_per_shard
        )
        first_slots = (section_sizes.cumsum(axis=1) - section_sizes).ravel()
        matrix = CommunicationMatrix(partition_sizes, section_sizes.ravel(), seed)
        cached_sender = None
        boundaries = None
        for row_ids in batches:
            senders, ranks = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
            section_ids = np.empty(len(ranks), np.int32)
            for sender in np.unique(senders):
                if sender != cached_sender:
                    cached_sender = sender
                    boundaries = matrix.line(sender).cumsum()
                section_ids[senders == sender] = np.searchsorted(
                    boundaries, ranks[senders == sender], "right"
                )
            fields = [section_ids // sections_per_shard, first_slots[section_ids]]
            yield pa.StructArray.from_arrays(fields, ["shard", "first_slot"])

    return route_udf
