"""Match 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). If the bits are split into m
partitions with thresholds of at least -1 that sum to distance - m + 1, two fingerprints within the distance
are within the threshold in at least one partition. Correlated bits are grouped into the same partition, so
dense clusters of similar fingerprints skew only a few partitions. Thresholds are then chosen per fingerprint
by dynamic programming on estimated candidate counts, avoiding partitions where it falls in a hot bucket.
Estimates only affect performance: any valid choice of thresholds finds every match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.kernels.words import batch_slices, expand_ranges
from pedalcover.operators.joins import lookup_join, get_shuffle_partitions
from pedalcover.operators.staging import materialize, get_table_size, stage_table

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_CELL = 200_000
_CELLS_PER_TASK = 4
_PAIRS_PER_BATCH = 1 << 19

Bits = Sequence[int]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges (node, neighbour) that span the connected components of the similarity graph.

    Two fingerprints match if they are within `max_distance`. The fingerprint column of `fingerprints` must
    be unique. Each task reduces its verified matches to a spanning forest, so a dense cluster does not emit
    all its pairs. A bucket with more than `tile_rows` entries or probes is split into tiles of that size and
    verified across tasks. The number of bit `partitions` defaults to the cheapest for the input size.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    if partitions is not None and not 2 <= partitions <= BITS // 2:
        raise ValueError(f"there must be from 2 to {BITS // 2} partitions")
    fingerprints = materialize(fingerprints)
    num_fingerprints = get_table_size(fingerprints).rows
    fingerprints = fingerprints.select("fingerprint")
    partitions = partitions or choose_partition_count(num_fingerprints, max_distance)
    bit_groups = group_correlated_bits(_bit_agreement_matrix(fingerprints), partitions)
    entries = stage_table(_entries_and_probes(fingerprints, bit_groups, max_distance))

    tile_counts = entries.groupBy("bucket").agg(
        *aliased_exprs(
            columns=f"ceil(count_if(NOT is_probe) / {tile_rows})",
            lines=f"ceil(count_if(is_probe) / {tile_rows})",
        )
    )
    hot_buckets = tile_counts.filter("columns > 1 OR lines > 1")
    tiled = lookup_join(entries, hot_buckets, ["bucket"], ["columns", "lines"], "left")
    tiled = tiled.fillna({"columns": 1, "lines": 1}).filter("columns > 0 AND lines > 0")
    tile_ids_sql = """if(
        is_probe,
        transform(sequence(0L, columns - 1), c -> xxhash64(bucket, pmod(xxhash64(fingerprint), lines), c)),
        transform(sequence(0L, lines - 1), l -> xxhash64(bucket, l, pmod(xxhash64(fingerprint), columns)))
    )"""
    num_cells = max(
        get_table_size(entries).rows // _ROWS_PER_CELL,
        _CELLS_PER_TASK * get_shuffle_partitions(entries),
    )
    replicated = tiled.select(
        "fingerprint", "is_probe", F.explode(F.expr(tile_ids_sql)).alias("tile")
    )

    def verify_cell(cell: pa.Table) -> pa.Table:
        columns = (
            cell[name].to_numpy() for name in ("tile", "fingerprint", "is_probe")
        )
        return pa.table(
            list(_verify_candidates(*columns, max_distance)), ["node", "neighbour"]
        )

    by_cell = replicated.withColumn("cell", F.pmod("tile", F.lit(num_cells))).groupBy(
        "cell"
    )
    return by_cell.applyInArrow(verify_cell, "node bigint, neighbour bigint")


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but yield fewer false positives, so they suit larger tables.
    """

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            _hamming_ball_size(width, (max_distance + 1 + part) // num_parts - 1)
            for part in range(num_parts)
        )
        return (
            num_parts + num_probes
        ) * _PROBE_COST + num_probes * num_fingerprints / 2**width

    return min(
        range(2, min(max(max_distance + 1, 2), BITS // 2) + 1), key=estimate_cost
    )


def group_correlated_bits(agreement: np.ndarray, num_parts: int) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with the current partition."""
    affinity = np.abs(agreement)
    unassigned = list(range(BITS))
    bit_groups = []
    for part in range(num_parts):
        group = []
        while len(group) < (BITS + part) // num_parts:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        bit_groups.append(group)
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid thresholds by partition and query, given `costs[partition, threshold + 1, query]`."""
    num_parts, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        options = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_levels)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_queries, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _bit_mask(bits: Bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _split_into_halves(bit_groups: Sequence[Bits]) -> list[Bits]:
    """Split each partition into two halves of at most 16 bits, small enough for a full histogram."""
    return [
        half
        for bits in bit_groups
        for half in (bits[: len(bits) // 2], bits[len(bits) // 2 :])
    ]


def _extract_bits(values: np.ndarray, bits: Bits) -> np.ndarray:
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _sum_over_batches(
    fingerprints: DataFrame,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `aggregate_batch` to each batch of fingerprints and sum the resulting vectors of length `size`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (aggregate_batch(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = fingerprints.mapInArrow(
        aggregate_partition, "place bigint, total bigint"
    )
    sparse_totals = (
        partial_sums.groupBy("place").agg(*aliased_exprs(total="sum(total)")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["place"].to_numpy()] = sparse_totals["total"].to_numpy()
    return totals


def _bit_agreement_matrix(fingerprints: DataFrame) -> np.ndarray:
    """For each pair of bits, count the fingerprints where they agree minus those where they differ."""

    def compute_agreement(values: np.ndarray) -> np.ndarray:
        signs = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & 1) * 2.0 - 1
        return (signs.T @ signs).astype(np.int64).ravel()

    return _sum_over_batches(fingerprints, compute_agreement, BITS * BITS).reshape(
        BITS, BITS
    )


def _histograms(fingerprints: DataFrame, halves: Sequence[Bits]) -> list[np.ndarray]:
    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, bits), minlength=1 << len(bits))
                for bits in halves
            ]
        )

    end_offsets = np.cumsum([1 << len(bits) for bits in halves])
    return np.split(
        _sum_over_batches(fingerprints, count_values, end_offsets[-1]), end_offsets[:-1]
    )


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return `counts[d, value]`, the number of fingerprints at distance exactly d from `value` on these bits."""
    counts = np.zeros((max_distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def _estimate_probe_costs(
    values: np.ndarray, bit_groups: Sequence[Bits], count_tables: Sequence[np.ndarray]
) -> np.ndarray:
    """Estimate the probe plus candidate cost of each threshold, assuming a partition's halves are independent."""
    neighbour_counts = [
        table[:, _extract_bits(values, bits)]
        for bits, table in zip(_split_into_halves(bit_groups), count_tables)
    ]
    num_distances = len(count_tables[0])
    total = float(count_tables[0][0].sum())
    costs = np.zeros((len(bit_groups), num_distances + 1, len(values)))
    for part, (bits, low, high) in enumerate(
        zip(bit_groups, neighbour_counts[0::2], neighbour_counts[1::2])
    ):
        for distance in range(num_distances):
            candidate_counts = (low[: distance + 1] / total * high[distance::-1]).sum(
                axis=0
            )
            costs[part, distance + 1] = candidate_counts + float(
                _PROBE_COST * math.comb(len(bits), distance)
            )
    return costs.cumsum(axis=1)


def _entries_and_probes(
    fingerprints: DataFrame, bit_groups: Sequence[Bits], max_distance: int
) -> DataFrame:
    """For each fingerprint and bit partition, emit an index entry plus a probe for each bucket within the threshold."""
    counts = [
        _counts_by_distance(histogram, max_distance)
        for histogram in _histograms(fingerprints, _split_into_halves(bit_groups))
    ]
    count_tables = fingerprints.sparkSession.sparkContext.broadcast(counts)
    column_names = ["bucket", "fingerprint", "is_probe"]

    def generate_rows(
        values: np.ndarray, bits: Bits, num_flips: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = np.array(
            [_bit_mask(flipped) for flipped in combinations(bits, num_flips)], np.uint64
        )
        for batch in batch_slices(
            np.full(len(values), len(flip_masks)), _PAIRS_PER_BATCH
        ):
            buckets = (
                (values[batch, None] & _bit_mask(bits) ^ flip_masks)
                .ravel()
                .view(np.int64)
            )
            repeated_values = np.repeat(values[batch], len(flip_masks)).view(np.int64)
            yield pa.record_batch(
                [buckets, repeated_values, np.full(len(repeated_values), is_probe)],
                column_names,
            )

    def expand_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in map(_unsigned_fingerprints, batches):
            for bits, thresholds in zip(
                bit_groups,
                allocate_thresholds(
                    _estimate_probe_costs(values, bit_groups, count_tables.value)
                ),
            ):
                yield from generate_rows(values, bits, 0, False)
                for num_flips in range(thresholds.max(initial=-1) + 1):
                    yield from generate_rows(
                        values[thresholds >= num_flips], bits, num_flips, True
                    )

    return fingerprints.mapInArrow(
        expand_fingerprints, "bucket bigint, fingerprint bigint, is_probe boolean"
    )


def _verify_candidates(
    tiles: np.ndarray, values: np.ndarray, is_probe: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare probes with entries in the same tile; pair each matched value with its component's minimum."""
    nodes, node_ids = np.unique(values, return_inverse=True)
    probes, entries = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
    entries = entries[np.argsort(tiles[entries])]
    starts, ends = (
        np.searchsorted(tiles[entries], tiles[probes], side)
        for side in ("left", "right")
    )
    roots = np.arange(len(nodes))
    for batch in batch_slices(ends - starts, _PAIRS_PER_BATCH):
        probe_indices, entry_indices = expand_ranges(starts[batch], ends[batch])
        left = probes[batch][probe_indices]
        right = entries[entry_indices]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots, node_ids[left[is_match]], node_ids[right[is_match]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a path-compressed union-find forest and return the smallest node in each node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
