"""Bloom filters that prune non-matching rows before a join's shuffle.

Spark injects runtime Bloom filters itself, but only for join sides estimated at a few megabytes, and never for
outer joins. This is a split-block filter (Putze et al., 2007), stored as a table and sized from a measured key
count. Each key sets one bit per word of its block. It is built by an aggregation and probed by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import get_broadcast_limit, lookup_join
from pedalcover.operators.staging import materialize, get_table_size

FILTER_LIMIT_SETTING = "spark.pedalcover.bloomFilterBytes"
DEFAULT_FILTER_LIMIT = 256 * 1024 * 1024

# This load gives a false positive rate of about 1 in 5,000.
_KEYS_PER_BLOCK = 24
_BLOCK_BYTES = 80
_BITS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(8)
}


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that can return false positives but never false negatives."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, max_keys: int) -> BloomFilter:
        """Build a filter for up to `max_keys` distinct keys. Once its size is capped, the false positive rate rises."""
        num_blocks = max(
            -(-min(max_keys, bloom_filter_capacity(df)) // _KEYS_PER_BLOCK), 1
        )
        word_aggs = aliased_exprs(
            **{word: f"bit_or({mask})" for word, mask in _BITS.items()}
        )
        return cls(
            _with_bloom_hashes(df, key, num_blocks).groupBy("_block").agg(*word_aggs),
            num_blocks,
        )

    def mark(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a flag that is false only if the key is absent, without a shuffle. The key type must match the filter's."""
        joined = _with_bloom_hashes(df, key, self.blocks).join(
            F.broadcast(self.table), "_block", "left"
        )
        all_bits_set = " AND ".join(
            f"{word} & {mask} != 0" for word, mask in _BITS.items()
        )
        return joined.withColumn(output_col, F.expr(f"({all_bits_set}) IS TRUE")).drop(
            "_block", "_bits", *_BITS
        )

    def keep(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.mark(df, key, "_maybe").filter("_maybe").drop("_maybe")


def bloom_filter_capacity(df: DataFrame) -> int:
    """Return the maximum number of keys that fit the size limit without raising the false positive rate."""
    max_bytes = int(
        df.sparkSession.conf.get(FILTER_LIMIT_SETTING, str(DEFAULT_FILTER_LIMIT))
    )
    return max_bytes // _BLOCK_BYTES * _KEYS_PER_BLOCK


def sparse_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to a lookup table of any size, optimised for few matching fact rows.

    Only likely matches are shuffled. This scans the facts twice, so they should be cheap to read.
    """
    lookup = materialize(lookup)
    if get_table_size(lookup).bytes <= get_broadcast_limit(facts):
        return lookup_join(facts, lookup, on, columns, "left", null_safe=True)
    join_key = F.struct(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    flagged = BloomFilter.of(lookup, join_key, get_table_size(lookup).rows).mark(
        facts, join_key, "_maybe"
    )
    joined = lookup_join(
        materialize(flagged.filter("_maybe")),
        lookup,
        on,
        columns,
        "left",
        null_safe=True,
    )
    return joined.unionByName(
        flagged.filter("NOT _maybe"), allowMissingColumns=True
    ).drop("_maybe")


def anti_join_on_key(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti-join a stored table with `other` on a key of the same type. Few rows are expected to match.

    Keys are broadcast if they fit the limit. Otherwise the table is scanned twice and only likely matches are shuffled.
    """
    keys = materialize(other.select(key))
    if get_table_size(keys).bytes <= get_broadcast_limit(table):
        return lookup_join(table, keys, [key], how="anti")
    flagged = BloomFilter.of(keys, F.col(key), get_table_size(keys).rows).mark(
        table, F.col(key), "_maybe"
    )
    return (
        flagged.filter("NOT _maybe")
        .unionByName(flagged.filter("_maybe").join(keys, key, "anti"))
        .drop("_maybe")
    )


def _with_bloom_hashes(df: DataFrame, key: Column, num_blocks: int) -> DataFrame:
    return df.withColumn("_bits", F.xxhash64(key)).withColumn(
        "_block", F.expr(f"pmod(xxhash64(_bits), {num_blocks})")
    )
