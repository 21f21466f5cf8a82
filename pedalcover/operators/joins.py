"""Joins between a large, possibly skewed fact table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.staging import materialize, measure, get_table_size

BROADCAST_LIMIT_SETTING = "spark.pedalcover.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A lookup of up to this multiple of the broadcast limit fits in a task's hash table even if a third of it
# shares one key, which avoids sorting the fact table. Larger lookups use a sort-merge join, which can spill.
_HASH_JOIN_FACTOR = 8

# Number of hash buckets used to count key frequencies. Bounds the size of the hot bucket table.
_KEY_BUCKETS = 1 << 16

# Approximate maximum number of key ranges pushed down to a scan. Bounds the filter size and the rows collected.
_KEY_RANGES = 64

ColumnNames = Sequence[str] | Mapping[str, str]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    columns: ColumnNames = (),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Enrich or filter a fact table by joining it to a lookup table.

    `on` and `columns` are lists of column names, or mappings from output name to lookup column name.
    `how` is inner, left, semi or anti. With `null_safe`, null keys match each other.
    """
    lookup = materialize(lookup)
    names = {**_as_mapping(on), **_as_mapping(columns)}
    projected = lookup.selectExpr(
        *(f"`{source}` AS `{name}`" for name, source in names.items())
    )
    return skew_aware_join(
        facts, projected, list(on), get_table_size(lookup).bytes, how, null_safe
    )


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join without sending all fact rows for a hot key to a single task.

    A lookup whose measured size is within the broadcast limit is broadcast to avoid shuffling the facts.
    A larger one uses a shuffle join with the hot fact keys salted. Key frequencies in a stream cannot
    be counted in advance, so streams are shuffled without salting.
    """
    broadcast_limit = get_broadcast_limit(facts)
    if lookup_bytes <= broadcast_limit:
        lookup = F.broadcast(lookup)
    elif not facts.isStreaming:
        bucket = key_bucket(facts, join_keys)
        hot_buckets = find_hot_buckets(facts, bucket)
        if hot_buckets is not None:
            facts, lookup = _salt_hot_keys(facts, lookup, bucket, hot_buckets)
            join_keys = [*join_keys, "_salt"]
        if lookup_bytes <= _HASH_JOIN_FACTOR * broadcast_limit:
            lookup = lookup.hint("shuffle_hash")
    key_aliases = {key: f"_side_{key}" for key in join_keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop("_salt", *key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Add SQL aggregates over each row's group, or over all rows if `by` is empty.

    Avoids a window function, which would process each whole group in a single task.
    """
    if by:
        rows = materialize(rows)
        aggregates = rows.groupBy(*by).agg(*aliased_exprs(**agg_exprs))
        return lookup_join(rows, aggregates, by, list(agg_exprs), null_safe=True)
    rows, values = measure(rows, **agg_exprs)
    fields = rows.agg(*aliased_exprs(**agg_exprs)).schema
    return rows.withColumns(
        {f.name: F.lit(values[f.name]).cast(f.dataType) for f in fields}
    )


def prune_partitions(
    table: DataFrame, rows: DataFrame, partition_column: str
) -> DataFrame:
    """Filter a partitioned table to the non-null partition values present in `rows`."""
    return table.filter(
        F.col(partition_column).isin(
            rows.agg(F.collect_set(partition_column)).first()[0]
        )
    )


def semi_join_on_key(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to the records whose integer key appears in `rows`.

    The keys are pushed down to the scan as a few narrow range predicates. If the table is roughly sorted by key,
    Parquet skips the data between the ranges, even when they include both the table's first and last key.
    """
    keys, bounds = measure(
        rows.select(key).dropna(), low=f"min(`{key}`)", high=f"max(`{key}`)"
    )
    if bounds["low"] is None:
        return table.limit(0)
    range_width = (bounds["high"] - bounds["low"]) // _KEY_RANGES + 1
    ranges = (
        keys.groupBy(F.expr(f"`{key}` div {range_width}L"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    in_ranges = reduce(
        or_, (F.col(key).between(low, high) for _, low, high in sorted(ranges))
    )
    return lookup_join(table.filter(in_ranges), keys, [key], how="semi")


def get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_bucket(facts: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash join keys into a bucket, casting to the fact table's types so equal keys match on both sides."""
    typed_keys = [F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys]
    return F.pmod(F.xxhash64(*typed_keys), F.lit(_KEY_BUCKETS))


def find_hot_buckets(facts: DataFrame, bucket: Column) -> DataFrame | None:
    """Return each `_bucket` larger than half an average shuffle partition with its `_salts` count, or None."""
    bucket_counts, stats = measure(
        facts.groupBy(bucket.alias("_bucket")).count(),
        rows_per_salt=f"greatest(sum(count) / {2 * get_shuffle_partitions(facts)}, 1D)",
        heaviest="coalesce(max(count), 0)",
    )
    if stats["heaviest"] <= stats["rows_per_salt"]:
        return None
    salt_count = F.ceil(F.col("count") / stats["rows_per_salt"])
    return bucket_counts.select("_bucket", salt_count.alias("_salts")).filter(
        "_salts > 1"
    )


def _as_mapping(names: ColumnNames) -> Mapping[str, str]:
    return names if isinstance(names, Mapping) else {name: name for name in names}


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, bucket: Column, hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact table's hot keys and replicate the matching lookup rows once per salt.

    A fact row's salt is derived from its input partition ID. This splits even identical rows,
    and a retried task assigns the same salts.
    """

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        bucketed = rows.withColumn("_bucket", bucket).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return bucketed.withColumn("_salt", F.expr(salt_expr)).drop("_bucket", "_salts")

    return (
        with_salt(facts, "pmod(spark_partition_id(), coalesce(_salts, 1))"),
        with_salt(lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"),
    )
