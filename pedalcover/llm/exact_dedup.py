"""Exact deduplication by deterministic block ranking (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups equal blocks and ranks each by its position in
the sort order. Adjacent ranks are then paired and ranked the same way, until every text is reduced to
a single rank. Equal ranks imply equal texts: equality does not depend on a hash, so there are no
collisions. The text is shuffled once, and each later level has at most two thirds as many rows as the
previous one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.rows import KEY, keyed_texts, row_key, join_keep_flags
from pedalcover.operators.joins import find_hot_buckets, key_bucket, lookup_join
from pedalcover.operators.staging import measure_table, stage_table

# Ranks are only unique within a level, so a content ID encodes the level in its low bits.
_MAX_LEVELS = 32


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = 2048,
) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size` and `kept` columns to each document.

    Texts are duplicates if they are identical after `collapse_spaces`. In each duplicate group, the
    row with the smallest ID is kept, and `group_size` is the group's row count.

    Null text is treated as empty, and very long texts only require more levels. Null IDs sort last.
    If several rows tie on the smallest ID, including fully duplicated rows, exactly one is kept. Empty
    input returns an empty result. Other columns pass through unless they share an output column's name.
    """
    if block_chars < 1:
        raise ValueError("a block needs at least one character")
    content_ids = _assign_content_ids(
        _split_into_blocks(keyed_texts(docs, id_column, text_column), block_chars)
    )
    groups = content_ids.groupBy("identity").agg(
        *aliased_exprs(
            keeper="min(struct(doc_id IS NULL, doc_id, variant))",
            group_size="sum(copies)",
        )
    )
    joined = lookup_join(
        content_ids,
        groups.filter("group_size > 1"),
        ["identity"],
        ["keeper", "group_size"],
        "left",
    )
    keep_flags = joined.select(
        *KEY,
        "copies",
        *aliased_exprs(
            keep_id="if(keeper IS NULL, doc_id, keeper.doc_id)",
            group_size="coalesce(group_size, 1)",
            kept="keeper IS NULL OR keeper.doc_id <=> doc_id AND keeper.variant = variant",
        ),
    )
    return join_keep_flags(docs, row_key(id_column, text_column), keep_flags)


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Build the first level: one row per block (`symbol`), with the text's block count in `width`.

    Blocks frequent enough to cause task skew get a `salt`; it is null for all others. If there is no
    skew, the column is omitted, because sorting by a constant would cost Spark a second shuffle.
    """
    block_array = F.regexp_extract_all(
        collapse_spaces(F.col("text")), F.lit(rf"(?s).{{1,{block_chars}}}+|\A\z"), 0
    )
    chunked = texts.select(*KEY, block_array.alias("pieces")).select(
        "*", *aliased_exprs(width="size(pieces)", copies="1L")
    )
    blocks = chunked.select(
        *KEY,
        "width",
        "copies",
        F.posexplode_outer("pieces").alias("position", "symbol"),
    )
    bucket = key_bucket(blocks, ["symbol"])
    hot_buckets = find_hot_buckets(blocks, bucket)
    if hot_buckets is None:
        return blocks
    bucketed = blocks.withColumn("_bucket", bucket).join(
        F.broadcast(hot_buckets), "_bucket", "left"
    )
    return bucketed.withColumn(
        "salt", F.expr("pmod(xxhash64(doc_id, position, spark_partition_id()), _salts)")
    )


def _assign_content_ids(symbols: DataFrame) -> DataFrame:
    """Return each KEY's row count and an integer content ID (`identity`) shared only by equal texts."""
    completed_by_level = []
    for level in count():
        ranks, max_width = _rank_symbols(symbols)
        completed_by_level.append(
            ranks.filter("width = 1").withColumn(
                "identity", F.col("name") * _MAX_LEVELS + level
            )
        )
        if max_width <= 1:
            break
        symbols = _pair_adjacent_ranks(ranks.filter("width > 1"))
    content_ids = reduce(DataFrame.unionByName, completed_by_level)
    return stage_table(
        content_ids.groupBy(*KEY, "identity").agg(*aliased_exprs(copies="sum(copies)"))
    )


def _rank_symbols(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Replace each symbol with its rank (`name`) and return the result along with the maximum width.

    A symbol's rank is the position of its first occurrence in sort order. A salted symbol is sorted
    across several tasks: each emits one representative, and their minimum rank is used for all rows.
    """
    keys = [column for column in ("symbol", "salt") if column in symbols.columns]
    indexed = (
        symbols.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id())
    )
    ranked = indexed.withColumn("name", F.min("place").over(Window.partitionBy(*keys)))
    if "salt" not in keys:
        ranked = ranked.withColumn("salt", F.lit(None).cast("long"))
    representative_exprs = aliased_exprs(
        delegate="if(salt IS NOT NULL AND place = name, symbol, NULL)"
    )
    ranks, metrics = measure_table(
        ranked.select(
            *KEY, "width", "copies", "position", "salt", "name", *representative_exprs
        ),
        longest="coalesce(max(width), 0)",
        salted="count(salt)",
    )
    if metrics["salted"]:
        canonical_ranks = ranks.filter("delegate IS NOT NULL").select(
            "name", F.min("name").over(Window.partitionBy("delegate")).alias("agreed")
        )
        ranks = ranks.join(canonical_ranks, "name", "left").withColumn(
            "name", F.coalesce("agreed", "name")
        )
    return ranks.drop("delegate", "agreed"), metrics["longest"]


def _pair_adjacent_ranks(names: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent ranks.

    A pair is no more frequent than its left element, so it inherits that element's salt.
    """
    return names.groupBy(
        *KEY, *aliased_exprs(position="position div 2", width="(width + 1) div 2")
    ).agg(
        *aliased_exprs(
            symbol="struct(max(name) FILTER (WHERE position % 2 = 0), max(name) FILTER (WHERE position % 2 = 1))",
            salt="max(salt) FILTER (WHERE position % 2 = 0)",
            copies="sum(copies) FILTER (WHERE position % 2 = 0)",
        )
    )
