"""Helpers for reading an input DataFrame and joining operator results back to it.

Operators work on their own narrow projections, so other input columns can have any name. A result
column replaces an input column of the same name. The join key is the id plus `variant`, a content hash
that distinguishes rows with duplicate or null ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.staging import (
    measure_table,
    get_table_size,
    stage_table,
    with_size,
    new_working_folder,
    write_table,
)

KEY = ["doc_id", "variant"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the join key columns listed in KEY."""
    hash_inputs = [
        expr
        for name in content_columns
        for expr in (column(name), column(name).isNull())
    ]
    return [
        column(id_column).alias("doc_id"),
        F.xxhash64(*hash_inputs).alias("variant"),
    ]


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select doc_id, variant and text, replacing null text with an empty string."""
    return docs.select(
        *row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def stage_rows(df: DataFrame, path: str | None = None) -> DataFrame:
    """Stage a DataFrame with arbitrary column names in a new directory on shared storage."""
    staged = write_table(
        df.toDF(*_positional_column_names(df)),
        path or new_working_folder(df.sparkSession, "table"),
    )
    return with_size(staged.toDF(*df.columns), get_table_size(staged))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for queries whose results are staged."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def join_results(
    docs: DataFrame, join_key: Sequence[Column], results: DataFrame
) -> DataFrame:
    """Left join `results`, which must have at most one row per KEY. Unmatched rows get nulls."""
    key_column = unique_column_name(docs, "_key")
    values_column = unique_column_name(docs, "_values")
    lookup = results.select(
        F.struct(*KEY).alias(key_column),
        F.struct(*results.drop(*KEY).columns).alias(values_column),
    )
    return unpacked(
        docs.withColumn(key_column, F.struct(*join_key))
        .join(lookup, key_column, "left")
        .drop(key_column),
        values_column,
    )


def join_keep_flags(
    docs: DataFrame, join_key: Sequence[Column], keep_flags: DataFrame
) -> DataFrame:
    """Join results with a `kept` flag per KEY. Their `copies` column, the row count per KEY, is not added.

    At most one row per KEY stays flagged as kept. Rows with the same KEY can only be distinguished by
    position, so they are split off and numbered within their partitions. This avoids sending all
    duplicates of a hot key to a single task.
    """
    keep_flags, metrics = measure_table(keep_flags, repeated="count_if(copies > 1)")
    results = keep_flags.drop("copies")
    if not metrics["repeated"]:
        return join_results(docs, join_key, results)

    input_columns = _positional_column_names(docs)
    result_columns = results.drop(*KEY).columns
    values_column = unique_column_name(docs, "_values")
    keyed = docs.select(*join_key, "*").toDF(*KEY, *input_columns)
    duplicate_keys = stage_table(keep_flags.filter("copies > 1"))
    unique_rows = (
        lookup_join(keyed, duplicate_keys, KEY, how="anti", null_safe=True)
        .select(input_columns)
        .toDF(*docs.columns)
    )
    duplicate_rows = lookup_join(
        keyed, duplicate_keys, KEY, result_columns, null_safe=True
    )
    numbered = stage_table(
        duplicate_rows.withColumn("place", F.monotonically_increasing_id())
    )
    flagged = with_group_aggregates(numbered, KEY, lowest="min(place)").withColumn(
        "kept", F.expr("kept AND place = lowest")
    )
    packed = flagged.select(*input_columns, F.struct(*result_columns)).toDF(
        *docs.columns, values_column
    )
    return join_results(unique_rows, join_key, results).union(
        unpacked(packed, values_column)
    )


def unpacked(df: DataFrame, struct_name: str) -> DataFrame:
    """Flatten a struct column into top-level columns."""
    return df.withColumns(
        {
            name: F.col(struct_name)[name]
            for name in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def _positional_column_names(df: DataFrame) -> list[str]:
    return [f"c{i}" for i in range(len(df.columns))]
