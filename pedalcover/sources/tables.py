"""Readers for input tables, each stored in the data directory as a NAME.parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails if the table does not exist."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, picking up new Parquet files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The streaming file source only accepts a single file via a glob, so wrap the name in braces.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
