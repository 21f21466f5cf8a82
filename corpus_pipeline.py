"""Build shuffled training shards from raw documents.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Stage outputs are materialized as Parquet tables in spark.checkpoint.dir, so executor loss never recomputes
a completed stage. Once a stage's output is written, the previous output and the stage's temporary tables
are deleted, so a run leaves one copy of the corpus. The input tables are never modified.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.llm import recipe
from pedalcover.llm.mixing import expand_mix_plan
from pedalcover.llm.rows import stage_rows
from pedalcover.llm.sharding import write_shards
from pedalcover.operators.staging import releasing_working_folders, new_working_folder
from pedalcover.session import build_session

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, and duplicate rows get the same score. Without labels, all rows are kept.
    """
    scored_df = recipe.with_quality_score(_alias_passthrough_columns(docs), sf_dir)
    return _restore_column_names(
        scored_df.filter(F.col("score") >= recipe.SCORE_THRESHOLD), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of near-duplicates.

    Null and empty texts form one group. Exactly one row is kept, even with duplicate rows or tied IDs.
    """
    return _restore_column_names(
        recipe.with_near_duplicates(_alias_passthrough_columns(docs)).filter("kept"),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, since the answer often appears next to it.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return _restore_column_names(
        recipe.with_contamination(_alias_passthrough_columns(docs), sf_dir).filter(
            F.size("hit_spans") == 0
        ),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target. Copies keep the original ID.

    Null is a separate source, null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return _restore_column_names(
        expand_mix_plan(recipe.plan_corpus_mix(_alias_passthrough_columns(docs))), docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the shard and slot columns. Every row gets a slot, regardless of its content."""
    return recipe.shard_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, which also contains the labels and benchmark tables.

    No stage truncates text, and empty input produces empty output.
    """
    return _run_stages(STAGES, spark, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("--to", required=True, help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session()
    with releasing_working_folders(spark):
        write_shards(run(spark, args.data), args.to)


def _run_stages(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    """Run the stages recursively and return the last stage's output.

    The output folder is allocated outside the cleanup block, so the caller owns it.
    """
    if not stages:
        return recipe.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    folder = new_working_folder(spark, name)
    with releasing_working_folders(spark):
        return stage_rows(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir), folder
        )


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _OPERATOR_INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_safe_column_names(docs)).toDF(*docs.columns)


if __name__ == "__main__":
    main()
