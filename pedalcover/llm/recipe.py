"""Production parameters shared by the reports and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.llm.decontamination import mark_contamination
from pedalcover.llm.mixing import cyclic_weights, letter_ratio, plan_mix
from pedalcover.llm.quality import fit_quality
from pedalcover.llm.sharding import shuffle_into_shards
from pedalcover.llm.simhash import mark_near_duplicates
from pedalcover.llm.toxicity import fit_toxicity
from pedalcover.sources.tables import table_path

REPEAT_WORDS = 13
SCORE_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW_WORDS = 10
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SHARDS = 40
SEQUENCE_TOKENS = 1024
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
RUN_WORDS = 6
RUN_REPEATS = 4
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
INFILL_SEED = 42

# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out(label: str) -> Column:
    """Return whether a row's label is held out from training. A row with a null id has no fold or label."""
    n_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.filter(~is_held_out("quality"))).score(docs)


def with_toxicity_score(docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out("toxic"))).score(docs)


def with_near_duplicates(docs: DataFrame) -> DataFrame:
    return mark_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def with_contamination(docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = read_corpus_table(docs.sparkSession, data_dir, "benchmark")
    return mark_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS)


def plan_corpus_mix(docs: DataFrame) -> DataFrame:
    weights = cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return plan_mix(
        docs, weights, BUDGET_SHARE, MAX_EPOCHS, quality=letter_ratio(F.col("text"))
    )


def shard_corpus(docs: DataFrame) -> DataFrame:
    return shuffle_into_shards(docs, SHARDS)
