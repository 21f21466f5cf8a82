"""Shared classifier training utilities: stratified sampling and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.llm.rows import column, text_or_empty
from pedalcover.operators.staging import measure, stage_table

LABELS = (0, 1)


def build_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    rows_per_label: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Stage a hash-based sample of up to `rows_per_label` rows per label: line (0-based index), label, text and weight.

    Weights restore the class proportions of the full labelled set. Labels other than 0 and 1, null ids, labels
    with no matching document and documents with conflicting labels are ignored. Rows are deduplicated.
    """
    doc_id = column(id_column).alias("doc_id")
    doc_labels = labels.select(
        doc_id, column(label_column).try_cast("double").alias("label")
    )
    mean_labels = (
        doc_labels.filter(F.col("label").isin(*LABELS))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    doc_labels, totals = measure(
        mean_labels.filter(F.col("label").isin(*LABELS)).join(
            docs.select(doc_id), "doc_id", "semi"
        ),
        **{f"n{label}": f"count_if(label = {label})" for label in LABELS},
    )
    class_counts = [totals[f"n{label}"] for label in LABELS]
    sample_sizes = [min(count, rows_per_label) for count in class_counts]
    class_weights = [
        count * sum(sample_sizes) / max(size * sum(class_counts), 1)
        for count, size in zip(class_counts, sample_sizes)
    ]

    negatives, positives = (
        doc_labels.filter(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in LABELS
    )
    sampled_labels = negatives.union(positives).selectExpr(
        "doc_id", "int(label)", "row_number() OVER (ORDER BY doc_id) - 1 AS line"
    )
    texts = docs.select(doc_id, text_or_empty(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("line", "label").agg(F.max("text").alias("text"))
    return stage_table(
        deduplicated.withColumn("weight", F.lit(class_weights)[F.col("label")])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
