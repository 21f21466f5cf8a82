"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The margin feature is the difference
between the two compressed sizes divided by their sum. The full text is compressed in independent blocks,
because a dictionary only helps near the start of a frame and the signal would otherwise fade with length.

Logistic calibration, fitted on out-of-fold margins, converts the margin to a probability. It also uses
the compression ratio without a dictionary: highly repetitive text benefits from neither dictionary, so
its margin is near 0 regardless of quality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pedalcover.llm.rows import text_or_empty
from pedalcover.llm.training import LABELS, build_stratified_sample, sigmoid

_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9
_MIN_DICTIONARY_BYTES = 512
_MIN_SAMPLES = 64
_FOLDS = 4
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def of(
        cls, bad_blocks: Sequence[bytes], good_blocks: Sequence[bytes], max_bytes: int
    ) -> Dictionaries:
        """Train both dictionaries with the same target size. A label with no text gets an empty dictionary."""
        size = max(
            min(
                max_bytes,
                sum(map(len, bad_blocks)) // 2,
                sum(map(len, good_blocks)) // 2,
            ),
            _MIN_DICTIONARY_BYTES,
        )
        return cls(
            *(
                _train_dictionary(blocks, size) if blocks else b""
                for blocks in (bad_blocks, good_blocks)
            )
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's margin and log compression ratio without a dictionary. Both are 0 for empty text."""
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_content_size=False,
                write_dict_id=False,
            )
            for dict_data in (self.bad, self.good, b"")
        ]
        features = np.zeros((len(texts), 2))
        for row, value in enumerate(texts):
            if text := value.as_py():
                n_blocks = math.ceil(len(text) / _BLOCK_BYTES)
                blocks = [
                    text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
                    for i in range(n_blocks)
                ]
                bad, good, baseline = (
                    sum(len(c.compress(block)) - _FRAME_BYTES for block in blocks)
                    for c in compressors
                )
                features[row] = (bad - good) / (bad + good), math.log(
                    baseline / len(text)
                )
        return features


@dataclass(frozen=True)
class QualityModel:
    dictionaries: Dictionaries
    intercept: float
    slopes: tuple[float, ...]

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a score column with the probability that the text is good, based only on the full text.

        Null text is scored as empty text, which has a margin of 0. Duplicate rows get the same score, and
        empty input returns an empty result. An existing score column is replaced; all other columns are
        preserved, including nulls.
        """

        @F.arrow_udf("double")
        def quality_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.intercept
                    + (self.dictionaries.evidence(texts) * self.slopes).sum(axis=1)
                )
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on the score.
        return docs.withColumn(
            "score",
            quality_udf.asNondeterministic()(text_or_empty(text_column).cast("binary")),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    rows_per_label: int = 3000,
    blocks_per_label: int = 4096,
    dictionary_bytes: int = 32 << 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on the documents that `labels` marks as good (1) or bad (0).

    Training uses at most `rows_per_label` documents per label. From these, up to `blocks_per_label`
    blocks of 1,024 characters are collected to the driver to train each dictionary.

    Null labels, null ids and documents with conflicting labels are ignored. Duplicate rows count once,
    and long texts are not truncated. If either class has no examples, as with empty input, the model
    predicts the smoothed proportion of good documents for every text.
    """
    sample = build_stratified_sample(
        docs, labels, label_column, rows_per_label, id_column, text_column
    )
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    blocks_by_label = [
        _sample_blocks(sample.filter(F.col("label") == label), blocks_per_label)
        for label in LABELS
    ]

    def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
        bad, good = (
            [row.block.encode() for row in rows if row.fold != held_out_fold]
            for rows in blocks_by_label
        )
        return Dictionaries.of(bad, good, dictionary_bytes)

    features = _out_of_fold_features(
        [train_dictionaries(fold) for fold in range(_FOLDS)]
    )
    rows = sample.select("label", "weight", features.alias("evidence")).collect()
    train_data = np.array(
        sorted([row.label, row.weight, *row.evidence] for row in rows)
    ).reshape(-1, 4)
    return QualityModel(
        train_dictionaries(None),
        *_fit_calibration(train_data[:, 0], train_data[:, 1], train_data[:, 2:]),
    )


def _train_dictionary(blocks: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, repeating all blocks equally to reach the trainer's minimum sample count without bias."""
    samples = list(blocks) * math.ceil(_MIN_SAMPLES / len(blocks))
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _sample_blocks(sample: DataFrame, limit: int) -> list[Row]:
    pattern = F.lit(rf"(?s).{{1,{_BLOCK_BYTES}}}+")
    blocks = sample.select(
        "fold", F.explode(F.regexp_extract_all("text", pattern, 0)).alias("block")
    )
    return blocks.orderBy(F.xxhash64("block"), "fold").take(limit)


def _out_of_fold_features(dictionaries_by_fold: Sequence[Dictionaries]) -> Column:
    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), 2))
        for fold, dictionaries in enumerate(dictionaries_by_fold):
            fold_mask = folds.to_numpy() == fold
            features[fold_mask] = dictionaries.evidence(texts.filter(fold_mask))
        return pa.array(features.tolist(), pa.list_(pa.float64()))

    return features_udf(F.col("text").cast("binary"), "fold")


def _fit_calibration(
    labels: np.ndarray, weights: np.ndarray, features: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with damped Newton steps on standardised features. Return the intercept and slopes."""
    if len(set(labels)) < len(LABELS):
        return math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), (
            0.0,
            0.0,
        )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
        coefs -= (
            np.linalg.solve(
                hessian,
                design.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs,
            )
            / 2
        )
    slopes = coefs[1:] / scale
    return float(coefs[0] - slopes @ mean), tuple(slopes.tolist())
