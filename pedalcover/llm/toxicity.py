"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression on words and word stems. Abusive text often mentions identity terms,
so a naive fit learns that the terms themselves are toxic. To reduce this bias, each labelled sentence with an
identity term is paired with counterfactuals that substitute another term, and the squared logit difference is
added to the loss. Weights are non-negative, so padding abuse with harmless text cannot lower its score.

The vocabulary is uncapped; the L1 penalty alone selects terms. Executors hold all term counts and compute
per-term gradients. Terms whose gradient exceeds their penalty are added to the active set until none remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.kernels.words import (
    LOWER_ALPHANUMERIC,
    Words,
    flatten_texts,
    text_batch_slices,
)
from pedalcover.llm.rows import text_or_empty
from pedalcover.llm.training import build_stratified_sample, sigmoid
from pedalcover.operators.staging import stage_table

# Words that refer to demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "african",
        "european",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "german",
        "french",
        "russian",
    ),
    (
        "americans",
        "mexicans",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    ("woman", "man", "girl", "boy", "female", "male"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚–—…¡¿·\xa0"
_BATCH_BYTES = 2 << 20
_NUM_ITERATIONS = 400
_L2_PENALTY = 0.1

# Gradient contributions are rounded to multiples of this step so their sum is independent of summation order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Each term (a word or a `stem*` prefix of longer words) adds weight * log2(1 + count) to the logit."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a `score` column with the probability that the text is toxic, based only on the full text.

        Null and empty texts get the model's minimum score. Duplicate rows get the same score, and empty input
        gives empty output. An existing `score` column is replaced; other columns pass through, including nulls.
        """

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            terms = pa.array(self.terms, pa.string())
            weights = np.array(self.weights)
            logits = [
                _build_feature_matrix(texts[batch_slice], terms).times(weights)
                for batch_slice in text_batch_slices(texts, _BATCH_BYTES)
            ]
            return pa.array(sigmoid(self.intercept + np.concatenate(logits)))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on the score.
        return docs.withColumn(
            "score",
            predict_toxicity.asNondeterministic()(
                F.make_valid_utf8(text_or_empty(text_column))
            ),
        )


class _SparseMatrix(NamedTuple):
    """A document-term matrix in coordinate (COO) format. `lines` holds the row indices and `height` the row count."""

    lines: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of_postings(cls, postings: pa.Array, num_rows: int) -> _SparseMatrix:
        """Build a matrix from per-term posting lists: byte strings of int64 values packed as `row << 32 | count`."""
        buffer, offsets = flatten_texts(postings.flatten())
        row_indices, counts = np.divmod(buffer.view(np.int64), 1 << 32)
        col_indices = np.repeat(
            postings.value_parent_indices().to_numpy(), np.diff(offsets) // 8
        )
        return cls(row_indices, col_indices, np.log2(1 + counts), num_rows)

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        packed = np.concatenate(
            [matrix.lines << 32 | matrix.columns for matrix in (self, other)]
        )
        packed, inverse_indices = np.unique(packed, return_inverse=True)
        values = np.bincount(
            inverse_indices, np.concatenate([self.values, -other.values])
        ).astype(np.float64)
        return _SparseMatrix(
            *np.divmod(packed[values != 0], 1 << 32), values[values != 0], self.height
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.lines, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.lines], num_columns)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    pairing_strength: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sparsity: float = 4.0,
    rows_per_label: int = 10_000,
    max_pairs: int = 50_000,
    terms_per_round: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a classifier on the documents that `labels` marks as toxic (1) or non-toxic (0).

    Training data is bounded: Spark reads up to `rows_per_label` full documents per label, plus the `max_pairs`
    most frequent distinct feature deltas from swapping `identity_terms`. `pairing_strength` weights the pairing
    loss; 0 disables it. `sparsity` is the L1 penalty, which is lower for more informative terms.
    `terms_per_round` caps the terms added per round, which affects convergence speed but not the optimum.

    Null labels, null ids and documents with conflicting labels are ignored. Rows are deduplicated, and long
    texts are not truncated. If either class is missing, including on empty input, the model predicts the
    smoothed base rate for every text.
    """
    sample = build_stratified_sample(
        docs, labels, label_column, rows_per_label, id_column, text_column
    )
    sample = sample.withColumn("text", F.make_valid_utf8("text"))
    examples = sample.select("line", "label", "weight").toArrow().sort_by("line")
    candidates = _find_candidate_terms(
        sample, *np.bincount(examples["label"].to_numpy(), minlength=2).tolist()
    )
    deltas = _count_counterfactual_deltas(sample, identity_terms, max_pairs)

    # Seed the active set with the terms affected by swaps, so the pairing loss has no gradient for inactive terms.
    swapped_terms = pc.unique(pc.list_flatten(deltas["terms"])).to_pylist()
    new_terms = candidates.filter(F.col("term").isin(swapped_terms)).toArrow()
    term_batches = []
    while len(new_terms) or not term_batches:
        term_batches.append(new_terms)
        active_set = pa.concat_tables(term_batches).sort_by("term")
        terms, postings, evidence = (
            active_set[name].combine_chunks()
            for name in ("term", "postings", "evidence")
        )
        features = _SparseMatrix.of_postings(postings, len(examples))
        l1_penalties = sparsity / evidence.to_numpy()
        weights, intercept, residuals = _minimise_loss(
            features,
            examples,
            _build_pairing_matrix(deltas, terms, pairing_strength),
            l1_penalties,
        )
        new_terms = _select_new_terms(
            candidates, terms, residuals, sparsity, terms_per_round
        )
    return ToxicityModel(
        tuple(terms.filter(weights > 0).to_pylist()),
        tuple(weights[weights > 0].tolist()),
        intercept,
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (sentence, counterfactual) pair for every identity term substitution in each sentence."""
    replacements = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    for sentence in re.findall(r"[^.!?\n]+", text.lower()):
        tokens = re.split(r"(\w+)", sentence)
        for term in sorted(replacements.keys() & tokens):
            for replacement in replacements[term]:
                yield sentence, "".join(
                    replacement if token == term else token for token in tokens
                )


def _tokenize_with_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's text index and word id, plus the words and stems by word id (null if the word is too short)."""
    words = Words(pc.utf8_lower(texts), LOWER_ALPHANUMERIC)
    vocabulary, word_ids = words.encoded()
    trimmed_words = pc.utf8_trim(vocabulary.cast(pa.string()), _TYPOGRAPHIC_MARKS)
    lengths = pc.utf8_length(trimmed_words)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(trimmed_words, 0, length), "*", ""
        )
        return pc.if_else(pc.greater(lengths, length), stems, None)

    return (
        words.text_numbers,
        word_ids,
        [trimmed_words, *map(extract_stems, _STEM_LENGTHS)],
    )


def _build_feature_matrix(texts: pa.Array, terms: pa.Array) -> _SparseMatrix:
    """Build a document-term matrix of log2(1 + count) for the given terms."""
    row_indices, word_ids, word_forms = _tokenize_with_stems(texts)
    packed = []
    for form in word_forms:
        col_indices = pc.index_in(form, terms).fill_null(-1).to_numpy()[word_ids]
        packed.append(
            row_indices[col_indices >= 0] << 32 | col_indices[col_indices >= 0]
        )
    packed, counts = np.unique(np.concatenate(packed), return_counts=True)
    return _SparseMatrix(*np.divmod(packed, 1 << 32), np.log2(1 + counts), len(texts))


def _find_candidate_terms(
    sample: DataFrame, num_clean: int, num_toxic: int
) -> DataFrame:
    """Stage all terms associated with toxic texts, with their postings and log-likelihood ratio (`evidence`)."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            text_indices, word_ids, word_forms = _tokenize_with_stems(chunk["text"])
            for form in map(pc.dictionary_encode, word_forms):
                col_indices, num_terms = form.indices.fill_null(-1).to_numpy()[
                    word_ids
                ].astype(np.int64), len(form.dictionary)
                packed, counts = np.unique(
                    col_indices[col_indices >= 0] << 32
                    | text_indices[col_indices >= 0],
                    return_counts=True,
                )
                col_indices, row_indices = np.divmod(packed, 1 << 32)
                is_toxic = chunk["label"].to_numpy()[row_indices] == 1
                toxic_counts, clean_counts = (
                    np.bincount(col_indices[mask], minlength=num_terms)
                    for mask in (is_toxic, ~is_toxic)
                )
                offsets = 8 * np.searchsorted(
                    col_indices, np.arange(num_terms + 1)
                ).astype(np.int32)
                packed = (
                    chunk["line"].to_numpy().astype(np.int64)[row_indices] << 32
                    | counts
                )
                postings = pa.Array.from_buffers(
                    pa.binary(),
                    num_terms,
                    [None, pa.py_buffer(offsets), pa.py_buffer(packed)],
                )
                yield pa.record_batch(
                    {
                        "term": form.dictionary,
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                        "posting": postings,
                    }
                )

    def log_likelihood_sql(toxic: str, clean: str) -> str:
        return " + ".join(
            f"coalesce({n} * ln(try_divide({n}, {toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )

    partial_counts = sample.mapInArrow(
        build_postings, "term string, toxic bigint, clean bigint, posting binary"
    )
    agg_exprs = aliased_exprs(
        toxic="sum(toxic)", clean="sum(clean)", postings="collect_list(posting)"
    )
    candidates = (
        partial_counts.groupBy("term")
        .agg(*agg_exprs)
        .filter(f"toxic > 1 AND toxic * {num_clean} > clean * {num_toxic}")
    )
    split_log_likelihood = f"{log_likelihood_sql('toxic', 'clean')} + {log_likelihood_sql(f'({num_toxic} - toxic)', f'({num_clean} - clean)')}"
    evidence = aliased_exprs(
        evidence=f"{split_log_likelihood} - ({log_likelihood_sql(str(num_toxic), str(num_clean))})"
    )
    return stage_table(
        candidates.select("term", "postings", *evidence).filter("evidence > 0")
    )


def _select_new_terms(
    candidates: DataFrame,
    active_terms: pa.Array,
    residuals: np.ndarray,
    sparsity: float,
    limit: int,
) -> pa.Table:
    """Return up to `limit` inactive terms that would reduce the loss, ranked by gradient-to-penalty ratio."""

    @F.arrow_udf("double")
    def compute_negative_gradient(terms: pa.Array, postings: pa.Array) -> pa.Array:
        features = _SparseMatrix.of_postings(postings, len(residuals))
        gradients = np.bincount(
            features.columns,
            np.rint(features.values * residuals[features.lines] / _QUANTIZATION_STEP),
            len(terms),
        )
        return pc.if_else(
            pc.is_in(terms, active_terms), 0.0, -_QUANTIZATION_STEP * gradients
        )

    scored = candidates.withColumn(
        "pull",
        compute_negative_gradient.asNondeterministic()("term", "postings")
        * F.col("evidence"),
    )
    return (
        scored.filter(F.col("pull") > sparsity)
        .orderBy(F.desc("pull"), "term")
        .limit(limit)
        .drop("pull")
        .toArrow()
    )


def _count_counterfactual_deltas(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]], limit: int
) -> pa.Table:
    """Count the distinct feature deltas between sentences and their counterfactuals, keeping the `limit` most frequent."""
    escaped_terms = [re.escape(term) for group in identity_terms for term in group]
    mentions = sample.filter(
        F.lower("text").rlike(rf"(?U)\b(?:{'|'.join(escaped_terms)})\b")
    )

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        for pairs in _batch_pairs(
            pair
            for text in texts
            for pair in generate_counterfactuals(text, identity_terms)
        ):
            originals, counterfactuals = (
                pa.array(sentences, pa.string()) for sentences in zip(*pairs)
            )
            terms = (
                pc.unique(
                    pa.concat_arrays(
                        _tokenize_with_stems(
                            pa.concat_arrays([originals, counterfactuals])
                        )[2]
                    )
                )
                .drop_null()
                .sort()
            )
            delta = _build_feature_matrix(counterfactuals, terms).minus(
                _build_feature_matrix(originals, terms)
            )
            offsets = np.searchsorted(delta.lines, np.arange(delta.height + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (terms.take(delta.columns), delta.values)
            ]
            yield pa.record_batch(list_arrays, ["terms", "values"])

    deltas = mentions.mapInArrow(
        compute_deltas, "terms array<string>, values array<double>"
    ).filter("size(terms) > 0")
    return (
        deltas.groupBy("terms", "values")
        .count()
        .orderBy(F.desc("count"), "terms", "values")
        .limit(limit)
        .toArrow()
    )


def _build_pairing_matrix(
    deltas: pa.Table, terms: pa.Array, strength: float
) -> _SparseMatrix:
    """Build the delta matrix for the given terms, scaled so each row's pairing loss is half its squared logit."""
    row_indices = pc.list_parent_indices(deltas["terms"]).to_numpy()
    values = pc.list_flatten(deltas["values"]).to_numpy()
    col_indices = (
        pc.index_in(pc.list_flatten(deltas["terms"]), terms).fill_null(-1).to_numpy()
    )
    scaled = values * np.sqrt(strength * deltas["count"].to_numpy())[row_indices]
    return _SparseMatrix(
        row_indices[col_indices >= 0],
        col_indices[col_indices >= 0],
        scaled[col_indices >= 0],
        len(deltas),
    )


def _batch_pairs(pairs: Iterator[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    batch, size = [], 0
    for pair in pairs:
        batch.append(pair)
        size += len(pair[0])
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _minimise_loss(
    features: _SparseMatrix,
    examples: pa.Table,
    pairing_matrix: _SparseMatrix,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise log loss plus the pairing, L1 and L2 penalties. Return the weights, intercept and per-text residuals.

    Uses resilient backpropagation (Rprop): each coordinate has its own step size, which grows while the sign of
    its gradient is unchanged. This suits terms whose frequencies differ by orders of magnitude.
    """
    sort_order = np.lexsort([features.columns, features.lines])
    num_terms = len(l1_penalties)
    features = _SparseMatrix(
        *(array[sort_order] for array in features[:3]), features.height
    )
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    params = np.zeros(num_terms + 1)
    step_sizes = np.full(num_terms + 1, 0.05)
    prev_signs = np.zeros(num_terms + 1)
    for _ in range(_NUM_ITERATIONS):
        weights, intercept = params[:-1], params[-1]
        residuals = sample_weights * (
            sigmoid(intercept + features.times(weights)) - labels
        )
        pairing_gradients = pairing_matrix.transposed_times(
            pairing_matrix.times(weights), num_terms
        )
        gradients = (
            features.transposed_times(residuals, num_terms)
            + pairing_gradients
            + l1_penalties
            + _L2_PENALTY * weights
        )
        smoothing = 2 * sigmoid(intercept) - 1
        signs = np.sign(
            np.append(
                np.where((weights > 0) | (gradients < 0), gradients, 0),
                residuals.sum() + smoothing,
            )
        )
        step_sizes = np.minimum(
            step_sizes
            * np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1
            ),
            0.5,
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        params -= prev_signs * step_sizes
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(params[-1]), residuals
