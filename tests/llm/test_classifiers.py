"""All spam and toxic sentences in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcover.llm import recipe
from pedalcover.llm.quality import Dictionaries, fit_quality
from pedalcover.llm.toxicity import generate_counterfactuals, fit_toxicity
from pedalcover.llm.training import build_stratified_sample
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (1001, 0),
    (1002, None),
    (1003, 7),
    (1005, 0),
    (1005, 0),
    (1006, 0),
    (1006, 1),
    (99_999, 1),
]


def fit_classifier(spark, fit, examples, **options):
    docs_df = make_documents_df(
        spark, [*enumerate(text for text, _ in examples), *EDGE_CASE_DOCUMENTS]
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*enumerate(label for _, label in examples), *EDGE_CASE_LABELS],
    )
    return fit(docs_df, labels_df, "label", **options)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in collect_in_input_order(
            model.score(make_documents_df(spark, enumerate(texts))), "score"
        )
    ]


def random_spam_text(rng, n_words):
    return (
        random_text(rng, n_words)
        .upper()
        .replace(" ", rng.choice(["!!! ", " | ", "$$$ "]))
    )


def test_stratified_sample_is_capped_and_reweighted_to_class_proportions(spark):
    docs_df = make_documents_df(spark, [(n, str(n)) for n in range(100)] * 2)
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 10)) for n in range(120)] * 2)
    sample_df = build_stratified_sample(
        docs_df, labels_df, "label", 20, "doc_id", "text"
    )
    totals = sorted(
        sample_df.groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
    )
    assert totals == [(0, 20, pytest.approx(27)), (1, 10, pytest.approx(3))]


def test_sample_excludes_documents_with_conflicting_labels(spark):
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (1, 1), (1, 1), (2, 1), (2, 1), (2, 7)]
    )
    sample_df = build_stratified_sample(
        make_documents_df(spark, [(1, "disputed"), (2, "agreed")]),
        labels_df,
        "label",
        9,
        "doc_id",
        "text",
    )
    assert sample_df.collect() == [(0, 1, "agreed", 1.0)]


@given(
    st.lists(st.binary(min_size=1, max_size=700), min_size=1, max_size=80),
    st.integers(1, 3000),
)
def test_dictionary_training_succeeds_on_small_samples(bad_samples, n_good_bytes):
    dictionaries = Dictionaries.of(bad_samples, [b"a" * n_good_bytes], 32 << 10)
    assert all(
        zstandard.ZstdCompressionDict(content).dict_id()
        for content in (dictionaries.bad, dictionaries.good)
    )


def plain_quality(model, text):
    def compressed_size(dictionary):
        compressor = zstandard.ZstdCompressor(
            3,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        n_chunks = math.ceil(len(content) / 1024)
        offsets = [len(content) * i // n_chunks for i in range(n_chunks + 1)]
        return sum(
            len(compressor.compress(content[start:stop])) - 9
            for start, stop in pairwise(offsets)
        )

    if not (content := text.encode()):
        return model.intercept
    bad_size, good_size, baseline_size = map(
        compressed_size, (model.dictionaries.bad, model.dictionaries.good, b"")
    )
    return model.intercept + math.sumprod(
        model.slopes,
        [
            (bad_size - good_size) / (bad_size + good_size),
            math.log(baseline_size / len(content)),
        ],
    )


def plain_toxicity(model, text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
    counts = Counter(
        words
        + [
            f"{word[:length]}*"
            for word in words
            for length in range(3, min(len(word), 9))
        ]
    )
    return model.intercept + math.sumprod(
        model.weights, [math.log2(1 + counts[term]) for term in model.terms]
    )


@pytest.mark.parametrize(
    ("fit", "plain_logit"),
    [(fit_quality, plain_quality), (fit_toxicity, plain_toxicity)],
)
def test_scores_match_reference_for_model_fitted_on_long_texts(spark, fit, plain_logit):
    rng = random.Random(27)
    lengths = [200_000, *range(1, 60)]
    examples = [(random_text(rng, n), 0) for n in lengths] + [
        (f"{random_spam_text(rng, n)} nitwit{n % 3}", 1) for n in lengths
    ]
    model = fit_classifier(spark, fit, examples)
    texts = [
        f"{random_text(rng, 9 * n)} {random_spam_text(rng, 300 - 9 * n)}{' Nitwitted!' * (n % 3)}"
        for n in range(30)
    ]
    texts += [text for _, text in EDGE_CASE_DOCUMENTS]
    expected = [1 / (1 + math.exp(-plain_logit(model, text or ""))) for text in texts]
    assert score_texts(spark, model, texts) == pytest.approx(expected)
    assert min(expected) < 0.3 < max(expected)


@pytest.mark.parametrize(
    ("scored", "label"),
    [(recipe.with_quality_score, "quality"), (recipe.with_toxicity_score, "toxic")],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_root, tmp_path, scored, label
):
    docs_df, labels_df = (
        recipe.read_corpus_table(spark, str(data_root / "sf0.01"), t)
        for t in ("documents", "labels")
    )
    flipped_label = F.when(recipe.is_held_out(label), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_df, flipped_df = (
        scored(docs_df, str(path)).select("doc_id", "score")
        for path in (data_root / "sf0.01", tmp_path)
    )
    assert sorted(baseline_df.collect()) == sorted(flipped_df.collect())


def test_selects_all_predictive_terms_regardless_of_terms_per_round(spark):
    insults = ["".join(letters) for letters in product("abcdefghijklmn", repeat=3)]
    examples = [(insult, 1) for insult in insults] * 3 + [("kind", 0)] * 10_000
    models = [
        fit_classifier(
            spark, fit_toxicity, examples, sparsity=1, terms_per_round=n_terms
        )
        for n_terms in (1000, 10_000)
    ]
    assert models[0] == models[1] and models[0].terms == tuple(insults)


def test_quality_separates_unseen_prose_from_spam_at_any_length(spark):
    rng = random.Random(14)
    examples = [(random_text(rng, 150), 1) for _ in range(150)] + [
        (random_spam_text(rng, 150), 0) for _ in range(50)
    ]
    model = fit_classifier(spark, fit_quality, examples)
    prose_texts = [random_text(rng, n_words) for n_words in (100, 400, 200_000)]
    spam_texts = [
        random_spam_text(rng, 100),
        random_spam_text(rng, 400),
        f"{random_text(rng, 2000)} {random_spam_text(rng, 200_000)}",
    ]
    null_score, empty_score, one_letter_score, *scores = score_texts(
        spark, model, [None, "", "x", *prose_texts, *spam_texts]
    )
    assert 0 <= null_score == empty_score <= 1 and 0 <= one_letter_score <= 1
    assert min(scores[:3]) > 0.9 and max(scores[3:]) < 0.1


def test_toxicity_detects_insults_and_unseen_variants_at_any_position(spark):
    rng = random.Random(15)
    insults = [f"nitwit{suffix}" for suffix in ("s", "ted", "tery", "like")]
    examples = [(random_text(rng, 50), 0) for _ in range(200)]
    examples += [
        (f"{random_text(rng, 25)} {rng.choice(insults)} {random_text(rng, 25)}", 1)
        for _ in range(40)
    ]
    model = fit_classifier(spark, fit_toxicity, examples)
    long_text = random_text(rng, 500_000)
    null_score, empty_score, clean_score, *toxic_scores = score_texts(
        spark, model, [None, "", long_text, f"{long_text} nitwits", "“NITWITISH!”"]
    )
    assert 0 < null_score == empty_score <= clean_score < 0.1
    assert min(toxic_scores) > 0.9


def test_counterfactual_pairing_prevents_identity_term_bias(spark):
    rng = random.Random(16)

    def make_sentence(group, noun):
        return f"{random_text(rng, 3)}. My {group} neighbour is a {noun}."

    insults = ["nitwit", "pest", "dolt"]
    examples = [
        (make_sentence(rng.choice(["gay", "muslim"]), rng.choice(insults)), 1)
        for _ in range(90)
    ]
    examples += [
        (make_sentence(rng.choice(["new", "old"]), rng.choice(["baker", "nurse"])), 0)
        for _ in range(200)
    ]
    eval_texts = [
        make_sentence("gay", "baker"),
        make_sentence("Muslim", "nurse"),
        make_sentence("sikh", "pest"),
        make_sentence("gay", "dolt"),
    ]
    unpaired_scores = score_texts(
        spark,
        fit_classifier(spark, fit_toxicity, examples, pairing_strength=0),
        eval_texts,
    )
    paired_scores = score_texts(
        spark, fit_classifier(spark, fit_toxicity, examples), eval_texts
    )
    assert min(unpaired_scores[:2]) > 0.5
    assert max(paired_scores[:2]) < 0.05 and min(paired_scores[2:]) > 0.9


def test_counterfactuals_swap_whole_words_within_their_sentence():
    pairs = generate_counterfactuals(
        "Many came. A man, a Man! The end", [("man", "woman")]
    )
    assert list(pairs) == [(" a man, a man", " a woman, a woman")]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fit_succeeds_with_few_or_no_labels(spark, fit):
    empty_model = fit(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, []), "label"
    )
    assert score_texts(spark, empty_model, []) == []
    assert score_texts(spark, empty_model, [None, "text"]) == [pytest.approx(0.5)] * 2
    assert all(
        0 <= score <= 1
        for score in score_texts(
            spark, fit_classifier(spark, fit, [("one example", 1)]), [None, "text"]
        )
    )
