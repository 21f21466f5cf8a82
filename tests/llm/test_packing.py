from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import astuple
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalcover.llm.fill_in_middle import PLAIN, Sentinels, fill_in_middle
from pedalcover.llm.kernels.best_fit import best_fit_decreasing
from pedalcover.llm.kernels.token_ids import Encoder
from pedalcover.llm.packing import (
    tokenize_into_pieces,
    pack_documents,
    build_packed_sequences,
    place_pieces,
)
from pedalcover.llm.periodic_runs import collapse_periodic_runs
from pedalcover.llm.recipe import TOKENIZER_NAME, tokenizer_file
from pedalcover.llm.rows import stage_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_in_input_order,
    random_text,
)
from tests.metering import metered


@cache
def tokenizers(name=TOKENIZER_NAME):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Tokenizer.from_str(definition), Encoder(definition, memo_bytes=2000)


def reference_token_ids(text, name=TOKENIZER_NAME):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths, capacity):
    """Return the (window, offset) of each length, in input order, using brute-force best-fit packing."""
    fill_levels, placements = {}, []
    for length in lengths:
        window = max(
            (w for w in fill_levels if fill_levels[w] + length <= capacity),
            key=fill_levels.get,
            default=len(fill_levels),
        )
        placements.append((window, fill_levels.get(window, 0)))
        fill_levels[window] = fill_levels.pop(window, 0) + length
    return placements


fragments = [*" \n\t\r\x00\x1f\x85\xa0\u2009\u3000éра自\U0001f6b2'sA1."]
fragments += [" ", "  ", "'ll", "'r", "e", " the", "<|endoftext|>"]


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(fragments), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_memoized_encoder_matches_reference_tokenizer(name, texts):
    ids, bounds = tokenizers(name)[1].encode(
        pa.array(["not part of the slice", *texts])[1:]
    )
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(max_examples=400)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=120)
        )
    )
)
def test_bulk_placement_matches_sequential_best_fit(case):
    capacity, lengths = case
    placements = []
    for step in best_fit_decreasing(Counter(lengths), capacity):
        assert step.first_rank == len(placements)
        window_slots = (divmod(i, step.per_window) for i in range(step.pieces))
        placements += [
            (step.first_window + window, step.filled + slot * step.length)
            for window, slot in window_slots
        ]
    assert placements == reference_best_fit(sorted(lengths, reverse=True), capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(30)
    counts = {length: rng.randrange(10**10) for length in range(1, 1025)}
    plan = list(best_fit_decreasing(counts, 1024))
    assert sum(step.pieces for step in plan) == sum(counts.values())
    assert len(plan) < 10 * 1024


@pytest.mark.parametrize("partitions", [1, 7])
def test_placements_match_brute_force_with_skewed_lengths(
    spark, either_join, partitions
):
    rng = random.Random(31)
    rows = [
        (n, rng.choice([9, rng.randint(1, 64)])) for n in rng.sample(range(10_000), 900)
    ] + [(None, 9)]
    pieces = make_documents_df(spark, rows, "doc_id bigint, length int").repartition(
        partitions
    )
    placements = collect_in_input_order(
        place_pieces(pieces, 64, ["doc_id"]).drop("length"), "sequence_id", "offset"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0]))
    assert dict(zip(rows, placements)) == dict(
        zip(sorted_rows, reference_best_fit([length for _, length in sorted_rows], 64))
    )


def test_identical_rows_are_distributed_across_partitions(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    placed = place_pieces(
        spark.range(8000).selectExpr("7 AS doc_id", "0 AS start", "3 AS length"), 10
    )
    rows = placed.select("sequence_id", "offset", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [(n // 3, n % 3 * 3) for n in range(8000)]
    assert max(Counter(row[2] for row in rows).values()) < 2000


def test_packing_round_trips_edge_case_documents(spark):
    rng = random.Random(32)
    rows = [(n, random_text(rng, rng.randrange(60))) for n in range(100)] + [
        (100, random_text(rng, 100_000))
    ]
    rows += [
        (101, " a" * 47),
        (102, " a" * 48),
        (103, "so <|endoftext|> on"),
        *EDGE_CASE_DOCUMENTS,
    ]
    sequences = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(), 48, end_id=50256, pad_id=1
    ).collect()

    actual, expected = Counter(), Counter()
    for sequence in sequences:
        ids, n_tokens = sequence.input_ids, 0
        for piece in sequence.pieces:
            assert piece.offset == n_tokens
            n_tokens += piece.length
            actual[piece.doc_id, piece.start, *ids[piece.offset : n_tokens]] += 1
        assert sequence.n_tokens == n_tokens <= 48
        assert ids[n_tokens:] == (
            [] if n_tokens in (1, 2, 4, 8, 16, 32) else [1] * (48 - n_tokens)
        )
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 50256]
        expected.update(
            (doc_id, start, *ids[start : start + 48])
            for start in range(0, len(ids), 48)
        )
    assert actual == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_collapsed_fim_texts_are_packed_with_one_token_per_sentinel(spark, tmp_path):
    sentinels = Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.add_special_tokens(list(astuple(sentinels)))
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    rng = random.Random(33)
    rows = [
        (n, random_text(rng, rng.randrange(80)) + " and so on" * (n % 9))
        for n in range(60)
    ] + [(60, None)]
    collapsed = collapse_periodic_runs(
        make_documents_df(spark, rows, "page bigint, text string")
    )
    infilled = fill_in_middle(
        collapsed, sentinels=sentinels, id_column="page", text_column="collapsed_text"
    )

    sequences = pack_documents(
        infilled, tokenizer_path, 32, id_column="page", text_column="fim_text"
    ).collect()
    pieces = sorted(
        (p.doc_id, p.start, s.input_ids[p.offset :][: p.length])
        for s in sequences
        for p in s.pieces
    )
    for doc in infilled.collect():
        *ids, end_id = (
            token_id
            for page, _, piece_ids in pieces
            if page == doc.page
            for token_id in piece_ids
        )
        assert (tokenizer.decode(ids, skip_special_tokens=False), end_id) == (
            doc.fim_text,
            0,
        )
        assert {
            ids.count(tokenizer.token_to_id(sentinel))
            for sentinel in astuple(sentinels)
        } == {int(doc.form != PLAIN)}


def test_full_windows_become_sequences_without_a_shuffle(spark):
    docs = make_documents_df(spark, [(1, " a" * 4002), (2, " a" * 3), (3, " a" * 7)])
    placed = stage_rows(
        place_pieces(tokenize_into_pieces(docs, tokenizer_file(), 8), 8)
    )
    with metered(spark) as metrics:
        sequences = build_packed_sequences(placed, 8).collect()
    assert Counter((row.n_tokens, len(row.pieces)) for row in sequences) == {
        (8, 1): 501,
        (7, 2): 1,
    }
    assert metrics.rows_shuffled <= 2


def test_power_of_two_length_is_not_padded(spark):
    sequences = pack_documents(
        make_documents_df(spark, [(1, "a a a"), (2, "a a")]),
        tokenizer_file(),
        6,
        pad_id=9,
    )
    assert [row.input_ids for row in sorted(sequences.collect())] == [
        [64, 257, 257, 0],
        [64, 257, 0, 9, 9, 9],
    ]


def test_special_tokens_can_be_encoded_as_text_and_invalid_utf8_is_replaced(spark):
    # The last byte is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 'x' AS name, concat('<|endoftext|>', string(x'ff')) AS body"
    )
    options = {
        "special_tokens_as_text": True,
        "id_column": "name",
        "text_column": "body",
    }
    piece = tokenize_into_pieces(docs, tokenizer_file(), **options).first()
    ids = np.frombuffer(piece.ids, "<u4").tolist()
    assert (piece.doc_id, 50256 in ids, tokenizers()[0].decode(ids[:-1])) == (
        "x",
        False,
        "<|endoftext|>\ufffd",
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        place_pieces(
            make_documents_df(
                spark, [(1, 0, length)], "doc_id int, first int, length int"
            ),
            10,
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file()).collect() == []
    )
