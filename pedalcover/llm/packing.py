"""Pack documents into training sequences using best-fit decreasing (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024).

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are assigned,
longest first, to the sequence with the least free space that fits them. Assignment depends only on the histogram
of piece lengths, so only that is collected to the driver, and each piece's position is derived from its rank.
The result matches a single best-fit pass over the whole corpus, with no extra padding due to partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.kernels.best_fit import Placement, best_fit_decreasing
from pedalcover.llm.kernels.token_ids import Encoder
from pedalcover.llm.kernels.words import expand_ranges, text_batch_slices
from pedalcover.llm.rows import (
    column,
    stage_rows,
    text_or_empty,
    unpacked,
    unique_column_name,
)
from pedalcover.operators.ranking import with_running_totals

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    special_tokens_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, assign their pieces to sequences, and build the packed training sequences."""
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_file,
        capacity,
        end_id,
        special_tokens_as_text,
        id_column,
        text_column,
    )
    return build_packed_sequences(place_pieces(pieces, capacity), capacity, pad_id)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    special_tokens_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into full-length pieces and at most one shorter piece.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids` (packed
    little-endian uint32 values). `tokenizer_file` is a `tokenizers` JSON file on the driver. No special tokens are
    added; any that appear literally in the text map to their special IDs unless `special_tokens_as_text` is set.

    Null or empty text yields only `end_id`, very long texts are not truncated, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows each produce their own pieces, and document IDs may be null. Empty input produces
    empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(tokenizer_bc.value, special_tokens_as_text)
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    *encoder.encode(batch["text"][row_slice]),
                    capacity,
                    end_id,
                )

    texts = docs.select(
        column(id_column).alias("doc_id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    doc_id_field = StructField("doc_id", texts.schema["doc_id"].dataType)
    return texts.mapInArrow(
        tokenize_partition,
        StructType([doc_id_field, *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    tiebreakers: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` columns to any DataFrame with a `length` column.

    Pieces of equal length are ordered by the `tiebreakers` columns, nulls last, then by input order.
    Sequences with equal free space are filled in FIFO order. The result is therefore independent of
    partitioning unless there are duplicate rows, each of which gets its own position.

    Raises ValueError if a length is null or not between 1 and `capacity`. Empty input produces empty
    output. Other columns pass through, including nulls, unless their names collide with an output column.
    """
    row_id_column = unique_column_name(pieces, "_place")
    result_column = unique_column_name(pieces, "_found")
    staged = stage_rows(
        pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    tie_names = [f"tie_{i}" for i in range(len(tiebreakers))]
    keys = staged.select(
        row_id_column, F.col("length").cast("long"), *map(column, tiebreakers)
    ).toDF("place", "length", *tie_names)

    histogram = dict(
        keys.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    steps = np.array(list(best_fit_decreasing(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, steps.T)))
    )

    order = [F.desc("length"), *map(F.asc_nulls_last, tie_names), F.col("place")]
    ranked = with_running_totals(keys, order, number="1").join(
        F.broadcast(plan), "length"
    )
    matched = ranked.withColumn("nth", F.expr("number - 1 - first_rank")).filter(
        "nth >= 0 AND nth < pieces"
    )
    results = aliased_exprs(
        sequence_id="first_window + nth div per_window",
        offset="filled + nth % per_window * length",
    )
    placements = matched.select(
        F.col("place").alias(row_id_column), F.struct(*results).alias(result_column)
    )
    return unpacked(
        staged.join(placements, row_id_column).drop(row_id_column), result_column
    )


def build_packed_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `input_ids` and `pieces` (attention mask boundaries).

    The input holds tokenized pieces positioned by `place_pieces`. Sequences are padded to `capacity` unless their
    length is a power of two, in which case they can be batched unpadded with others of the same length.

    Full-length pieces form their own sequences and bypass the shuffle, so a document of any length shuffles fewer
    than `capacity` token IDs here. As a trade-off, the input is scanned twice: for full pieces and for shorter ones.
    """

    @F.arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(ids.as_buffer(), ID_TYPE).view("<i4") for ids in packed],
            pa.list_(pa.int32()),
        )

    def drop_token_ids(piece: Column) -> Column:
        return piece.dropFields("ids")

    piece_sql = "struct(offset, length, doc_id, start, ids)"
    is_full = F.col("length") == capacity
    agg_exprs = aliased_exprs(
        n_tokens="sum(length)", pieces=f"sort_array(collect_list({piece_sql}))"
    )
    full_pieces = pieces.filter(is_full).select(
        "sequence_id", *aliased_exprs(n_tokens="length", pieces=f"array({piece_sql})")
    )
    sequences = full_pieces.union(
        pieces.filter(~is_full).groupBy("sequence_id").agg(*agg_exprs)
    )
    padded_bytes = (
        F.expr(f"int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
        * ID_TYPE.itemsize
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        unpack_token_ids(F.rpad(concatenated_ids, padded_bytes, padding)).alias(
            "input_ids"
        ),
        F.transform("pieces", drop_token_ids).alias("pieces"),
    )


def _get_worker_encoder(broadcast_value: dict, special_tokens_as_text: bool) -> Encoder:
    """Return the encoder, storing it in the worker's broadcast value so tasks reuse it and its word cache."""
    if "encoder" not in broadcast_value:
        # Avoid CPU oversubscription, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_value["encoder"] = Encoder(
            broadcast_value["definition"], special_tokens_as_text
        )
    return broadcast_value["encoder"]


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
    doc_tokens = np.diff(bounds) + 1
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(doc_tokens), -(-doc_tokens // capacity)
    )
    starts = piece_indices * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * ID_TYPE.itemsize
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)],
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        packed.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
