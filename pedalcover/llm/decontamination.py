"""Detect benchmark contamination in training text, using one FM-index per training shard.

Each task splits its documents into shards, indexes one shard at a time, runs a backward search for every
benchmark window, locates the matches and merges them into removal spans. Documents are read once and never
shuffled, and the cost of a very common passage is proportional to its occurrences. A benchmark too large
for memory is copied to each executor's disk and streamed in blocks against every index.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from pedalcover.llm.kernels.fm_index import FMIndex
from pedalcover.llm.kernels.words import (
    LOWER_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    merge_spans,
    expand_ranges,
    text_batch_slices,
)
from pedalcover.llm.rows import column, text_or_empty, unique_column_name
from pedalcover.operators.staging import (
    materialize,
    new_scratch_folder,
    get_table_size,
    write_table,
)

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "rest": pa.binary(),
    }
)

# Symbol 1 terminates each document so that matches cannot span documents. Word symbols start at 2.
_END_OF_TEXT, _FIRST_WORD = 1, 2

# Every shard is searched once per block, so the shard size scales with the block count, up to this factor.
_MAX_SHARD_GROWTH = 8


class _Phrases(NamedTuple):
    """Distinct benchmark windows: phrase p is `word_ids[starts[p]:ends[p]]` and occurs in `item_ids[p]`."""

    vocabulary: pa.Array
    word_ids: pa.Array
    starts: pa.Array
    ends: pa.Array
    item_ids: pa.Array


# Each benchmark block is stored as one row, with a list column per `_Phrases` field.
_PHRASE_TYPES = (pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string()))
_BLOCK_SCHEMA = pa.schema(zip(_Phrases._fields, map(pa.list_, _PHRASE_TYPES)))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add n_words, hit_spans, item_ids and clean_text to each document.

    `benchmark` has item_id and text columns. Words are runs of digits, a-z and non-ASCII characters, after
    lowercasing A-Z. A window is `window` consecutive words of an item, or the whole item if it is shorter.
    hit_spans holds the merged matches as word offsets (0-based, end exclusive), item_ids the distinct
    matched items as sorted strings, and clean_text the text with those spans removed.

    A task holds one benchmark block of about `block_bytes` and one shard at a time. The shard size is
    `shard_bytes` times the block count, capped at a factor of eight. A larger document is indexed whole.

    Null or empty text has no words and is left unchanged; an item with no words matches nothing. Matches
    for an item with a null id are removed but not listed. Duplicate items count once, and duplicate
    documents are each marked. An empty benchmark marks nothing. Other columns pass through, including
    nulls, unless their names collide with an output column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    items = materialize(items.distinct())
    block_count = max(math.ceil(get_table_size(items).bytes / block_bytes), 1)
    read_blocks = (
        _broadcast_block(items, window)
        if block_count == 1
        else _distribute_blocks(items, window, block_count)
    )
    shard_bytes *= min(block_count, _MAX_SHARD_GROWTH)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def search_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _search_shard(texts[shard], read_blocks())
                for shard in text_batch_slices(texts, shard_bytes)
            ]
        )

    result_column = unique_column_name(docs, "_findings")
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    marked = docs.withColumn(
        result_column, search_shards.asNondeterministic()(text_or_empty(text_column))
    )
    result = F.col(result_column)
    return marked.withColumns(
        {
            "n_words": result["n_words"],
            "hit_spans": result["spans"],
            "item_ids": result["item_ids"],
            "clean_text": F.coalesce(
                result["rest"].cast("string"), column(text_column)
            ),
        }
    ).drop(result_column)


def _broadcast_block(
    items: DataFrame, window: int
) -> Callable[[], Iterable[pa.RecordBatch]]:
    block = items.sparkSession.sparkContext.broadcast(_block(items.toArrow(), window))
    return lambda: block.value.to_batches()


def _distribute_blocks(
    items: DataFrame, window: int, count: int
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Build and stage the blocks on executors. Each executor, including replacements, fetches the files once."""
    partitioned = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    ).repartition(count, "block")
    blocks = partitioned.groupBy("block").applyInArrow(
        lambda group: _block(group, window), from_arrow_schema(_BLOCK_SCHEMA)
    )
    file_names = []
    # Not a working folder: executors that join the session later fetch every file ever added, so these must persist.
    for path in write_table(
        blocks, new_scratch_folder(items.sparkSession, "phrases")
    ).inputFiles():
        items.sparkSession.sparkContext.addFile(path)
        file_names.append(path.rpartition("/")[2])

    def read_blocks() -> Iterator[pa.RecordBatch]:
        for file_name in file_names:
            with pq.ParquetFile(SparkFiles.get(file_name)) as parquet_file:
                yield from parquet_file.iter_batches(batch_size=1, use_threads=False)

    return read_blocks


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)


def _block(items: pa.Table, window: int) -> pa.Table:
    words = _words(items["text"].combine_chunks().view(pa.string()))
    vocabulary, word_ids = words.encoded()
    phrase_spans, item_ids = {}, defaultdict(set)
    for item_id, item_start, item_end in zip(
        items["item_id"].to_pylist(), words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        length = min(window, item_end - item_start)
        for start in range(item_start, item_end - length + 1) if length else ():
            phrase = word_ids[start : start + length].tobytes()
            phrase_spans[phrase] = (start, start + length)
            item_ids[phrase].add(item_id)
    starts, ends = np.array(list(phrase_spans.values()), np.int32).reshape(-1, 2).T
    fields = (
        vocabulary.to_pylist(),
        word_ids,
        starts,
        ends,
        [list(ids - {None}) for ids in item_ids.values()],
    )
    return pa.table([[field] for field in fields], schema=_BLOCK_SCHEMA)


def _search_shard(texts: pa.Array, blocks: Iterable[pa.RecordBatch]) -> pa.Array:
    """Index the texts once and accumulate the matches from every benchmark block."""
    words = _words(texts)
    vocabulary, word_ids = words.encoded()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT))
    text_starts = words.bounds + np.arange(len(words.bounds))
    spans = defaultdict(lambda: np.empty((2, 0), np.int64))
    item_ids = defaultdict(set)
    for block in blocks:
        phrases = _Phrases(*(field.flatten() for field in block.columns))
        hits, phrase_ids = _find_occurrences(index, vocabulary, phrases)
        hit_bounds = np.searchsorted(hits[0], text_starts)
        for text_idx in np.flatnonzero(np.diff(hit_bounds)).tolist():
            hit_slice = slice(hit_bounds[text_idx], hit_bounds[text_idx + 1])
            spans[text_idx] = merge_spans(
                *np.hstack(
                    [spans[text_idx], hits[:, hit_slice] - text_starts[text_idx]]
                )
            )
            item_ids[text_idx].update(
                phrases.item_ids.take(np.unique(phrase_ids[hit_slice]))
                .flatten()
                .unique()
                .to_pylist()
            )

    results = [(count, [], [], None) for count in words.counts.tolist()]
    for text_idx, (starts, ends) in spans.items():
        hit_spans = list(zip(starts.tolist(), ends.tolist()))
        results[text_idx] = (
            results[text_idx][0],
            hit_spans,
            sorted(item_ids[text_idx]),
            words.without(text_idx, starts, ends),
        )
    return pa.array(results, _RESULT_TYPE)


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's start and end offsets in the indexed text and its phrase id, sorted by start."""
    symbol_lookup = pc.add(
        pc.index_in(phrases.vocabulary.cast(vocabulary.type), vocabulary), _FIRST_WORD
    )
    symbols = symbol_lookup.fill_null(-1).take(phrases.word_ids).to_numpy()
    starts = phrases.starts.to_numpy()
    ends = phrases.ends.to_numpy()
    # Skip phrases with a word that is missing from the shard's vocabulary, since they cannot match.
    missing_counts = np.concatenate([[0], np.cumsum(symbols < 0)])
    candidates = np.flatnonzero(missing_counts[starts] == missing_counts[ends])
    candidate_indices, rows = expand_ranges(
        *index.search(symbols, starts[candidates], ends[candidates])
    )
    positions = index.locate(rows)
    order = np.argsort(positions)
    positions = positions[order]
    phrase_ids = candidates[candidate_indices[order]]
    return np.stack([positions, positions + (ends - starts)[phrase_ids]]), phrase_ids
