"""Substring deduplication: remove passages found in earlier documents, using sharded suffix automata.

Scanning every document with every shard's automaton would be quadratic, so passages are routed to shards:

1. Each sliding window of words gets a signature. The first document containing a signature is its owner.
2. Passages that a document owns and shares with others form the reference text, which is hash partitioned
   into shards.
3. Passages from later documents are scanned with the automaton of their owner's shard. Their matching
   statistics give the maximal spans to remove. The most heavily used automata are broadcast, up to a
   size limit; the others are built in the tasks that their passages are shuffled to.
4. Signatures can collide, so unconfirmed windows are retried with new signatures. The first occurrence
   of each such window is also retried, so the result is exact.

The first pass uses the minimum hash of a window's shorter n-grams as its signature (winnowing; Schleimer
et al., 2003). Adjacent windows tend to share it, so only a fraction of the corpus's windows become rows.
"""

from __future__ import annotations

import marshal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.kernels.suffix_automaton import SuffixAutomaton
from pedalcover.llm.kernels.words import (
    NOT_SPACE,
    SPANS_TYPE,
    Words,
    merge_spans,
    text_batch_slices,
)
from pedalcover.llm.rows import (
    KEY,
    column,
    keyed_texts,
    releasing_shuffles,
    row_key,
    text_or_empty,
    unique_column_name,
    join_results,
)
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import measure_table, stage_table

_BATCH_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BROADCAST_SHARDS = 256
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "spans": SPANS_TYPE, "rest": pa.binary()}
)


@dataclass(frozen=True)
class AutomatonSizes:
    """Tuning parameters that affect performance but not the result.

    shard_bytes is the average reference text size per shard. broadcast_bytes caps the total reference text
    of broadcast automata. stream_bytes is the amount of text scanned per replica of a non-broadcast automaton.
    """

    shard_bytes: int = 128 << 10
    broadcast_bytes: int = 1 << 20
    stream_bytes: int = 1 << 20
    signature_bits: int = 64


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: AutomatonSizes = AutomatonSizes(),
) -> DataFrame:
    """Add n_words, removed_spans and kept_text to each document.

    A word is removed if it is part of a sequence of `min_words` words that also occurs in a document with a
    smaller id. Words are split on ASCII whitespace. removed_spans holds maximal spans as word offsets
    (zero-based, end exclusive), and kept_text is the remaining text with its whitespace preserved.

    Null and empty texts have no words and are unchanged. Long texts are not truncated. Duplicates within a
    document, or between rows with the same id, are not removed. Rows with a null id have no ordering, so
    they are unchanged and cause no removals from other rows. Empty input returns an empty result. Input
    columns are preserved unless a result column has the same name.
    """
    if min_words < 1:
        raise ValueError("a span needs at least one word")
    texts = keyed_texts(docs, id_column, text_column).where("doc_id IS NOT NULL")
    passages = texts.select(*KEY, *aliased_exprs(start="0L", text="binary(text)"))
    confirmed_matches = []
    with releasing_shuffles(docs.sparkSession):
        for attempt in count():
            ngram_words = min_words if attempt else max(min_words // 2, 1)
            runs = _signature_runs(
                passages, min_words, ngram_words, attempt, sizes.signature_bits
            )
            match_results, metrics = measure_table(
                _match_passages(
                    _find_shared_passages(passages, runs, min_words), min_words, sizes
                ),
                open="count(text)",
            )
            confirmed_matches.append(match_results.where("text IS NULL"))
            if not metrics["open"]:
                break
            passages = match_results.where("text IS NOT NULL").drop("end")

    duplicate_spans = reduce(DataFrame.union, confirmed_matches)
    spans = duplicate_spans.groupBy(*KEY).agg(
        *aliased_exprs(removed_spans="collect_set(struct(start, end))")
    )
    marked = join_results(docs, row_key(id_column, text_column), spans)
    temp_column = unique_column_name(marked, "_cut")
    removal_result = F.col(temp_column)
    result_columns = {
        "n_words": removal_result["n_words"],
        "removed_spans": removal_result["spans"],
        "kept_text": F.coalesce(
            removal_result["rest"].cast("string"), column(text_column)
        ),
    }
    marked = marked.withColumn(
        temp_column, _remove_spans(text_or_empty(text_column), F.col("removed_spans"))
    )
    return marked.withColumns(result_columns).drop(temp_column)


def _key_schema(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, variant bigint"


def _signature_runs(
    passages: DataFrame,
    min_words: int,
    ngram_words: int,
    seed: int,
    signature_bits: int,
) -> DataFrame:
    """Return one row per run of consecutive windows with the same signature.

    `first` is the run's word offset within the passage, and `windows` is the number of windows in the run.
    """

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
                words = Words(batch["text"][batch_slice], NOT_SPACE)
                signatures = _window_signatures(
                    words, min_words, ngram_words, seed
                ) << np.uint64(64 - signature_bits)
                rows = words.text_numbers
                window_starts = np.flatnonzero(
                    rows[: len(signatures)] == rows[min_words - 1 :]
                )
                rows = rows[window_starts]
                signatures = signatures[window_starts].view(np.int64)
                run_starts = np.flatnonzero(
                    np.diff(rows, prepend=-1) | np.diff(signatures, prepend=0)
                )
                runs = batch[batch_slice].select([*KEY, "start"]).take(rows[run_starts])
                yield (
                    runs.append_column(
                        "first",
                        pa.array(
                            window_starts[run_starts] - words.bounds[rows[run_starts]],
                            pa.int32(),
                        ),
                    )
                    .append_column(
                        "windows",
                        pa.array(
                            np.diff(run_starts, append=len(window_starts)), pa.int32()
                        ),
                    )
                    .append_column("signature", pa.array(signatures[run_starts]))
                )

    return passages.mapInArrow(
        compute_runs,
        f"{_key_schema(passages)}, start bigint, first int, windows int, signature bigint",
    )


def _window_signatures(
    words: Words, min_words: int, ngram_words: int, seed: int
) -> np.ndarray:
    """Return the minimum n-gram hash of each sliding window, using n-grams of `ngram_words` words."""
    vocabulary, word_ids = words.encoded()
    if len(word_ids) < min_words:
        return np.empty(0, np.uint64)
    word_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary.to_pylist()],
        np.uint64,
    )[word_ids]
    ngram_hashes = np.zeros(len(word_hashes) - ngram_words + 1, np.uint64)
    for offset in range(ngram_words):
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    n_windows = len(word_hashes) - min_words + 1
    return reduce(
        np.minimum,
        (
            ngram_hashes[offset : offset + n_windows]
            for offset in range(min_words - ngram_words + 1)
        ),
    )


def _find_shared_passages(
    passages: DataFrame, runs: DataFrame, min_words: int
) -> DataFrame:
    """Return the passages whose signatures occur in multiple documents, each with its `owner`.

    Skewed signatures are partially aggregated before the first shuffle, and adaptive query execution
    splits them in the join.
    """
    doc_id_ranges = runs.groupBy("signature").agg(
        *aliased_exprs(owner="min(doc_id)", last="max(doc_id)")
    )
    owners = stage_table(doc_id_ranges.where("owner < last").drop("last"))
    shared_runs = stage_table(
        runs.join(owners, "signature")
        .groupBy(*KEY, "start")
        .agg(
            *aliased_exprs(
                runs="sort_array(collect_set(struct(first, windows, owner)))"
            )
        )
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
                yield _merge_adjacent_runs(batch[batch_slice], min_words)

    owner_type = owners.schema["owner"].dataType.simpleString()
    return passages.join(shared_runs, [*KEY, "start"]).mapInArrow(
        extract_passages,
        f"{_key_schema(passages)}, start bigint, owner {owner_type}, text binary",
    )


def _merge_adjacent_runs(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Merge adjacent runs with the same owner and extract their text from the passage."""
    words = Words(batch["text"], NOT_SPACE)
    rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
    first_idx, window_counts, owners = batch["runs"].flatten().flatten()
    first_idx = first_idx.to_numpy()
    owner_codes = owners.dictionary_encode().indices.to_numpy()
    run_ends = first_idx + window_counts.to_numpy()
    is_start = (
        np.diff(rows, prepend=-1)
        | np.diff(owner_codes, prepend=0)
        | (first_idx - np.roll(run_ends, 1))
    ) != 0
    rows = rows[is_start]
    first_idx = first_idx[is_start]
    last_idx = run_ends[np.roll(is_start, -1)] + min_words - 2
    byte_ranges = zip(
        words.starts[words.bounds[rows] + first_idx].tolist(),
        words.ends[words.bounds[rows] + last_idx].tolist(),
    )
    return (
        batch.select(KEY)
        .take(rows)
        .append_column("start", pa.array(batch["start"].to_numpy()[rows] + first_idx))
        .append_column("owner", owners.filter(is_start))
        .append_column(
            "text",
            pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        )
    )


def _match_passages(
    candidates: DataFrame, min_words: int, sizes: AutomatonSizes
) -> DataFrame:
    """Return word spans from `start` to `end`. `text` is null for confirmed duplicates and set for unresolved spans."""
    reference_bytes_sql = "coalesce(sum(if(owner = doc_id, length(text), 0)), 0)"
    candidates, metrics = measure_table(candidates, reference=reference_bytes_sql)
    n_shards = max(math.ceil(metrics["reference"] / sizes.shard_bytes), 1)
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("owner"), F.lit(n_shards))
    )
    shard_stats = stage_table(
        candidates.groupBy("shard").agg(
            *aliased_exprs(reference=reference_bytes_sql, load="sum(length(text))")
        )
    )
    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(shard_stats, sizes.broadcast_bytes)
    )
    schema = f"{_key_schema(candidates)}, start bigint, end bigint, text binary"

    def build_and_serialize(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [marshal.dumps(tuple(_build_automaton(shard)))],
            }
        )

    references = candidates.where(is_broadcast).where("owner = doc_id")
    automata_df = references.groupBy("shard").applyInArrow(
        build_and_serialize, "shard bigint, automaton binary"
    )
    broadcast = candidates.sparkSession.sparkContext.broadcast(
        {shard: bytes(payload) for shard, payload in automata_df.collect()}
    )

    def scan_with_broadcast(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automata = {}
        for batch in batches:
            for shard in set(batch["shard"].to_pylist()) - automata.keys():
                automata[shard] = SuffixAutomaton(
                    *marshal.loads(broadcast.value[shard])
                )
            yield _scan_passages(batch, automata, min_words)

    def build_and_scan(shard: pa.Table) -> pa.Table:
        return _scan_passages(
            shard, {shard["shard"][0].as_py(): _build_automaton(shard)}, min_words
        )

    n_replicas_sql = f"ceil(load / {sizes.stream_bytes})"
    salts_sql = f"if(owner = doc_id, sequence(0L, {n_replicas_sql} - 1), array(pmod(xxhash64(doc_id, start), {n_replicas_sql})))"
    salted = lookup_join(
        candidates.where(~is_broadcast), shard_stats, ["shard"], ["load"]
    )
    salted = salted.withColumn("copy", F.explode(F.expr(salts_sql))).drop("load")
    broadcast_results = (
        candidates.where(is_broadcast)
        .where("owner != doc_id")
        .mapInArrow(scan_with_broadcast, schema)
    )
    return broadcast_results.union(
        salted.groupBy("shard", "copy").applyInArrow(build_and_scan, schema)
    )


def _select_broadcast_shards(shard_stats: DataFrame, budget_bytes: int) -> list[int]:
    """Greedily select the shards with the most text to scan whose measured reference text fits the budget."""
    selected = []
    eligible = shard_stats.where(F.col("reference") <= budget_bytes)
    for shard in eligible.orderBy(F.desc("load"), "shard").take(_MAX_BROADCAST_SHARDS):
        if shard.reference <= budget_bytes:
            budget_bytes -= shard.reference
            selected.append(shard.shard)
    return selected


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    rows = zip(*(shard[name].to_pylist() for name in ("doc_id", "owner", "text")))
    return SuffixAutomaton.of(
        (doc_id, text) for doc_id, owner, text in rows if doc_id == owner
    )


def _scan_passages[Rows: (pa.Table, pa.RecordBatch)](
    passages: Rows, automata: dict[int, SuffixAutomaton], min_words: int
) -> Rows:
    """Scan passages owned by another document and split them into confirmed duplicates and unresolved spans."""
    rows, starts, ends, texts = [], [], [], []
    columns = (
        passages[name].to_pylist()
        for name in ("doc_id", "owner", "shard", "start", "text")
    )
    for row, (doc_id, owner, shard, start, text) in enumerate(zip(*columns)):
        if doc_id == owner:
            continue
        words, offset = text.split(), 0
        match_lengths = automata[shard].matching_statistics(words, doc_id)
        for is_duplicate, run in groupby(
            match_lengths[min_words - 1 :], min_words.__le__
        ):
            n_windows = len(list(run))
            end = offset + n_windows + min_words - 1
            rows.append(row)
            starts.append(start + offset)
            ends.append(start + end)
            texts.append(None if is_duplicate else b" ".join(words[offset:end]))
            offset += n_windows
    return (
        passages.select(KEY)
        .take(pa.array(rows, pa.int64()))
        .append_column("start", pa.array(starts, pa.int64()))
        .append_column("end", pa.array(ends, pa.int64()))
        .append_column("text", pa.array(texts, pa.binary()))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the word count, merged spans and remaining text (null if nothing was removed)."""

    def process_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, results = Words(texts, NOT_SPACE), []
        for row, (n_words, row_spans) in enumerate(
            zip(words.counts.tolist(), spans.to_pylist())
        ):
            if row_spans:
                starts, ends = merge_spans(
                    *np.array([(span["start"], span["end"]) for span in row_spans]).T
                )
                results.append(
                    (
                        n_words,
                        list(zip(starts.tolist(), ends.tolist())),
                        words.without(row, starts, ends),
                    )
                )
            else:
                results.append((n_words, [], None))
        return pa.array(results, _RESULT_TYPE)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_slice(texts[s], spans[s])
                for s in text_batch_slices(texts, _BATCH_BYTES)
            ]
        )

    return remove_spans_udf.asNondeterministic()(text, spans)
