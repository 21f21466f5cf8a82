"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a character class to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Words:
    """The words in a batch of texts, stored as offsets into one contiguous buffer.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `offsets[t]`, has one trailing space
    appended, and contains the words from `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        self.data = padded.buffers()[2][: self.offsets[-1]].to_pybytes()

        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def without(self, text_index: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Return one text with the given word spans removed, preserving the surrounding bytes.

        Spans must be sorted and use word indices relative to that text.
        """
        word_offset = self.bounds[text_index]
        segment_starts = [self.offsets[text_index], *self.ends[word_offset + ends - 1]]
        segment_ends = [
            *self.starts[word_offset + starts],
            self.offsets[text_index + 1] - 1,
        ]
        return b"".join(
            self.data[start:end] for start, end in zip(segment_starts, segment_ends)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and their offsets, where text t is `data[offsets[t]:offsets[t + 1]]`."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized item gets its own slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit_bytes)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), np.bool_)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
