"""Batch tokenization that encodes each distinct word only once when doing so gives identical token IDs."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from pedalcover.llm.kernels.words import flatten_texts

# Code points classified as whitespace in any Unicode version.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_IDS = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 32


class Encoder:
    """Encoder for a `tokenizers` JSON definition, with a word-to-token-IDs cache of about `memo_bytes` bytes."""

    def __init__(
        self,
        definition: str,
        special_tokens_as_text: bool = False,
        memo_bytes: int = 64 << 20,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )
        self._parting = _byte_pair_boundaries(self._tokenizer)
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and offsets, where text t maps to `ids[offsets[t]:offsets[t + 1]]`."""
        if self._token_bytes is None:
            ids = self._tokenised(texts)
            word_offsets = np.arange(len(texts) + 1)
        else:
            data, offsets = flatten_texts(texts)
            is_boundary = self._starts_afresh(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = _to_string_array(data, boundaries).dictionary_encode()
            ids = self._remembered(words.dictionary).take(words.indices)
            word_offsets = np.searchsorted(boundaries, offsets)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _starts_afresh(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[1:-1] = self._parting[data[:-1], data[1:]]
        return is_boundary

    def _remembered(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                cache[: len(cache) * 3 // 4] for cache in (self._words, self._ids)
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenised_together(uncached_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _tokenised_together(self, words: pa.Array) -> pa.Array:
        """Tokenize concatenated words to amortize call overhead, then split the IDs per word by byte offset."""
        data, offsets = flatten_texts(words)
        is_chunk_start = ~self._starts_afresh(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids = self._tokenised(_to_string_array(data, offsets[is_chunk_start])).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _tokenised(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [np.array(encode([text])[0].ids, np.uint32) for text in texts.to_pylist()],
            _IDS,
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer preserves every input byte and splits only on the standard byte-level regex."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.single_word or token.lstrip or token.rstrip for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by token ID. Byte-level tokens use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _byte_pair_boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer splits regardless of context.

    Boundaries fall before a space preceded by non-whitespace and after a run of letters, unless the byte pair
    occurs inside an added token.
    """
    is_boundary = np.zeros((256, 256), np.bool_)
    is_boundary[:, ord(" ")] = True
    is_boundary[[chr(code_point).encode()[-1] for code_point in _WHITE_SPACE]] = False
    is_letter = np.array([chr(code_point).isalpha() for code_point in range(128)])
    is_boundary[np.ix_(is_letter, ~is_letter)] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            is_boundary[pair] = False
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
