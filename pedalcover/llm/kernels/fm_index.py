"""An FM-index (Ferragina and Manzini, 2000) over one shard's word ids, with vectorized phrase search."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.bool_)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << level)) != 0
            left_symbols = symbols.compress(~is_right)
            self.levels.append((RankedBits(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self.leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position. All symbols must be in the tree."""
        for level, (bits, num_left) in enumerate(self.levels):
            ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, num_left + ones, positions - ones
            )
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, num_left) in enumerate(self.levels):
            is_right = bits.at(positions)
            ones = bits.rank(positions)
            symbols |= is_right.astype(np.int64) << level
            positions = np.where(is_right, num_left + ones, positions - ones)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """An index over a text of positive integers, with the suffix array sampled every `sample_rate` text positions."""

    def __init__(self, text: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self.rows_before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self.sampled = RankedBits(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of each phrase `symbols[start:end]`, using backward search.

        Symbols that do not occur in the text must be passed as -1.
        """
        rows = np.tile([[0], [self.rows_before[-1]]], len(starts))
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            rows[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            rows[:, active] = self.rows_before[symbol] + self.preceding.rank(
                symbol, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active])
                & (ends[active] - match_length > starts[active])
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self.sampled.at(rows)
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self.rows_before[symbols] + ranks
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. `text` must end with a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_group_start = np.diff(keys, prepend=-1) != 0
        order[rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
