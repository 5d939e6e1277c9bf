"""An FM-index over word IDs, using wavelet rank queries for backward search and a sampled suffix array to locate matches.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree uses
the level-wise layout of Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). All operations are
vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from lapsecast.llm.arrays import concat_ranges, build_suffix_array

SAMPLE_RATE = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.zeros = len(bits) - self._set_through[-1]

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        shifted_words = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return (shifted_words & 1).astype(bool), self._set_through[
            word_indices
        ] - np.bitwise_count(shifted_words)


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, least significant first, so the leaves are in symbol order."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position. Defaults to the symbol at that position."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ones_before = bit_vector.look_up(positions)
            go_right = stored_bits if symbols is None else (symbols >> level) & 1
            positions = np.where(
                go_right, bit_vector.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """An index for pattern search in a sequence of positive symbols. The original sequence is not stored."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        terminated = np.pad(symbols, (0, 1))
        suffix_array, _ = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(terminated)
        self._largest = terminated.max()
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and position of every match. `patterns` is a matrix with one pattern per row."""
        candidates = np.flatnonzero(
            ((patterns > 0) & (patterns <= self._largest)).all(axis=1)
        )
        bounds = np.tile([[0], [self._size]], len(candidates))
        for symbols in patterns.T[::-1]:
            bounds = self._preceding.sorted_rank(bounds, symbols[candidates])
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return np.repeat(candidates, bounds[1] - bounds[0]), self._locate(
            concat_ranges(*bounds)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), int)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_indices = self._sampled.look_up(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
