"""Relative Lempel-Ziv parsing of passages against the reference block that contains them.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (2010). The symbols are
words, and a factor may reference any position in the block except its own.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapsecast.llm.arrays import concat_ranges, build_suffix_array
from lapsecast.llm.words import WordBatch

_STRIDE = 16


class ReferenceBlock:
    """A suffix array over a batch of passages. Positions use the same indexing as `WordBatch.symbol_offsets`."""

    def __init__(self, passages: WordBatch):
        ids, vocabulary = passages.encode()
        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = np.insert(
            ids, passages.offsets[1:], len(vocabulary) + np.arange(len(passages.counts))
        )
        self._offsets = passages.symbol_offsets
        self._suffixes, self._ranks = build_suffix_array(symbols)
        self._strides = sliding_window_view(np.pad(symbols, (0, _STRIDE)), _STRIDE)

    def _common_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in words, for each pair of positions (0 for equal positions)."""
        lengths = np.zeros(len(left), int)
        active = np.flatnonzero(left != right)
        while len(active):
            n_matched = lengths[active]
            mismatches = (
                self._strides[left[active] + n_matched]
                != self._strides[right[active] + n_matched]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active] += np.where(is_full_match, _STRIDE, first_mismatch)
            active = active[is_full_match]
        return lengths

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of each position's longest match elsewhere. Only adjacent suffixes need checking."""
        neighbors = (
            self._suffixes.take(self._ranks[positions] + step, mode="clip")
            for step in (-1, 1)
        )
        return np.maximum(
            *(self._common_words(positions, neighbor) for neighbor in neighbors)
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse every passage into factor starts (ascending) and lengths. Unmatched words have length 0."""
        lengths = np.full(len(self._ranks), -1)
        cursors = self._offsets[:-1]
        ends = self._offsets[1:] - 1
        while (is_active := cursors < ends).any():
            cursors = cursors[is_active]
            ends = ends[is_active]
            lengths[cursors] = self.longest_match(cursors)
            cursors = cursors + np.maximum(lengths[cursors], 1)
        starts = np.flatnonzero(lengths >= 0)
        return starts, lengths[starts]

    def repeats(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of spans covering exactly the windows that occur more than once in the block.

        Most repeated windows lie within a long factor. One that crosses a factor boundary must end within
        the next factor, since that factor is also greedy. Only those few candidates need another lookup.
        """
        starts, lengths = self.factors()
        ends = starts + lengths
        is_long = lengths >= window
        candidates = concat_ranges(
            np.maximum(starts, ends - window)[:-1] + 1,
            np.minimum(ends[:-1], ends[1:] - window + 1),
        )
        crossing_starts = candidates[self.longest_match(candidates) >= window]
        return np.concatenate((starts[is_long], crossing_starts)), np.concatenate(
            (ends[is_long], crossing_starts + window)
        )

    def distinct_windows(self, positions: np.ndarray, window: int) -> np.ndarray:
        """Deduplicate `positions`, keeping one start position per distinct window."""
        positions = self._suffixes[np.sort(self._ranks[positions])]
        return np.delete(
            positions,
            1
            + np.flatnonzero(
                self._common_words(positions[1:], positions[:-1]) >= window
            ),
        )
