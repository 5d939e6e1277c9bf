"""Ragged array, span and suffix array utilities for use within a single task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end)."""
    sizes = np.maximum(ends - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_bounds(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end index of each run of equal keys."""
    return list(
        pairwise([*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])])
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_list_array(values, sizes) -> pa.ListArray:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields) -> pa.StructArray:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of non-negative symbols and its inverse, using prefix doubling.

    Each iteration sorts only the suffixes that are still tied, so text without long repeats needs few iterations.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.full(size + 1, -1)
    padded = np.append(symbols.astype(np.int64), -1)
    keys = padded[:-1] * (padded.max() + 2) + padded[1:]
    prefix_length = 2
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        group_ranks = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        suffix_array[tied], rank[suffixes] = suffixes, group_ranks
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        keys = (
            group_ranks[still_tied] * (size + 1)
            + rank[np.minimum(suffixes[still_tied] + prefix_length, size)]
        )
        tied = tied[still_tied]
        prefix_length = 2 * prefix_length
    return suffix_array, rank[:-1]
