"""Shingling, one-permutation MinHash signatures, and exact Jaccard comparison of a bounded number of sets.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification for
fast and accurate minwise hashing" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapsecast.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)
from lapsecast.llm.words import WordBatch, combine_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their `shingle_words`-word shingles reach `percent` Jaccard similarity.

    A pair with similarity `j` shares no bucket with probability about `(1 - j ** band_rows) ** bands`: with the
    defaults, one in twenty million at the threshold. A lower threshold needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and the percentage within 1 to 100: {self}"
            )

    @property
    def shared_bands(self) -> float:
        """Expected number of matching bands for a pair at the similarity threshold."""
        return self.bands * (self.percent / 100) ** self.band_rows


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    A text shorter than `shingle_words` yields a single shingle of all its words. A text with no words yields none.
    """
    words = WordBatch(texts, lower=True)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = words.gram_hashes(shingle_words)[
        concat_ranges(words.offsets[:-1], words.offsets[:-1] + counts)
    ]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, offsets_to_group_ids(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one MinHash signature per set: the minimum hash in each of `n_bins` equal parts of the hash range.

    Empty bins are filled by densification: each probes the other bins in its own pseudorandom order, which is
    the same for all sets, and copies the value of the first non-empty one.
    """
    min_hashes = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    flat_indices = offsets_to_group_ids(offsets) * n_bins + (
        (shingles >> 32) * n_bins >> 32
    ).astype(int)
    is_bin_min = run_start_mask(flat_indices)
    min_hashes.ravel()[flat_indices[is_bin_min]] = shingles[is_bin_min]

    signatures = min_hashes.copy()
    set_ids, empty_bins = np.nonzero(
        (min_hashes == _EMPTY_BIN) & (np.diff(offsets) > 0)[:, None]
    )
    for probe_bins in (
        mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort(axis=0)
    ):
        probed_hashes = min_hashes[set_ids, probe_bins[empty_bins]]
        signatures[set_ids, empty_bins] = probed_hashes
        set_ids = set_ids[probed_hashes == _EMPTY_BIN]
        empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row of LSH bucket keys per signature, hashing each band's values together with its index."""
    banded = signatures.reshape(len(signatures), -1, n_bands)
    band_ids = np.broadcast_to(
        np.arange(n_bands, dtype=np.uint64), (len(signatures), n_bands)
    )
    return combine_hashes([*banded.transpose(1, 0, 2), band_ids]).view(np.int64)


def cluster_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, groups: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the `groups` of similar non-empty sets and return the minimum group id in each set's connected component.

    Each set in turn is the pivot and is compared with all others by exact Jaccard similarity. Sets already in the
    first pivot's group are skipped as pivots, since any edge leaving that group is found from its other endpoint.
    """
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    shared_sizes = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1], dtype=int)
    is_candidate = 100 * shared_sizes >= min_percent * sizes
    shingle_ids = shingle_ids[is_shared & np.repeat(is_candidate, sizes)]
    offsets = sizes_to_offsets(shared_sizes[is_candidate])
    candidates = np.flatnonzero(is_candidate)
    sizes = sizes[is_candidate]
    groups = groups.copy()

    _, group_indices, group_sizes = np.unique(
        groups[candidates], return_inverse=True, return_counts=True
    )
    pivots = np.lexsort((sizes - np.diff(offsets), -group_sizes[group_indices]))
    for pivot in pivots:
        if (
            pivot != pivots[0]
            and groups[candidates[pivot]] == groups[candidates[pivots[0]]]
        ):
            continue
        in_pivot = np.zeros(len(frequencies), np.int32)
        in_pivot[shingle_ids[offsets[pivot] : offsets[pivot + 1]]] = 1
        overlaps = np.add.reduceat(in_pivot[shingle_ids], offsets[:-1]).astype(int)
        overlaps[pivot] = sizes[pivot]
        similar_groups = groups[
            candidates[
                100 * overlaps >= min_percent * (sizes + sizes[pivot] - overlaps)
            ]
        ]
        if similar_groups.min() < similar_groups.max():
            groups[np.isin(groups, similar_groups)] = similar_groups.min()
    return groups
