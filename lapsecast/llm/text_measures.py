"""Text statistics and hashed n-gram features shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lapsecast.llm.arrays import concat_ranges, run_start_mask, mix64
from lapsecast.llm.words import (
    NON_NEWLINE,
    ALPHANUMERIC_AND_PUNCTUATION,
    WordBatch,
    build_byte_classes,
)

NUM_BUCKETS = 1 << 18

# Byte classes for the leading UTF-8 byte of each word character, and for characters counted as symbols.
_WORD_CHARACTER = build_byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = build_byte_classes(rb"[#*$%&|<>]")


def _count_words_in_repeats(words: WordBatch, window: int) -> np.ndarray:
    """Count the words covered by repeated windows within each text. Each step drops windows with a unique prefix."""
    word_ids, vocabulary = words.encode()
    starts = words.window_starts(window)
    groups = words.owners[starts]
    for step in range(window):
        keys = groups * len(vocabulary) + word_ids[starts + step]
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        duplicate_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        starts = starts[order[duplicate_indices]]
        groups = np.cumsum(is_run_start)[duplicate_indices]
    covered = np.zeros(len(word_ids), bool)
    covered[concat_ranges(starts, starts + window)] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _count_repeated_lines(words: WordBatch, lines: WordBatch) -> np.ndarray:
    line_ids, vocabulary = lines.encode()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = np.sort((lines.owners * len(vocabulary) + line_ids)[has_word])
    return np.bincount(
        keys[~run_start_mask(keys)] // max(len(vocabulary), 1),
        minlength=len(words.counts),
    )


def compute_base_counts(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 3-word windows per text."""
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(_WORD_CHARACTER),
        "n_symbols": words.count_bytes(_SYMBOL),
        "n_dup_lines": _count_repeated_lines(words, WordBatch(texts, NON_NEWLINE)),
        "n_repeat_words": _count_words_in_repeats(words, 3),
    }


def hash_ngrams(
    texts: pa.Array, buckets: int = NUM_BUCKETS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    Tokens are case-sensitive words and runs of punctuation. A bigram is hashed from the difference of its token
    hashes, so all immediately repeated tokens share one bucket. This lets a model detect repetition of unseen words.
    """
    tokens = WordBatch(texts, ALPHANUMERIC_AND_PUNCTUATION)
    unigram_hashes = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        (unigram_hashes, mix64(np.diff(unigram_hashes)[bigram_starts]))
    )
    return np.concatenate((tokens.owners, tokens.owners[bigram_starts])), (
        (hashes >> 32) * buckets >> 32
    ).view(np.int64)


def mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean bucket weight of each text's n-grams, or 0 for a text with no n-grams."""
    row_indices, bucket_ids = hash_ngrams(texts, len(weights))
    return np.bincount(row_indices, weights[bucket_ids], len(texts)) / np.maximum(
        np.bincount(row_indices, minlength=len(texts)), 1
    )
