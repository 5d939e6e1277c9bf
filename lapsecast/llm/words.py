"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsecast.llm.arrays import (
    merge_spans,
    to_list_array,
    offsets_to_group_ids,
    concat_ranges,
    mix64,
    to_struct_array,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte value to the 1-based index of the first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# Byte class tables for splitting text. A word is a maximal run of bytes of the same nonzero class.
NON_WHITESPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
NON_NEWLINE = build_byte_classes(rb"[^\n]")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERIC_AND_PUNCTUATION = build_byte_classes(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract ranges of `data` as binary values. The ranges must be ascending and disjoint."""
    with_gaps = from_byte_buffer(
        data, np.append(np.column_stack((starts, ends)).ravel(), len(data))
    )
    return with_gaps.take(np.arange(0, 2 * len(starts), 2))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each range of `data`. It depends only on those bytes, so it is stable across tasks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = mix64(
        sizes.astype(np.uint64) * _GOLDEN_RATIO
        ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def combine_hashes(columns) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros_like(columns[0])
    for column in columns:
        combined *= _GOLDEN_RATIO
        combined += column
    return mix64(combined)


class WordBatch:
    """The words in a batch of texts, indexed across the batch. Text `i` spans [`offsets[i]`, `offsets[i + 1]`).

    `starts` and `ends` are the words' byte offsets into `data`, which holds each text followed by a newline.
    """

    def __init__(
        self, texts: pa.Array, classes: bytes = NON_WHITESPACE, lower: bool = False
    ):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
        data, self.text_offsets = to_byte_buffer(terminated)
        self.raw = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        class_ids = np.frombuffer(b"\0" + self.raw.translate(classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1])
        start_indices = np.flatnonzero(class_ids[1:][boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_group_ids(self.offsets)

    @cached_property
    def symbol_offsets(self) -> np.ndarray:
        """Like `offsets`, but with one separator position reserved after each text."""
        return self.offsets + np.arange(len(self.offsets))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the batch vocabulary."""
        encoded = byte_slices(self.data, self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + size * self.owners
        padded = np.zeros(len(self.starts) + size * (len(self.counts) + 1), np.uint64)
        padded[positions] = self.hashes()
        return combine_hashes([padded[shift : shift - size] for shift in range(size)])[
            positions
        ]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], self.offsets[1:] - size + 1)

    def count_bytes(self, classes: bytes) -> np.ndarray:
        """Count the bytes of class 1 in each text, including its appended newline."""
        return np.add.reduceat(
            np.frombuffer(self.raw.translate(classes), np.uint8),
            self.text_offsets[:-1],
            dtype=int,
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge spans given in `symbol_offsets` coordinates and group them by text, with text-relative word indices."""
        starts, ends = merge_spans(starts, ends)
        span_counts = np.diff(np.searchsorted(starts, self.symbol_offsets))
        base_offsets = np.repeat(self.symbol_offsets[:-1], span_counts)
        return to_list_array(
            to_struct_array(start=starts - base_offsets, end=ends - base_offsets),
            span_counts,
        )

    def without(self, spans: pa.ListArray) -> pa.Array:
        """Return the texts with each merged span removed, up to the start of the next retained word."""
        text_indices, starts, ends = flatten_spans(spans)
        next_word_starts = np.append(self.starts, len(self.data))[
            self.offsets[text_indices] + ends
        ]
        text_ends = self.text_offsets[1:] - 1
        retained_starts = np.sort(
            np.concatenate(
                (
                    self.text_offsets[:-1],
                    np.minimum(next_word_starts, text_ends[text_indices]),
                )
            )
        )
        retained_ends = np.sort(
            np.concatenate(
                (self.starts[self.offsets[text_indices] + starts], text_ends)
            )
        )
        data, offsets = to_byte_buffer(
            byte_slices(self.data, retained_starts, retained_ends)
        )
        texts = from_byte_buffer(
            data, offsets[np.searchsorted(retained_starts, self.text_offsets)]
        )
        return texts.cast(pa.binary()).view(pa.string())


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into arrays of text indices, starts and ends. Null lists are treated as empty."""
    flat = spans.flatten()
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return (
        text_indices,
        flat.field("start").to_numpy().astype(int),
        flat.field("end").to_numpy().astype(int),
    )


def count_covered_words(spans: pa.ListArray) -> np.ndarray:
    """Count the words covered by each list of merged spans."""
    text_indices, starts, ends = flatten_spans(spans)
    return np.bincount(text_indices, ends - starts, len(spans)).astype(int)
