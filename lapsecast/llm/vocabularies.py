"""Load tokenizer files and encode texts using a cache of distinct chunks.

Most tokenizers never merge characters across a space. A text can then be split into roughly word-sized
chunks whose token IDs are independent of context, so each distinct chunk only needs to be encoded once.
If the tokenizer's configuration does not guarantee this, the whole text is treated as a single chunk.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from importlib import metadata
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm.arrays import to_list_array, sizes_to_offsets
from lapsecast.llm.batches import split_batches
from lapsecast.llm.words import build_byte_classes, byte_slices, to_byte_buffer

CHUNK_CACHE_BYTES = 64 << 20

Encoder = Callable[[list[str]], pa.ListArray]

_MAX_FILE_BYTES = 128 << 20
_CHUNKS_PER_CALL = 200
_SPACE, _MARK, _LETTER = 1, 2, 3
_BYTE_CLASSES = build_byte_classes(rb" ", rb"[\n.,]", rb"[A-Za-z]", rb"[!-~\x80-\xFF]")

# Normalizers and pre-tokenizers known to split before a space, and between a letter and a newline, period or comma.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRETOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _PRETOKENIZER_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False},
    ],
]
# If any of these flags is set, matching an added token depends on more than its literal content.
_CONTEXT_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        [len(ids) for ids in id_lists],
    )


class Vocabulary(ABC):
    """The contents of a tokenizer file, serialized with the job so that executors do not need a local copy."""

    library: str
    # Whether to split before spaces, whether to split before `_MARK` bytes, and whether the encoder adds a prefix space.
    cuts_at_spaces = cuts_at_marks = adds_space = False

    def __init__(self, content: bytes):
        self.content = content

    @abstractmethod
    def encoder(self) -> Encoder:
        """Load an encoder that adds no BOS, EOS or other special tokens and does not truncate, pad or sample."""

    def version(self) -> str:
        """Return a digest of the tokenizer file and its library's name and version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened chunks and the chunk count per text. Null and empty texts have no chunks."""
        data, offsets = to_byte_buffer(texts)
        class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            is_boundary[1:-1] = (
                (class_ids[1:] == _SPACE)
                & (class_ids[:-1] > _SPACE)
                & (data[:-1] != ord("\n"))
            )
            # Other Unicode spaces and the SentencePiece marker start with these bytes. Skipping a split is always safe.
            is_boundary[2:-1] &= data[:-2] != 0xC2
            is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
            is_boundary[offsets[1:] - 1] = False
        if self.cuts_at_marks:
            is_boundary[1:-1] |= (class_ids[1:] == _MARK) & (class_ids[:-1] == _LETTER)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        first_chunk_indices = np.searchsorted(boundaries, offsets)
        starts = boundaries + self.adds_space
        starts[first_chunk_indices] = offsets
        return byte_slices(data, starts[:-1], boundaries[1:]).cast(
            pa.binary()
        ), np.diff(first_chunk_indices)


class SentencePieceModel(Vocabulary):
    """A `.model` file for the sentencepiece library."""

    library, adds_space = "sentencepiece", True

    def __init__(self, content: bytes):
        super().__init__(content)
        processor = self.processor()
        has_cross_word_piece = any(
            re.search("[^▁]▁", processor.id_to_piece(piece_id))
            for piece_id in range(len(processor))
        )
        probe = [" One", "wörd,\n", " 2", "more "]
        adds_dummy_prefix = processor.encode(" ".join(probe)) == list(
            chain.from_iterable(map(processor.encode, probe))
        )
        self.cuts_at_spaces = adds_dummy_prefix and not has_cross_word_piece

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def encoder(self) -> Encoder:
        processor = self.processor()
        return lambda chunks: _to_id_list_array(processor.encode(chunks, num_threads=1))


class TokenizerJson(Vocabulary):
    """A `.json` file for the tokenizers library."""

    library = "tokenizers"

    def __init__(self, content: bytes):
        super().__init__(content)
        spec = json.loads(content)
        normalizers = (
            spec["normalizer"].get("normalizers", [spec["normalizer"]])
            if spec["normalizer"]
            else []
        )
        pretokenizers = (
            spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
            if spec["pre_tokenizer"]
            else []
        )
        splits_words = any(
            len(known) == len(pretokenizers)
            and all(
                expected.items() <= step.items()
                for expected, step in zip(known, pretokenizers)
            )
            for known in _WORD_PRETOKENIZERS
        )
        added_tokens_safe = not any(
            re.search(r"[\s.,]", token["content"])
            or any(map(token.get, _CONTEXT_FLAGS))
            for token in spec["added_tokens"]
        )
        can_split = (
            splits_words
            and added_tokens_safe
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        )
        self.cuts_at_spaces = self.cuts_at_marks = can_split
        self._separator = (
            spec["added_tokens"][0] if can_split and spec["added_tokens"] else None
        )

    def encoder(self) -> Encoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        separator = self._separator
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_separately(chunks: list[str]) -> pa.ListArray:
            return _to_id_list_array(
                [
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        chunks, add_special_tokens=False
                    )
                ]
            )

        def encode_concatenated(chunks: list[str]) -> pa.ListArray:
            """Join chunks with a separator token to reduce calls, or encode them separately if any contains it."""
            terminated = [chunk + separator["content"] for chunk in chunks]
            ids = encode_separately(
                list(map("".join, batched(terminated, _CHUNKS_PER_CALL)))
            ).values.to_numpy()
            ends = np.flatnonzero(ids == separator["id"])
            if len(ends) != len(chunks):
                return encode_separately(chunks)
            return to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

        return encode_concatenated if separator else encode_separately


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.model` or `.json` file. A relative `name` is resolved against `folder` (default: `$TOKENIZER_DIR`)."""
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    class_by_suffix = {".model": SentencePieceModel, ".json": TokenizerJson}
    if path.suffix not in class_by_suffix or path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(
            f"Expected a .model or .json tokenizer file of at most {_MAX_FILE_BYTES >> 20} MB: {path}"
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def gather_token_ids(
    id_lists: pa.ListArray, indices: np.ndarray, chunk_counts: np.ndarray
) -> pa.ListArray:
    """Gather the `id_lists` at `indices` and concatenate them per text, given each text's count in `chunk_counts`."""
    gathered = id_lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(sizes_to_offsets(chunk_counts)), gathered.values
    )


class ChunkCache:
    """Per-task cache of distinct chunks and their token IDs. Evicts the newer half when it exceeds `capacity` bytes."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = CHUNK_CACHE_BYTES):
        self._vocabulary = vocabulary
        self._encoder = vocabulary.encoder()
        self._capacity = capacity
        self._chunks = pa.array([], pa.binary())
        self._ids = _to_id_list_array([])

    def look_up(self, chunks: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the cached token ID lists and each chunk's index into them. Only cache misses are encoded."""
        if self._chunks.nbytes + self._ids.nbytes > self._capacity:
            self._chunks, self._ids = (
                self._chunks[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        distinct = chunks.cast(pa.binary()).dictionary_encode()
        dictionary_indices = pc.index_in(self._chunks, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()
        misses = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        batches = split_batches(
            [pa.record_batch({"chunk": misses.view(pa.string())})], "chunk"
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(self._encoder(batch["chunk"].to_pylist()) for batch in batches),
            ]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._ids, cache_indices[distinct.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs, identical to encoding the whole text with the tokenizer library."""
        chunks, chunk_counts = self._vocabulary.split(texts)
        return gather_token_ids(*self.look_up(chunks), chunk_counts)
