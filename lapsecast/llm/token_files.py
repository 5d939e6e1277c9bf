"""Binary token ID files for training, with byte- or bit-plane compression and an index for random access.

A folder contains one `part-N.ids` file per `doc_id` range and a Parquet table, `_manifest`, which is written last
and lists each file with its global token offset. All numbers in a file are little-endian. The file layout is:

    planes      for each chunk of `chunk_ids` IDs (the last may be shorter), one zstandard frame per plane
    chunks      an Arrow stream with one row per chunk: byte offset, frame sizes, CRC-32 of the IDs
    documents   an Arrow stream with one row per document: doc_id, n_tokens
    trailer     the offsets of both indexes, the token count, chunk_ids, the bits per plane, "IDPLANE1"
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsecast.llm import blobs
from lapsecast.llm.arrays import to_list_array, sizes_to_offsets, run_bounds
from lapsecast.llm.batches import split_batches, to_valid_utf8
from lapsecast.llm.planes import decode_planes, encode_planes
from lapsecast.llm.vocabularies import ChunkCache, Vocabulary
from lapsecast.llm.words import from_byte_buffer

IDS_PER_CHUNK = 1 << 16
SHARD_BYTES = 160 << 20

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QQQII8s"
_MAX_BATCH_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20


class TokenFileWriter:
    """Appends documents to a token file, buffering less than one chunk of IDs between calls."""

    def __init__(
        self, stream: pa.NativeFile, chunk_ids: int = IDS_PER_CHUNK, plane_bits: int = 8
    ):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._held = np.empty(0, "<u4")
        self._chunks = []
        self._documents = []
        self.n_tokens = 0

    def append(
        self, doc_ids: list[int | None], token_counts: np.ndarray, ids: np.ndarray
    ) -> None:
        self._documents.append(
            pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, "int64"),
                    "n_tokens": token_counts.astype(int),
                }
            )
        )
        self._held = np.concatenate((self._held, ids.astype("<u4")))
        while len(self._held) >= self._chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._held = np.split(self._held, [self._chunk_ids])
        frames = encode_planes(chunk, self._plane_bits)
        frame_sizes = [len(frame) for frame in frames]
        self._chunks.append(
            {
                "offset": self._stream.tell(),
                "frames": frame_sizes,
                "crc32": zlib.crc32(chunk),
            }
        )
        self._stream.write(b"".join(frames))
        self.n_tokens += len(chunk)

    def finish(self) -> None:
        if len(self._held):
            self._write_chunk()
        offsets = []
        for index in (
            pa.Table.from_pylist(self._chunks),
            pa.Table.from_batches(self._documents),
        ):
            offsets.append(self._stream.tell())
            with pa.ipc.new_stream(self._stream, index.schema) as writer:
                writer.write_table(index)
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                *offsets,
                self.n_tokens,
                self._chunk_ids,
                self._plane_bits,
                _MAGIC,
            )
        )


class TokenFileReader:
    """Random-access reader for a token file. `documents` holds the document index."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a token file, or one that was cut short")
        (
            chunks_offset,
            documents_offset,
            self.n_tokens,
            self._chunk_ids,
            self._plane_bits,
            _,
        ) = struct.unpack(_TRAILER_FORMAT, trailer)
        chunks, self.documents = (
            pa.ipc.open_stream(file.read_at(end - start, start)).read_all()
            for start, end in pairwise(
                (chunks_offset, documents_offset, trailer_offset)
            )
        )
        self._file = file
        self._chunks = chunks.to_pylist()

    def _read_chunk(self, index: int) -> np.ndarray:
        entry = self._chunks[index]
        compressed = self._file.read_at(sum(entry["frames"]), entry["offset"])
        frames = [
            compressed[start:end]
            for start, end in pairwise(sizes_to_offsets(entry["frames"]))
        ]
        ids = decode_planes(
            frames,
            self._plane_bits,
            min(self._chunk_ids, self.n_tokens - index * self._chunk_ids),
        )
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"Chunk {index} of a token file is damaged")
        return ids

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the file-relative range [`start`, `end`), reading only the chunks it overlaps."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(
                f"Ids {start} to {end} are not within a file of {self.n_tokens}"
            )
        first_chunk, offset_in_chunk = divmod(start, self._chunk_ids)
        chunks = [
            self._read_chunk(index)
            for index in range(first_chunk, (end - 1) // self._chunk_ids + 1)
        ]
        return np.concatenate(chunks)[offset_in_chunk : offset_in_chunk + end - start]


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    layout: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sub_batches = split_batches(batches, "text", _MAX_BATCH_BYTES)
    if (first_batch := next(sub_batches, None)) is None:
        return
    cache = ChunkCache(vocabulary)
    shard_id = TaskContext.get().partitionId()
    filename = f"part-{shard_id:06d}.ids"
    with blobs.create_file(f"{folder}/{filename}") as stream:
        writer = TokenFileWriter(stream, *layout)
        for batch in chain([first_batch], sub_batches):
            encoded = cache.encode(batch["text"])
            ids, offsets = (
                encoded.values.to_numpy().view("<u4"),
                encoded.offsets.to_numpy(),
            )
            writer.append(
                batch["doc_id"].to_pylist(),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], eos_id),
            )
        writer.finish()
    yield pa.record_batch(
        {"shard": [shard_id], "file": [filename], "n_tokens": [writer.n_tokens]}
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    plane_bits: int = 8,
    chunk_ids: int = IDS_PER_CHUNK,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the IDs to a new `folder` in ascending `doc_id` order.

    Uses byte planes, or bit planes with `plane_bits=1`. Each file covers about `shard_bytes` of text, or less if
    needed to give every core a shard. A null or empty text produces only `eos_id`. Null document IDs sort first.
    Rows with duplicate IDs are all written, ordered by text hash. An empty input produces an empty manifest.
    Other columns are ignored.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("Planes have 1 or 8 bits, and a chunk at least 1 id")
    spark = docs_df.sparkSession
    folder = blobs.create_output_dir(spark, folder)
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // shard_bytes)
    )
    partitioned_df = docs_df.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(num_shards, *sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "text", to_valid_utf8()
    )
    write_shard = partial(
        _write_shard, folder, vocabulary, eos_id, (chunk_ids, plane_bits)
    )
    manifest_df = sorted_df.mapInArrow(
        write_shard, "shard bigint, file string, n_tokens bigint"
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/_manifest")


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with blobs.open_file(f"{folder}/{shard['file']}") as stream:
            reader = TokenFileReader(stream)
            doc_ids, token_counts = (
                column.combine_chunks() for column in reader.documents.columns
            )
            offsets = sizes_to_offsets(token_counts.to_numpy())
            for start, end in run_bounds(offsets[:-1] // _IDS_PER_BATCH):
                ids, counts = (
                    reader.read(offsets[start], offsets[end]),
                    token_counts[start:end].to_numpy(),
                )
                if packed:
                    id_lists = from_byte_buffer(
                        ids.view(np.uint8), 4 * sizes_to_offsets(counts)
                    ).cast(pa.binary())
                else:
                    id_lists = to_list_array(ids.view(np.int32), counts)
                starts = shard["start"] + offsets[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": starts,
                        "n_tokens": counts,
                        "ids": id_lists,
                    }
                )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{folder}/_manifest")
    shards_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "shard")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return shards_df.mapInArrow(
        partial(_read_shards, blobs.qualify_path(spark, folder), packed), schema
    )
