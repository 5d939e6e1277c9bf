"""SentencePiece encoding and decoding. Encoding uses a sharded lookup table of the corpus's distinct words.

1. Each task dictionary-encodes a block of documents into distinct words and a *layout* of their positions.
2. The words are hash-partitioned into shards, where each distinct word is tokenized once.
   Every word is shuffled only once per block, so even very frequent words do not cause skew.
3. The token ids are shuffled back to their block's layout and joined to it by position.

Words, ids and layouts are stored as compressed byte planes, so the two shuffles combined are smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from lapsecast.llm.arrays import to_list_array, sizes_to_offsets, run_bounds
from lapsecast.llm.batches import evaluate_once, split_batches, to_valid_utf8
from lapsecast.llm.planes import decode_planes, encode_planes
from lapsecast.llm.vocabularies import ChunkCache, SentencePieceModel, gather_token_ids
from lapsecast.llm.words import from_byte_buffer, hash_slices, to_byte_buffer
from lapsecast.session import shuffle_partition_count

BLOCK_BYTES = 16 << 20

_WORDS_PER_BATCH = 1 << 18
_LAYOUT_SHARD = -1

# Each row stores lists as `sizes` and flattened `items`: bytes per word, token ids per word, or dictionary indices
# per document. Layout rows also store the shard of each dictionary entry (`homes`) and the document ids.
_PACKED_SCHEMA = pa.schema(
    dict.fromkeys(("block", "shard"), pa.int64())
    | dict.fromkeys(("sizes", "items", "homes"), pa.list_(pa.binary()))
    | {"doc_ids": pa.list_(pa.int64())}
)


def _pack(sizes: np.ndarray, items: np.ndarray) -> dict:
    return {"sizes": encode_planes(sizes), "items": encode_planes(items)}


def _unpack(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    empty = np.empty(0, np.int32)
    sizes = np.concatenate(
        [empty, *(decode_planes(row["sizes"]).view(np.int32) for row in rows)]
    )
    return sizes, np.concatenate(
        [empty, *(decode_planes(row["items"]).view(np.int32) for row in rows)]
    )


def _index_block(
    model: SentencePieceModel, num_shards: int, docs: pa.RecordBatch
) -> Iterator[dict]:
    chunks, counts = zip(
        *(model.split(batch["text"]) for batch in split_batches([docs], "text"))
    )
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    # Give frequent words small indices so the high byte planes are mostly zero.
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    words = encoded.dictionary.take(frequency_order)
    word_indices = np.argsort(frequency_order).astype(np.int32)[encoded.indices]
    data, offsets = to_byte_buffer(words)
    shard_ids = (hash_slices(data, offsets[:-1], offsets[1:]) % num_shards).astype(
        np.int32
    )
    layout = {
        "shard": _LAYOUT_SHARD,
        "homes": encode_planes(shard_ids),
        "doc_ids": docs["doc_id"].to_pylist(),
    }
    yield layout | _pack(np.concatenate(counts), word_indices)

    shard_order = np.argsort(shard_ids, kind="stable")
    for start, end in run_bounds(shard_ids[shard_order]):
        data, offsets = to_byte_buffer(words.take(shard_order[start:end]))
        yield {"shard": shard_ids[shard_order[start]]} | _pack(np.diff(offsets), data)


def _index_blocks(
    model: SentencePieceModel,
    num_shards: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_id, docs in zip(
        count(TaskContext.get().partitionId() << 32),
        split_batches(batches, "text", size),
    ):
        rows = [
            row | {"block": block_id} for row in _index_block(model, num_shards, docs)
        ]
        yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _segment_words(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_cache = ChunkCache(model)
    for batch in batches:
        rows = batch.to_pylist()
        row_offsets = sizes_to_offsets(
            [len(decode_planes(row["sizes"])) for row in rows]
        )
        for start, end in run_bounds(row_offsets[:-1] // _WORDS_PER_BATCH):
            sizes, data = _unpack(rows[start:end])
            token_ids, word_indices = chunk_cache.look_up(
                from_byte_buffer(data.astype(np.uint8), sizes_to_offsets(sizes))
            )
            ids_per_row = map(
                token_ids.take,
                np.split(
                    word_indices, row_offsets[start + 1 : end] - row_offsets[start]
                ),
            )
            payloads = (
                _pack(np.diff(id_lists.offsets), id_lists.values.to_numpy())
                for id_lists in ids_per_row
            )
            yield pa.RecordBatch.from_pylist(
                [row | payload for row, payload in zip(rows[start:end], payloads)],
                _PACKED_SCHEMA,
            )


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = (
        None if ids is None else processor.decode(ids)
        for ids in id_lists.to_numpy(zero_copy_only=False)
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def _reassemble_documents(
    layout: dict, token_rows: list[dict]
) -> Iterator[pa.RecordBatch]:
    sizes, token_ids = _unpack(sorted(token_rows, key=lambda row: row["shard"]))
    ids_by_word = to_list_array(token_ids, sizes).take(
        np.argsort(np.argsort(decode_planes(layout["homes"]), kind="stable"))
    )
    counts, word_indices = _unpack([layout])
    offsets = sizes_to_offsets(counts)
    doc_ids = pa.array(layout["doc_ids"], pa.int64())
    for start, end in run_bounds(offsets[:-1] // _WORDS_PER_BATCH):
        doc_token_ids = gather_token_ids(
            ids_by_word, word_indices[offsets[start] : offsets[end]], counts[start:end]
        )
        yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": doc_token_ids})


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, matching SentencePiece on the full text without BOS or EOS.

    With `round_trip`, the same task also decodes the ids into a `decoded` column. Null and empty texts produce
    no tokens. Null and duplicate document ids are preserved, and other columns are ignored. If the model has
    pieces that can span a space, whole texts are tokenized instead of words. `block_bytes` sets how much text is
    indexed at a time and does not affect the result.
    """

    def assemble_block(layouts: pa.Table, token_rows: pa.Table) -> pa.Table:
        (layout,) = layouts.to_pylist()
        encoded = pa.Table.from_batches(
            _reassemble_documents(layout, token_rows.to_pylist())
        )
        if not round_trip:
            return encoded
        decoded = map(partial(_decode, model.processor()), encoded["ids"].chunks)
        return encoded.append_column("decoded", pa.chunked_array(decoded))

    num_shards = shuffle_partition_count(docs.sparkSession)
    schema = from_arrow_schema(_PACKED_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    # Sort so that a retried task builds the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packed = sorted_texts.mapInArrow(
        partial(_index_blocks, model, num_shards, block_bytes), schema
    )
    # A single shuffle partitions words by shard and layouts by block, ready for the cogroup with their token ids.
    is_layout = F.col("shard") == _LAYOUT_SHARD
    keyed = packed.withColumn(
        "place", F.when(is_layout, F.col("block")).otherwise(F.col("shard"))
    )
    shuffled = keyed.repartition(num_shards, "place").withColumn(
        "waits", evaluate_once(is_layout)
    )
    segmented = shuffled.where("not waits").mapInArrow(
        partial(_segment_words, model), schema
    )
    blocks = (
        shuffled.where("waits").groupBy("place").cogroup(segmented.groupBy("block"))
    )
    return blocks.applyInArrow(
        assemble_block,
        "doc_id bigint, ids array<int>" + ", decoded string" * round_trip,
    )


def decode_pieces(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of SentencePiece ids to text. A null array returns null, and an unknown id raises an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode, model.processor()), batches)

    return F.arrow_udf(decode, "string")(ids)
