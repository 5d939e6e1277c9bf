"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would take quadratic time, so blocks are partitioned by
content such that any given passage can match in only one of them:

1. The *anchor* of a window is its minimizer (minimum word n-gram hash), so identical windows have the same anchor.
   Consecutive windows with the same anchor form a *passage*. Anchors are counted without shuffling any text.
2. Passages whose anchor occurs more than once are extracted and shuffled by anchor into reference blocks.
3. Each block is indexed and its passages are parsed against it (`lempel_ziv`). Words are compared, not
   hashes, so the result is exact.
4. Skewed anchors are salted across multiple blocks. Each block forwards its distinct windows for that anchor to
   the next round, where they are repartitioned by a hash of the full window and parsed against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from lapsecast.llm.batches import (
    split_batches,
    materialize,
    scratch_tables,
    make_text_udf,
    temp_column_name,
    split_batches_by_group,
    expand_struct,
)
from lapsecast.llm.lempel_ziv import ReferenceBlock
from lapsecast.llm.words import (
    SPANS_SCHEMA,
    WordBatch,
    count_covered_words,
    flatten_spans,
)
from lapsecast.operators.joins import join_salted

WINDOW_WORDS = 35
PASSAGES_PER_SPLIT = 4096

_ANCHOR_WORDS = 10
_WINDOWS_PER_PASSAGE = 256

# A hash of the text distinguishes rows with the same id.
_DOC_KEY = ["doc", "variant"]
# Rows with text are passages that still need parsing. Rows with null text are confirmed repeated spans.
_PASSAGE_SCHEMA = "doc bigint, variant int, start int, end int, anchor bigint, shares bigint, text binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_passages(window: int, texts: pa.Array) -> pa.ListArray:
    words = WordBatch(texts)
    anchor_words = min(_ANCHOR_WORDS, window)
    ngram_hashes = words.gram_hashes(anchor_words)
    window_starts = words.window_starts(window)
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[window_starts]
    row_indices = words.owners[window_starts]
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(anchors, row_indices), window_starts, 0)
    )
    is_passage_start = (window_starts - run_starts) % _WINDOWS_PER_PASSAGE == 0
    anchors = anchors[is_passage_start]
    row_indices = row_indices[is_passage_start]
    # A passage can contain an internal repeat only if its anchor n-gram recurs, so count such passages twice.
    ngram_hashes.sort()
    is_repeated = (
        np.searchsorted(ngram_hashes, anchors, "right")
        - np.searchsorted(ngram_hashes, anchors)
        > 1
    )
    passages = to_struct_array(
        start=(window_starts[is_passage_start] - words.offsets[row_indices]).astype(
            np.int32
        ),
        end=(
            window_starts[np.roll(is_passage_start, -1)]
            + window
            - words.offsets[row_indices]
        ).astype(np.int32),
        anchor=anchors.view(np.int64),
        weight=1 + is_repeated.astype(np.int32),
    )
    return to_list_array(passages, np.bincount(row_indices, minlength=len(texts)))


def _find_candidate_passages(
    keyed_docs: DataFrame, window: int, per_share: int
) -> DataFrame:
    """Return each document's passages that have a repeated anchor, with that anchor's number of splits (`shares`)."""
    schema = "array<struct<start: int, end: int, anchor: bigint, weight: int>>"
    find_passages_udf = make_text_udf(partial(_find_passages, window), schema)
    with scratch_tables(keyed_docs.sparkSession) as checkpoint:
        passages = checkpoint(
            keyed_docs.select(*_DOC_KEY, F.inline(find_passages_udf("text")))
        )
        repeated_anchors = (
            passages.groupBy("anchor")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight > 1")
        )
        anchor_splits = checkpoint(
            repeated_anchors.select(
                "anchor", F.ceil(F.col("weight") / per_share).alias("shares")
            )
        )
        candidates_by_doc = join_salted(
            passages.drop("weight"), anchor_splits, ["anchor"]
        ).groupBy(*_DOC_KEY)
        passages_agg = F.collect_set(
            F.struct("start", "end", "anchor", "shares")
        ).alias("passages")
        return materialize(
            candidates_by_doc.agg(passages_agg, F.max("shares").alias("shares")),
            "suspect-passages",
        )


def _build_passage_batch(
    source: pa.RecordBatch,
    row_indices,
    starts,
    ends,
    anchors=0,
    split_counts=0,
    texts=None,
) -> pa.RecordBatch:
    columns = {name: source[name].take(row_indices) for name in _DOC_KEY}
    columns |= {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    columns |= {
        "anchor": np.full(len(row_indices), anchors),
        "shares": np.full(len(row_indices), split_counts),
    }
    return pa.record_batch(
        columns | {"text": pa.array(texts or [None] * len(row_indices), pa.binary())}
    )


def _slice_word_ranges(
    words: WordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    byte_starts = words.starts[words.offsets[row_indices] + starts]
    byte_ends = words.ends[words.offsets[row_indices] + ends - 1]
    return [
        words.raw[start:end]
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    candidates = (batch.filter(batch["passages"].is_valid()) for batch in batches)
    for docs in split_batches(candidates, "text"):
        spans, passages = flatten_spans(docs["passages"]), docs["passages"].flatten()
        anchors, split_counts = (
            passages.field(name).to_numpy() for name in ("anchor", "shares")
        )
        yield _build_passage_batch(
            docs,
            *spans,
            anchors,
            split_counts,
            _slice_word_ranges(WordBatch(docs["text"]), *spans),
        )


def _parse_blocks(
    window: int, per_share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_group(batches, ["anchor"], "text"):
        confirmed_rows = np.flatnonzero(batch["text"].is_null())
        yield _build_passage_batch(
            batch,
            confirmed_rows,
            batch["start"].to_numpy()[confirmed_rows],
            batch["end"].to_numpy()[confirmed_rows],
        )
        passages = batch.filter(batch["text"].is_valid())
        if not len(passages):
            continue
        words = WordBatch(passages["text"])
        passage_starts = passages["start"].to_numpy()
        split_counts = passages["shares"].to_numpy()
        block = ReferenceBlock(words)
        row_indices, starts, ends = flatten_spans(
            words.span_lists(*block.repeats(window))
        )
        yield _build_passage_batch(
            passages,
            row_indices,
            passage_starts[row_indices] + starts,
            passage_starts[row_indices] + ends,
        )

        salted_rows = np.flatnonzero(split_counts > 1)
        offsets = words.symbol_offsets
        if not len(salted_rows):
            continue
        forwarded_windows = block.distinct_windows(
            concat_ranges(offsets[salted_rows], offsets[salted_rows + 1] - window),
            window,
        )
        row_indices = np.searchsorted(offsets, forwarded_windows, "right") - 1
        starts = forwarded_windows - offsets[row_indices]
        # Duplicate windows may differ in whitespace, so derive the next partition key from words, not raw bytes.
        anchors = words.gram_hashes(window)[words.offsets[row_indices] + starts].view(
            np.int64
        )
        texts = _slice_word_ranges(words, row_indices, starts, starts + window)
        starts = passage_starts[row_indices] + starts
        yield _build_passage_batch(
            passages,
            row_indices,
            starts,
            starts + window,
            anchors,
            -(-split_counts[row_indices] // per_share),
            texts,
        )


def _find_repeated_spans(
    keyed_docs: DataFrame, window: int, per_share: int
) -> DataFrame:
    candidates = _find_candidate_passages(keyed_docs, window, per_share)
    max_splits = candidates.agg(F.max("shares")).first()[0] or 1
    # Use the same columns and join type as the final join so that Spark reuses the shuffle of the documents.
    rows = keyed_docs.join(candidates.drop("shares"), _DOC_KEY, "left").mapInArrow(
        _extract_passages, _PASSAGE_SCHEMA
    )
    row_hash = F.xxhash64(*_DOC_KEY, "start", F.spark_partition_id())
    block_key = F.when(F.col("text").isNull(), row_hash).otherwise(
        F.xxhash64("anchor", F.pmod(row_hash, "shares"))
    )
    merged_splits = 1
    while True:
        # Sort on the full key so that a retried task builds the same blocks and forwards the same windows.
        blocks = (
            rows.withColumn("anchor", block_key)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *_DOC_KEY, "start")
        )
        rows = blocks.mapInArrow(
            partial(_parse_blocks, window, per_share), _PASSAGE_SCHEMA
        )
        if merged_splits >= max_splits:
            return rows.groupBy(*_DOC_KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        merged_splits *= per_share


def _remove_spans(texts: pa.Array, found: pa.ListArray) -> pa.StructArray:
    words = WordBatch(texts)
    row_indices, starts, ends = flatten_spans(found)
    spans = words.span_lists(
        words.symbol_offsets[row_indices] + starts,
        words.symbol_offsets[row_indices] + ends,
    )
    cleaned_texts = pc.if_else(texts.is_valid(), words.without(spans), None)
    return to_struct_array(
        text=cleaned_texts,
        n_words=words.counts,
        n_removed=count_covered_words(spans),
        spans=spans,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, per_share: int = PASSAGES_PER_SPLIT
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    the first and any repeats within one document. The remaining text keeps its whitespace. Adds `n_words` (before
    removal), `n_removed` and the removed `spans`, as zero-based, half-open ranges of word indices.

    All rows and input columns are preserved, except that added columns replace those with the same name. Null texts
    stay null, and texts shorter than a window are unchanged. Each row is treated as a separate document regardless
    of `doc_id`, so duplicate rows count as repeats of each other. `per_share` is the number of passages of one
    anchor per block; it limits memory use and does not affect the result.
    """
    if window < 1 or per_share < 2:
        raise ValueError(
            "A window needs at least 1 word, and a share at least 2 passages"
        )
    key_columns = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        F.hash("doc_id", "text"),
    ]
    column_aliases = [
        "text" if name.lower() == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    keyed_docs = docs.select("*", *key_columns).toDF(*column_aliases, *_DOC_KEY)
    spans_column = temp_column_name()
    with_spans = keyed_docs.join(
        _find_repeated_spans(keyed_docs, window, per_share), _DOC_KEY, "left"
    ).select(*column_aliases, "spans")
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"text string, n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}",
    )
    return expand_struct(
        with_spans.toDF(*docs.columns, spans_column),
        remove_spans_udf("text", spans_column),
    ).drop(spans_column)
