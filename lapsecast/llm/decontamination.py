"""Detect and remove benchmark passages, using one FM-index per shard of the training documents.

Documents are never shuffled. Each task indexes a few megabytes at a time and searches that index for all
benchmark n-grams. The benchmark is broadcast in size-bounded blocks, one block per pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)
from lapsecast.llm.batches import materialize, make_text_udf, expand_struct
from lapsecast.llm.fm_index import FmIndex
from lapsecast.llm.words import (
    ALPHANUMERIC,
    SPANS_SCHEMA,
    WordBatch,
    count_covered_words,
    flatten_spans,
)

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20

_DOCUMENT_END, _FIRST_WORD = 1, 2


def _collect_item_blocks(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Collect distinct items to the driver one block at a time, recursively hash-partitioning oversized blocks first."""
    num_items, total_bytes = items_df.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    if num_items <= 1 or total_bytes <= max_bytes:
        table = items_df.toArrow()
        yield pa.record_batch(
            {name: table[name].combine_chunks() for name in table.column_names}
        )
        return
    num_blocks = min(num_items, 5 * total_bytes // (4 * max_bytes) + 1)
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(num_blocks))
            == block_id
        )
        yield from filter(len, _collect_item_blocks(block_df, max_bytes, depth + 1))


def _build_ngram_index(items: pa.RecordBatch, window: int) -> dict:
    """Build an inverted index from distinct n-grams (rows of word IDs, grouped by length) to the items containing them."""
    words = WordBatch(items["text"], ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.encode()
    lengths = np.minimum(words.counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]):
        starts = words.window_starts(length)
        starts = starts[lengths[words.owners[starts]] == length]
        ngrams, ngram_ids = np.unique(
            word_ids[starts[:, None] + np.arange(length)], axis=0, return_inverse=True
        )
        ngram_ids, postings = np.divmod(
            np.unique(ngram_ids.ravel() * len(items) + words.owners[starts]), len(items)
        )
        tables.append((ngrams, sizes_to_offsets(np.bincount(ngram_ids)), postings))
    return {"vocabulary": vocabulary, "item_ids": items["item_id"], "tables": tables}


def _search_shard(
    shared: Broadcast, cut: bool, texts: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    ngram_index = shared.value
    words = WordBatch(texts, ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.encode()
    fm_index = FmIndex(
        np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    symbols = (
        pc.index_in(ngram_index["vocabulary"], vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )

    doc_indices, starts, ends = flatten_spans(earlier)
    starts = [words.symbol_offsets[doc_indices] + starts]
    ends = [words.symbol_offsets[doc_indices] + ends]
    hits = [np.empty(0, int)]
    num_items = max(len(ngram_index["item_ids"]), 1)
    for ngrams, posting_offsets, postings in ngram_index["tables"]:
        ngram_ids, positions = fm_index.find(symbols[ngrams])
        starts.append(positions)
        ends.append(positions + ngrams.shape[1])
        doc_indices = np.searchsorted(words.symbol_offsets, positions, "right") - 1
        doc_indices, ngram_ids = np.divmod(
            np.unique(doc_indices * len(ngrams) + ngram_ids), len(ngrams)
        )
        posting_starts = posting_offsets[ngram_ids]
        posting_ends = posting_offsets[ngram_ids + 1]
        hits.append(
            np.repeat(doc_indices, posting_ends - posting_starts) * num_items
            + postings[concat_ranges(posting_starts, posting_ends)]
        )

    spans = words.span_lists(np.concatenate(starts), np.concatenate(ends))
    doc_indices, item_indices = np.divmod(np.unique(np.concatenate(hits)), num_items)
    item_ids = to_list_array(
        ngram_index["item_ids"].take(item_indices),
        np.bincount(doc_indices, minlength=len(texts)),
    )
    text_field = (
        {
            "text": pc.if_else(
                texts.is_valid(), WordBatch(texts, ALPHANUMERIC).without(spans), None
            )
        }
        if cut
        else {}
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=count_covered_words(spans),
        spans=spans,
        item_ids=item_ids,
        **text_field,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    cut: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in `docs` covered by a `window`-word n-gram from a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window` is a single n-gram, and an item without words has none. Adds `n_words`, `n_hit`, the merged `spans`
    of matched words (half-open, zero-based) and the sorted, distinct `item_ids` of the matched items, as strings.
    If `cut` is set, the spans are also removed from `text`.

    All rows and their other columns are preserved; columns that share a name with an added one are replaced. Null
    and empty texts have no words. An item with a null ID still flags words but is omitted from `item_ids`.
    `shard_bytes` sets the text size per index and `block_bytes` the benchmark size per broadcast; neither affects
    the result.
    """
    if window < 1:
        raise ValueError("A window needs at least 1 word")
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text is not null")
        .distinct()
    )
    schema = (
        f"n_words bigint, n_hit bigint, spans {SPANS_SCHEMA}, item_ids array<string>"
    )
    flagged_df = docs.withColumns(
        {
            "spans": F.lit(None).cast(SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, (block, next_block) in enumerate(
        pairwise(chain(_collect_item_blocks(items_df, block_bytes), [None]))
    ):
        if block_index:
            flagged_df = materialize(flagged_df, "contamination")
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(block, window)
        )
        should_cut = cut and next_block is None
        search_udf = make_text_udf(
            partial(_search_shard, broadcast_index, should_cut),
            schema + ", text string" * should_cut,
            shard_bytes,
        )
        matches = search_udf("text", "spans")
        item_ids = F.sort_array(
            F.array_compact(F.array_union("item_ids", matches["item_ids"]))
        )
        flagged_df = expand_struct(flagged_df, matches.withField("item_ids", item_ids))
    return flagged_df


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Run `find_contamination` and remove the matched spans from `text`. Null texts and texts with no match are unchanged."""
    return find_contamination(docs, benchmark, window, cut=True)
