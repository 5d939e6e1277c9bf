"""Document quality rules based on word count, repetition and n-gram similarity to trusted text.

Hashed unigrams and bigrams are counted over the whole corpus and over trusted documents. A document's
score is the log-likelihood ratio of the two multinomials, per n-gram. See Xie et al., "Data selection for
language models via importance resampling" (2023); this module uses a fixed threshold instead of resampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.arrays import to_struct_array
from lapsecast.llm.batches import split_batches, make_text_udf, expand_struct
from lapsecast.llm.text_measures import (
    NUM_BUCKETS,
    compute_base_counts,
    hash_ngrams,
    mean_ngram_weights,
)
from lapsecast.llm.words import WordBatch
from lapsecast.operators.joins import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Text similar to the trusted set scores about 0 or higher. The cutoff is a per-n-gram likelihood ratio of 3/4.
MIN_LOG_RATIO = math.log(3 / 4)

# With less smoothing, noise in small counts lowers the score of every text outside the trusted set.
_PSEUDO_COUNT = 10.0
_MAX_BROADCAST_IDS = 1_000_000


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents marked as high quality and not flagged as toxic in `labels` (`doc_id`, `quality`, `toxic`)."""
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return join_lookup(
        docs.select("doc_id", "text"),
        trusted_ids,
        ["doc_id"],
        "semi",
        _MAX_BROADCAST_IDS,
    )


def _count_partition(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for docs in split_batches(batches, "text"):
        counts += np.bincount(hash_ngrams(docs["text"], buckets)[1], minlength=buckets)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def count_ngrams(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task shuffles at most one row per bucket."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition, buckets), "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `trusted_docs` to its probability in `raw_docs`.

    Both multinomials assign the same fraction of their mass to smoothing, so a bucket too rare to estimate from
    the trusted texts gets a weight near 0. If either input has no n-grams, all weights are 0.
    """
    raw_counts = count_ngrams(raw_docs, buckets)
    trusted_counts = count_ngrams(trusted_docs, buckets)
    if not raw_counts.any():
        return np.zeros(buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def _evaluate_rules(
    log_ratios: np.ndarray, threshold: float, texts: pa.Array
) -> pa.StructArray:
    counts = compute_base_counts(texts, WordBatch(texts))
    scores = mean_ngram_weights(texts, log_ratios)
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return to_struct_array(
        **counts,
        base_failed=failed,
        kept=~failed & (scores >= threshold),
        log_ratio=scores,
    )


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Evaluate the base rules and the mean n-gram log ratio for each document, without a shuffle.

    Adds `n_words` (split on ASCII whitespace), `word_chars` (code points in words), `n_symbols` (occurrences of
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in 3-word
    windows repeated within the text), `base_failed` (too few words or too much repetition), `log_ratio`
    (the score) and `kept` (passes the base rules and scores at least `threshold`).

    All rows and input columns are preserved, except that added columns replace those with the same name. Null and
    empty texts get 0 for all counts and the score, and fail. Identical texts get identical results.
    """
    counts_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"{counts_schema}, base_failed boolean, kept boolean, log_ratio double"
    return expand_struct(
        docs,
        make_text_udf(partial(_evaluate_rules, log_ratios, threshold), schema)("text"),
    )
