"""A weakly supervised quality classifier that learns the accuracy of heuristic labels from their agreement.

1. Overlapping labeling functions vote good, bad or abstain on each document. Only the vote patterns are counted.
2. Expectation-maximization on those counts estimates each labeling function's confusion matrix
   (Dawid and Skene, 1979), which gives each pattern a posterior probability of being good.
3. A logistic regression on hashed n-grams is trained on those soft labels (Ratner et al., "Data programming", 2016)
   and scores documents without the labeling functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.arrays import sizes_to_offsets, to_struct_array
from lapsecast.llm.batches import split_batches, make_text_udf, expand_struct
from lapsecast.llm.text_measures import (
    NUM_BUCKETS,
    compute_base_counts,
    hash_ngrams,
    mean_ngram_weights,
)
from lapsecast.llm.words import WordBatch, build_byte_classes

TRAINING_DOCUMENTS = 20_000

BAD, GOOD, ABSTAIN = 0, 1, 2

# Each entry is (numerator, denominator, good, bad). It votes good if the ratio is <= good and bad if it is >= bad.
# The comparisons are reversed when the bad threshold is the smaller one.
LABELING_FUNCTIONS = {
    "symbols": ("n_symbols", "n_words", 0.03, 0.2),
    "marks": ("marks", "word_chars", 0.07, 0.11),
    "capitals": ("capitals", "word_chars", 0.15, 0.4),
    "exclamations": ("exclamations", "n_words", 0.05, 0.3),
    "small_letters": ("small_letters", "word_chars", 0.87, 0.8),
    "repeated_words": ("n_repeat_words", "n_words", 0.4, 0.8),
    "doubled_words": ("doubled_words", "n_words", 0.05, 0.3),
    "distinct_words": ("distinct_words", "n_words", 0.25, 0.15),
}

_MIN_WORDS = 8
_CHARACTER_CLASSES = {
    "marks": build_byte_classes(rb"[!-/:-@\[-`{-~]"),
    "capitals": build_byte_classes(rb"[A-Z]"),
    "exclamations": build_byte_classes(rb"!"),
    "small_letters": build_byte_classes(rb"[a-z\xC3-\xFF]"),
}
_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))
_DOCUMENTS_PER_SHARD = 2500
_DESCENT_STEPS = 80


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_vote_patterns(texts: pa.Array) -> np.ndarray:
    """Encode each text's votes as the digits of a base-3 integer. All functions abstain below `_MIN_WORDS` words."""
    words = WordBatch(texts)
    counts = compute_base_counts(texts, words) | {
        name: words.count_bytes(classes) for name, classes in _CHARACTER_CLASSES.items()
    }
    keys = words.owners << 40 | (words.hashes() >> 24).view(np.int64)
    counts["doubled_words"] = np.bincount(
        words.owners[1:][np.diff(keys) == 0], minlength=len(texts)
    )
    counts["distinct_words"] = np.bincount(
        words.owners[np.diff(np.sort(keys), prepend=-1) > 0], minlength=len(texts)
    )
    votes = []
    for (
        numerator,
        denominator,
        good_threshold,
        bad_threshold,
    ) in LABELING_FUNCTIONS.values():
        scaled_ratio = (
            counts[numerator] / np.maximum(counts[denominator], 1) - good_threshold
        ) / (bad_threshold - good_threshold)
        votes.append(
            np.select(
                [words.counts < _MIN_WORDS, scaled_ratio <= 0, scaled_ratio >= 1],
                [ABSTAIN, GOOD, BAD],
                ABSTAIN,
            )
        )
    return _PLACE_VALUES @ np.array(votes)


def _one_hot_encode(patterns: np.ndarray) -> np.ndarray:
    """Return indicators indexed by (pattern, labeling function, vote). Abstentions contribute no evidence."""
    return (patterns[:, None] // _PLACE_VALUES % 3)[:, :, None] == [BAD, GOOD]


@dataclass(frozen=True)
class LabelModel:
    """Bad and good class priors (`shares`), and vote probabilities by true class and labeling function (`confusion`)."""

    shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> LabelModel:
        """Fit by EM with add-one smoothing, initially labeling every pattern that has a bad vote as bad."""
        votes = _one_hot_encode(patterns)
        prob_good = 1.0 - votes[:, :, BAD].any(axis=1)
        for _ in range(max_iter):
            class_counts = np.stack((1 - prob_good, prob_good)) * counts
            vote_counts = np.einsum("cp,plv->clv", class_counts, votes) + 1
            model = cls(
                (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prob_good, prev_prob_good = model.chance_good(patterns), prob_good
            if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-9):
                break
        return model

    def chance_good(self, patterns: np.ndarray) -> np.ndarray:
        log_prob_bad, log_prob_good = (
            np.einsum("clv,plv->cp", np.log(self.confusion), _one_hot_encode(patterns))
            + np.log(self.shares)[:, None]
        )
        return _sigmoid(log_prob_good - log_prob_bad)

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        return dict(
            zip(
                LABELING_FUNCTIONS,
                np.einsum("c,clc->l", self.shares, self.confusion).tolist(),
            )
        )


@dataclass(frozen=True)
class QualityScorer:
    """Linear model whose log-odds of a text being good are `bias` plus the mean of its n-gram `weights`."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        scores = np.where(
            WordBatch(texts).counts > 0,
            _sigmoid(self.bias + mean_ngram_weights(texts, self.weights)),
            0.0,
        )
        return to_struct_array(quality_score=scores, kept=scores >= 0.5)


def _build_training_examples(
    label_model: LabelModel, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return sparse n-gram features (buckets, relative frequencies, bucket count per text) and soft labels."""
    text_indices, buckets = hash_ngrams(texts)
    keys, counts = np.unique(text_indices * NUM_BUCKETS + buckets, return_counts=True)
    row_sizes = np.bincount(keys // NUM_BUCKETS)
    frequencies = counts / np.repeat(np.bincount(text_indices), row_sizes)
    return (
        keys % NUM_BUCKETS,
        frequencies,
        row_sizes,
        label_model.chance_good(compute_vote_patterns(texts)),
    )


def _fit_shard(
    label_model: LabelModel, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Minimize the expected logistic loss with Nesterov accelerated gradient descent. Texts must contain words."""
    examples = (
        _build_training_examples(label_model, batch["text"])
        for batch in split_batches(batches, "text")
    )
    buckets, frequencies, row_sizes, soft_labels = map(np.concatenate, zip(*examples))
    starts = sizes_to_offsets(row_sizes)[:-1]
    # The step sizes are derived from curvature bounds for the weights and the bias (the last element).
    step_sizes = np.append(
        np.full(NUM_BUCKETS, 2 / (frequencies @ frequencies)), 2 / len(soft_labels)
    )
    weights = lookahead = np.zeros(NUM_BUCKETS + 1)
    for step in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(
                np.add.reduceat(lookahead[buckets] * frequencies, starts)
                + lookahead[-1]
            )
            - soft_labels
        )
        gradient = np.append(
            np.bincount(
                buckets, np.repeat(errors, row_sizes) * frequencies, NUM_BUCKETS
            ),
            errors.sum(),
        )
        weights, prev_weights = lookahead - step_sizes * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    active_buckets = np.append(np.unique(buckets), NUM_BUCKETS)
    return pa.record_batch(
        {
            "bucket": active_buckets,
            "weight": weights[active_buckets],
            "documents": np.full(len(active_buckets), len(soft_labels)),
        }
    )


def fit_quality_scorer(
    docs_df: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> QualityScorer:
    """Fit the label model on all documents and the linear scorer on a sample of about `training_documents`.

    Sampling and sharding use a hash of the ID and text, so they do not depend on how the input is partitioned.
    One model is fitted per shard and the weights are averaged (Mann et al., "Efficient large-scale distributed
    training of conditional maximum entropy models", 2009). If there are no words to train on, all weights are 0.
    """
    vote_udf = make_text_udf(
        lambda texts: pa.array(compute_vote_patterns(texts)), "bigint"
    )
    pattern_counts = (
        docs_df.groupBy(vote_udf("text").alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    label_model = LabelModel.fit(
        pattern_counts["pattern"].to_numpy(), pattern_counts["count"].to_numpy()
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _fit_shard(label_model, batches)

    num_docs = max(int(pattern_counts["count"].to_numpy().sum()), 1)
    hashed_df = docs_df.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_docs)).alias("draw"), "text"
    )
    sample_df = hashed_df.filter(
        (F.col("draw") < training_documents) & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ).distinct()
    num_shards = -(-min(num_docs, training_documents) // _DOCUMENTS_PER_SHARD)
    by_shard = sample_df.select(
        (F.col("draw") % num_shards).alias("shard"), "text"
    ).groupBy("shard")
    by_bucket = by_shard.applyInArrow(
        fit, "bucket bigint, weight double, documents bigint"
    ).groupBy("bucket")
    totals = by_bucket.agg(
        F.sum(F.col("weight") * F.col("documents")), F.sum("documents")
    ).toArrow()
    buckets, weighted_sums, doc_counts = (
        column.to_numpy() for column in totals.columns
    )
    weights = np.bincount(buckets, weighted_sums, NUM_BUCKETS + 1) / doc_counts.max(
        initial=1
    )
    return QualityScorer(label_model, weights[:-1], float(weights[-1]))


def score_quality(docs_df: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Add `quality_score` (the probability of being good) and `kept` (true if the score is at least 0.5).

    All rows and other columns are preserved; existing columns with these names are replaced. A text that is
    null or has no words scores 0. Identical texts get identical scores.
    """
    return expand_struct(
        docs_df,
        make_text_udf(scorer.judge, "quality_score double, kept boolean")("text"),
    )
