import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsecast.llm import jobs
from lapsecast.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    filter_trusted_documents,
)
from lapsecast.llm.text_measures import hash_ngrams
from lapsecast.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelModel,
    fit_quality_scorer,
    score_quality,
)
from lapsecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    read_parquet_rows,
    without_repeats,
    words_of,
)


def evaluate_base_rules(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeated, n_symbols = len(words) - len(without_repeats([text], 3)[0]), len(
        re.findall("[#*$%&|<>]", text or "")
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def keep_rate_by_label(scored_rows, sample_dir) -> dict[int, float]:
    """Return the fraction of documents kept for each quality label, ignoring unlabeled documents."""
    quality_labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "quality"))
    return {
        label: np.mean(
            [row.kept for row in scored_rows if quality_labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    }


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark):
    half_repeated, over_half_repeated = (
        generate_text(60, 13) + generate_text(61, n_filler) + generate_text(60, 13)
        for n_filler in (26, 25)
    )
    rows = edge_case_rows() + list(
        enumerate(
            [
                generate_text(62, 49),
                generate_text(62, 50),
                half_repeated,
                over_half_repeated,
            ]
        )
    )
    assert [evaluate_base_rules(text)[-1] for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    docs_df = documents(spark, rows)
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.limit(0))
    ).drop("text")
    assert_same_rows(
        result_df.collect(),
        [
            (doc_id, *evaluate_base_rules(text), not evaluate_base_rules(text)[-1], 0.0)
            for doc_id, text in rows
        ],
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    texts = [generate_text(seed, 80, 30) for seed in range(6)] + ["buy now!! " * 40]
    buckets = [hash_ngrams(pa.array([text]), 64)[1].tolist() for text in texts]
    raw_counts = Counter(sum(buckets, []))
    trusted_counts = Counter(sum(buckets[:2], []))
    scale = raw_counts.total() / trusted_counts.total()

    def log_ratio(bucket: int) -> float:
        trusted_prob = (trusted_counts[bucket] + 10) / (
            trusted_counts.total() + 10 * 64
        )
        return math.log(
            trusted_prob
            / (
                (raw_counts[bucket] + 10 * scale)
                / (raw_counts.total() + 10 * scale * 64)
            )
        )

    docs_df = documents(spark, enumerate(texts)).withColumn("kept", F.lit("old"))
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (6, 0, 0),
        (None, 1, 0),
    ]
    trusted_df = filter_trusted_documents(
        docs_df,
        create_literal_df(spark, label_rows, "doc_id bigint, quality int, toxic int"),
    )
    scored_rows = (
        apply_quality_rules(
            docs_df, fit_log_ratios(docs_df, trusted_df, 64), threshold=0.01
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [np.mean(list(map(log_ratio, doc_buckets))) for doc_buckets in buckets]
    assert [row.log_ratio for row in scored_rows] == pytest.approx(expected)
    assert [row.kept for row in scored_rows] == [score >= 0.01 for score in expected]


def test_rules_job_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = jobs.run_quality_rules(spark, sample_dir).drop("kept", "log_ratio")
    assert_same_rows(
        result_df.collect(),
        [(doc_id, *evaluate_base_rules(text)) for doc_id, text in sample_rows],
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs_df, filter_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = apply_quality_rules(
        docs_df.filter("doc_id % 2 = 1"), log_ratios
    ).filter("not base_failed")
    keep_rates = keep_rate_by_label(held_out_df.collect(), sample_dir)
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.6, 0.95, len(LABELING_FUNCTIONS))
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, len(LABELING_FUNCTIONS))) < accuracies,
        true_labels,
        ~true_labels,
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = 2
    model = LabelModel.fit(
        *np.unique(votes @ 3 ** np.arange(len(LABELING_FUNCTIONS)), return_counts=True)
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_classifier_agrees_with_unseen_labels(spark, sample_dir, sample_rows):
    scored_rows = jobs.run_quality_scoring(spark, sample_dir).collect()
    keep_rates = keep_rate_by_label(scored_rows, sample_dir)
    assert len(scored_rows) == len(sample_rows)
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None), (2, " ")], [(1, "few words")]], ids=len
)
def test_classifier_scores_all_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows).withColumns(
        {"kept": F.lit("old"), "pattern": F.lit(1)}
    )
    scored_rows = score_quality(
        docs_df, fit_quality_scorer(docs_df, training_documents=12)
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in scored_rows], rows)
    assert all(
        0 <= row.quality_score <= 1 and row.kept == (row.quality_score >= 0.5)
        for row in scored_rows
    )
    assert not any(row.quality_score for row in scored_rows if not words_of(row.text))
