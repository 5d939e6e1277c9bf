import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsecast.llm.decontamination import find_contamination, remove_contamination
from lapsecast.llm.fm_index import FmIndex
from lapsecast.llm.jobs import benchmark_contamination
from lapsecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    find_benchmark_hits,
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    sha256,
    read_parquet_rows,
)

# Synthetic benchmark items.
QUESTION = "Which of these twelve made-up words is the one that comes LAST?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"Note: {QUESTION}"),
    (11, "two, spaces"),
    (12, "ÉCOLE"),
    (13, "école"),
    (14, "?!"),
    (15, None),
    (None, "the the"),
    (16, generate_text(1, 300)),
]


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(symbols, patterns, sample_rate):
    matches = FmIndex(np.array(symbols, np.int32), sample_rate).find(np.array(patterns))
    bigrams = list(zip(symbols, symbols[1:]))
    expected = [
        (i, pos)
        for i, pattern in enumerate(patterns)
        for pos, bigram in enumerate(bigrams)
        if bigram == pattern
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 1000}])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    halves = [QUESTION[:30], QUESTION[30:]]
    rows = edge_case_rows() + list(
        enumerate(
            [f"so {QUESTION.upper().replace(' ', ' -_')} ok", QUESTION[:47], *halves],
            100,
        )
    )
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS), **sizes
    ).collect()
    expected = zip(
        rows, find_benchmark_hits([text for _, text in rows], BENCHMARK_ITEMS, 10)
    )
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_hit,
                [pos for span in r.spans for pos in range(*span)],
                r.item_ids,
            )
            for r in actual
        ],
        [
            (doc_id, n_words, len(positions), sorted(positions), item_ids)
            for (doc_id, _), (n_words, positions, item_ids) in expected
        ],
    )


def test_removes_only_contaminated_spans(spark):
    docs_df = documents(
        spark, [(1, f"Before. {QUESTION} After."), (2, " Clean,  text. "), (3, None)]
    )
    cleaned_df = remove_contamination(
        docs_df.withColumns({"n_hit": F.lit("old"), "item_id": F.lit(7)}),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    expected = [
        (1, "Before. After.", 13, 7),
        (2, " Clean,  text. ", 0, 7),
        (3, None, 0, 7),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_hit", "item_id").collect(), expected
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        find_contamination(documents(spark, [(1, "a b")]), make_benchmark_df(spark, []))
        .first()
        .n_hit
        == 0
    )


def test_job_matches_brute_force_without_shuffle(
    spark, sample_dir, sample_rows, capsys
):
    items = read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    hits = find_benchmark_hits([text for _, text in sample_rows], items, 10)
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(positions),
        )
        for (doc_id, _), (n_words, positions, item_ids) in zip(sample_rows, hits)
    ]
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_rows(result_df.collect(), expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
