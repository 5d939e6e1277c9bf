import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsecast.llm.jobs import repeated_passages
from lapsecast.llm.lempel_ziv import ReferenceBlock
from lapsecast.llm.repeats import remove_repeated_passages
from lapsecast.llm.words import WordBatch
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    sha256,
    without_repeats,
    words_of,
)


def assert_matches_reference(spark, rows, window, **options):
    expected_words = without_repeats([text for _, text in rows], window)
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.text is None,
                words_of(row.text),
                row.n_words - row.n_removed,
            )
            for row in actual
        ],
        [
            (doc_id, text is None, words, len(words))
            for (doc_id, text), words in zip(rows, expected_words)
        ],
    )


def test_lz_factorization_is_greedy():
    starts, lengths = ReferenceBlock(
        WordBatch(pa.array(["a b c d e", "a b x", "b c d"]))
    ).factors()
    assert list(zip(starts, lengths)) == [
        (0, 2),
        (2, 2),
        (4, 0),
        (6, 2),
        (8, 0),
        (10, 3),
    ]


def test_detects_repeated_window_spanning_two_short_factors():
    words = WordBatch(pa.array(["a b c d e", "a b x", "b c d"]))
    assert words.without(
        words.span_lists(*ReferenceBlock(words).repeats(3))
    ).to_pylist() == ["a e", "a b x", ""]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=45).map(" ".join), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_factors_cover_exactly_the_repeated_windows(texts, window):
    words = WordBatch(pa.array(texts))
    deduplicated = words.without(
        words.span_lists(*ReferenceBlock(words).repeats(window))
    )
    assert list(map(words_of, deduplicated.to_pylist())) == without_repeats(
        texts, window
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    short = generate_text(10, 34)
    long = generate_text(11, 35)
    texts = [
        f"a {short} b",
        f"c {short} d",
        f"e {long} f",
        f"g\t{long.replace(' ', '  ')}",
        long.upper(),
    ]
    assert_matches_reference(
        spark,
        edge_case_rows()
        + list(
            enumerate(
                [*texts, f"{generate_text(12, 40)} between {generate_text(12, 40)}"],
                100,
            )
        ),
        35,
    )


@pytest.mark.parametrize("window", [4, 14])
def test_sharding_frequent_anchors_finds_all_repeats(spark, window):
    shared_passage = generate_text(20, 30)
    texts = [generate_text(seed, 25, 2 if window > 4 else 9) for seed in range(60)]
    texts += [
        f"{generate_text(seed, 9)} {apply_random_edits(shared_passage, seed, seed % 3)} {generate_text(-seed - 99, 9)}"
        for seed in range(40)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), window, per_share=3)


@pytest.mark.parametrize("per_share", [3, 8])
def test_whitespace_variants_of_frequent_anchor_are_colocated(
    spark, shuffle_partitions, per_share
):
    footer = generate_text(21, 34)
    separators = ["\n", "\t", "  "]
    texts = [f"{footer} end{i}" for i in range(24)]
    texts += [text.replace(" ", separators[i % 3]) for i, text in enumerate(texts)] + [
        f"{footer} alone"
    ]
    # Small blocks in one partition are parsed together, so coalescing could match the duplicates by chance.
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    shuffle_partitions(16)
    spark.conf.set(coalesce_key, "false")
    try:
        assert_matches_reference(spark, list(enumerate(texts)), 35, per_share=per_share)
    finally:
        spark.conf.unset(coalesce_key)


def test_reports_spans_and_preserves_whitespace_and_extra_columns(spark):
    docs_df = documents(
        spark, [(1, " keep\n a b\tc  this\n"), (2, "a b c"), (3, " as  it is ")]
    )
    result_df = remove_repeated_passages(
        docs_df.withColumns(
            {"spans": F.lit("old"), "start": F.lit(7), "a.b": F.lit(8)}
        ),
        3,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "spans",
        "start",
        "a.b",
        "n_words",
        "n_removed",
    ]
    assert sorted(result_df.collect()) == [
        (1, " keep\n this\n", [(1, 4)], 7, 8, 5, 3),
        (2, "", [(0, 3)], 7, 8, 3, 3),
        (3, " as  it is ", [], 7, 8, 3, 0),
    ]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 35)


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected_words = without_repeats([text for _, text in sample_rows], 35)
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(words),
            sha256(" ".join(words)),
        )
        for (doc_id, text), words in zip(sample_rows, expected_words)
    ]
    assert_same_rows(repeated_passages(spark, sample_dir).collect(), expected)
