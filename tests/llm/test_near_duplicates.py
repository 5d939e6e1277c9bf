import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsecast.llm import near_duplicates as grouping
from lapsecast.llm.batches import scratch_tables
from lapsecast.llm.components import connected_components
from lapsecast.llm.jobs import near_duplicates
from lapsecast.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from lapsecast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lapsecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    least_reachable,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    build_shingles,
    brute_force_near_duplicates,
)


@pytest.mark.parametrize("words", [8, 60, 900])
def test_minhash_estimates_jaccard_even_with_sparse_bins(words):
    estimate = jaccard = 0
    for seed in range(40):
        texts = [
            generate_text(seed, words),
            apply_random_edits(generate_text(seed, words), seed, words // 8),
        ]
        signature_a, signature_b = compute_signatures(
            *compute_shingle_sets(pa.array(texts), 2), 128
        )
        a, b = (build_shingles(text, 2) for text in texts)
        estimate = estimate + (signature_a == signature_b).mean() / 40
        jaccard = jaccard + len(a & b) / len(a | b) / 40
    assert estimate == pytest.approx(jaccard, abs=0.03)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((3000, leaf) for leaf in range(1000, 3000))]
    edges += [rng.sample(range(100, 300), 2) for _ in range(120)]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    component_ids = least_reachable({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark) as materialize:
        assert_same_rows(
            connected_components(edges_df, materialize).collect(),
            [pair for pair in component_ids.items() if pair[0] != pair[1]],
        )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(30, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 104]) for start in (30, 10, 20, 0, 42)
    ]
    boundary_texts = [" ".join(words[200 : 200 + size]) for size in (104, 84)] + [
        " ".join(words[221:304])
    ]
    rows = edge_case_rows() + list(
        enumerate(
            [
                *overlapping_texts,
                *boundary_texts,
                "A",
                "Short  one",
                "short\nONE",
                "É",
                "é",
            ],
            100,
        )
    )
    rows += [
        (200, generate_text(3, 60) + " more"),
        (-5, generate_text(4, 60)),
        (None, generate_text(2, 60)),
    ]
    expected = brute_force_near_duplicates(rows, 5)
    assert [row[2] for row in expected if row[0] in range(100, 108)] == [
        100,
        100,
        100,
        100,
        104,
        105,
        105,
        107,
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            documents(spark, rows).withColumn("root", F.lit(1))
        ).collect(),
        expected,
    )


def test_large_star_graphs_match_brute_force(spark):
    base_text = generate_text(40, 90)
    shared_prefix = generate_text(41, 50)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(150)]
    texts += [
        apply_random_edits(text, seed, 1) for seed, text in enumerate(texts[4::10], 500)
    ]
    texts += [
        shared_prefix + generate_text(seed // 2, 4 + seed % 23)
        for seed in range(100, 200)
    ]
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(4), tile_shingles=4000
    )
    assert_same_rows(groups_df.collect(), brute_force_near_duplicates(rows, 4))


def make_bucket_collision_groups() -> list[list[str]]:
    """Build groups of near-duplicate texts that collide in the same LSH buckets."""
    shared_prefix = generate_text(70, 70)
    original = generate_text(71, 100).split()
    # Each variant is a near-duplicate of the original, but rarely of another variant.
    variants = [original] + [list(original) for _ in range(500)]
    for i, words in enumerate(variants[1:]):
        for pos in random.Random(i).sample(range(100), 2):
            words[pos] = f"edit{i}"
    duplicate_pairs = [
        [shared_prefix + generate_text(seed, 30) + suffix for suffix in ("one", "two")]
        for seed in range(100, 350)
    ]
    large_groups = [
        [shared_prefix + generate_text(seed, 30) + str(suffix) for suffix in range(250)]
        for seed in (72, 73)
    ]
    return [list(map(" ".join, variants)), *duplicate_pairs, *large_groups]


def test_skewed_buckets_have_bounded_replication(spark, monkeypatch):
    expected_groups = make_bucket_collision_groups()
    n_docs = sum(map(len, expected_groups))
    doc_ids = iter(random.Random(2).sample(range(n_docs), n_docs))
    expected_groups = [
        [(next(doc_ids), text) for text in group] for group in expected_groups
    ]
    replica_counts = []
    original_links = grouping._links

    def links_spy(members_df, *args):
        replica_counts.append(members_df.select(F.explode("tiles")).count())
        return original_links(members_df, *args)

    monkeypatch.setattr(grouping, "_links", links_spy)
    groups_df = grouping.find_near_duplicate_groups(
        documents(spark, sum(expected_groups, [])),
        SimilarityConfig(4),
        tile_shingles=4000,
    )
    expected = [
        (doc_id, min(group)[0]) for group in expected_groups for doc_id, _ in group
    ]
    assert_same_rows(groups_df.select("doc_id", "component_id").collect(), expected)
    assert sum(replica_counts) <= 8 * n_docs


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(50, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 0, 1)),
        (5, None),
        (6, ""),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumns({"kept": F.lit("mine"), "row": F.lit(0)})
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, "mine", 0) for row in [(3, text), (5, None), (6, ""), (None, text)]],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    assert_same_rows(
        near_duplicates(spark, sample_dir).collect(),
        brute_force_near_duplicates(sample_rows, 4),
    )
