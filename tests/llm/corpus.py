"""Small synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from lapsecast.sources.tables import create_literal_df

# Synthetic edge cases for tokenization, casing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces ,and a tail ",
    "Ünï ÉCOLE İi ß 漢字 🙂 é ▁marked▁   x  y　 z\u0085 w",
    "nul\x00 \x1c \x1f \x7f byte",
    "it's <|endoftext|>  <|startoftext|> we'll.Go,on.\n\n<s> </s> <unk> 1,234.5",
    "line\nline\n\n \nline\r\nline\n \n# $5 & <b> 100% a|b *",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "the " * 700,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocab_size)}{rng.choice('      \n')}" for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]))
    rows += [
        (50, generate_text(2, 60)),
        (50, generate_text(2, 60)),
        (51, generate_text(3, 60)),
        (51, generate_text(4, 60)),
    ]
    return [*rows, (None, generate_text(5, 60)), (None, None)]


def documents(spark, rows, n_partitions: int = 3):
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    assert sorted(repr(tuple(row)) for row in actual) == sorted(
        repr(tuple(row)) for row in expected
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], size: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(size))))


def without_repeats(texts: list[str | None], ngram_size: int) -> list[list[str]]:
    tokenized_texts = [words_of(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in windows(words, ngram_size)
    )
    deduplicated = []
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(windows(words, ngram_size))
            if ngram_counts[ngram] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in repeated_positions]
        )
    return deduplicated


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[int, set[int], list[str]]]:
    """Return the word count, matched word positions and matching benchmark item IDs for each text."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in windows(
            plain_words(text), min(ngram_size, len(plain_words(text)))
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(plain_words, texts):
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(windows(words, n))
            if ngram in ngram_index
        ]
        item_ids = {
            str(item)
            for _, ngram in matches
            for item in ngram_index[ngram]
            if item is not None
        }
        results.append(
            (
                len(words),
                {
                    start + offset
                    for start, ngram in matches
                    for offset in range(len(ngram))
                },
                sorted(item_ids),
            )
        )
    return results


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return set(windows(words, min(shingle_size, len(words))))


def least_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Group near-duplicates (Jaccard similarity >= 0.8) by comparing all pairs of documents."""
    shingle_sets = [
        (doc_id, set(map(hash, build_shingles(text, shingle_size))))
        for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    component_ids = least_reachable({doc_id for doc_id, _ in rows} - {None}, edges)
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]
