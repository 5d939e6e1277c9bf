import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsecast.llm.arrays import merge_spans, build_suffix_array
from lapsecast.llm.batches import split_batches, split_batches_by_group
from lapsecast.llm.words import ALPHANUMERIC, WordBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, plain_words, words_of

texts_strategy = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("abÄ\x00 .\n\t", max_size=90)
    | st.text(),
    max_size=6,
)


def decode_word_lists(words: WordBatch) -> list[list[str]]:
    ids, vocabulary = words.encode()
    ids_by_text = np.split(ids, words.offsets[1:])[:-1]
    return [
        [word.decode() for word in vocabulary.take(word_ids).to_pylist()]
        for word_ids in ids_by_text
    ]


@settings(deadline=None)
@given(texts_strategy)
def test_word_splitting_matches_reference_patterns(batch):
    sliced = pa.array(["skipped", *batch])[1:]
    assert decode_word_lists(WordBatch(sliced)) == list(map(words_of, batch))
    assert decode_word_lists(WordBatch(sliced, ALPHANUMERIC, lower=True)) == list(
        map(plain_words, batch)
    )


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(batch, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for words in map(words_of, batch)
        for start in range(len(words))
    ]
    hashes = WordBatch(pa.array(batch, pa.string())).gram_hashes(ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
    assert hashes == [
        value
        for text in batch
        for value in WordBatch(pa.array([text], pa.string())).gram_hashes(ngram_size)
    ]


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffixes_are_sorted(symbols):
    suffix_array, ranks = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert ranks[suffix_array].tolist() == list(range(len(symbols)))


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([7, 0, 1, 12, 5]), np.array([9, 5, 2, 13, 6]))
    assert list(zip(starts, ends)) == [(0, 6), (7, 9), (12, 13)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30).map(sorted), st.integers(1, 400))
def test_batch_splitting_preserves_rows_and_groups(keys, batch_size):
    rows = pa.record_batch(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["word"] * len(keys), pa.string()),
        }
    )
    batches = [rows[:7], rows[7:]]
    assert [
        key
        for batch in split_batches(batches, "text", batch_size)
        for key in batch["key"].to_pylist()
    ] == keys
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in split_batches_by_group(batches, ["key"], "text", batch_size)
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
