import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsecast.llm import jobs
from lapsecast.llm.jobs import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, WORD_TOKENIZER
from lapsecast.llm.pieces import decode_pieces, encode_pieces
from lapsecast.llm.planes import decode_planes, encode_planes
from lapsecast.llm.token_counts import count_tokens
from lapsecast.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from lapsecast.llm.vocabularies import ChunkCache, TokenizerJson, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    assert_same_rows,
    sha256,
)

FRAGMENTS = [
    *" \n\t\r.,'aZé1▁≮ \u0085  　\x1c\x00Σ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
FRAGMENT_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
cached_vocabulary = cache(load_vocabulary)


@cache
def library(name: str):
    """Return a reference encoder that calls the tokenizer library on the full text."""
    if name == SENTENCEPIECE_MODEL:
        processor = cached_vocabulary(name).processor()
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_buffer(cached_vocabulary(name).content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def small_table(name: str) -> ChunkCache:
    return ChunkCache(cached_vocabulary(name), capacity=2000)


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        FRAGMENT_TEXT_STRATEGY | st.text() | st.sampled_from(EDGE_CASE_TEXTS[:10]),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert cached_vocabulary(name).cuts_at_spaces
    assert small_table(name).encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library(name), texts)
    )


def test_unrecognized_pre_tokenizer_disables_chunking():
    spec = json.loads(cached_vocabulary(BYTE_TOKENIZER).content)
    spec["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    encoded = ChunkCache(TokenizerJson(json.dumps(spec).encode())).encode(
        pa.array(["one, two.\nthree"])
    )
    assert encoded.to_pylist() == [
        Tokenizer.from_str(json.dumps(spec)).encode("one, two.\nthree").ids
    ]


@pytest.mark.parametrize(
    ("cuts", "block_bytes"), [(True, 300), (True, 1 << 20), (False, 1 << 20)]
)
def test_sentencepiece_encodes_and_decodes_edge_case_rows(spark, cuts, block_bytes):
    model = load_vocabulary(SENTENCEPIECE_MODEL)
    model.cuts_at_spaces = cuts
    encoded_df = encode_pieces(
        documents(spark, edge_case_rows()).withColumn("ids", F.lit(1)),
        model,
        block_bytes,
    )
    decode = model.processor().decode
    expected = [
        (doc_id, library(SENTENCEPIECE_MODEL)(text))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        encoded_df.select("*", decode_pieces("ids", model)).collect(),
        [(*row, decode(row[1])) for row in expected],
    )


def test_sentencepiece_handles_empty_and_null_input(spark):
    model = cached_vocabulary(SENTENCEPIECE_MODEL)
    assert encode_pieces(documents(spark, []), model).isEmpty()
    assert encode_pieces(documents(spark, [(1, None)]), model).collect() == [(1, [])]
    assert spark.range(1).select(
        decode_pieces(F.lit(None).cast("array<int>"), model)
    ).collect() == [(None,)]


def test_sentencepiece_job_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    decode = cached_vocabulary(SENTENCEPIECE_MODEL).processor().decode
    expected = []
    for doc_id, text in sample_rows:
        ids = library(SENTENCEPIECE_MODEL)(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decode(ids)))
        )
    assert_same_rows(
        jobs.run_sentencepiece_round_trip(spark, sample_dir).collect(), expected
    )


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)), st.sampled_from([1, 8])
)
def test_planes_round_trip(values, plane_bits):
    assert (
        decode_planes(
            encode_planes(np.array(values), plane_bits), plane_bits, len(values)
        ).tolist()
        == values
    )


def test_token_file_supports_range_reads_and_detects_corruption():
    stream = pa.BufferOutputStream()
    ids = np.random.default_rng(0).integers(0, 1 << 16, 100)
    writer = TokenFileWriter(stream, chunk_ids=16)
    writer.append([7], np.array([100]), ids)
    writer.finish()
    file_bytes = bytearray(stream.getvalue())
    # Simulate corruption by flipping one bit in the first chunk.
    file_bytes[12] ^= 1
    reader = TokenFileReader(pa.BufferReader(file_bytes))
    assert reader.read(31, 99).tolist() == ids[31:99].tolist()
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="cut short"):
        TokenFileReader(pa.BufferReader(file_bytes[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_edge_case_rows(spark, tmp_path, plane_bits):
    docs_df = documents(spark, edge_case_rows()).withColumn("start", F.lit(1))
    output_dir = str(tmp_path / "a folder")
    write_token_files(
        docs_df,
        output_dir,
        cached_vocabulary(WORD_TOKENIZER),
        70_000,
        plane_bits,
        chunk_ids=1001,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*library(WORD_TOKENIZER)(text), 70_000])
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in edge_case_rows()[:-2]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, cached_vocabulary(WORD_TOKENIZER), 1)


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), cached_vocabulary(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_file_job_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    start, expected = 0, []
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*library(WORD_TOKENIZER)(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        jobs.run_token_file_round_trip(spark, sample_dir).collect(), expected
    )


def expected_token_counts(rows, name):
    return [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in rows
    ]


def test_cache_adds_one_entry_per_distinct_text_and_tokenizer(spark, tmp_path):
    distinct_count = len({text or "" for _, text in edge_case_rows()})
    runs = [
        (0, BYTE_TOKENIZER, 0),
        (6, BYTE_TOKENIZER, 5),
        (99, BYTE_TOKENIZER, distinct_count),
    ]
    for size, name, expected_entries in [
        *runs,
        (99, SENTENCEPIECE_MODEL, 2 * distinct_count),
    ]:
        docs_df = documents(spark, edge_case_rows()[:size]).withColumn(
            "digest", F.lit(1)
        )
        assert_same_rows(
            count_tokens(docs_df, cached_vocabulary(name), str(tmp_path)).collect(),
            expected_token_counts(edge_case_rows()[:size], name),
        )
        assert pq.read_table(tmp_path).num_rows == expected_entries


def test_cache_hit_returns_stored_count(spark, tmp_path):
    count_tokens(
        documents(spark, [(1, "some text")]),
        cached_vocabulary(BYTE_TOKENIZER),
        str(tmp_path / "true"),
    )
    altered_df = spark.read.parquet(str(tmp_path / "true")).withColumn(
        "n_tokens", F.col("n_tokens") + 100
    )
    altered_df.write.partitionBy("tokenizer").parquet(str(tmp_path / "altered"))
    counts_df = count_tokens(
        documents(spark, [(2, "some text")]),
        cached_vocabulary(BYTE_TOKENIZER),
        str(tmp_path / "altered"),
    )
    assert counts_df.collect() == [(2, 9, 102)]


def test_token_count_job_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected = [
        (*row, row[2] > 512)
        for row in expected_token_counts(sample_rows, BYTE_TOKENIZER)
    ]
    assert_same_rows(jobs.run_token_count(spark, sample_dir).collect(), expected)
