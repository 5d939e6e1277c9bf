import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from operator import attrgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsecast.llm.capture_index import index_captures, merge_sorted_runs, url_key
from lapsecast.llm.jobs import run_warc_indexing
from lapsecast.llm.warc import (
    fetch_record,
    parse_record,
    read_archives,
    resolve_revisits,
    write_archives,
)
from lapsecast.sources.tables import create_literal_df
from tests.llm.corpus import generate_text, assert_same_rows, read_parquet_rows

SUMMARY_GETTER = attrgetter(
    "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header line.
PAGES = [
    (1, "http://example.org/a", "<p>same é</p>"),
    (9, "http://example.org/b", "<p>same é</p>"),
    (9, "http://example.org/b", "<p>same é</p>"),
    (None, "http://example.org/c", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.org/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (5, "http://example.org/long", generate_text(1, 200_000)),
]


def make_pages_df(spark, rows):
    return create_literal_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def expected_records(rows, min_bytes=0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    records = []
    for page_id, payload in payloads:
        is_revisit = len(payload) >= min_bytes and page_id != max_id_by_payload[payload]
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/a/?y=1&x=2#z": "org,example)/a?x=2&y=1",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "http://example.org:8080/a b": "org,example:8080)/a%20b",
        "about:blank": ")/about:blank",
        None: ")/",
    }
    urls_df = create_literal_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    output_dir = str(tmp_path / "a folder")
    name_collision_df = make_pages_df(spark, PAGES).withColumn("payload", F.lit(1))
    assert write_archives(name_collision_df, output_dir, NEW_YEAR, min_bytes) == len(
        PAGES
    )
    records = resolve_revisits(read_archives(spark, output_dir)).collect()
    assert_same_rows(map(SUMMARY_GETTER, records), expected_records(PAGES, min_bytes))
    html_by_id = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    for record in records:
        assert record.date == "2024-01-01T00:00:00Z"
        assert record.payload == (
            html_by_id[record.page_id] if record.record_type == "response" else b""
        )
        assert (
            fetch_record(record.file, record.offset, record.length)["payload"]
            == record.payload
        )


def test_writes_warc_format_and_rejects_corrupt_records(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path), NEW_YEAR)
    (archive,) = tmp_path.glob("*.warc.gz")
    record = gzip.decompress(archive.read_bytes())
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert record.endswith("Content-Length: 14\r\n\r\n<p>same é</p>\r\n\r\n".encode())
    # Simulate corruption with a modified payload and a truncated record.
    for corrupt_record in (record.replace(b"same", b"sane"), record[:-5]):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_index_is_sorted_and_splits_hot_url_across_shards(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n % 2 and n % 37}", str(n % 3 and n))
        for n in range(3000)
    ]
    timestamped_df = make_pages_df(spark, rows).withColumn(
        "seen", F.timestamp_seconds(1_700_000_000 + F.col("page_id") * 7919 % 1000)
    )
    write_archives(timestamped_df, str(tmp_path), "seen")
    index = sorted(
        resolve_revisits(
            index_captures(read_archives(spark, str(tmp_path)), per_shard=200)
        ).collect()
    )
    sort_keys = [(row.url_key, row.timestamp) for row in index]
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (
        "org,example)/0",
        "20231114221320",
    )
    assert max(Counter(row.shard for row in index).values()) < 450
    assert_same_rows(map(SUMMARY_GETTER, index), expected_records(rows))


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)) == 0
    assert resolve_revisits(
        index_captures(read_archives(spark, str(tmp_path)))
    ).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    expected = expected_records(
        read_parquet_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        [row[:5] for row in run_warc_indexing(spark, sample_dir).collect()], expected
    )
