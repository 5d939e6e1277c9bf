"""Read and write WARC 1.1 archives, deduplicating page payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by offset and length alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsecast.llm import blobs
from lapsecast.llm.batches import MAX_BATCH_BYTES, split_batches
from lapsecast.operators.joins import join_salted
from lapsecast.session import shuffle_partition_count
from lapsecast.sources.scratch import staged

COMPRESSION_LEVEL = 3

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "record_id",
            "record_type",
            "url",
            "date",
            "original_id",
            "payload_digest",
            "file",
        ),
        pa.string(),
    )
    | dict.fromkeys(("offset", "length", "page_id", "payload_bytes"), pa.int64())
    | {"payload": pa.binary()}
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def _serialize_record(record_type: str, fields: dict, block: bytes) -> bytes:
    all_fields = {"WARC-Type": record_type, **fields, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        _BLANK_LINE.join((header.encode(), block, b"")), COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _serialize_page(page: dict) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, capture):
        return _serialize_record("response", fields, http_header + payload)
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = original["record_id"]
    fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
    fields["WARC-Refers-To-Date"] = original["date"]
    return _serialize_record("revisit", fields, http_header)


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    num_records = 0
    with blobs.create_file(
        f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_serialize_page(page))
            num_records += 1
    yield pa.record_batch({"records": [num_records]})


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | str | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one record per row of `pages_df` (`page_id`, `url`, `html`) to a new `folder` and return the record count.

    Among identical payloads of at least `min_revisit_bytes`, the row with the largest `page_id` becomes the response
    record and the others become revisit records. `captured_at` is a datetime or the name of a timestamp column;
    the current time is used if it is omitted or the column is null. A null `html` becomes an empty payload, and
    a null or empty `url` becomes 'about:blank'. Null IDs sort first. Rows with the same ID, URL, timestamp and
    payload produce identical records. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    folder = blobs.create_output_dir(spark, folder)
    now = datetime.now(UTC)
    timestamp = (
        F.coalesce(captured_at, F.lit(now))
        if isinstance(captured_at, str)
        else F.lit(captured_at or now)
    )
    utc_time = F.convert_timezone(None, F.lit("UTC"), timestamp).cast("string")
    date = F.concat(
        F.substring(utc_time, 1, 10),
        F.lit("T"),
        F.substring(utc_time, 12, 8),
        F.lit("Z"),
    ).alias("date")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    # Deduplicate payloads by SHA-256 because SHA-1 has known collisions.
    content_hash = F.sha2("payload", 256)
    hashed_df = pages_df.select(
        F.col("page_id").cast("bigint"), "url", date, payload
    ).withColumn("content", content_hash)
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )
    capture = F.struct("page_id", "date", "url", record_id.alias("record_id")).alias(
        "capture"
    )
    captures_df = hashed_df.select("content", "payload", capture)

    by_content = captures_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = by_content.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with staged(spark, duplicates_df.drop("copies")) as originals_df:
        # Sort so that a retried task writes identical bytes.
        records_df = (
            join_salted(captures_df, originals_df, ["content"], "left")
            .drop("content")
            .sortWithinPartitions("capture")
        )
        counts_df = records_df.mapInArrow(
            partial(_write_partition, folder), "records bigint"
        )
        return counts_df.agg(F.sum("records")).first()[0] or 0


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(f"The archive ends within the record at byte {offset}")
            parts.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def parse_record(record: bytes) -> dict:
    """Parse one uncompressed record into `read_archives` columns. Raise `ValueError` if the record is corrupt."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(fields.get("content-length", 0)) :] != _BLANK_LINE
    ):
        raise ValueError(
            f"A gzip member does not hold exactly one WARC record: {header[:200]!r}"
        )
    payload = body.removesuffix(_BLANK_LINE)
    record_type = fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    digest = _base32(hashlib.sha1(payload).digest())
    declared_digest = fields.get("warc-payload-digest", "")
    if (
        record_type == "response"
        and re.fullmatch("sha1:[A-Z2-7]{32}", declared_digest)
        and declared_digest != f"sha1:{digest}"
    ):
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} does not match its digest"
        )
    page_id = fields.get("warc-page-id", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "original_id": fields.get("warc-refers-to"),
        "payload_digest": (
            declared_digest.removeprefix("sha1:")
            if record_type == "revisit"
            else digest
        ),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        records, buffered_bytes = [], 0
        with blobs.open_file(path) as file:
            for offset, length, content in _iter_gzip_members(file):
                records.append(
                    parse_record(content)
                    | {"file": path, "offset": offset, "length": length}
                )
                if (
                    buffered_bytes := buffered_bytes + len(content)
                ) > 4 * MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream the `*.warc.gz` files in `folder` in parallel and return one row per record.

    The columns are `record_id`, `record_type`, `url`, `date`, `original_id` (the referenced record), `payload_digest`
    (base32 SHA-1), `file`, `offset`, `length`, `page_id`, `payload_bytes` and, if `payloads` is set, `payload`.
    A revisit record has no payload but carries the payload digest of the original record.
    """
    paths_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    return paths_df.repartition(shuffle_partition_count(spark)).mapInArrow(
        partial(_read_files, schema), from_arrow_schema(schema)
    )


def fetch_record(file: str, offset: int, length: int) -> dict:
    """Read a single record using the file, offset and length from its index entry."""
    with blobs.open_file(file) as stream:
        return parse_record(
            zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)
        )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding the response's `page_id` as `refers_to` and copying `payload_bytes`.

    Both are null for a revisit with no matching response. `records_df` is scanned multiple times.
    """
    responses_by_id = records_df.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals_df = responses_by_id.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("original_bytes"),
    )
    payload_bytes = F.when(
        F.col("record_type") == "revisit", F.col("original_bytes")
    ).otherwise(F.col("payload_bytes"))
    resolved_df = join_salted(
        records_df, originals_df, ["original_id"], "left"
    ).withColumn("payload_bytes", payload_bytes)
    return resolved_df.select(*records_df.columns, "refers_to")
