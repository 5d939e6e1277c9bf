"""Token counting with a persistent cache, so that a tokenizer never encodes the same content twice.

The cache is an append-only Parquet table of `digest` and `n_tokens`, partitioned by tokenizer version.
If two runs append the same content, they write the same count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.llm.batches import split_batches, materialize, to_valid_utf8
from lapsecast.llm.vocabularies import ChunkCache, Vocabulary
from lapsecast.operators.joins import join_salted
from lapsecast.sources import files
from lapsecast.sources.scratch import staged, resolve_work_dir
from lapsecast.sources.tables import create_literal_df

_COUNTS_SCHEMA = "digest binary, n_tokens bigint"
_MAX_BATCH_BYTES = 4 << 20


def _count_partition_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_cache = ChunkCache(vocabulary)
    for docs in split_batches(batches, "content", _MAX_BATCH_BYTES):
        counts = chunk_cache.encode(docs["content"]).value_lengths().cast(pa.int64())
        yield pa.record_batch({"digest": docs["digest"], "n_tokens": counts})


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    if files.exists(spark, partition_path):
        return spark.read.schema(_COUNTS_SCHEMA).parquet(partition_path)
    return create_literal_df(spark, [], _COUNTS_SCHEMA)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (full text, no special tokens added) for each row.

    Content is normalised only in ways that cannot change a count: null becomes an empty string, and invalid UTF-8
    bytes become U+FFFD. Each distinct text missing from the cache in `cache_dir` is encoded once and its count is
    appended. With no cache misses, no text is shuffled or read again. If `cache_dir` is omitted, a new cache is
    created in the shared directory. Null and duplicate ids are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    partition_path = f"{resolve_work_dir(spark, cache_dir, 'token-counts')}/tokenizer={vocabulary.version()}"
    digest = F.unhex(F.sha2("content", 256))
    n_bytes = F.octet_length("content").cast("bigint")
    contents = docs.select("doc_id", to_valid_utf8().alias("content")).withColumn(
        "digest", digest
    )
    doc_digests = materialize(
        contents.select("doc_id", n_bytes.alias("n_bytes"), "digest"), "digests"
    )

    # Fetch each uncached text from one representative document, so its duplicates do not all land in one task.
    doc_id_hash = F.xxhash64("doc_id")
    representatives = doc_digests.groupBy("digest").agg(
        F.min(doc_id_hash).alias("holder")
    )
    uncached = representatives.join(
        _read_cached_counts(spark, partition_path), "digest", "anti"
    )
    with staged(spark, uncached) as cache_misses:
        if not cache_misses.isEmpty():
            uncached_contents = contents.withColumn("holder", doc_id_hash).join(
                cache_misses, cache_misses.columns, "semi"
            )
            deduplicated = uncached_contents.dropDuplicates(
                cache_misses.columns
            ).select("digest", "content")
            deduplicated.mapInArrow(
                partial(_count_partition_tokens, vocabulary), _COUNTS_SCHEMA
            ).write.parquet(partition_path, "append")

    return join_salted(
        doc_digests, _read_cached_counts(spark, partition_path).distinct(), ["digest"]
    ).select("doc_id", "n_bytes", "n_tokens")
