"""Jobs that run each operator on a data directory and return results compact enough to compare between runs.

The directory contains the Parquet tables `documents` (`doc_id`, `text`, ...), `labels` (`doc_id`, `quality`, `toxic`),
`benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`, `html`). Tokenizer files come from `$TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.llm.capture_index import index_captures
from lapsecast.llm.decontamination import find_contamination
from lapsecast.llm.licenses import scan_licenses
from lapsecast.llm.minhash import SimilarityConfig
from lapsecast.llm.near_duplicates import find_near_duplicate_groups
from lapsecast.llm.pieces import encode_pieces
from lapsecast.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    filter_trusted_documents,
)
from lapsecast.llm.repeats import remove_repeated_passages
from lapsecast.llm.token_counts import count_tokens
from lapsecast.llm.token_files import read_token_files, write_token_files
from lapsecast.llm.vocabularies import load_vocabulary
from lapsecast.llm.warc import read_archives, resolve_revisits, write_archives
from lapsecast.llm.weak_labels import fit_quality_scorer, score_quality
from lapsecast.sources.scratch import resolve_work_dir

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 1
TOKEN_LIMIT = 512


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _array_digest(col_name: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(col_name).cast("array<string>")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def run_sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return encode_pieces(
        read_table(spark, data_dir),
        load_vocabulary(SENTENCEPIECE_MODEL),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_file_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's start offset, length and checksum."""
    output_dir = resolve_work_dir(spark, work_dir, "token-files")
    write_token_files(
        read_table(spark, data_dir), output_dir, load_vocabulary(WORD_TOKENIZER), EOS_ID
    )
    docs_df = read_token_files(spark, output_dir, packed=True)
    return docs_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_token_count(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 512-token context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir), load_vocabulary(BYTE_TOKENIZER), cache_dir
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule counts and filter result, using the trusted documents as the target corpus."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    trusted_df = filter_trusted_documents(
        docs_df, read_table(spark, data_dir, "labels")
    )
    return apply_quality_rules(docs_df, fit_log_ratios(docs_df, trusted_df)).drop(
        "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and contaminated word counts, plus a count and digest of matched benchmark items."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity over 4-word shingles, and flag each cluster's representative."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def run_warc_indexing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, index them, and return each page's record metadata and URL key."""
    output_dir = resolve_work_dir(spark, work_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures_df = resolve_revisits(
        index_captures(read_archives(spark, output_dir, payloads=False))
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures_df.select(*record_cols, "url_key")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir))


def run_quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier weakly supervised by heuristics."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    return score_quality(docs_df, fit_quality_scorer(docs_df)).drop("text")
