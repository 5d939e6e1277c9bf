"""Pipeline from raw documents to training tokens: filter, deduplicate (two passes), decontaminate and tokenize.

Each stage takes a session, the output of the previous stage, and the data directory. All but the last
return the `documents` columns and drop any others. Handling of null, empty and duplicate rows is
documented by the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.llm.decontamination import remove_contamination
from lapsecast.llm.jobs import SENTENCEPIECE_MODEL, read_table
from lapsecast.llm.near_duplicates import drop_near_duplicates
from lapsecast.llm.pieces import encode_pieces
from lapsecast.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    filter_trusted_documents,
)
from lapsecast.llm.repeats import remove_repeated_passages
from lapsecast.llm.vocabularies import load_vocabulary
from lapsecast.sources.scratch import resolve_work_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_char_counts(docs: DataFrame, is_modified: Column) -> DataFrame:
    length = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    trusted_docs = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(docs, fit_log_ratios(docs, trusted_docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on 5-word shingles). Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words. All rows are kept, and null text stays null."""
    return _recompute_char_counts(
        remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)), F.col("n_removed") > 0
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that matches the benchmark. All rows are kept, and null text stays null."""
    return _recompute_char_counts(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark")),
        F.col("n_hit") > 0,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `ids` and `n_tokens`. Null or empty text yields no tokens."""
    return encode_pieces(docs, load_vocabulary(SENTENCEPIECE_MODEL)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each output as a new Parquet table in `work_dir`."""
    output_dir = resolve_work_dir(spark, work_dir, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
