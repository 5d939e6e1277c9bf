import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsecast.llm.jobs import SENTENCEPIECE_MODEL
from lapsecast.llm.vocabularies import load_vocabulary
from tests.llm import corpus
from tests.llm.corpus import assert_same_rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, sample_rows, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for df in stage_dfs:
        assert df.dtypes == spark.read.parquet(f"{sample_dir}/documents.parquet").dtypes
        assert df.filter("n_chars != length(text)").isEmpty()
    filtered, doc_deduped, span_deduped, decontaminated = (
        dict(sorted(df.select("doc_id", "text").collect())) for df in stage_dfs
    )

    quality_labels = dict(
        corpus.read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    )
    assert filtered.items() < set(sample_rows) and len(filtered) > 0.7 * len(
        sample_rows
    )
    assert all(quality_labels.get(doc_id) != 0 for doc_id in filtered)
    assert doc_deduped == {
        row[0]: filtered[row[0]]
        for row in corpus.brute_force_near_duplicates(list(filtered.items()), 5)
        if row[3]
    }
    assert list(map(corpus.words_of, span_deduped.values())) == corpus.without_repeats(
        list(doc_deduped.values()), 35
    )

    items = corpus.read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    hits_before, hits_after = (
        corpus.find_benchmark_hits(list(texts.values()), items, 10)
        for texts in (span_deduped, decontaminated)
    )
    assert (
        hits_after
        == [
            (n_words - len(positions), set(), [])
            for n_words, positions, _ in hits_before
        ]
        != hits_before
    )
    processor = load_vocabulary(SENTENCEPIECE_MODEL).processor()
    assert_same_rows(
        encoded_df.drop("n_tokens").collect(),
        [(doc_id, processor.encode(text)) for doc_id, text in decontaminated.items()],
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(corpus.edge_case_rows(), [6, 18, 19, 19, 19]), ([], [0] * 5)],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_cases_and_column_name_collisions(
    spark, sample_dir, rows, kept
):
    column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
    }
    conflicting_columns = dict.fromkeys(
        ("kept", "spans", "n_hit", "ids", "quality"), F.lit("extra")
    )
    docs_df = corpus.documents(spark, rows).withColumns(
        null_columns | conflicting_columns
    )
    stage_dfs = [
        stage(spark, docs_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs[:-1])
    assert [len(df.collect()) for df in stage_dfs] == kept
