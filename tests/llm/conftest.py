import pytest

from tests.llm.corpus import read_parquet_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return read_parquet_rows(sample_dir, "documents", "doc_id", "text")
