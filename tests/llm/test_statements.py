from pathlib import Path

import pytest

from lapsecast.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql

JOB_SQL_PAIRS = [
    (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
    (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION_SQL),
    (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
]


@pytest.mark.parametrize(
    ("job", "sql"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert_matches_sql(job(spark, smallest_sample_dir), sql, smallest_sample_dir)
