"""Check every job that has an exact result against its reference SQL query."""

import inspect
from datetime import datetime

import pytest

from tests.support import assert_same_table, sorted_rows, run_sql, write_tables
from trackmill.catalog import JOBS, load_job_sql

parametrize_exact_jobs = pytest.mark.parametrize(
    "job",
    [pytest.param(job, id=name) for name, job in JOBS.items() if load_job_sql(job)],
)


@parametrize_exact_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    expected = run_sql(sample_dir, load_job_sql(job))
    assert expected.num_rows > 0
    assert_same_table(job(spark, sample_dir), expected)


@parametrize_exact_jobs
def test_matches_sql_on_messy_tables_with_large_scale_plans(
    spark, messy_dir, at_scale, job
):
    expected = run_sql(messy_dir, load_job_sql(job))
    assert expected.num_rows > 0
    assert_same_table(job(spark, messy_dir), expected)


@parametrize_exact_jobs
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, load_job_sql(job)))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "since" in inspect.signature(job).parameters
    ],
)
def test_matches_sql_after_incremental_merge_then_backfill(
    spark, messy_dir, tmp_path, name
):
    job, work_dir = JOBS[name], str(tmp_path / "work")
    for uninitialized_dir in (None, work_dir):
        with pytest.raises(ValueError, match="needs the work folder"):
            job(spark, messy_dir, uninitialized_dir, since=datetime(2024, 9, 26))
    job(spark, write_tables(tmp_path / "empty"), work_dir)
    expected = run_sql(messy_dir, load_job_sql(job))
    assert sorted_rows(
        job(spark, messy_dir, work_dir, since=datetime(2024, 9, 26))
    ) != sorted_rows(expected)
    assert_same_table(job(spark, messy_dir, work_dir), expected)
