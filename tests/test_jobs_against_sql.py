"""Tests that each job with a reference SQL query returns the same schema and rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rowlog.cli import discover_jobs
from tests.helpers import bag, run_sql


def jobs_with_sql():
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if find_spec(module) and (
            statement := getattr(import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    result = job(spark, data_dir)
    assert result.dtypes == expected_dtypes
    assert bag(result) == expected_rows
