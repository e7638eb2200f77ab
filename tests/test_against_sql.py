"""Compare each job that has a reference SQL file against DuckDB on the sample, dirty and empty datasets."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import guarded_lake
from guarded_lake.plans.expected import load_expected_sql, find_sql_files
from tests.support import to_multiset, run_sql

SQL_FILES = find_sql_files()


def find_job_for_sql(sql_file: Path):
    """Find the job function named after the SQL file among the modules in the same directory."""
    package = ".".join(
        sql_file.parent.relative_to(
            Path(guarded_lake.__file__).resolve().parent.parent
        ).parts
    )
    modules = [
        importlib.import_module(f"{package}.{path.stem}")
        for path in sql_file.parent.glob("[a-z]*.py")
    ]
    return next(
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    )


JOBS = {name: find_job_for_sql(path) for name, path in SQL_FILES.items()}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because each leaves most cores idle on small inputs."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    jobs = {name: JOBS[name] for name in selected_names}
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for name, job in jobs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(results, data_dir, data_dirs, name):
    actual = results[name].result()
    expected = run_sql(data_dir, load_expected_sql(SQL_FILES[name]))
    assert (
        expected.num_rows or data_dir == data_dirs["empty"]
    ), "the tables give this job nothing to find"
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
