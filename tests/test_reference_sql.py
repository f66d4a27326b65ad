"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from orbit_analytics.plans import jobs
from orbit_analytics.reference_sql import reference_sql
from orbit_analytics.streaming import jobs as stream_jobs

from .compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    cols, got = rows_of_spark(job(name)(spark, base))
    want = rows_of_duck(duck(base), SQL[name], cols)
    assert got == want, diff(got, want)
