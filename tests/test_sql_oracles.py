"""Every query that has SQL stating its result matches that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from flagstone.plans import detection_jobs, growth_jobs, io_jobs, marketing_jobs, model_jobs, planning_jobs, profile_jobs
from flagstone.plans.sql import oracle_queries
from tests.compare import assert_same_rows

MODULES = [detection_jobs, growth_jobs, planning_jobs, model_jobs, profile_jobs, io_jobs, marketing_jobs]
SQL = oracle_queries()


def job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, SQL[name])
