"""Every query that has expected-result SQL returns what that SQL returns.

Runs on the smallest sample and on the odd copy (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from emporia.plans import jobs, warehouse_jobs
from emporia.streaming import feeds
from tests.compare import assert_same, expected_sql

SQL = expected_sql()


def job(name):
    for module in (jobs, warehouse_jobs, feeds):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_query_matches_expected_sql(spark, sample_dir, odd_dir, name, which):
    source = sample_dir if which == "sample" else odd_dir
    assert_same(job(name)(spark, source), source, SQL[name])
