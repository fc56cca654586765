"""Every job with reference SQL agrees with DuckDB on the smallest and the dirty tables."""

import os

import pytest

from labsift.operators.reference_sql import BY_JOB
from labsift.plans import catalog
from labsift.testing import compare

JOBS = sorted(BY_JOB)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    ok, msg = compare(getattr(catalog, name)(spark, path), path, BY_JOB[name])
    assert ok, msg
