"""Every job that has reference SQL returns exactly what that SQL states, on the small
tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from oracle import assert_same

from stationcounts.plans import jobs
from stationcounts.plans.reference import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_small_tables(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001, allow_empty=True)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), reference_sql(name), odd, allow_empty=True)
