"""Every job with a reference SQL statement returns the same rows as it."""

import pytest

from shelfcast.plans import jobs
from shelfcast.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows, duckdb_result

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tiny_root, name):
    df = getattr(jobs, name)(spark, tiny_root)
    assert_same_rows(df.collect(), df.columns, duckdb_result(tiny_root, REFERENCE_SQL[name]))


# Tables with NULLs, repeated rows and repeated keys.
ODD = NAMES


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_same_rows(df.collect(), df.columns, duckdb_result(odd_root, REFERENCE_SQL[name]))
