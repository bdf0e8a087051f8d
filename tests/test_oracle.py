"""Each job with an exact SQL statement returns the same rows as DuckDB."""

import pytest

from tests.oracle import compare
from tickertone.plans.catalog import ORACLE_SQL, jobs


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf001, name):
    df = jobs()[name](spark, sf001)
    ok, message = compare(df, sf001, ORACLE_SQL[name])
    assert ok, message
