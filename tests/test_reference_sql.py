"""Every job that has reference SQL must return exactly what the SQL returns."""

import pytest

from candlewick.plans import reference_sql, reference_sql_names
from candlewick.plans.catalog import JOBS, KEYS
from tests.compare import assert_frames_match


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(name, spark, duck, sf_dir):
    expected = duck.execute(reference_sql(name)).df()
    actual = JOBS[name](spark, sf_dir).toPandas()
    assert_frames_match(actual, expected, KEYS[name])
