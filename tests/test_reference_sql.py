"""Every job with reference SQL returns the same rows as DuckDB on that SQL."""

import os

import pytest

from lobspark.plans import jobs
from lobspark.plans.reference_sql import all_statements
from tests.compare import assert_same, duck, duck_rows, spark_rows

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def cons():
    base = os.environ["TEST_DATA_DIR"]
    return {s: duck(os.path.join(base, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(all_statements()))
def test_job_matches_reference_sql(spark, cons, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    exp = duck_rows(cons[scale], all_statements()[name], cols)
    got = spark_rows(df, cols)
    assert_same(got, exp, cols)
