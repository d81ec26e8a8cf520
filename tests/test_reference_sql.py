"""Each job with reference SQL returns the same rows as that SQL run in DuckDB.

The jobs run over the sf0.01 tables and over the small copy whose rows carry
extra nulls, repeated rows and repeated keys.
"""

import os

import pytest

from convene.plans.sql import available
from tests.oracle import check_job


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    check_job(spark, name, sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    check_job(spark, name, odd)
