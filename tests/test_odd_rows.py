"""Every job runs on the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.test_plans import _jobs


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_runs_on_odd_rows(spark, data_root, name, fn):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    assert fn(spark, odd).count() >= 0
