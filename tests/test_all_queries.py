"""Every query and job runs on the odd tables (nulls, repeats, repeated keys)."""

import pytest

from meterflow.__main__ import available

QUERIES = available()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_runs_on_odd_tables(spark, odd, name):
    df = QUERIES[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
