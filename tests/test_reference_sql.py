"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

import pytest

from conftest import data_dir
from masterbridge.plans import build_jobs, check_jobs, feed_jobs, guaranteed, history, instruments, versions
from masterbridge.plans.reference_sql import available, statement
from masterbridge.streaming import feed_stream
from oracle import assert_same

MODULES = [build_jobs, check_jobs, feed_jobs, guaranteed, history, instruments, versions, feed_stream]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [n for n in available() if job(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    sf = f"{data_dir()}/{folder}"
    assert_same(job(name)(spark, sf), sf, statement(name))
