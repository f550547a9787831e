"""Every query that has reference SQL returns the same rows as that SQL, on the small tables and
on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from deskroute.plans import jobs, oracles
from tests.helpers import assert_same_rows, duck

NAMES = sorted(oracles.all_sql())


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, small_con, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_con, oracles.all_sql()[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, odd_con, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_con, oracles.all_sql()[name])
