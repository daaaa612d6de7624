"""Every batch query with reference SQL agrees with it on the sf0.01 and
odd tables."""

from __future__ import annotations

import os

import pytest

from heatwave.plans import lines, readings, reference_sql
from tests.oracle import assert_same, connect


def _plan(name):
    for module in (readings, lines):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


CASES = sorted(n for n in reference_sql.all_sql() if _plan(n) is not None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return connect(folder)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, folder, con, name):
    assert_same(_plan(name)(spark, folder), con, reference_sql.sql_for(name))


def test_every_sql_file_is_used():
    stems = {p.stem for p in reference_sql.SQL_DIR.glob("*.sql")} - {"lateness_classes"}
    assert stems <= set(reference_sql.all_sql())
