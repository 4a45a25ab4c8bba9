"""Test that every query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from starsift.plans.catalog import catalog
from tests.helpers import assert_matches_sql

CASES = [
    pytest.param(q.sql, id=name, marks=pytest.mark.query(name))
    for name, q in catalog().items()
    if q.sql
]


@pytest.mark.parametrize("sql", CASES)
def test_query_matches_reference_sql(data_dir, result, sql):
    assert_matches_sql(result, data_dir, sql)
