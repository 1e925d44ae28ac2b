"""Every job that has reference SQL beside it matches DuckDB on the same files."""

import pytest

from tests.oracle import assert_same, reference_pairs

PAIRS = reference_pairs()


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)
