"""Each job with a reference SQL statement returns what DuckDB computes from the tables."""

import pytest

from telemflow.plans import queries as Q
from telemflow.plans import streams as S
from telemflow.plans.oracle import reference_sql

from compare import diff, duck

LIBRARY_QUERIES = {n: getattr(Q, n, None) or getattr(S, n, None) for n in reference_sql()}
CHECKED = sorted(n for n, fn in LIBRARY_QUERIES.items() if fn is not None)


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf01, con, name):
    assert diff(LIBRARY_QUERIES[name](spark, sf01), con, reference_sql()[name]) is None
