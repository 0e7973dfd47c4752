"""Pricing jobs against independent DuckDB statements of them."""

import pytest

from seatflow.operators import pricing as P
from seatflow.plans import jobs
from tests.support import assert_same

CASES = [
    ("invalid_quote_requests", P.INVALID_QUOTE_REQUESTS_SQL),
    ("quote_fares", P.QUOTE_FARES_SQL),
    ("record_quotes", P.RECORD_QUOTES_SQL),
    ("suggest_fares", P.SUGGEST_FARES_SQL),
    ("reprice_latest_snapshots", P.REPRICE_LATEST_SNAPSHOTS_SQL),
    ("formula_comparison", P.FORMULA_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_pricing_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), sql, sf_dir)
