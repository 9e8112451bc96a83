"""Each report equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from snapmart.plans import reference_sql, reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

ORDERED = {"top_coins_by_market_cap", "volatility_ranking"}


@pytest.mark.parametrize("name", sorted(reference_sql.REPORT_SQL))
def test_report_matches_reference(spark, sf001, name):
    got = spark_rows(getattr(reports, name)(spark, sf001))
    want = duck_rows(duck(sf001), reference_sql.REPORT_SQL[name])
    assert_same_rows(got, want, rel=1e-9, ordered=name in ORDERED)


def test_approx_daily_coin_count_within_bound(spark, sf001):
    got = {r["date"]: (r["rows"], r["approx_coins"]) for r in reports.approx_daily_coin_count(spark, sf001).collect()}
    want = duck(sf001).execute(reference_sql.EXACT_DAILY_COIN_COUNT).fetchall()
    assert len(got) == len(want)
    for date, rows, coins in want:
        g_rows, g_coins = got[date]
        assert g_rows == rows
        assert abs(g_coins - coins) <= 0.05 * coins
