"""A worked example with answers computed by hand."""

from __future__ import annotations

import pytest

from snapmart.operators import insights, marts, staging
from snapmart.plans.star import Star
from tests.builders import golden_prices, golden_sentiment


@pytest.fixture(scope="module")
def star(spark):
    return Star(staging.stg_prices(golden_prices(spark)), staging.stg_sentiment(golden_sentiment(spark)))


def test_counts(star):
    assert star.prices.count() == 8
    assert star.dim_coin.count() == 4
    assert star.dim_timestamp.count() == 4


def test_top_coins_use_each_coins_own_latest_row(star):
    rows = insights.top_coins_by_market_cap(star.fact_price_snapshots, star.dim_coin).collect()
    assert [(r["name"], r["market_cap"]) for r in rows] == [
        ("alpha", 990.0), ("gamma", 900.0), ("beta", 720.0), ("delta", 90.0)
    ]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]


def test_price_trends(star):
    f, c, t = star.fact_price_snapshots, star.dim_coin, star.dim_timestamp
    rows = insights.price_trends(f, c, t).collect()
    assert len(rows) == 7 and "gamma" not in {r["name"] for r in rows}
    assert len(insights.price_trends(f, c, t, k=2).collect()) == 6


def test_sentiment_vs_price_and_summary(star):
    svp = insights.sentiment_vs_price(star.fact_sentiment, star.fact_price_snapshots, star.dim_timestamp)
    got = [(r[0], r[1], str(r[2]), r[3]) for r in svp.collect()]
    assert got == [(25, "Fear", "2024-01-06", 2.0), (60, "Greed", "2024-01-07", None)]
    s = insights.insight_summary(svp).first()
    assert (s["mean_sentiment"], s["modal_classification"], s["mean_price_change"], s["n_rows"]) == (42.5, "Fear", 2.0, 2)


def test_empty_sentiment_gives_no_rows(spark, star):
    empty = star.fact_sentiment.limit(0)
    svp = insights.sentiment_vs_price(empty, star.fact_price_snapshots, star.dim_timestamp)
    assert svp.count() == 0
    assert insights.insight_summary(svp).count() == 0


def test_dim_coin_rows_are_complete(star):
    for r in star.dim_coin.collect():
        assert r["is_current"] is True and str(r["expiry_date"]) == "2099-12-31 00:00:00"
    assert marts.fact_price_snapshots(star.prices).count() == 8
