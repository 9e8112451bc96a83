"""Reports over a staging root: each takes (spark, root) and returns a lazy DataFrame.

``root`` holds the raw staging tables (``stg_prices_raw.parquet`` and
``stg_sentiment_raw.parquet``). The star is modelled on the fly from them; the
jobs in :mod:`snapmart.plans.jobs` persist it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart import session
from snapmart.operators import daily_forecast, diagnostics, history, insights, marts, metrics, quality, staging
from snapmart.plans.star import Star
from snapmart.sources import tables


def _star(spark: SparkSession, root: str, as_of=None) -> Star:
    session.configure(spark)
    return Star.from_staging(spark, root, as_of)


# Cleaned staging views and star models.

def stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).prices


def stg_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).sentiment


def dim_coin(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _star(spark, root, as_of).dim_coin


def dim_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_timestamp


def fact_price_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_price_snapshots


def fact_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_sentiment


def dim_coin_scd2(spark: SparkSession, root: str) -> DataFrame:
    return history.dim_coin_scd2(_star(spark, root).snapshot_rows)


def snapshot_star_join(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return marts.snapshot_star_join(s.fact_price_snapshots, s.dim_coin, s.dim_timestamp)


# Default of a mark that may itself be NULL.
NEWEST_BEFORE = object()


def high_water_filter(spark: SparkSession, root: str, mark=NEWEST_BEFORE, mark_before: str = "2024-01-20 00:00:00") -> DataFrame:
    """Cleaned price rows past a mark; by default the newest fetch before ``mark_before``. None keeps all rows."""
    s = _star(spark, root)
    if mark is NEWEST_BEFORE:
        from pyspark.sql import functions as F

        mark = (
            s.prices.where(F.col("fetch_timestamp") < F.lit(mark_before).cast("timestamp"))
            .agg(F.max("fetch_timestamp"))
            .scalar()
        )
    return staging.high_water_filter(s.prices, mark)


# The analytic report.

def latest_per_coin(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return insights.latest_per_coin(s.fact_price_snapshots, s.dim_timestamp)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return insights.latest_snapshot(_star(spark, root).fact_price_snapshots)


def top_coins_by_market_cap(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = _star(spark, root)
    return insights.top_coins_by_market_cap(s.fact_price_snapshots, s.dim_coin, k)


def price_trends(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = _star(spark, root)
    return insights.price_trends(s.fact_price_snapshots, s.dim_coin, s.dim_timestamp, k)


def series_by_coin(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    s = _star(spark, root)
    return insights.series_by_coin(s.fact_price_snapshots, s.dim_coin, s.dim_timestamp, start, end)


def sentiment_vs_price(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return insights.sentiment_vs_price(s.fact_sentiment, s.fact_price_snapshots, s.dim_timestamp)


def insight_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_summary(sentiment_vs_price(spark, root))


def insight_report_display(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_report_display(top_coins_by_market_cap(spark, root), insight_summary(spark, root))


# Market and feed metrics.

def market_dominance(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return metrics.market_dominance(s.fact_price_snapshots, s.dim_coin)


def volatility_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = _star(spark, root)
    return metrics.volatility_ranking(s.fact_price_snapshots, s.dim_coin, k)


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    return metrics.hourly_patterns(_star(spark, root).fact_price_snapshots)


def feed_health_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.feed_health_daily(_star(spark, root).prices)


def approx_daily_coin_count(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_daily_coin_count(_star(spark, root).prices)


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_change_quantiles(_star(spark, root).snapshot_rows)


def sentiment_asof_price(spark: SparkSession, root: str, tolerance="1 hour") -> DataFrame:
    s = _star(spark, root)
    return metrics.sentiment_asof_price(s.fact_sentiment, s.snapshot_rows, s.dim_timestamp, tolerance)


def sentiment_price_corr(spark: SparkSession, root: str, tolerance="1 hour") -> DataFrame:
    return metrics.sentiment_price_corr(sentiment_asof_price(spark, root, tolerance))


# Per-coin history.

def coin_return_series(spark: SparkSession, root: str) -> DataFrame:
    return history.coin_returns(_star(spark, root).snapshot_rows)


def rank_stability(spark: SparkSession, root: str) -> DataFrame:
    return history.rank_stability(_star(spark, root).snapshot_rows)


def movement_alerts(spark: SparkSession, root: str, pct: float = 10.0) -> DataFrame:
    return history.movement_alerts(_star(spark, root).snapshot_rows, pct)


def price_spike_anomalies(spark: SparkSession, root: str, n: int = 24, z: float = 3.0) -> DataFrame:
    return history.price_spike_anomalies(_star(spark, root).snapshot_rows, n, z)


def multi_window_compare(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return history.multi_window_compare(star.snapshot_rows, expected_rows=star.expected_rows)


# Quality checks on the star as modelled.

def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_star(spark, root).quality_models())


def null_check_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_check_rows(_star(spark, root).quality_models())


def duplicate_key_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_values(_star(spark, root).quality_models())


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_fact_rows(_star(spark, root).quality_models())


def score_range_check(spark: SparkSession, root: str) -> DataFrame:
    return staging.score_range_check(_star(spark, root).sentiment)


# Staging diagnostics.

def staging_duplicates(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return diagnostics.staging_duplicates(tables.raw_prices(spark, root))


def feed_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return diagnostics.feed_clock_skew(tables.raw_sentiment(spark, root), tables.clean_prices(spark, root))


def coin_attribute_variants(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.coin_attribute_variants(_star(spark, root).prices)


def second_collisions(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return diagnostics.second_collisions(s.prices, s.sentiment)


def sentiment_readings(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.sentiment_readings(_star(spark, root).sentiment)


# Learning.

def price_move_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample accuracy of a next-move direction model (see operators.forecast)."""
    from snapmart.operators import forecast

    s = _star(spark, root)
    return forecast.price_move_forecast(s.snapshot_rows, s.sentiment)


def next_day_forecast(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return daily_forecast.next_day_forecast(_star(spark, root).snapshot_rows, days)
