"""Cleaned staging views over the raw staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.schemas import STG_PRICES_COLUMNS, STG_SENTIMENT_COLUMNS


def stg_prices(raw: DataFrame) -> DataFrame:
    """Raw price rows that carry a price, in the cleaned column order.

    Repeats stay, zero and negative prices stay; values are unchanged. The NULL
    filter is pushed into the Parquet scan.
    """
    return raw.where(F.col("current_price").isNotNull()).select(*STG_PRICES_COLUMNS)


def stg_sentiment(raw: DataFrame) -> DataFrame:
    """Raw sentiment rows that carry a score, without time_until_update."""
    return raw.where(F.col("value").isNotNull()).select(*STG_SENTIMENT_COLUMNS)


def high_water_filter(prices: DataFrame, mark, ts_col: str = "fetch_timestamp") -> DataFrame:
    """Rows strictly newer than a committed mark (full microsecond precision).

    ``mark`` is a timestamp, a one-value Column (for example a scalar subquery),
    or None, which keeps every row.
    """
    if mark is None:
        return prices
    m = mark if not isinstance(mark, (str,)) else F.lit(mark).cast("timestamp")
    if not hasattr(m, "alias"):
        m = F.lit(m)
    # A bare comparison reaches the scan as a pushed filter.
    return prices.where(F.col(ts_col) > F.coalesce(m.cast("timestamp"), F.lit("0001-01-01 00:00:00").cast("timestamp")))


def score_range_check(sentiment: DataFrame, low: int = 0, high: int = 100) -> DataFrame:
    """Cleaned sentiment rows whose score lies outside [low, high]."""
    return sentiment.where((F.col("value") < low) | (F.col("value") > high))
