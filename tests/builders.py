"""Small raw staging tables built in tests (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from snapmart import schemas as S

PRICE_FIELDS = [f.name for f in S.STG_PRICES_RAW.fields]
SENT_FIELDS = [f.name for f in S.STG_SENTIMENT_RAW.fields]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def price_row(fetch: str, coin: str | None, price=None, cap=None, pct=None, **extra) -> tuple:
    row = {f: None for f in PRICE_FIELDS}
    row.update(fetch_timestamp=ts(fetch), coin_id=coin, symbol=coin, name=coin, current_price=price,
               market_cap=cap, price_change_percentage_24h=pct, source="test")
    row.update(extra)
    for k in ("current_price", "market_cap", "price_change_percentage_24h", "total_volume"):
        if row[k] is not None:
            row[k] = float(row[k])
    if isinstance(row.get("last_updated"), str):
        row["last_updated"] = ts(row["last_updated"])
    return tuple(row[f] for f in PRICE_FIELDS)


def sent_row(fetch: str, value, label, reading: str, **extra) -> tuple:
    row = {f: None for f in SENT_FIELDS}
    row.update(fetch_timestamp=ts(fetch), value=value, value_classification=label, timestamp=ts(reading), source="test")
    row.update(extra)
    return tuple(row[f] for f in SENT_FIELDS)


def prices_df(spark, rows):
    return spark.createDataFrame(rows, S.STG_PRICES_RAW)


def sentiment_df(spark, rows):
    return spark.createDataFrame(rows, S.STG_SENTIMENT_RAW)


def golden_prices(spark):
    """Nine price rows over three fetches; gamma's 11:00 price is missing."""
    rows = [
        price_row("2024-01-06 10:00:00", "alpha", 100, 1000, 2),
        price_row("2024-01-06 10:00:00", "beta", 50, 600, -1),
        price_row("2024-01-06 10:00:00", "gamma", 10, 900, 5),
        price_row("2024-01-06 11:00:00", "alpha", 110, 1100, 4),
        price_row("2024-01-06 11:00:00", "beta", 40, 480, -3),
        price_row("2024-01-06 11:00:00", "gamma", None, 950, None),
        price_row("2024-01-07 10:00:00", "alpha", 99, 990, -2),
        price_row("2024-01-07 10:00:00", "beta", 60, 720, None),
        price_row("2024-01-07 10:00:00", "delta", 1, 90, 8),
    ]
    return prices_df(spark, rows)


def golden_sentiment(spark):
    rows = [
        sent_row("2024-01-06 10:00:00", 25, "Fear", "2024-01-06 00:00:00"),
        sent_row("2024-01-07 10:00:03", 60, "Greed", "2024-01-07 00:00:00"),
    ]
    return sentiment_df(spark, rows)


def write_root(spark, root: str, prices, sentiment) -> str:
    """Write raw staging tables as ``<root>/<name>.parquet`` folders."""
    prices.write.mode("overwrite").parquet(f"{root}/stg_prices_raw.parquet")
    sentiment.write.mode("overwrite").parquet(f"{root}/stg_sentiment_raw.parquet")
    return root
