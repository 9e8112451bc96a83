"""Table schemas of the warehouse, declared once and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve provider measures carried from staging into the price fact, in table order.
MEASURES = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
]

LONG_MEASURES = {"market_cap_rank"}
DOUBLE_MEASURES = [m for m in MEASURES if m not in LONG_MEASURES]


def _measure_fields() -> list[T.StructField]:
    return [
        T.StructField(m, T.LongType() if m in LONG_MEASURES else T.DoubleType(), True)
        for m in MEASURES
    ]


STG_PRICES_RAW = T.StructType(
    [
        T.StructField("fetch_timestamp", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        *_measure_fields(),
        T.StructField("last_updated", T.TimestampType(), True),
    ]
)

STG_SENTIMENT_RAW = T.StructType(
    [
        T.StructField("fetch_timestamp", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
        T.StructField("value_classification", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("time_until_update", T.LongType(), True),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("http_status", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

DIM_COIN = T.StructType(
    [
        T.StructField("coin_key", T.StringType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("effective_date", T.TimestampType(), True),
        T.StructField("expiry_date", T.TimestampType(), True),
        T.StructField("is_current", T.BooleanType(), True),
    ]
)

DIM_TIMESTAMP = T.StructType(
    [
        T.StructField("timestamp_key", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("hour", T.LongType(), True),
        T.StructField("day_of_week", T.LongType(), True),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("week_of_year", T.LongType(), True),
        T.StructField("month", T.LongType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("quarter", T.LongType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

FACT_PRICE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType(), False),
        T.StructField("coin_key", T.StringType(), False),
        T.StructField("timestamp_key", T.StringType(), False),
        *_measure_fields(),
        T.StructField("data_source", T.StringType(), True),
    ]
)

FACT_SENTIMENT = T.StructType(
    [
        T.StructField("sentiment_id", T.StringType(), False),
        T.StructField("timestamp_key", T.StringType(), False),
        T.StructField("sentiment_value", T.LongType(), True),
        T.StructField("sentiment_classification", T.StringType(), True),
        T.StructField("data_source", T.StringType(), True),
    ]
)

STAR_TABLES = {
    "dim_coin": DIM_COIN,
    "dim_timestamp": DIM_TIMESTAMP,
    "fact_price_snapshots": FACT_PRICE_SNAPSHOTS,
    "fact_sentiment": FACT_SENTIMENT,
}

# Column order of the cleaned staging views.
STG_PRICES_COLUMNS = ["coin_id", "symbol", "name", *MEASURES, "last_updated", "fetch_timestamp", "source"]
STG_SENTIMENT_COLUMNS = ["value", "value_classification", "timestamp", "fetch_timestamp", "source"]


def required_columns(schema: T.StructType) -> list[str]:
    """Columns declared NOT NULL; Parquet does not enforce them, so writes are gated on them."""
    return [f.name for f in schema.fields if not f.nullable]


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, with NOT NULL on required columns."""
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL"))
    return ", ".join(parts)
