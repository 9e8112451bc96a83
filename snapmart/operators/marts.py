"""The star schema: coin and time dimensions, price snapshot and sentiment facts.

Keys are computed from the rows (hashes and second keys), so facts never look
up their dimensions. Every "one row per key" rule is an aggregation of a
struct ordered by the tie-break columns, which Spark combines map-side before
the shuffle; a key held by many rows therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions import keys as K
from snapmart.functions.calendar import calendar_parts
from snapmart.operators.sequence import spread
from snapmart.schemas import MEASURES

# Tie-break order among raw price rows of one (coin_id, fetch_timestamp):
# last_updated, then the remaining raw staging columns in table order.
PRICE_ROW_ORDER = ["last_updated", "source", "symbol", "name", *MEASURES]


def _latest_struct(cols: list[str]) -> Column:
    """Greatest struct of the columns in order; struct comparison puts NULL lowest."""
    return F.max(F.struct(*[F.col(c) for c in cols]))


def snapshot_rows(prices: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One cleaned price row per (coin_id, fetch_timestamp), the rows the price fact keeps.

    ``prices`` is the cleaned staging view. Rows with NULL coin_id enter no model.
    Columns: coin_id, fetch_timestamp and the kept row's attributes and measures.
    Choosing a row sorts all of a task's rows; ``expected_rows``, about how many
    ``prices`` has, sets the number of tasks.
    """
    return (
        spread(prices.where(F.col("coin_id").isNotNull()), ["coin_id", "fetch_timestamp"], expected_rows)
        .groupBy("coin_id", "fetch_timestamp")
        .agg(_latest_struct(PRICE_ROW_ORDER).alias("r"))
        .select("coin_id", "fetch_timestamp", "r.*")
    )


def price_fact_columns(rows: DataFrame, *keep: str) -> DataFrame:
    """Fact projection of price rows: hashed keys, second key, measures, data_source, with the columns ``keep`` beside them."""
    return rows.select(
        K.snapshot_id("coin_id", "fetch_timestamp").alias("snapshot_id"),
        K.coin_key("coin_id").alias("coin_key"),
        K.timestamp_key("fetch_timestamp").alias("timestamp_key"),
        *[F.col(m) for m in MEASURES],
        F.col("source").alias("data_source"),
        *keep,
    )


def fact_price_snapshots(prices: DataFrame) -> DataFrame:
    """Price snapshot fact: one row per coin and fetch instant."""
    return price_fact_columns(snapshot_rows(prices))


def sentiment_fact_columns(rows: DataFrame, *keep: str) -> DataFrame:
    """Fact projection of sentiment rows, with the columns ``keep`` beside it."""
    return rows.select(
        K.sentiment_id("timestamp").alias("sentiment_id"),
        K.timestamp_key("fetch_timestamp").alias("timestamp_key"),
        F.col("value").alias("sentiment_value"),
        F.col("value_classification").alias("sentiment_classification"),
        F.col("source").alias("data_source"),
        *keep,
    )


def sentiment_rows(sentiment: DataFrame) -> DataFrame:
    """One cleaned sentiment row per reading: the one from its latest fetch.

    Ties on fetch time go to the greatest value, label and source, NULL lowest.
    """
    return (
        sentiment.groupBy(K.sentiment_id("timestamp").alias("sentiment_id"))
        .agg(
            F.max(
                F.struct("fetch_timestamp", "value", "value_classification", "source", "timestamp")
            ).alias("r")
        )
        .select("r.*")
    )


def fact_sentiment(sentiment: DataFrame) -> DataFrame:
    """Sentiment fact: one row per reading, keyed by its own time, placed by its latest fetch."""
    return sentiment_fact_columns(sentiment_rows(sentiment))


def dim_coin(prices: DataFrame, as_of=None) -> DataFrame:
    """One row per coin with the symbol and name of its latest row.

    Latest: greatest fetch_timestamp, then last_updated, then the remaining raw
    columns. ``as_of`` (the build time) defaults to the newest fetch in the input,
    which keeps rebuilds deterministic.
    """
    rows = prices.where(F.col("coin_id").isNotNull())
    if as_of is None:
        as_of_col = rows.agg(F.max("fetch_timestamp")).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return (
        rows.groupBy("coin_id")
        .agg(_latest_struct(["fetch_timestamp", *PRICE_ROW_ORDER]).alias("r"))
        .select(
            K.coin_key("coin_id").alias("coin_key"),
            "coin_id",
            F.col("r.symbol").alias("symbol"),
            F.col("r.name").alias("name"),
            as_of_col.alias("effective_date"),
            K.open_end().alias("expiry_date"),
            F.lit(True).alias("is_current"),
        )
    )


def fetch_instants(*frames: DataFrame, ts_col: str = "fetch_timestamp") -> DataFrame:
    """Union of the fetch instants of several feeds (duplicates kept; callers aggregate)."""
    out = None
    for f in frames:
        part = f.select(F.col(ts_col).alias("timestamp"))
        out = part if out is None else out.unionByName(part)
    return out


def dim_timestamp_from_instants(instants: DataFrame) -> DataFrame:
    """One row per fetch second, timestamp being the earliest instant in it."""
    return (
        instants.where(F.col("timestamp").isNotNull())
        .groupBy(K.timestamp_key("timestamp").alias("timestamp_key"))
        .agg(F.min("timestamp").alias("timestamp"))
        .select("timestamp_key", "timestamp", *calendar_parts("timestamp"))
    )


def dim_timestamp(prices: DataFrame, sentiment: DataFrame | None = None) -> DataFrame:
    """Time dimension over the cleaned price and sentiment fetch instants.

    Not a dense calendar: seconds without fetches are absent. Aggregating the
    union once (with map-side combine) replaces a distinct per feed.
    """
    frames = [prices] + ([sentiment] if sentiment is not None else [])
    return dim_timestamp_from_instants(fetch_instants(*frames))


def price_fact_projection(prices: DataFrame) -> DataFrame:
    """Every cleaned price row as a fact row (NULL coin_id and repeats kept), for quality checks."""
    return price_fact_columns(prices)


def sentiment_fact_projection(sentiment: DataFrame) -> DataFrame:
    """Every cleaned sentiment row as a fact row (repeats kept), for quality checks."""
    return sentiment_fact_columns(sentiment)


def snapshot_star_join(fact: DataFrame, coins: DataFrame, times: DataFrame) -> DataFrame:
    """Each price fact row with its coin and time attributes (no filter on is_current)."""
    coin_cols = coins.select("coin_key", "coin_id", "symbol", "name")
    time_cols = times.select(
        "timestamp_key", "timestamp", "date", "hour", "day_of_week", "week_of_year", "month", "year"
    )
    return fact.join(coin_cols, "coin_key").join(time_cols, "timestamp_key").select(
        *fact.columns, "coin_id", "symbol", "name",
        "timestamp", "date", "hour", "day_of_week", "week_of_year", "month", "year",
    )


def enforce_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail the job that writes ``df`` as soon as a required column holds NULL.

    The check rides inside the write's own projection, so no extra pass is made.
    """
    cols = []
    for c in df.columns:
        if c in required:
            cols.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}")))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            cols.append(F.col(c))
    return df.select(*cols)
