"""Diagnostics of staging data: repeated loads, renames, clock skew, second collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions import keys as K
from snapmart.operators.marts import fetch_instants
from snapmart.operators.sequence import asof_latest


def staging_duplicates(raw: DataFrame) -> DataFrame:
    """Price fetches whose rows were appended more than once or repeat a coin with other values.

    Rows are first grouped on all columns (NULL equal to NULL), which collapses
    repeated appends map-side before any per-fetch work.
    """
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    per_fetch = distinct_rows.groupBy("fetch_timestamp").agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows")
    )
    conflicts = (
        distinct_rows.where(F.col("coin_id").isNotNull())
        .groupBy("fetch_timestamp", "coin_id")
        .agg(F.count("*").alias("_variants"))
        .where(F.col("_variants") > 1)
        .groupBy("fetch_timestamp")
        .agg(F.count("*").alias("conflicting_coins"))
    )
    return (
        per_fetch.join(conflicts, "fetch_timestamp", "left")
        .select(
            "fetch_timestamp",
            F.col("rows").cast("long").alias("rows"),
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"),
            F.coalesce("conflicting_coins", F.lit(0)).cast("long").alias("conflicting_coins"),
        )
        .where((F.col("extra_copies") > 0) | (F.col("conflicting_coins") > 0))
    )


def coin_attribute_variants(prices: DataFrame) -> DataFrame:
    """Every distinct (symbol, name) a coin has carried, when, and how many variants it has."""
    rows = prices.where(F.col("coin_id").isNotNull())
    variants = rows.groupBy("coin_id", "symbol", "name").agg(
        F.min("fetch_timestamp").alias("first_seen"),
        F.max("fetch_timestamp").alias("last_seen"),
        F.count("*").alias("rows"),
    )
    counts = variants.groupBy("coin_id").agg(F.count("*").alias("n_variants"))
    return variants.join(counts, "coin_id").select(
        "coin_id", "symbol", "name", "first_seen", "last_seen", "rows", "n_variants"
    )


def second_collisions(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Seconds holding several distinct fetch instants (of either feed)."""
    instants = fetch_instants(prices, sentiment).where(F.col("timestamp").isNotNull())
    distinct = instants.select(K.timestamp_key("timestamp").alias("timestamp_key"), "timestamp").distinct()
    return (
        distinct.groupBy("timestamp_key")
        .agg(
            F.count("*").alias("instants"),
            F.min("timestamp").alias("first_instant"),
            F.max("timestamp").alias("last_instant"),
        )
        .where(F.col("instants") >= 2)
    )


def sentiment_readings(sentiment: DataFrame) -> DataFrame:
    """One row per reading: how often and when it was fetched, and its latest value."""
    return sentiment.groupBy("timestamp").agg(
        F.count("*").alias("fetches"),
        F.min("fetch_timestamp").alias("first_fetch"),
        F.max("fetch_timestamp").alias("last_fetch"),
        F.max(F.struct("fetch_timestamp", "value", "value_classification")).alias("_latest"),
        F.countDistinct("value").alias("n_values"),
    ).select(
        "timestamp", "fetches", "first_fetch", "last_fetch",
        F.col("_latest.value").alias("value"),
        F.col("_latest.value_classification").alias("value_classification"),
        "n_values",
    )


def feed_clock_skew(sentiment_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Each sentiment fetch's distance from the latest price fetch at or before it.

    ``prices`` are cleaned price rows. A join on the exact second (the same-second
    flag) misses whenever the two feeds read their clocks in different seconds.
    """
    sent = sentiment_raw.select(F.col("fetch_timestamp").alias("sentiment_fetch")).distinct()
    price_fetches = prices.select(F.col("fetch_timestamp").alias("price_fetch")).distinct()
    matched = asof_latest(sent, price_fetches, "sentiment_fetch", "price_fetch", match="m")
    seconds = price_fetches.groupBy(K.timestamp_key("price_fetch").alias("_key")).agg(F.max(F.lit(True)).alias("_hit"))
    return (
        matched.select("sentiment_fetch", F.col("m.price_fetch").alias("price_fetch"))
        .withColumn("_key", K.timestamp_key("sentiment_fetch"))
        .join(seconds, "_key", "left")
        .select(
            "sentiment_fetch",
            "price_fetch",
            ((F.unix_micros("sentiment_fetch") - F.unix_micros("price_fetch")) / F.lit(1_000_000.0)).alias("gap_s"),
            F.coalesce("_hit", F.lit(False)).alias("same_second"),
        )
    )
