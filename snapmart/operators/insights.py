"""The analytic report over the star: top coins, leaders' history, sentiment against price.

Inputs are star DataFrames (facts and dimensions), however they were produced:
freshly modelled from staging, or read back from stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.display import billions, rounded_text



def market_cap_order() -> list:
    """Market cap descending with NULLs last, ties by coin_key."""
    return [F.desc_nulls_last("market_cap"), F.asc("coin_key")]


def latest_fact_per_coin(fact: DataFrame) -> DataFrame:
    """Each coin's fact row with the greatest timestamp_key, ties to the smallest snapshot_id.

    Filtering on ``row_number() == 1`` lets Spark insert a partial per-coin limit
    before the shuffle (WindowGroupLimit), so each task ships at most one row
    per coin, however many snapshots a coin has.
    """
    w = Window.partitionBy("coin_key").orderBy(F.desc("timestamp_key"), F.asc("snapshot_id"))
    return fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_coin(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Each coin's newest snapshot, however old, with its time from the time dimension."""
    latest = latest_fact_per_coin(fact)
    return latest.join(times.select("timestamp_key", "timestamp"), "timestamp_key", "left").select(
        "coin_key", "snapshot_id", "timestamp", "current_price", "market_cap", "price_change_percentage_24h"
    )


def latest_snapshot(fact: DataFrame) -> DataFrame:
    """Every fact row in the greatest timestamp_key (a scalar subquery filter)."""
    newest = fact.agg(F.max("timestamp_key")).scalar()
    return fact.where(F.col("timestamp_key") == newest)


def rank_first(df: DataFrame, order: list, k: int | None) -> DataFrame:
    """First k rows by ``order`` with a 1-based rank; the window runs over k rows only."""
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_coins_by_market_cap(fact: DataFrame, coins: DataFrame, k: int = 10) -> DataFrame:
    """Coins ranked by the market cap of each one's own newest snapshot; the top k."""
    latest = latest_fact_per_coin(fact).select(
        "coin_key", "current_price", "market_cap", "price_change_percentage_24h"
    )
    ranked = rank_first(latest, market_cap_order(), k)
    return (
        ranked.join(coins.select("coin_key", "name", "symbol"), "coin_key", "left")
        .select("rank", "name", "symbol", "current_price", "market_cap", "price_change_percentage_24h")
        .orderBy("rank")
    )


def price_trends(fact: DataFrame, coins: DataFrame, times: DataFrame, k: int = 5) -> DataFrame:
    """Full price history of the k largest coins in the newest snapshot, by time and name."""
    leaders = latest_snapshot(fact).orderBy(*market_cap_order()).limit(k).select("coin_key")
    # The leader list holds at most k rows, so broadcasting it is bounded.
    history = fact.join(F.broadcast(leaders), "coin_key", "left_semi")
    return (
        history.join(coins.select("coin_key", "name"), "coin_key", "left")
        .join(times.select("timestamp_key", "timestamp"), "timestamp_key", "left")
        .select("name", "timestamp", "current_price", "snapshot_id")
        .orderBy("timestamp", "name", "snapshot_id")
    )


def series_by_coin(
    fact: DataFrame, coins: DataFrame, times: DataFrame, start=None, end=None
) -> DataFrame:
    """One ordered (timestamp, current_price) series per coin over [start, end).

    The output shape is one array per coin, so pass a time range for long
    histories. Points are sorted within (coin, day) groups first; the per-coin
    step only concatenates the sorted day arrays in day order, so no task
    sorts a whole coin.
    """
    rows = fact.join(times.select("timestamp_key", "timestamp"), "timestamp_key")
    if start is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    daily = rows.groupBy("coin_key", F.to_date("timestamp").alias("_day")).agg(
        F.count("*").alias("_n"),
        F.array_sort(F.collect_list(F.struct("timestamp", "snapshot_id", "current_price"))).alias("_pts"),
    )
    grouped = daily.groupBy("coin_key").agg(
        F.sum("_n").alias("points"),
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("_day", "_pts"))), lambda d: d["_pts"])
        ).alias("_pts"),
    )
    series = F.transform(
        "_pts", lambda p: F.struct(p["timestamp"].alias("timestamp"), p["current_price"].alias("current_price"))
    )
    return grouped.join(coins.select("coin_key", "name"), "coin_key", "left").select(
        "coin_key", "name", F.col("points").cast("long").alias("points"), series.alias("series")
    )


def price_change_by_key(fact: DataFrame) -> DataFrame:
    """Per time key, the sum and count of non-NULL 24-hour changes.

    Reducing prices before the join keeps the join one row per second and lets
    groups pool matches exactly (a mean of pooled sums, not of means).
    """
    chg = F.col("price_change_percentage_24h")
    return fact.groupBy("timestamp_key").agg(F.sum(chg).alias("chg_sum"), F.count(chg).alias("chg_n"))


def pooled_change(groups: DataFrame, keys: list[str]) -> DataFrame:
    return groups.groupBy(*keys).agg(
        F.try_divide(F.sum("chg_sum"), F.sum("chg_n").cast("double")).alias("avg_price_change")
    )


def sentiment_vs_price(sent_fact: DataFrame, price_fact: DataFrame, times: DataFrame) -> DataFrame:
    """Mean 24-hour change of the snapshots fetched in the same second as each reading.

    One row per (score, label, date); readings without matches still count.
    """
    readings = sent_fact.join(times.select("timestamp_key", "date"), "timestamp_key")
    matched = readings.join(price_change_by_key(price_fact), "timestamp_key", "left")
    keys = ["sentiment_value", "sentiment_classification", "date"]
    return pooled_change(matched, keys).select(*keys, "avg_price_change").orderBy("date", *keys[:2])


def insight_summary(report: DataFrame) -> DataFrame:
    """One-row summary of sentiment_vs_price rows; no row when there are none."""
    return report.agg(
        F.avg("sentiment_value").alias("mean_sentiment"),
        F.mode("sentiment_classification", deterministic=True).alias("modal_classification"),
        F.avg("avg_price_change").alias("mean_price_change"),
        F.count("*").alias("n_rows"),
    ).where(F.col("n_rows") > 0)


def insight_report_display(top_coins: DataFrame, summary: DataFrame) -> DataFrame:
    """The report as readers see it: (section, position, label, value, text).

    Top coins show their market cap in billions. The sentiment lines add the
    value as text, rounded for reading, while ``value`` stays as it is.
    """
    coins = top_coins.select(F.lit("top_coins").alias("section"), F.col("rank").alias("position"), F.col("name").alias("label"),
                             billions("market_cap").alias("value"), F.lit(None).cast("string").alias("text"))
    lines = [
        ("Average sentiment", F.col("mean_sentiment"), rounded_text("mean_sentiment", 0)),
        ("Sentiment classification", F.lit(None).cast("double"), F.col("modal_classification")),
        ("Average 24h price change", F.col("mean_price_change"), rounded_text("mean_price_change", 2, "%")),
    ]
    for position, (label, value, text) in enumerate(lines, 1):
        coins = coins.unionByName(summary.select(F.lit("sentiment").alias("section"), F.lit(position).cast("long").alias("position"),
                                                 F.lit(label).alias("label"), value.alias("value"), text.alias("text")))
    return coins
