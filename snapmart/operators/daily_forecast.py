"""Forecasts of each coin's price and volatility for the next day, learned from earlier days.

Prices move on from the latest one by a share of their last move; volatility
falls back from the latest value toward the coin's own mean, on a log scale, as
single wild days would rule a plain mean. Both shares are
least-squares slopes over all coins' earlier days. They follow from sums per
day, so every forecast date gets its own slopes from one pass, and none sees a
row of its date or later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST_MOVE = 0.1  # of the log price in a day; larger ones are mostly broken quotes, and nothing is learned from them
LEAST_VOLATILITY = 1e-3  # percent; calmer days count as this
PRICE_SLOPE = (-0.3, 0.3)  # moves carry on, or turn back, by no more than this share


def daily_values(rows: DataFrame) -> DataFrame:
    """Per coin and UTC date: last price, and the spread of the 24-hour changes (NULL below two of them)."""
    return rows.groupBy("coin_id", F.to_date("fetch_timestamp").alias("date")).agg(
        F.max_by("current_price", "fetch_timestamp").alias("price"),
        F.when(F.count("price_change_percentage_24h") >= 2, F.stddev_samp("price_change_percentage_24h")).alias("volatility"))


def _bounded(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def with_history(daily: DataFrame) -> DataFrame:
    """Each day with its coin's last move, latest and mean log volatility up to that day, and the date of its next day."""
    by_coin = Window.partitionBy("coin_id").orderBy("date")
    before = F.lag("price").over(by_coin)
    move = F.when((F.col("price") > 0) & (before > 0), F.log(F.col("price") / before))
    daily = daily.withColumn("level", F.when(F.col("volatility").isNotNull(), F.log(F.greatest("volatility", F.lit(LEAST_VOLATILITY)))))
    return daily.select(
        "*", F.when(F.abs(move) <= LARGEST_MOVE, move).alias("move"), F.last("level", ignorenulls=True).over(by_coin).alias("latest"),
        F.avg("level").over(by_coin).alias("mean"), F.lead("date").over(by_coin).alias("next_date"))


def learned_slopes(history: DataFrame) -> DataFrame:
    """(date, price_slope, volatility_slope, usual_level) learned from all days up to and with each date."""
    by_coin = Window.partitionBy("coin_id").orderBy("date")
    x_price, y_price = F.lag("move").over(by_coin), F.col("move")
    x_vol = F.lag(F.col("latest") - F.col("mean")).over(by_coin)
    y_vol = F.col("level") - F.lag("mean").over(by_coin)
    pairs = history.select("date", "level", x_price.alias("xp"), y_price.alias("yp"), x_vol.alias("xv"), y_vol.alias("yv"))
    sums = pairs.groupBy("date").agg(
        F.sum(F.col("xp") * F.col("yp")).alias("pxy"), F.sum(F.when(F.col("yp").isNotNull(), F.col("xp") ** 2)).alias("pxx"),
        F.sum(F.col("xv") * F.col("yv")).alias("vxy"), F.sum(F.when(F.col("yv").isNotNull(), F.col("xv") ** 2)).alias("vxx"),
        F.sum("level").alias("v"), F.count("level").alias("n"))
    total = lambda name: F.sum(name).over(Window.orderBy("date"))
    slope = lambda xy, xx, low, high, unknown: _bounded(F.coalesce(F.try_divide(total(xy), total(xx)), F.lit(unknown)), low, high)
    return sums.select("date", slope("pxy", "pxx", *PRICE_SLOPE, 0.0).alias("price_slope"), slope("vxy", "vxx", 0.0, 1.0, 1.0).alias("volatility_slope"),
                       F.try_divide(total("v"), total("n")).alias("usual_level"))


def next_day_forecast(rows: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts for the newest ``days`` dates with rows and the day after: one row per date and coin known before it.

    ``rows`` are snapshot rows with a coin id. Actual values are NULL where the
    date has none. Predictions are finite and never negative; a coin without a
    volatility so far gets the usual one of all coins, or 0 where there is none.
    """
    history = with_history(daily_values(rows)).checkpoint()
    # What was learned up to a day serves the next day with rows, or the day after the newest one.
    serves = F.coalesce(F.lead("date").over(Window.orderBy("date")), F.date_add("date", 1))
    known = learned_slopes(history).withColumn("forecast_date", serves).drop("date").orderBy(F.desc("forecast_date")).limit(days + 1)
    forecasts = known.agg(F.collect_list(F.struct("forecast_date", "price_slope", "volatility_slope", "usual_level"))).scalar()
    # A coin's latest day before a forecast date is the one whose next day isn't before it.
    stands = F.filter("forecasts", lambda f: (f["forecast_date"] > F.col("date")) & (F.col("next_date").isNull() | (f["forecast_date"] <= F.col("next_date"))))
    latest = history.select("coin_id", "date", "next_date", "price", "move", "latest", "mean").withColumn("forecasts", forecasts) \
        .select("coin_id", "price", "move", "latest", "mean", F.inline(stands))
    price = F.greatest(F.lit(0.0), F.col("price") * F.exp(F.col("price_slope") * F.coalesce("move", F.lit(0.0))))
    level = F.coalesce(F.col("mean") + F.col("volatility_slope") * (F.col("latest") - F.col("mean")), F.col("usual_level"))
    forecast = latest.select("forecast_date", "coin_id", price.alias("predicted_price"), F.coalesce(F.exp(level), F.lit(0.0)).alias("predicted_volatility"))
    actual = history.select(F.col("date").alias("forecast_date"), "coin_id", F.col("price").alias("actual_price"), F.col("volatility").alias("actual_volatility"))
    return forecast.join(actual, ["forecast_date", "coin_id"], "left") \
        .select("forecast_date", "coin_id", "actual_price", "predicted_price", "actual_volatility", "predicted_volatility")
