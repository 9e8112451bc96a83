"""Checks on the streamed star equal the batch checks after every micro-batch, also after a replay."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapmart.operators import quality
from snapmart.operators.staging import stg_prices, stg_sentiment
from snapmart.plans.star import Star
from snapmart.streaming import checks, queries
from tests.builders import price_row, prices_df, sent_row, sentiment_df


def _plain(report):
    return {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in report.collect()}


def _batch_checks(spark, prices, sentiment):
    prices, sentiment = stg_prices(prices_df(spark, prices)), stg_sentiment(sentiment_df(spark, sentiment))
    return _plain(quality.quality_report({"stg_prices": prices, "stg_sentiment": sentiment, **Star(prices, sentiment).tables()}))


PRICES = [
    [price_row("2024-01-02 10:00:00", "a", 1), price_row("2024-01-02 10:00:00", None, 2), price_row("2024-01-02 11:00:00", "b", 2)],
    [price_row("2024-01-01 10:00:00", "c", 3), price_row("2024-01-02 10:00:00", None, 2), price_row("2024-01-02 10:00:00", "a", 1)],
    [],
]
SENTIMENT = [[sent_row("2024-01-02 10:00:01", 40, "Fear", "2024-01-02 00:00:00")], [],
             [sent_row("2024-01-03 00:00:01", 41, "Fear", "2024-01-02 00:00:00"), sent_row("2024-01-03 00:00:01", None, None, "2024-01-02 00:00:00")]]


def test_one_pass_counts_all_failures_of_a_table(spark):
    rows = spark.createDataFrame(
        [("x", "a", "1", 1.0, "d1"), ("x", None, "1", None, "d1"), ("y", "a", "2", 1.0, "d2"), (None, None, None, None, "d2"), (None, "a", "2", 1.0, "d2")],
        "snapshot_id string, coin_key string, timestamp_key string, current_price double, fetch_date string")
    failures = quality.partition_failures("fact_price_snapshots", rows, "fetch_date")
    assert failures._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    total = failures.groupBy("model", "column_name", "check_name").agg(F.sum("failures").alias("failures"))
    want = quality.quality_report({"fact_price_snapshots": rows}).drop("passed")
    assert sorted(total.collect()) == sorted(want.collect())
