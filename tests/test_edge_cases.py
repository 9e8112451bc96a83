"""Edge cases of the models and reports, on rows built here (values invented)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapmart.functions import calendar, keys
from snapmart.operators import insights, marts, quality, staging
from snapmart.plans.star import Star
from tests.builders import price_row, prices_df, sent_row, sentiment_df, ts


def test_sunday_based_weeks(spark):
    days = ["2023-01-01", "2023-12-31", "2024-01-01", "2024-01-06", "2024-01-07", "2024-12-30"]
    df = spark.createDataFrame([(ts(d + " 12:00:00"),) for d in days], "t timestamp")
    got = [r[0] for r in df.select(calendar.week_of_year("t")).collect()]
    assert got == [1, 53, 0, 0, 1, 52]


def test_key_hashes(spark):
    df = spark.createDataFrame([("alpha", ts("2024-01-06 10:00:00.120000"))], "c string, t timestamp")
    r = df.select(keys.coin_key("c").alias("k"), keys.snapshot_id("c", "t").alias("s")).first()
    assert r["k"] == "2c1743a391305fbf367df8e4f069f9f9"
    assert r["s"] == "29b2f08f83acaf326b396868d3743d2b"


def test_same_second_keeps_one_time_row(spark):
    p = prices_df(spark, [
        price_row("2024-01-06 10:00:00.100000", "a", 1, 10, 1),
        price_row("2024-01-06 10:00:00.900000", "a", 2, 20, 1),
    ])
    star = Star(staging.stg_prices(p), staging.stg_sentiment(sentiment_df(spark, [])))
    dim = star.dim_timestamp.collect()
    assert len(dim) == 1 and dim[0]["timestamp"] == ts("2024-01-06 10:00:00.100000")
    trends = insights.price_trends(star.fact_price_snapshots, star.dim_coin, star.dim_timestamp).collect()
    assert len(trends) == 2


def test_ties_and_nulls_at_the_cut(spark):
    rows = [price_row("2024-01-01 00:00:00", c, 1, cap, 0) for c, cap in
            [("a", 5), ("b", 5), ("c", None), ("d", 7)]]
    star = Star(staging.stg_prices(prices_df(spark, rows)), staging.stg_sentiment(sentiment_df(spark, [])))
    got = [r["name"] for r in insights.top_coins_by_market_cap(star.fact_price_snapshots, star.dim_coin, 4).collect()]
    key = {c: keys.coin_key(F.lit(c)) for c in "ab"}
    ka, kb = spark.range(1).select(key["a"], key["b"]).first()
    assert got[0] == "d" and got[3] == "c"
    assert got[1:3] == (["a", "b"] if ka < kb else ["b", "a"])


def test_high_water_mark(spark):
    rows = [price_row(t, "a", 1, 1, 0) for t in ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"]]
    p = staging.stg_prices(prices_df(spark, rows))
    assert staging.high_water_filter(p, None).count() == 3
    assert staging.high_water_filter(p, dt.datetime(2024, 1, 2)).count() == 1


def test_repeated_row_breaks_unique_until_deduplicated(spark):
    r = price_row("2024-01-01 00:00:00", "a", 1, 1, 0)
    p = staging.stg_prices(prices_df(spark, [r, r]))
    projection = marts.price_fact_projection(p)
    report = {(x["model"], x["column_name"], x["check_name"]): x["failures"]
              for x in quality.quality_report({"fact_price_snapshots": projection}).collect()}
    assert report[("fact_price_snapshots", "snapshot_id", "unique")] == 1
    fact = marts.fact_price_snapshots(p)
    report = {(x["model"], x["column_name"], x["check_name"]): x["failures"]
              for x in quality.quality_report({"fact_price_snapshots": fact}).collect()}
    assert report[("fact_price_snapshots", "snapshot_id", "unique")] == 0


def test_orphans_and_nulls_fail_their_checks(spark):
    p = staging.stg_prices(prices_df(spark, [
        price_row("2024-01-01 00:00:00", "a", 1, 1, 0),
        price_row("2024-01-01 00:00:00", None, 1, 1, 0),
    ]))
    star = Star(p, staging.stg_sentiment(sentiment_df(spark, [])))
    models = star.quality_models()
    report = {(x["model"], x["column_name"], x["check_name"]): x["failures"] for x in quality.quality_report(models).collect()}
    assert report[("stg_prices", "coin_id", "not_null")] == 1
    assert report[("fact_price_snapshots", "coin_key", "relationships")] == 1
    assert len([v for v in report.values() if v]) == 2
    assert quality.orphan_fact_rows(models).count() == 1


def test_repeated_reading_keeps_the_later_fetch(spark):
    s = staging.stg_sentiment(sentiment_df(spark, [
        sent_row("2024-01-06 23:00:00", 40, "Fear", "2024-01-06 00:00:00"),
        sent_row("2024-01-07 00:00:05", 40, "Fear", "2024-01-06 00:00:00"),
    ]))
    rows = marts.fact_sentiment(s).collect()
    assert len(rows) == 1 and rows[0]["timestamp_key"] == "20240107000005"


def test_null_checks_of_a_model_share_one_aggregate(spark):
    coins = spark.range(3).select(*[F.lit(None).cast("string").alias(c.column) for c in quality.CHECKS
                                    if c.kind == "not_null" and c.model == "dim_coin"])
    report = quality.quality_report({"dim_coin": coins}).where("check_name = 'not_null'")
    assert {x["failures"] for x in report.collect()} == {3} and report.count() == len(coins.columns)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1
