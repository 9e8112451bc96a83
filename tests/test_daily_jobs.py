"""Feed flow, dashboard table, report display, single-model refresh and daily forecasts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart.functions.display import rounded_text
from snapmart.operators import insights, marts
from snapmart.operators.daily_forecast import next_day_forecast
from snapmart.operators.flow import feed_flow_hourly
from snapmart.operators.staging import stg_prices
from snapmart.plans import dashboard, jobs
from snapmart.plans.star import Star
from snapmart.sources import tables
from snapmart.sources.storage import TableStore
from tests.builders import price_row, prices_df, sent_row, sentiment_df, ts, write_root


def test_feed_flow_finds_missed_hours_and_stuck_files(spark):
    body = '[{"id": "a", "symbol": "a", "name": "a", "current_price": 1, "market_cap": 1, "total_volume": 1}]'
    requests = [(1, "prices", "2024-01-01 10:05:00", 200, body), (2, "prices", "2024-01-01 10:35:00", 429, "{}"), (3, "prices", "2024-01-01 14:00:00", 500, "")]
    responses = spark.createDataFrame([(i, f, ts(t), ts(t), s, b) for i, f, t, s, b in requests], S.FEED_RESPONSES)
    paths = ["b/raw/prices/2024/01/01/11/p.json", "b/data/raw/prices/2024/01/01/11/p.json", "b/raw/prices/2024/01/01/11/q.json", "b/raw/prices/2024/01/01/11/q.tmp"]
    objects = spark.createDataFrame([(p, 1, ts("2024-01-01 11:00:00"), "{broken") for p in paths], S.LANDING_FILES)
    prices = prices_df(spark, [price_row("2024-01-01 08:00:00", "a", 1), price_row("2024-01-01 08:00:00", "b", 1), price_row("2024-01-01 10:59:59", "a")])
    sentiment = sentiment_df(spark, [sent_row("2024-01-01 08:00:00", None, None, "2024-01-01 00:00:00")])
    got = {(r.feed, r.hour.hour): tuple(r)[2:] for r in feed_flow_hourly(responses, objects, prices, sentiment).collect()}
    accepted = got["prices", 10][1]
    assert got == {
        ("prices", 8): (0, 0, 0, 1, "staged", None), ("prices", 10): (2, accepted, 0, 1, "staged", 1),
        ("prices", 11): (0, 0, 2, 0, "landed", 0), ("prices", 14): (1, 0, 0, 0, "requested", 2), ("sentiment", 8): (0, 0, 0, 1, "staged", None)}
    assert accepted == 1


def test_dashboard_refresh_equals_full_build_after_late_rows(spark, scratch):
    first = [price_row("2024-01-01 10:00:00", "a", 5, 50), price_row("2024-01-01 10:14:59.999999", "a", 3, None), price_row("2024-01-01 10:15:00", "a", 4, 40),
             price_row("2024-01-02 00:00:00", "a", 0), price_row("2024-01-03 00:00:00", "b", 2), price_row("2024-01-01 10:01:00", None, 9)]
    late = [price_row("2024-01-01 10:05:00", "a", 9, 90), price_row("2024-01-01 10:00:00", "a", 6, 60, last_updated="2024-01-01 09:00:00"), first[3]]
    store, frame = TableStore(spark, f"{scratch}/w"), lambda rows: stg_prices(prices_df(spark, rows))
    assert dashboard.refresh_dashboard(store, frame(first)) == ["20240101", "20240102", "20240103"]
    got = {(r.coin_id, r.interval_start): tuple(r)[2:] for r in dashboard.read_dashboard(store).collect()}
    assert got["a", ts("2024-01-01 10:00:00")] == (5.0, 5.0, 3.0, 3.0, None, None, 2) and len(got) == 4
    for rows, dates in ((first + late, ["20240101", "20240102"]), (first + late, []), (first[:4] + late, ["20240101", "20240103"])):
        assert dashboard.refresh_dashboard(TableStore(spark, f"{scratch}/w"), frame(rows)) == dates
        stored = dashboard.read_dashboard(TableStore(spark, f"{scratch}/w"))
        assert Counter(stored.collect()) == Counter(dashboard.price_intervals(frame(rows)).collect())
    assert {r.open_price for r in stored.where("interval_start = '2024-01-01 10:00:00'").collect()} == {6.0}


def test_report_display(spark):
    values = [(42.5, "42", "42.50%"), (43.5, "44", "43.50%"), (-1.3, "-1", "-1.30%"), (-0.001, "-0", "-0.00%"), (1.015, "1", "1.01%"), (0.125, "0", "0.12%"),
              (1234567.0, "1234567", "1234567.00%"), (None, None, None)]
    shown = spark.createDataFrame([(v,) for v, *_ in values], "v double").select("v", rounded_text("v", 0), rounded_text("v", 2, "%"))
    assert list(map(tuple, shown.collect())) == values
    top = spark.createDataFrame([(1, " Coin ", 2.5e9), (2, "None", None)], "rank long, name string, market_cap double")
    summary = spark.createDataFrame([(46.4, "Fear", -1.2987)], "mean_sentiment double, modal_classification string, mean_price_change double")
    assert sorted(map(str, map(tuple, insights.insight_report_display(top, summary).collect()))) == sorted(map(str, [
        ("top_coins", 1, " Coin ", 2.5, None), ("top_coins", 2, "None", None, None), ("sentiment", 1, "Average sentiment", 46.4, "46"),
        ("sentiment", 2, "Sentiment classification", None, "Fear"), ("sentiment", 3, "Average 24h price change", -1.2987, "-1.30%")]))
    assert insights.insight_report_display(top, summary.limit(0)).count() == 2


def test_single_model_refresh_leaves_the_others_and_reports_orphans(spark, scratch):
    rows = [price_row("2024-01-01 10:00:00", "a", 1), price_row("2024-01-02 10:00:00", "a", 2), price_row("2024-01-02 10:00:00", "new", 3)]
    root = write_root(spark, f"{scratch}/in", prices_df(spark, rows), sentiment_df(spark, [sent_row("2024-01-01 10:00:01", 1, "Fear", "2024-01-01 00:00:00")]))
    store = TableStore(spark, f"{scratch}/w")
    jobs.build_star(store, Star(*(jobs.rows_before(t, "2024-01-02") for t in (tables.clean_prices(spark, root), tables.clean_sentiment(spark, root)))))
    versions = {n: store.current_version(n) for n in S.STAR_TABLES}
    failures = {(r.column_name, r.check_name): r.failures for r in jobs.single_model_refresh(spark, root, f"{scratch}/w").collect()}
    assert len(failures) == 7 and {k: n for k, n in failures.items() if n} == {("coin_key", "relationships"): 1, ("timestamp_key", "relationships"): 2}
    store = TableStore(spark, f"{scratch}/w")
    assert {n: store.current_version(n) - v for n, v in versions.items() if store.current_version(n) != v} == {"fact_price_snapshots": 1}
    assert jobs.read_star(store)["fact_price_snapshots"].count() == 3
    assert {r.model for r in jobs.single_model_refresh(spark, root, f"{scratch}/w", "stg_prices").collect()} == {"stg_prices"}
    with pytest.raises(ValueError):
        jobs.single_model_refresh(spark, root, f"{scratch}/w", "no_such_model")


def test_forecasts_know_only_earlier_days_and_keep_near_the_latest_value(spark, sf0001):
    rows = Star.from_staging(spark, sf0001).snapshot_rows.checkpoint()
    found = next_day_forecast(rows).collect()
    dates = sorted({r.forecast_date for r in found})
    assert len(dates) == 8 and dates[-1] == dates[-2] + dt.timedelta(days=1) and len(found) == len({(r.forecast_date, r.coin_id) for r in found})
    assert all(r.predicted_price >= 0 and r.predicted_volatility >= 0 for r in found)  # also false for NaN
    # Rows of the third forecast date and later change: forecasts up to it stay as they were.
    changed = rows.withColumn("current_price", F.when(F.to_date("fetch_timestamp") >= F.lit(dates[2]), F.col("current_price") * 3).otherwise(F.col("current_price")))
    again = {(r.forecast_date, r.coin_id): r for r in next_day_forecast(changed).collect()}
    for r in found:
        same = again[r.forecast_date, r.coin_id]
        if r.forecast_date <= dates[2]:
            assert (r.predicted_price, r.predicted_volatility) == pytest.approx((same.predicted_price, same.predicted_volatility), rel=1e-9)
    daily = {}
    for r in rows.select("coin_id", F.to_date("fetch_timestamp").alias("d"), "fetch_timestamp", "current_price").orderBy("fetch_timestamp").collect():
        daily.setdefault(r.coin_id, {})[r.d] = r.current_price
    judged = [r for r in found if r.actual_price]
    repeated = [abs(daily[r.coin_id][max(d for d in daily[r.coin_id] if d < r.forecast_date)] - r.actual_price) / r.actual_price for r in judged]
    assert median(abs(r.predicted_price - r.actual_price) / r.actual_price for r in judged) <= 1.25 * median(repeated)


def test_forecast_of_few_rows(spark):
    rows = marts.snapshot_rows(stg_prices(prices_df(spark, [price_row("2024-01-01 10:00:00", "a", 0), price_row("2024-01-03 10:00:00", "b", 2)])))
    got = sorted((str(r.forecast_date), r.coin_id, r.actual_price, r.predicted_price, r.predicted_volatility) for r in next_day_forecast(rows).collect())
    assert got == [("2024-01-03", "a", None, 0.0, 0.0), ("2024-01-04", "a", None, 0.0, 0.0), ("2024-01-04", "b", None, 2.0, 0.0)]
    assert next_day_forecast(rows.limit(0)).count() == 0
