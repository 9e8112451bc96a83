"""Queries whose results are approximate, learned or depend on a delay, held to their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from snapmart.plans import jobs, reports
from snapmart.plans.star import Star
from snapmart.sources import tables
from snapmart.sources.storage import TableStore
from snapmart.streaming import queries


def test_quantiles_are_observed_values_within_the_rank_bound(spark, sf001):
    got = {r["hour"]: r for r in reports.approx_change_quantiles(spark, sf001).collect()}
    rows = Star.from_staging(spark, sf001).snapshot_rows
    values = {}
    for r in rows.select(F.hour("fetch_timestamp").alias("h"), "price_change_percentage_24h").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    assert set(got) == {r[0] for r in rows.select(F.hour("fetch_timestamp")).distinct().collect()}
    for hour, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[hour]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            est = got[hour][col]
            assert est in vals
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_forecast_beats_the_majority_class_out_of_sample(spark, sf001):
    r = reports.price_move_forecast(spark, sf001).first()
    assert r["n_train"] > 0 and r["n_test"] > 0
    assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["auc"] <= 1.0
    assert r["accuracy"] > r["baseline_accuracy"]


def test_hourly_refresh_twice_ends_the_same(spark, sf0001, scratch):
    resp = tables.read_input(spark, sf0001, "feed_responses")
    objs = tables.read_input(spark, sf0001, "landing_files")
    args = (f"{scratch}/land", f"{scratch}/stg", f"{scratch}/wh")
    first = {r[0]: r[1] for r in jobs.hourly_refresh_run(spark, resp, objs, *args, base_roots=[sf0001]).collect()}
    grown = tables.raw_prices(spark, [sf0001, f"{scratch}/stg"]).count()
    second = {r[0]: r[1] for r in jobs.hourly_refresh_run(spark, resp, objs, *args, base_roots=[sf0001]).collect()}
    assert first == second
    assert tables.raw_prices(spark, [sf0001, f"{scratch}/stg"]).count() == grown
    star = Star.from_staging(spark, [sf0001, f"{scratch}/stg"])
    assert second == {n: d.count() for n, d in star.tables().items()}
    assert TableStore(spark, f"{scratch}/wh").read("quality_results").count() == 23


def test_setup_fills_all_tables_and_can_run_again(spark, sf0001, scratch):
    inputs = [tables.read_input(spark, sf0001, name) for name in ("feed_responses", "landing_files")]
    run = lambda: dict(map(tuple, jobs.warehouse_setup_run(spark, *inputs, f"{scratch}/land", f"{scratch}/stg", f"{scratch}/wh").collect()))
    first = run()
    star = Star.from_staging(spark, f"{scratch}/stg")
    assert first == {n: d.count() for n, d in star.tables().items()} | {
        "stg_prices_raw": tables.raw_prices(spark, f"{scratch}/stg").count(), "stg_sentiment_raw": tables.raw_sentiment(spark, f"{scratch}/stg").count()}
    assert first["stg_prices_raw"] > 0 and run() == first


def test_setup_without_any_input_makes_empty_tables(spark, scratch):
    none = [spark.createDataFrame([], tables.INPUT_SCHEMAS[name]) for name in ("feed_responses", "landing_files")]
    empty = jobs.warehouse_setup_run(spark, *none, f"{scratch}/land", f"{scratch}/stg", f"{scratch}/wh").collect()
    assert len(empty) == 6 and not any(r.row_count for r in empty)
