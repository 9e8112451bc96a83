"""Physical plans: pushed filters, partial limits, no pair joins, no Python in the hot path."""

from __future__ import annotations

import inspect
import re

import pytest

from snapmart.operators import sequence
from snapmart.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = sorted(
    n for n, f in inspect.getmembers(reports, inspect.isfunction)
    if f.__module__ == reports.__name__ and not n.startswith("_") and n != "price_move_forecast"
)


def test_null_filter_reaches_the_scan(spark, sf001):
    text = formatted(reports.stg_prices(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(current_price\)", text)


def test_latest_row_per_coin_is_limited_before_the_shuffle(spark, sf001):
    text = formatted(reports.latest_per_coin(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = formatted(reports.feed_health_daily(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"fetch_timestamp:timestamp", "coin_id:string", "current_price:double"} for s in schemas)


@pytest.mark.parametrize("name", REPORTS)
def test_no_pair_joins_and_no_python(spark, sf001, name):
    text = formatted(getattr(reports, name)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["movement_alerts", "price_spike_anomalies", "dim_coin_scd2", "multi_window_compare"])
def test_per_coin_orderings_never_partition_by_coin_alone(spark, sf001, name):
    """A window over whole coins is allowed only on the one-row-per-(coin, bucket) summaries."""
    text = formatted(getattr(reports, name)(spark, sf001))
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: .*?\], \[([^\]]*)\], \[([^\]]*)\]", text, flags=re.S)
    assert windows
    for keys, order in windows:
        names = {re.sub(r"#\d+L?", "", k.strip()) for k in keys.split(",")}
        ordered_by = re.sub(r"#\d+L?", "", order.split(",")[0]).split()[0]
        assert names != {"coin_id"} or ordered_by in {"_bucket", "_b"}, f"{name} has a window over whole coins"


def test_trailing_means_take_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    tasks = -(-reports.tables.raw_prices(spark, sf001).count() // 100)
    text = formatted(reports.multi_window_compare(spark, sf001))
    assert re.search(rf"hashpartitioning\(coin_id#\d+, _name#\d+, _bucket#\d+L, {tasks}\)", text)
    assert re.search(rf"hashpartitioning\(coin_id#\d+, fetch_timestamp#\d+, {tasks}\)", text)
