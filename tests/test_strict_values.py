"""Values that are easily misread: JSON texts, clocks, very small prices; and refreshes that must equal full builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapmart.functions import json as J
from snapmart.plans import jobs
from snapmart.plans.star import Star
from snapmart.sources.storage import TableStore
from tests.builders import price_row, prices_df, sent_row, sentiment_df


def test_json_is_exactly_one_value(spark):
    """Broken texts are made up for the test."""
    texts = {"[1]": True, " {\"a\": 1} ": True, "null": True, "[1] oops": False, "{} {}": False, "1,2": False, "1],[2": False, "": False,
             "{\"a\":1}, \"b\":2": False, "{\"a\": 1, \"a\": 2}": True, "[1": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in rows.select("t", J.parse("t").isNotNull().alias("ok")).collect()}
    assert got == texts
    assert spark.range(1).select(J.as_integer(J.field(J.parse(F.lit("{\"a\": 1, \"a\": 2}")), "a"))).first()[0] == 2


def test_clocks(spark):
    rows = spark.createDataFrame([(t,) for t in ['"12:00"', '"2024"', '"2024-01-02T03:04:05.678Z"', '"2024-01-02T03:04:05+01:00"', "1704164645",
                                                 "1704164645000000", '"x"', '"2024-01-02T03:04:05+01"', '"2024-01-02T03:04:05-0130"']], "t string")
    v = J.parse("t")
    got = [tuple(r) for r in rows.select(J.as_iso_timestamp(v), J.as_epoch_timestamp(v)).collect()]
    none = (None, None)
    assert got == [none, (None, dt.datetime(1970, 1, 1, 0, 33, 44)), (dt.datetime(2024, 1, 2, 3, 4, 5, 678000), None), (dt.datetime(2024, 1, 2, 2, 4, 5), None),
                   (None, dt.datetime(2024, 1, 2, 3, 4, 5)), none, none, (dt.datetime(2024, 1, 2, 2, 4, 5), None), (dt.datetime(2024, 1, 2, 4, 34, 5), None)]


@pytest.mark.parametrize("created_empty", [False, True])
def test_refresh_equals_full_build_after_late_quote(spark, scratch, created_empty):
    first = [price_row("2024-01-01 00:00:00", "a", 1, 10, 0, last_updated="2024-01-01 00:00:00"), price_row("2024-01-02 00:00:00", "a", 2, 10, 0)]
    late = [price_row("2024-01-01 00:00:00", "a", 9, 10, 0, last_updated="2024-01-01 00:00:30"), price_row("2024-01-03 00:00:00", "b", 3, 10, 0)]
    moods = sentiment_df(spark, [sent_row("2024-01-01 00:00:01", 40, "Fear", "2024-01-01 00:00:00")])
    store = TableStore(spark, f"{scratch}/wh")
    if created_empty:
        jobs.create_warehouse_tables(store)
    for rows in (first, first + late):
        star = Star(jobs.tables.stg_prices(prices_df(spark, rows)), jobs.tables.stg_sentiment(moods))
        jobs.incremental_run(store, star.prices, star.sentiment)
    for name, built in star.tables().items():
        columns = [c for c in built.columns if c not in ("effective_date", "expiry_date")]
        assert sorted(map(str, jobs.read_star(store)[name].select(*columns).collect())) == sorted(map(str, built.select(*columns).collect())), name
