"""Captured responses and landed files: validation, decoding, envelopes, loads.

Bodies and files here are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart.plans import jobs
from snapmart.sources import feeds, tables
from tests.builders import price_row, prices_df, sent_row, sentiment_df, write_root

T0 = dt.datetime(2024, 2, 6, 10, 0, 0)
COIN = {"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 100.0, "market_cap": 1000,
        "market_cap_rank": 1, "last_updated": "2024-02-06T09:59:30.123Z", "extra": [1, 2]}


def responses(spark, bodies):
    rows = [(i + 1, feed, T0, T0 + dt.timedelta(seconds=i, microseconds=500), status, body)
            for i, (feed, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, S.FEED_RESPONSES)


def test_first_record_key_rule(spark):
    no_name = {k: v for k, v in COIN.items() if k != "name"}
    bodies = [
        ("prices", 200, json.dumps([no_name, COIN])),
        ("prices", 200, json.dumps([COIN, no_name])),
        ("prices", 200, json.dumps([{**COIN, "name": None}])),
        ("prices", 200, "[3]"),
        ("prices", 200, "[]"),
        ("prices", 429, json.dumps({"status": {"error_code": 429}})),
        ("prices", 200, '[{"id": "trunc'),
        ("sentiment", 200, json.dumps({"data": [{"value": "25", "value_classification": "Fear"}]})),
        ("sentiment", 200, json.dumps({"data": []})),
        ("sentiment", None, None),
    ]
    df = responses(spark, bodies)
    got = {r["request_id"]: (r["valid"], r["missing_keys"]) for r in feeds.validate_price_payloads(df).collect()}
    assert got == {1: (False, ["name"]), 2: (True, []), 3: (True, []), 4: (True, []), 5: (False, None),
                   6: (False, None), 7: (False, None)}
    got = {r["request_id"]: (r["valid"], r["missing_keys"]) for r in feeds.validate_sentiment_payloads(df).collect()}
    assert got == {8: (False, ["timestamp"]), 9: (False, None), 10: (False, None)}
    reasons = {r["request_id"]: r["reason"] for r in jobs.triage(df).collect()}
    assert reasons == {1: "keys", 2: None, 3: None, 4: None, 5: "empty", 6: "http", 7: "json",
                       8: "keys", 9: "empty", 10: "http"}


def test_decoding_numbers_text_and_junk(spark):
    body = json.dumps([{**COIN, "current_price": "12.5", "market_cap_rank": "7", "total_volume": "n/a",
                        "symbol": 5}, 42, {"id": "beta", "market_cap_rank": 2.5}])
    rows = feeds.decode_price_responses(responses(spark, [("prices", 200, body)])).collect()
    assert [r["position"] for r in rows] == [1, 3]
    a = rows[0]
    assert (a["current_price"], a["market_cap_rank"], a["total_volume"], a["symbol"]) == (12.5, 7, None, None)
    assert a["last_updated"] == dt.datetime(2024, 2, 6, 9, 59, 30, 123000)
    assert rows[1]["market_cap_rank"] is None
    sbody = json.dumps({"data": [{"value": "45.5", "value_classification": "Neutral", "timestamp": "1707177600",
                                  "time_until_update": 5}, {"value": 45, "timestamp": 1707177600}]})
    srows = feeds.decode_sentiment_responses(responses(spark, [("sentiment", 200, sbody)])).collect()
    assert [(r["value"], r["reading_timestamp"]) for r in srows] == [
        (None, dt.datetime(2024, 2, 6)), (45, dt.datetime(2024, 2, 6))]


def test_envelope_path_and_text(spark):
    env = feeds.envelope_wrap(responses(spark, [("prices", 200, json.dumps([COIN]))])).first()
    assert env["file_path"] == "raw/prices/2024/02/06/10/prices_20240206_100000.json"
    assert env["fetch_text"] == "2024-02-06T10:00:00.000500+00:00"
    assert json.loads(env["records"]) == [COIN]
    whole = spark.createDataFrame([(T0,)], "t timestamp").select(F.lit(1).alias("x"), "t")
    from snapmart.functions.keys import iso_text

    assert whole.select(iso_text("t")).first()[0] == "2024-02-06T10:00:00+00:00"


def objects(spark, files):
    rows = [(p, len(c.encode()), T0 + dt.timedelta(seconds=i), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, S.LANDING_FILES)


def envelope(feed_ts: str, data, source=...):
    doc = {"fetch_timestamp": feed_ts, "num_records": len(data) if isinstance(data, list) else 1, "data": data}
    if source is not ...:
        doc["source"] = source
    return json.dumps(doc, indent=2)


def test_load_once_then_nothing_twice(spark, scratch):
    good = envelope("2024-02-06T10:00:00.5+00:00", [COIN])
    later = envelope("2024-02-06T11:00:00+00:00", [COIN, {**COIN, "id": "beta"}])
    files = [
        ("b/raw/prices/2024/02/06/10/prices_20240206_100000.json", good),
        ("b/data/raw/prices/2024/02/06/10/prices_20240206_100000.json", good),
        ("b/raw/prices/2024/02/06/11/prices_20240206_110000.json", later),
        ("b/raw/prices/2024/02/06/12/prices_20240206_120000.json", ""),
    ]
    root = write_root(spark, f"{scratch}/s", prices_df(spark, [price_row("2024-02-06 11:00:00", "x", 1, 1, 0)]),
                      sentiment_df(spark, [sent_row("2024-02-06 09:00:00", 1, "Fear", "2024-02-06 00:00:00")]))
    df = objects(spark, files)
    first = {r["file_path"]: (r["status"], r["rows"]) for r in
             jobs.landing_to_staging_load(spark, df, root, f"{scratch}/q").collect()}
    assert first == {
        "b/raw/prices/2024/02/06/10/prices_20240206_100000.json": ("duplicate", 0),
        "b/data/raw/prices/2024/02/06/10/prices_20240206_100000.json": ("loaded", 1),
        "b/raw/prices/2024/02/06/11/prices_20240206_110000.json": ("already_loaded", 0),
        "b/raw/prices/2024/02/06/12/prices_20240206_120000.json": ("quarantined", 0),
    }
    assert tables.raw_prices(spark, root).count() == 2
    second = {r["status"] for r in jobs.landing_to_staging_load(spark, df, root, f"{scratch}/q").collect()}
    assert second == {"duplicate", "already_loaded", "quarantined"}
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    assert tables.raw_prices(spark, root).count() == 2
