"""Streams end equal to the batch results under arrival in pieces, repeats and restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart.operators.staging import stg_prices
from snapmart.plans import jobs
from snapmart.sources import tables
from snapmart.sources.storage import TableStore
from snapmart.streaming import queries
from snapmart.streaming.landed import StreamStaging
from tests.builders import  ts


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())


def _append(df, root, name):
    df.write.mode("append").parquet(tables.table_path(root, name))


@pytest.fixture(scope="module")
def pieces(spark, sf0001):
    """The sf0.001 staging rows cut into three arrival waves; wave three repeats part of wave one
    and carries the oldest rows, so they arrive late."""
    p = tables.raw_prices(spark, sf0001)
    s = tables.raw_sentiment(spark, sf0001)
    wave = F.when(F.col("fetch_timestamp") < F.lit("2024-01-01").cast("timestamp"), 3).otherwise(
        F.when(F.hash("coin_id", "fetch_timestamp") % 2 == 0, 1).otherwise(2))
    sw = F.when(F.col("fetch_timestamp") < F.lit("2024-01-01").cast("timestamp"), 3).otherwise(
        F.when(F.hash("fetch_timestamp") % 2 == 0, 1).otherwise(2))
    return p.withColumn("_w", wave), s.withColumn("_w", sw)


def _feed_waves(root, pieces, waves):
    p, s = pieces
    for w in waves:
        _append(p.where(F.col("_w") == w).drop("_w"), root, "stg_prices_raw")
        _append(s.where(F.col("_w") == w).drop("_w"), root, "stg_sentiment_raw")
        if w == 3:
            _append(p.where(F.col("_w") == 1).drop("_w").limit(50), root, "stg_prices_raw")


def _run_twice(spark, scratch, pieces, start):
    src = f"{scratch}/src"
    store = TableStore(spark, f"{scratch}/tables")
    _feed_waves(src, pieces, [1, 2])
    start(spark, src, store, f"{scratch}/ck").awaitTermination()
    _feed_waves(src, pieces, [3])
    start(spark, src, store, f"{scratch}/ck").awaitTermination()
    return TableStore(spark, f"{scratch}/tables")


def test_copies_of_a_file_that_arrive_apart(spark, scratch):
    """Waves of copies made up for the test: newer, older, broken, equally old, and two files of one fetch."""
    def body(second, *coins):
        return json.dumps({"fetch_timestamp": f"2024-02-06T10:00:{second:02}+00:00", "data": [{"id": c, "current_price": 1} for c in coins]})

    def file(bucket, name, minute, content):
        return f"{bucket}/raw/prices/2024/02/06/10/{name}.json", len(content), ts(f"2024-02-06 11:{minute:02}:00"), content

    waves = [
        [file("b", "newer", 1, body(1, "old")), file("b", "older", 9, body(2, "new")), file("b", "broken", 1, body(3, "x")),
         file("c", "tie", 5, body(4, "c")), file("b", "same", 1, body(5, "p"))],
        [file("c", "newer", 2, body(1, "new", "more")), file("c", "older", 3, body(12, "old")), file("c", "broken", 2, "{cut off"),
         file("b", "tie", 5, body(4, "b")), file("b", "again", 2, body(5, "q"))],
    ]
    rows = [spark.createDataFrame(w, S.LANDING_FILES) for w in waves]
    jobs.landing_to_staging_load(spark, rows[0].union(rows[1]), f"{scratch}/batch", f"{scratch}/bq")
    staging = StreamStaging(TableStore(spark, f"{scratch}/stream"))
    for wave in (0, 1, 1, 0):  # micro-batches may come again
        staging.load(rows[wave], f"{scratch}/sq")
    got = _rows(staging.rows("stg_prices_raw"))
    assert got == _rows(tables.raw_prices(spark, f"{scratch}/batch"))
    assert sorted(r[2] for r in got) == ["b", "more", "new", "new", "p", "q"]
    assert spark.read.parquet(f"{scratch}/sq").count() == 1
    staging.load(rows[0].limit(0), f"{scratch}/sq")
    assert staging.rows("stg_sentiment_raw").count() == 0
