"""Versioned table storage: partial versions own partitions, nothing is deleted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from snapmart.sources.storage import TableStore


def _rows(df):
    return sorted((r["d"], r["v"]) for r in df.select(F.col("d").cast("string").alias("d"), "v").collect())


def test_partial_versions_compaction_and_no_deletion(spark, scratch):
    store = TableStore(spark, f"{scratch}/w")
    first = spark.createDataFrame([("20240101", 1), ("20240102", 2)], "d string, v long")
    store.publish("t", first, ["d"])
    store.overwrite_partitions("t", spark.createDataFrame([("20240102", 20), ("20240103", 30)], "d string, v long"), ["d"])
    store.overwrite_partitions("t", spark.createDataFrame([("20240101", 10)], "d string, v long"), ["d"])
    want = [("20240101", 10), ("20240102", 20), ("20240103", 30)]
    assert _rows(store.read("t")) == want
    fresh = TableStore(spark, f"{scratch}/w")
    assert _rows(fresh.read("t")) == want and fresh.partial_versions("t") == 2
    folders = sorted(n for n in os.listdir(f"{scratch}/w/t") if n.startswith("v"))
    fresh.compact("t", ["d"])
    assert _rows(TableStore(spark, f"{scratch}/w").read("t")) == want
    after = sorted(n for n in os.listdir(f"{scratch}/w/t") if n.startswith("v"))
    assert set(folders) < set(after) and len(after) == len(folders) + 1
    assert TableStore(spark, f"{scratch}/w").partial_versions("t") == 0


def test_marks_only_move_forward(spark, scratch):
    import datetime as dt

    store = TableStore(spark, f"{scratch}/w")
    store.advance_mark("prices", dt.datetime(2024, 1, 2))
    store.advance_mark("prices", dt.datetime(2024, 1, 1))
    assert TableStore(spark, f"{scratch}/w").mark("prices") == dt.datetime(2024, 1, 2)
    assert TableStore(spark, f"{scratch}/w").mark("sentiment") is None
