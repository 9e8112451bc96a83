"""Hashed keys equal the MD5 of their documented text form, for arbitrary inputs."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.functions import keys

IDS = st.one_of(st.none(), st.text(min_size=0, max_size=30))
TIMES = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))


def expected(coin, ts) -> str:
    text = "-".join(["_null_" if coin is None else coin, ts.strftime("%Y-%m-%d %H:%M:%S.%f")])
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(IDS, TIMES), min_size=1, max_size=20))
def test_snapshot_ids_and_time_keys(spark, rows):
    df = spark.createDataFrame(rows, "c string, t timestamp")
    got = df.select("c", "t", keys.snapshot_id("c", "t").alias("s"), keys.timestamp_key("t").alias("k")).collect()
    for r in got:
        assert r["s"] == expected(r["c"], r["t"])
        assert r["k"] == r["t"].strftime("%Y%m%d%H%M%S")
