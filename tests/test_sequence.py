"""The blocked, bucketed computations equal plain per-key windows.

The test tables are small, so default block sizes never split a coin; these
tests force tiny blocks and buckets so every stitching path runs.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapmart.operators import marts, staging
from snapmart.operators.sequence import asof_latest, blocked_window, day_bucket, running_sums, with_sequence
from snapmart.sources import tables


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return marts.snapshot_rows(staging.stg_prices(tables.raw_prices(spark, sf001)))


def _random_rows(spark, seed: int, n: int = 400):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        t = rnd.randrange(0, 40 * 86400) * 1_000_000 + i  # distinct instants
        data.append((key, t, rnd.choice([None, rnd.uniform(-5, 5)])))
    return spark.createDataFrame(data, "k string, t long, v double").withColumn("ts", F.timestamp_micros("t"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_sums_and_sequence(spark, seed):
    df = _random_rows(spark, seed)
    got = running_sums(df, ["k"], [F.col("ts")], day_bucket("ts"), {"s": F.coalesce("v", F.lit(0.0)), "c": F.lit(1)})
    got = with_sequence(got, ["k"], [F.col("ts")], day_bucket("ts"), "seq")
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "ts", F.sum(F.coalesce("v", F.lit(0.0))).over(w).alias("s"), F.count("*").over(w).alias("c"))
    g = sorted((r["k"] or "", r["ts"], round(r["s"], 9), r["c"], r["seq"]) for r in got.collect())
    h = sorted((r["k"] or "", r["ts"], round(r["s"], 9), r["c"], r["c"] - 1) for r in want.collect())
    assert g == h


@pytest.mark.parametrize("seed,block,halo", [(4, 3, 2), (5, 7, 7), (6, 50, 5)])
def test_blocked_frames_match_plain_frames(spark, seed, block, halo):
    df = with_sequence(_random_rows(spark, seed), ["k"], [F.col("ts")], day_bucket("ts"), "seq")
    expanded, w = blocked_window(df, ["k"], "seq", halo, block)
    got = expanded.select("k", "ts", F.sum("v").over(w.rowsBetween(-halo, -1)).alias("s"), "_halo").where(~F.col("_halo"))
    plain = Window.partitionBy("k").orderBy("ts").rowsBetween(-halo, -1)
    want = df.select("k", "ts", F.sum("v").over(plain).alias("s"))
    def norm(rs):
        return sorted((r["k"] or "", r["ts"], None if r["s"] is None else round(r["s"], 9)) for r in rs)

    assert norm(got.collect()) == norm(want.collect())


@pytest.mark.parametrize("bucket,tol", [(3600, None), (86400, 7200.0), (600, 3600.0)])
def test_asof_matches_brute_force(spark, bucket, tol):
    rnd = random.Random(bucket)
    left = [(i, rnd.randrange(0, 5 * 86400)) for i in range(60)]
    right = [(j, rnd.randrange(0, 5 * 86400)) for j in range(40)] + [(99, left[0][1])]
    ldf = spark.createDataFrame(left, "lid long, lt long").withColumn("lt", F.timestamp_seconds("lt"))
    rdf = spark.createDataFrame(right, "rid long, rt long").withColumn("rt", F.timestamp_seconds("rt"))
    got = {r["lid"]: (r["m"]["rid"] if r["m"] is not None else None)
           for r in asof_latest(ldf, rdf, "lt", "rt", tolerance_seconds=tol, bucket_seconds=bucket, match="m").collect()}
    want = {}
    for lid, lt in left:
        cands = [(rt, rid) for rid, rt in right if rt <= lt and (tol is None or lt - rt <= tol)]
        best = max(cands) if cands else None
        want[lid] = None if best is None else best[1]
    # Equal right instants may match either id; compare instants instead of ids there.
    rt_of = {rid: rt for rid, rt in right}
    assert {k: (rt_of[v] if v is not None else None) for k, v in got.items()} == \
           {k: (rt_of[v] if v is not None else None) for k, v in want.items()}
