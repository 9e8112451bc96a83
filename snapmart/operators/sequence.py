"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(coin)`` sends every row of a coin to one task, and
one heavily followed coin can hold a large share of all rows. These helpers
split each key's ordered rows into bounded pieces and stitch the pieces back
together exactly:

* :func:`running_sums` computes per-key running totals as a local running sum
  inside (key, bucket) partitions plus an offset from a small per-bucket summary
  (a segmented scan). :func:`with_sequence` uses it for a 0-based row number.
* :func:`blocked_window` cuts a key's numbered rows into blocks of a fixed row
  count and copies the last ``halo`` rows of each block into the next, so
  frames reaching ``halo`` rows back can be evaluated inside one block.
* :func:`asof_latest` matches each left row to the latest right row at or
  before it, within a tolerance, by a scan over time buckets plus a summary of
  earlier buckets; it never forms pairs.

Buckets must be monotone in the ordering (a day of the ordering timestamp is
the usual choice); each (key, bucket) piece is bounded by how often the feed
can be polled in one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 100_000
TASK_ROWS = 50_000  # input rows that one task sorts, on average


def spread(df: DataFrame, keys: list[str], rows: int | None) -> DataFrame:
    """Deal rows by ``keys`` over tasks whose number grows with ``rows``, about how many the input has.

    More input then takes more tasks and not more memory in each. Spark deals
    the rows as it sees fit when their number is not known.
    """
    if rows is None:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns compared with <=> (NULL equals NULL); still a hash equi-join."""
    renamed = right.select(
        *[F.col(c).alias(f"_j_{c}") for c in cols], *[F.col(c) for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_j_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_j_{c}" for c in cols])


def day_bucket(ts: str | Column) -> Column:
    """Days since the epoch of a UTC instant, a monotone bucket for time orderings."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("long")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums per key along ``order`` without a per-key partition.

    Ties in ``order`` must not occur within a key (the result would then depend
    on an arbitrary order of the tied rows).
    """
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    local = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = staged
    for name in sums:
        located = located.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local))
    summary = staged.groupBy(*keys, b).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys, b, *[F.sum(f"_t_{n}").over(earlier).alias(f"_o_{n}") for n in sums]
    )
    out = join_null_safe(located, offsets, [*keys, b], "left")
    for name in sums:
        zero = F.lit(0).cast(located.schema[f"_l_{name}"].dataType)
        out = out.withColumn(name, F.coalesce(F.col(f"_o_{name}"), zero) + F.col(f"_l_{name}"))
    drop = [b] + [f"_{p}_{n}" for n in sums for p in ("v", "l", "o")]
    return out.drop(*drop)


def with_sequence(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str = "seq") -> DataFrame:
    """Add a 0-based position of each row within its key along ``order``."""
    out = running_sums(df, keys, order, bucket, {name: F.lit(1).cast("long")})
    return out.withColumn(name, F.col(name) - 1)


def blocked_window(
    df: DataFrame,
    keys: list[str],
    seq: str,
    halo: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> tuple[DataFrame, Window]:
    """Split numbered rows into blocks with ``halo`` rows copied from the previous block.

    Returns the expanded rows (with a boolean ``_halo`` marking copies) and a
    window ordered by ``seq`` within (keys, block). Evaluate frames reaching at
    most ``halo`` rows back on it, then drop rows where ``_halo`` is true.
    """
    size = max(block_rows, halo, 1)
    s = F.col(seq)
    own = F.floor(s / size).cast("long")
    if halo > 0:
        blocks = F.when(s % size >= size - halo, F.array(own, own + 1)).otherwise(F.array(own))
    else:
        blocks = F.array(own)
    out = df.withColumn("_blk", F.explode(blocks)).withColumn("_halo", F.col("_blk") != own)
    window = Window.partitionBy(*keys, "_blk").orderBy(seq)
    return out, window


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    keys: list[str] | None = None,
    tolerance_seconds: float | None = None,
    bucket_seconds: int = 86_400,
    match: str = "match",
) -> DataFrame:
    """Each left row with the latest right row at or before it (same keys).

    The right row's columns arrive as struct ``match`` (NULL when there is none,
    or when it lies more than ``tolerance_seconds`` earlier). Right rows sort
    before left rows at the same instant, so "at or before" includes equality.
    """
    keys = keys or []
    left_cols = [c for c in left.columns]
    right_payload = F.struct(*[F.col(c) for c in right.columns])
    lt = F.col(left_time)
    rt = F.col(right_time)

    def bucket_of(t: Column) -> Column:
        return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).cast("long")

    r_struct_type = right.select(right_payload.alias("r")).schema["r"].dataType
    l_struct_type = left.select(F.struct(*[F.col(c) for c in left_cols]).alias("l")).schema["l"].dataType
    l_side = left.select(
        *[F.col(k) for k in keys],
        lt.alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        F.lit(None).cast(r_struct_type).alias("_r"),
    )
    r_side = right.where(rt.isNotNull()).select(
        *[F.col(k) for k in keys],
        rt.alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(l_struct_type).alias("_l"),
        right_payload.alias("_r"),
    )
    both = l_side.unionByName(r_side).withColumn("_b", bucket_of(F.col("_t")))
    scan = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("_m", F.last("_r", ignorenulls=True).over(scan)).where(F.col("_kind") == 1)

    last_per_bucket = r_side.withColumn("_b", bucket_of(F.col("_t"))).groupBy(*keys, "_b").agg(
        F.max(F.struct(F.col("_t").alias("t"), F.col("_r").alias("r"))).alias("_last")
    )
    # A bucket holding left rows needs the latest right row of earlier buckets,
    # also when it has no right rows itself: scan the (small) list of bucket ids
    # of both sides, one row per (key, bucket), carrying the last right row forward.
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = (
        local.select(*keys, "_b").unionByName(last_per_bucket.select(*keys, "_b")).distinct()
    )
    carried = join_null_safe(all_buckets, last_per_bucket, [*keys, "_b"], "left").select(
        *keys, "_b", F.last(F.col("_last.r"), ignorenulls=True).over(earlier).alias("_p")
    )
    joined = join_null_safe(local, carried, [*keys, "_b"], "left")
    m = F.coalesce(F.col("_m"), F.col("_p"))
    if tolerance_seconds is not None:
        gap = (F.unix_micros(F.col("_t")) - F.unix_micros(m[right_time])) / F.lit(1_000_000)
        m = F.when(gap <= F.lit(float(tolerance_seconds)), m)
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols], m.alias(match))
