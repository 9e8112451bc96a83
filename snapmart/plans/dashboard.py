"""The stored price table that dashboards read: one row per coin and interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.operators import marts
from snapmart.sources.storage import TableStore

TABLE = "price_intervals"
SOURCES = "price_interval_sources"
DATE = "fetch_date"
INTERVAL_SECONDS = 900
MEASURES = ["open_price", "high_price", "low_price", "close_price", "market_cap", "total_volume"]
SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("interval_start", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("snapshots", T.LongType()),
    ]
)


def price_intervals(prices: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """First, highest, lowest and last price of each coin in every interval that has a snapshot.

    ``prices`` are cleaned staging rows; repeats of a snapshot count once.
    Market cap and volume are those of the last snapshot. Intervals start at
    multiples of ``seconds`` since midnight UTC.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("fetch_timestamp") / seconds) * seconds)
    first, last = (pick(F.struct("fetch_timestamp", "current_price", "market_cap", "total_volume")) for pick in (F.min, F.max))
    found = marts.snapshot_rows(prices).groupBy("coin_id", start.alias("interval_start")).agg(
        first.alias("first"), F.max("current_price").alias("high_price"), F.min("current_price").alias("low_price"),
        last.alias("last"), F.count(F.lit(1)).alias("snapshots"))
    return found.select("coin_id", "interval_start", F.col("first.current_price").alias("open_price"), "high_price", "low_price",
                        F.col("last.current_price").alias("close_price"), "last.market_cap", "last.total_volume", "snapshots")


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DATE, F.date_format("fetch_timestamp", "yyyyMMdd"))


def _fingerprints(prices: DataFrame) -> DataFrame:
    """Per fetch date, the number of staging rows and a sum of their hashes: any new, changed or lost row alters it."""
    return _dated(prices).groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*prices.columns).cast("decimal(38,0)")).alias("hashes"))


def refresh_dashboard(store: TableStore, prices: DataFrame) -> list[str]:
    """Bring the stored table in line with staging; return the fetch dates that were written.

    Only dates whose staging rows differ from those of the last refresh are
    built anew, so a late row costs its own date. The first refresh builds all.
    After a stop between the two writes the same dates are written again.
    """
    now = _fingerprints(prices).checkpoint()
    stored = store.read(SOURCES)
    before = now.limit(0) if stored is None else stored
    changed = now.exceptAll(before).unionByName(before.exceptAll(now))
    dates = sorted(r[0] for r in changed.select(DATE).distinct().collect())
    if dates or stored is None:
        rows = _dated(prices).where(F.col(DATE).isin(dates)).drop(DATE)
        intervals = price_intervals(rows).withColumn(DATE, F.date_format("interval_start", "yyyyMMdd")).checkpoint()
        store.overwrite_partitions(TABLE, intervals, [DATE], also=dates)
        store.publish(SOURCES, now)
    return dates


def read_dashboard(store: TableStore) -> DataFrame:
    return store.read(TABLE, T.StructType([*SCHEMA.fields, T.StructField(DATE, T.StringType())])).drop(DATE)
