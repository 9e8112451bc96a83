"""Structured Streaming queries over staging and landing streams.

Each function takes streaming DataFrames plus the folders its sink and
checkpoint live in, and returns the started ``StreamingQuery``. Sinks that
merge state are ``foreachBatch`` functions whose effects are idempotent by key,
so the at-least-once replay of a micro-batch after a failure changes nothing;
restarting from the checkpoint resumes where the query stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions import keys as K
from snapmart.operators.marts import PRICE_ROW_ORDER
from snapmart.operators.staging import stg_prices
from snapmart.sources.storage import TableStore
from snapmart.streaming.checks import StreamChecks
from snapmart.streaming.landed import StreamStaging

# Hex digits mapped to their mirror (d -> 15 - d): reverses the order of
# equal-length hex keys, so "greatest" picks the smallest key.
HEX = "0123456789abcdef"
HEX_MIRROR = "fedcba9876543210"


def _start(stream: DataFrame, checkpoint: str, batch_fn=None, trigger_once: bool = True, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def landing_stream_load(objects: DataFrame, staging_root: str, quarantine_root: str, checkpoint: str,
                        trigger_once: bool = True, base_roots=()) -> StreamingQuery:
    """Load landed objects into the stored staging of ``staging_root`` as they arrive, each file once.

    However the objects arrive, the rows end equal to those that one batch load
    over ``base_roots`` appends; read them with :class:`StreamStaging`.
    """
    staging = StreamStaging(TableStore(objects.sparkSession, staging_root), base_roots)

    def load(batch: DataFrame, batch_id: int) -> None:
        staging.load(batch, quarantine_root)

    return _start(objects, checkpoint, load, trigger_once)


def stream_dedup(prices: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Drop re-delivered price rows, keyed by coin and fetch time, however late they arrive.

    A row is dropped only when its key has been kept before, so the state holds
    every key seen (a coin id and a time each) and no watermark cuts it. Rows
    without a coin id have no key and are all kept. The file sink is
    exactly-once.
    """
    keyed = prices.where(F.col("coin_id").isNotNull()).dropDuplicates(["coin_id", "fetch_timestamp"])
    deduped = keyed.unionByName(prices.where(F.col("coin_id").isNull()))
    writer = deduped.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _publish(store: TableStore, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.publish(name, batch)
    return write


def stream_hourly_counts(prices: DataFrame, store: TableStore, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Cleaned price rows per hourly tumbling window of fetch time; late rows still count.

    The aggregation state holds one count per hour, so it stays small without a
    watermark; each trigger republishes the complete counts as a table version.
    """
    counts = (
        stg_prices(prices)
        .groupBy(F.window("fetch_timestamp", "1 hour").alias("w"))
        .agg(F.count("*").alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    )
    return _start(counts, checkpoint, _publish(store, "hourly_counts"), trigger_once, "complete")


def stream_latest_per_coin(prices: DataFrame, store: TableStore, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Each coin's newest snapshot (greatest second, ties to the smallest snapshot_id).

    A streaming max over one struct per coin: the state is one row per coin and
    a late row older than the current pick never wins.
    """
    rows = stg_prices(prices).where(F.col("coin_id").isNotNull())
    sid = K.snapshot_id("coin_id", "fetch_timestamp")
    pick = F.max(
        F.struct(
            K.timestamp_key("fetch_timestamp").alias("k"),
            F.translate(sid, HEX, HEX_MIRROR).alias("m"),
            *[F.col(c) for c in PRICE_ROW_ORDER],
            F.col("fetch_timestamp"),
        )
    )
    latest = rows.groupBy("coin_id").agg(pick.alias("r")).select(
        K.coin_key("coin_id").alias("coin_key"),
        "coin_id",
        F.translate(F.col("r.m"), HEX_MIRROR, HEX).alias("snapshot_id"),
        F.col("r.fetch_timestamp").alias("fetch_timestamp"),
        F.col("r.current_price").alias("current_price"),
        F.col("r.market_cap").alias("market_cap"),
        F.col("r.price_change_percentage_24h").alias("price_change_percentage_24h"),
    )
    return _start(latest, checkpoint, _publish(store, "latest_per_coin"), trigger_once, "complete")
