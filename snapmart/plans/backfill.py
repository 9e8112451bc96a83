"""Backfilling the star over staging history, one committed run per UTC day.

What every open day adds is written by one set of jobs to folders that no
reader sees yet. The runs then only commit their own part, in order of day, so
hundreds of days cost little more than one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart import session
from snapmart.functions import keys as K
from snapmart.operators import marts
from snapmart.plans import jobs
from snapmart.plans.jobs import DATE_PARTITION, PRICE_FACT, SENT_FACT
from snapmart.sources import tables
from snapmart.sources.storage import Part, TableStore

PROGRESS = "backfill_days"
RUN = "run_date"


@dataclass(frozen=True)
class Day:
    """One day's newest fetches (None where a feed has none) and the newest of all days up to it."""

    day: date
    price_mark: datetime | None
    sentiment_mark: datetime | None
    prices_so_far: datetime | None
    sentiment_so_far: datetime | None

    @property
    def key(self) -> str:
        return self.day.strftime("%Y%m%d")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.date_format("fetch_timestamp", "yyyyMMdd"))


def staging_days(prices: DataFrame, sentiment: DataFrame) -> list[Day]:
    """Every UTC date with a fetch, ascending: the only thing that the driver holds."""
    feeds = prices.select("fetch_timestamp", F.when(F.col("coin_id").isNotNull(), F.col("fetch_timestamp")).alias("price"),
                          F.lit(None).cast("timestamp").alias("sentiment")) \
        .unionByName(sentiment.select("fetch_timestamp", F.lit(None).cast("timestamp").alias("price"), F.col("fetch_timestamp").alias("sentiment")))
    newest = feeds.groupBy(F.to_date("fetch_timestamp").alias("day")).agg(F.max("price").alias("price"), F.max("sentiment").alias("sentiment"))
    days: list[Day] = []
    for row in newest.orderBy("day").collect():
        before = days[-1] if days else None
        days.append(Day(row["day"], row["price"], row["sentiment"], row["price"] or (before and before.prices_so_far),
                        row["sentiment"] or (before and before.sentiment_so_far)))
    return days


def state_by_run(latest: DataFrame, key: str, runs: DataFrame) -> DataFrame:
    """The latest row of each key as of every run, from (key, day, r) with its latest row ``r`` of each day.

    ``runs`` has one row per day to commit. A key's row stands from its own day
    to the day before its next one.
    """
    until = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    every_run = runs.agg(F.collect_list(RUN).alias("every_run"))
    stands = F.filter("every_run", lambda run: (run >= F.col("day")) & (F.col("until").isNull() | (run < F.col("until"))))
    spans = latest.select(key, "day", until.alias("until"), "r.*").join(F.broadcast(every_run))
    return spans.withColumn(RUN, F.explode(stands)).drop("day", "until", "every_run")


def prepare_runs(store: TableStore, prices: DataFrame, sentiment: DataFrame, days: list[Day], as_of=None) -> dict[str, str]:
    """Write what the runs of ``days`` add to each star table; return the folders by table."""
    runs = store.spark.createDataFrame([(d.key, d.prices_so_far) for d in days], f"{RUN} string, newest timestamp")
    prices, sentiment = _with_day(prices), _with_day(sentiment)
    of_runs = lambda rows: rows.join(F.broadcast(runs.select(F.col(RUN).alias("day"))), "day", "left_semi").drop("day")
    priced = prices.where(F.col("coin_id").isNotNull())

    coins = priced.groupBy("coin_id", "day").agg(F.max(F.struct("fetch_timestamp", *marts.PRICE_ROW_ORDER)).alias("r"))
    coins = state_by_run(coins, "coin_id", runs).join(F.broadcast(runs), RUN).select(
        K.coin_key("coin_id").alias("coin_key"), "coin_id", "symbol", "name",
        (F.col("newest") if as_of is None else F.lit(as_of).cast("timestamp")).alias("effective_date"),
        K.open_end().alias("expiry_date"), F.lit(True).alias("is_current"), RUN)
    readings = sentiment.groupBy(K.sentiment_id("timestamp").alias("sentiment_id"), "day") \
        .agg(F.max(F.struct("fetch_timestamp", "value", "value_classification", "source", "timestamp")).alias("r"))
    readings = marts.sentiment_fact_columns(state_by_run(readings, "sentiment_id", runs), RUN)

    added = {
        "dim_coin": (coins, S.DIM_COIN, RUN),
        "dim_timestamp": (jobs.dated(marts.dim_timestamp(of_runs(prices), of_runs(sentiment))), S.DIM_TIMESTAMP, DATE_PARTITION),
        PRICE_FACT: (jobs.dated(marts.fact_price_snapshots(of_runs(priced))), S.FACT_PRICE_SNAPSHOTS, DATE_PARTITION),
        SENT_FACT: (readings, S.FACT_SENTIMENT, RUN),
    }
    folders: dict[str, str] = {}

    def write(name: str) -> None:
        rows, schema, column = added[name]
        folders[name] = store.prepare(name, jobs.gate_required(rows, schema), column)

    jobs.in_parallel(
        *[lambda name=name: write(name) for name in added],
        lambda: store.publish("price_rows_without_coin", prices.where(F.col("coin_id").isNull()).drop("day")),
    )
    return folders


def commit_run(store: TableStore, folders: dict[str, str], day: Day) -> None:
    """Make one day's part of the prepared tables current, advance the marks and record the day, in one step."""
    parts = [Part("dim_timestamp", folders["dim_timestamp"], DATE_PARTITION, day.key)]
    if day.prices_so_far:
        parts.append(Part("dim_coin", folders["dim_coin"], RUN, day.key, whole=True))
    if day.price_mark:
        parts.append(Part(PRICE_FACT, folders[PRICE_FACT], DATE_PARTITION, day.key))
    if day.sentiment_so_far:
        parts.append(Part(SENT_FACT, folders[SENT_FACT], RUN, day.key, whole=True))
    store.commit_run(PROGRESS, day.day.isoformat(), parts, {"prices": day.price_mark, "sentiment": day.sentiment_mark})


def daily_backfill_replay(spark: SparkSession, staging_root: str, warehouse_root: str, as_of=None) -> DataFrame:
    """Commit one run per UTC day of staging history, in order, resuming at the first day not committed.

    After each run the stored tables equal a full build over the days so far.
    Returns (table_name, row_count) of the star after the last day.
    """
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    prices, sentiment = tables.clean_prices(spark, staging_root), tables.clean_sentiment(spark, staging_root)
    committed = store.done(PROGRESS)
    days = [d for d in staging_days(prices, sentiment) if d.day.isoformat() not in committed]
    if days:
        jobs.create_warehouse_tables(store)
        folders = prepare_runs(store, prices, sentiment, days, as_of)
        for day in days:
            commit_run(store, folders, day)
    return jobs.star_counts(store)
