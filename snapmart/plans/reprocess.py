"""Reprocessing the landing zone: staging repaired from its files, and the star brought in line.

Raw staging is kept as stored tables by fetch date here, so that rows can be
replaced and disappear. Only the dates of reprocessed files are rewritten, in
staging and in the dated star tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart import session
from snapmart.operators import marts
from snapmart.operators.reconcile import loadable_files
from snapmart.operators.staging import stg_prices, stg_sentiment
from snapmart.plans import jobs
from snapmart.plans.jobs import DATE_PARTITION, PRICE_FACT, SENT_FACT, dated, gate_required
from snapmart.plans.star import Star
from snapmart.sources import landing, tables
from snapmart.sources.storage import TableStore, table_counts

STAGING = {"stg_prices_raw": S.STG_PRICES_RAW, "stg_sentiment_raw": S.STG_SENTIMENT_RAW}


def _by_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DATE_PARTITION, F.date_format("fetch_timestamp", "yyyyMMdd"))


def read_staging(store: TableStore, name: str, with_date: bool = False) -> DataFrame | None:
    """A stored raw staging table, or None when none is stored."""
    fields = [S.T.StructField(f.name, f.dataType, True) for f in STAGING[name].fields]
    rows = store.read(name, S.T.StructType([*fields, S.T.StructField(DATE_PARTITION, S.T.StringType())]))
    return rows if rows is None or with_date else rows.drop(DATE_PARTITION)


def replace_fetches(store: TableStore, name: str, rows: DataFrame) -> list[str]:
    """Make ``rows`` all that a stored staging table holds of their fetch times; return the dates touched.

    Rows of other fetch times stay as they are, repeats included. Doing it
    again changes nothing.
    """
    rows = _by_date(rows).checkpoint()
    touched = sorted(r[0] for r in rows.select(DATE_PARTITION).distinct().collect())
    kept = read_staging(store, name, with_date=True).where(F.col(DATE_PARTITION).isin(touched)) \
        .join(rows.select("fetch_timestamp").distinct(), "fetch_timestamp", "left_anti")
    store.overwrite_partitions(name, kept.unionByName(rows).checkpoint(), [DATE_PARTITION], also=touched)
    return touched


def refresh_dates(store: TableStore, star: Star, dates: list[str]) -> None:
    """Make the stored star equal to ``star``, given that staging changed only on these fetch dates.

    Facts and times of a date follow from its staging rows alone, so they are
    built anew for these dates and rows without a source disappear. Coins and
    sentiment readings may fall back to rows of any other date; those small
    tables are written in full.
    """
    on_dates = lambda rows: _by_date(rows).where(F.col(DATE_PARTITION).isin(dates)).drop(DATE_PARTITION)
    prices, sentiment = on_dates(star.prices), on_dates(star.sentiment)

    def replace(name: str, rows: DataFrame, schema: S.T.StructType) -> None:
        store.overwrite_partitions(name, dated(gate_required(rows, schema)).checkpoint(), [DATE_PARTITION], also=dates)

    jobs.in_parallel(
        lambda: store.publish("dim_coin", gate_required(star.dim_coin, S.DIM_COIN)),
        lambda: replace("dim_timestamp", marts.dim_timestamp(prices, sentiment), S.DIM_TIMESTAMP),
        lambda: replace(PRICE_FACT, marts.fact_price_snapshots(prices), S.FACT_PRICE_SNAPSHOTS),
        lambda: store.publish(SENT_FACT, gate_required(star.fact_sentiment, S.FACT_SENTIMENT)),
    )


def landing_reprocess_run(spark: SparkSession, objects: DataFrame, staging_root: str, warehouse_root: str, as_of=None) -> DataFrame:
    """Replace staging rows by what the landed files hold, and bring the star in line with them.

    The first run stores the staging tables of ``staging_root`` and their star.
    Returns (table_name, rows_before, row_count) of the two staging and four
    star tables. A second run, or a restart after a stop, ends with the same
    tables: every step replaces whole fetch times or dates.
    """
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    for name in STAGING:
        if read_staging(store, name) is None:
            store.publish(name, _by_date(tables.read_input(spark, staging_root, name)), [DATE_PARTITION])
    stored_star = lambda: Star(stg_prices(read_staging(store, "stg_prices_raw")), stg_sentiment(read_staging(store, "stg_sentiment_raw")), as_of)
    if len(jobs.read_star(store)) < len(S.STAR_TABLES):
        jobs.build_star(store, stored_star())
    now = lambda: table_counts(spark, {**{name: read_staging(store, name) for name in STAGING}, **jobs.read_star(store)})
    before = now()  # no version is ever deleted, so these tables can still be counted afterwards

    files = loadable_files(objects, read_staging(store, "stg_prices_raw"), read_staging(store, "stg_sentiment_raw")).checkpoint()
    dates = replace_fetches(store, "stg_prices_raw", landing.flatten_prices(files).select(*landing.STAGING_PRICE_COLUMNS))
    dates += replace_fetches(store, "stg_sentiment_raw", landing.flatten_sentiment(files).select(*landing.STAGING_SENTIMENT_COLUMNS))
    refresh_dates(store, stored_star(), sorted({*dates}))
    return before.withColumnRenamed("row_count", "rows_before").join(now(), "table_name")
