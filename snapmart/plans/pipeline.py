"""Landing queries and warehouse jobs run over an input root: each takes (spark, root).

``root`` holds the input tables (captured ``feed_responses``, the
``landing_files`` listing and the raw staging tables). Jobs never write to it:
each run gets a fresh folder under the cluster's shared checkpoint root for its
landing files, appended staging rows and warehouse tables, and reads ``root``'s
staging as the read-only base beneath them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart import session
from snapmart.operators import flow, reconcile
from snapmart.plans import backfill, dashboard, jobs, reprocess
from snapmart.plans.star import Star
from snapmart.sources import feeds, landing, tables
from snapmart.sources.storage import TableStore


def _responses(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return tables.read_input(spark, root, "feed_responses")


def _objects(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return tables.read_input(spark, root, "landing_files")


# Captured responses.

def price_response_decode(spark: SparkSession, root: str) -> DataFrame:
    return feeds.decode_price_responses(_responses(spark, root))


def sentiment_response_decode(spark: SparkSession, root: str) -> DataFrame:
    return feeds.decode_sentiment_responses(_responses(spark, root))


def price_payload_validate(spark: SparkSession, root: str) -> DataFrame:
    return feeds.validate_price_payloads(_responses(spark, root))


def sentiment_payload_validate(spark: SparkSession, root: str) -> DataFrame:
    return feeds.validate_sentiment_payloads(_responses(spark, root))


def envelope_wrap(spark: SparkSession, root: str) -> DataFrame:
    return feeds.envelope_wrap(_responses(spark, root))


def capture_audit(spark: SparkSession, root: str) -> DataFrame:
    return feeds.capture_audit(_responses(spark, root))


# Landed objects.

def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_manifest(_objects(spark, root))


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_scan(_objects(spark, root))


def price_flatten(spark: SparkSession, root: str) -> DataFrame:
    return landing.price_flatten(_objects(spark, root))


def sentiment_flatten(spark: SparkSession, root: str) -> DataFrame:
    return landing.sentiment_flatten(_objects(spark, root))


def landing_file_batch(spark: SparkSession, root: str, feed: str = "prices", n: int | None = 10) -> DataFrame:
    return landing.file_batch(_objects(spark, root), feed, n)


def landing_staging_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.staging_reconcile(_objects(spark, root), tables.raw_prices(spark, root), tables.raw_sentiment(spark, root))


def feed_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    return flow.feed_flow_hourly(_responses(spark, root), _objects(spark, root), tables.raw_prices(spark, root), tables.raw_sentiment(spark, root))


# Jobs, each in its own run folder.

def feed_capture_to_landing(spark: SparkSession, root: str) -> DataFrame:
    run = session.new_run_dir(spark, "capture")
    return jobs.feed_capture_to_landing(spark, _responses(spark, root), f"{run}/landing")


def landing_to_staging_load(spark: SparkSession, root: str) -> DataFrame:
    run = session.new_run_dir(spark, "load")
    return jobs.landing_to_staging_load(
        spark, _objects(spark, root), f"{run}/staging", f"{run}/quarantine", base_roots=[root]
    )


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_audit(landing_to_staging_load(spark, root))


def star_schema_build(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return jobs.star_schema_build(spark, root, session.new_run_dir(spark, "star"), as_of)


def star_incremental_refresh(spark: SparkSession, root: str, cutoff: str = "2024-01-20 00:00:00") -> DataFrame:
    return jobs.star_incremental_refresh(spark, root, session.new_run_dir(spark, "star"), cutoff)


def incremental_upsert(spark: SparkSession, root: str, cutoff: str = "2024-01-20 00:00:00") -> DataFrame:
    return jobs.incremental_upsert(spark, root, session.new_run_dir(spark, "upsert"), cutoff)


def fact_sentiment_upsert(spark: SparkSession, root: str, cutoff: str = "2024-01-20 00:00:00") -> DataFrame:
    return jobs.fact_sentiment_upsert(spark, root, session.new_run_dir(spark, "upsert"), cutoff)


def daily_backfill_replay(spark: SparkSession, root: str) -> DataFrame:
    return backfill.daily_backfill_replay(spark, root, session.new_run_dir(spark, "backfill"))


def quality_checks_run(spark: SparkSession, root: str) -> DataFrame:
    warehouse = session.new_run_dir(spark, "star")
    jobs.star_schema_build(spark, root, warehouse)
    return jobs.quality_checks_run(spark, root, warehouse)


def market_insights_run(spark: SparkSession, root: str) -> DataFrame:
    warehouse = session.new_run_dir(spark, "star")
    jobs.star_schema_build(spark, root, warehouse)
    return jobs.market_insights_run(spark, warehouse)


def hourly_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    run = session.new_run_dir(spark, "hourly")
    return jobs.hourly_refresh_run(
        spark, _responses(spark, root), _objects(spark, root),
        f"{run}/landing", f"{run}/staging", f"{run}/warehouse", base_roots=[root],
    )


def warehouse_setup_run(spark: SparkSession, root: str) -> DataFrame:
    run = session.new_run_dir(spark, "setup")
    return jobs.warehouse_setup_run(
        spark, _responses(spark, root), _objects(spark, root), f"{run}/landing", f"{run}/staging", f"{run}/warehouse",
    )


def landing_reprocess_run(spark: SparkSession, root: str) -> DataFrame:
    return reprocess.landing_reprocess_run(spark, _objects(spark, root), root, session.new_run_dir(spark, "reprocess"))


def single_model_refresh(spark: SparkSession, root: str, model: str = jobs.PRICE_FACT, cutoff: str = "2024-01-20 00:00:00") -> DataFrame:
    """Store the star of rows before ``cutoff``, then refresh one model of it from all rows."""
    session.configure(spark)
    warehouse = session.new_run_dir(spark, "star")
    older = (jobs.rows_before(rows, cutoff) for rows in (tables.clean_prices(spark, root), tables.clean_sentiment(spark, root)))
    jobs.build_star(TableStore(spark, warehouse), Star(*older))
    return jobs.single_model_refresh(spark, root, warehouse, model)


def dashboard_cache_refresh(spark: SparkSession, root: str, cutoff: str = "2024-01-20 00:00:00") -> DataFrame:
    """Store the price table of rows before ``cutoff``, then refresh it with the later ones."""
    session.configure(spark)
    store = TableStore(spark, session.new_run_dir(spark, "dashboard"))
    prices = tables.clean_prices(spark, root)
    for rows in (jobs.rows_before(prices, cutoff), prices):
        dashboard.refresh_dashboard(store, rows)
    return dashboard.read_dashboard(store)
