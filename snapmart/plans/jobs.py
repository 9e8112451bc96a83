"""Warehouse jobs: landing, staging loads, star builds and refreshes, checks, report runs.

Jobs persist their results with :class:`snapmart.sources.storage.TableStore`
and are safe to rerun: a rerun or a restart after a stop ends with the same
files and tables and appends no staging row twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart import session
from snapmart.functions import keys as K
from snapmart.operators import insights, marts, quality
from snapmart.plans.star import Star
from snapmart.sources import feeds, landing, tables
from snapmart.sources.storage import TableStore, read_or_none, table_counts

PRICE_FACT = "fact_price_snapshots"
SENT_FACT = "fact_sentiment"
DATE_PARTITION = "fetch_date"
# Star tables stored by fetch date, so that a refresh opens and writes only the dates it touches.
DATED_TABLES = (PRICE_FACT, "dim_timestamp")


def gate_required(df: DataFrame, schema: S.T.StructType) -> DataFrame:
    return marts.enforce_required(df, S.required_columns(schema))


def dated(table: DataFrame) -> DataFrame:
    """A table with its fetch date (from the time key) as a partition column."""
    return table.withColumn(DATE_PARTITION, F.substring("timestamp_key", 1, 8))


def create_warehouse_tables(store: TableStore) -> None:
    """Create the four star tables, empty and with their declared schemas, where absent.

    Required columns are declared NOT NULL in the schemas; Parquet does not
    enforce that, so every later write is gated on them instead.
    """
    for name, schema in S.STAR_TABLES.items():
        if store.current_version(name) is None:
            empty = store.spark.createDataFrame([], schema)
            if name in DATED_TABLES:
                store.publish(name, dated(empty), [DATE_PARTITION])
            else:
                store.publish(name, empty)


def _stored_schema(name: str) -> S.T.StructType:
    schema = S.T.StructType([S.T.StructField(f.name, f.dataType, True) for f in S.STAR_TABLES[name].fields])
    return schema.add(DATE_PARTITION, S.T.StringType()) if name in DATED_TABLES else schema


def read_star(store: TableStore) -> dict[str, DataFrame]:
    """The four stored star tables (absent ones are left out)."""
    out = {}
    for name in S.STAR_TABLES:
        df = store.read(name, _stored_schema(name))
        if df is not None:
            out[name] = df.drop(DATE_PARTITION)
    return out


def star_counts(store: TableStore) -> DataFrame:
    return table_counts(store.spark, read_star(store))


def _max_ts(df: DataFrame):
    return df.agg(F.max("fetch_timestamp")).first()[0]


def in_parallel(*steps) -> None:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure.

    Steps write to different folders, so they never share an output directory.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        for f in futures:
            f.result()


def build_star(store: TableStore, star: Star) -> None:
    """Write the four star tables in full from a modelled star.

    Each write fails, leaving the previous version current, when a required
    column would hold NULL. Price rows without a coin id enter no table and are
    kept aside in ``price_rows_without_coin``. Each feed's mark advances only
    after its fact is written.
    """
    def prices() -> None:
        store.publish(PRICE_FACT, dated(gate_required(star.fact_price_snapshots, S.FACT_PRICE_SNAPSHOTS)), [DATE_PARTITION])
        store.advance_mark("prices", _max_ts(star.prices.where(F.col("coin_id").isNotNull())))

    def sentiment() -> None:
        store.publish(SENT_FACT, gate_required(star.fact_sentiment, S.FACT_SENTIMENT))
        store.advance_mark("sentiment", _max_ts(star.sentiment))

    in_parallel(
        lambda: store.publish("dim_coin", gate_required(star.dim_coin, S.DIM_COIN)),
        lambda: store.publish("dim_timestamp", dated(gate_required(star.dim_timestamp, S.DIM_TIMESTAMP)), [DATE_PARTITION]),
        prices,
        sentiment,
        lambda: store.publish("price_rows_without_coin", star.prices.where(F.col("coin_id").isNull())),
    )


def merge_price_fact(store: TableStore, batch_fact: DataFrame) -> None:
    """Upsert fact rows by snapshot_id, rewriting only the fetch dates the batch touches.

    A key in both the stored fact and the batch takes the batch row. Rows of
    untouched dates are never read or written. Replaying a batch is a no-op.
    """
    target = store.read(PRICE_FACT, _stored_schema(PRICE_FACT))
    batch = dated(batch_fact)
    if target is None:
        store.publish(PRICE_FACT, batch, [DATE_PARTITION])
        return
    touched = batch.select(DATE_PARTITION).distinct()
    kept = target.join(touched, DATE_PARTITION, "left_semi").join(
        batch.select("snapshot_id"), "snapshot_id", "left_anti"
    )
    merged = kept.unionByName(batch.select(*kept.columns))
    # Materialize once: the touched dates are listed, then the rows written.
    merged = merged.checkpoint(eager=True)
    store.overwrite_partitions(PRICE_FACT, merged, [DATE_PARTITION])


def upsert_sentiment(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per sentiment_id, the row with the greater timestamp_key; ties go to the batch."""
    if target is None:
        return batch
    both = target.withColumn("_side", F.lit(0)).unionByName(batch.withColumn("_side", F.lit(1)))
    cols = [c for c in batch.columns if c != "sentiment_id"]
    rest = [c for c in cols if c != "timestamp_key"]
    best = both.groupBy("sentiment_id").agg(F.max(F.struct("timestamp_key", "_side", *rest)).alias("r"))
    return best.select("sentiment_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def incremental_run(
    store: TableStore, prices: DataFrame, sentiment: DataFrame, as_of=None, loaded: DataFrame | None = None
) -> None:
    """One incremental refresh of a stored star from cleaned staging rows.

    Dimensions are rebuilt. Each fact takes the rows after its feed's committed
    mark plus earlier rows that are missing from it or have changed, merges them by key, and only then
    advances the mark. The four tables are refreshed as concurrent jobs.

    ``loaded`` (feed, fetch_timestamp) lists the fetches appended to staging
    since the last refresh, as the loader logs them. Earlier rows can only
    have arrived with those fetches, so the facts then merge just their rows
    (complete key groups, since a key includes its fetch time) instead of
    anti-joining all of staging history against the whole fact.
    """
    star = Star(prices, sentiment, as_of)
    if store.current_version(PRICE_FACT) is None or store.current_version(SENT_FACT) is None:
        build_star(store, star)
        return
    in_parallel(
        lambda: store.publish("dim_coin", gate_required(star.dim_coin, S.DIM_COIN)),
        lambda: store.publish("dim_timestamp", dated(gate_required(star.dim_timestamp, S.DIM_TIMESTAMP)), [DATE_PARTITION]),
        lambda: _refresh_price_fact(store, prices, loaded),
        lambda: _refresh_sentiment_fact(store, sentiment, loaded),
    )


def _refresh_price_fact(store: TableStore, prices: DataFrame, loaded: DataFrame | None = None) -> None:
    priced = prices.where(F.col("coin_id").isNotNull())
    mark = store.mark("prices")
    target = store.read(PRICE_FACT, _stored_schema(PRICE_FACT))
    if mark is None:
        batch_rows = priced
    else:
        newer = priced.where(F.col("fetch_timestamp") > F.lit(mark))
        older = priced.where(F.col("fetch_timestamp") <= F.lit(mark))
        if loaded is not None:
            # All rows of a logged fetch share its fetch time, so these are
            # complete key groups: their fact rows are exactly the full-build
            # rows and replace stored ones.
            fetches = loaded.where(F.col("feed") == "prices").select("fetch_timestamp").distinct()
            batch_rows = newer.unionByName(older.join(fetches, "fetch_timestamp", "left_semi"))
        else:
            # Rows of one key share its fetch time, so earlier rows form complete
            # keys too: those whose fact row is missing or has changed are merged.
            fact = marts.fact_price_snapshots(older)
            state = F.xxhash64(*fact.columns)
            stored = target.select(F.col("snapshot_id").alias("_sid"), state.alias("_state"))
            changed = fact.join(stored, (F.col("snapshot_id") == F.col("_sid")) & (state == F.col("_state")), "left_anti")
            merge_price_fact(store, gate_required(marts.fact_price_snapshots(newer).unionByName(changed), S.FACT_PRICE_SNAPSHOTS))
            store.advance_mark("prices", _max_ts(priced))
            return
    merge_price_fact(store, gate_required(marts.fact_price_snapshots(batch_rows), S.FACT_PRICE_SNAPSHOTS))
    store.advance_mark("prices", _max_ts(priced))


def _refresh_sentiment_fact(store: TableStore, sentiment: DataFrame, loaded: DataFrame | None = None) -> None:
    """Merge new and late sentiment rows into the stored fact.

    Earlier rows are merged by the fact's own rule (the latest fetch of a
    reading wins) rather than only when their key is missing: a late fetch of
    a stored reading may be its latest one. The fact is one row per daily
    reading, so merging all earlier rows when no load log bounds them is cheap.
    """
    s_mark = store.mark("sentiment")
    s_target = store.read(SENT_FACT, _stored_schema(SENT_FACT))
    if s_mark is None:
        s_rows = sentiment
    else:
        s_new = sentiment.where(F.col("fetch_timestamp") > F.lit(s_mark))
        s_old = sentiment.where(F.col("fetch_timestamp") <= F.lit(s_mark))
        if loaded is not None:
            fetches = loaded.where(F.col("feed") == "sentiment").select("fetch_timestamp").distinct()
            s_old = s_old.join(fetches, "fetch_timestamp", "left_semi")
        s_rows = s_new.unionByName(s_old)
    merged = upsert_sentiment(s_target, marts.fact_sentiment(s_rows)).checkpoint(eager=True)
    store.publish(SENT_FACT, gate_required(merged, S.FACT_SENTIMENT))
    store.advance_mark("sentiment", _max_ts(sentiment))


def rows_before(df: DataFrame, before) -> DataFrame:
    return df.where(F.col("fetch_timestamp") < F.lit(before).cast("timestamp"))


def star_schema_build(spark: SparkSession, staging_root: str, warehouse_root: str, as_of=None) -> DataFrame:
    """Build the star in full from raw staging and return (table_name, row_count)."""
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    build_star(store, Star.from_staging(spark, staging_root, as_of))
    return star_counts(store)


def star_incremental_refresh(
    spark: SparkSession, staging_root: str, warehouse_root: str,
    cutoff: str = "2024-01-20 00:00:00", as_of=None,
) -> DataFrame:
    """Build from rows before ``cutoff``, then refresh incrementally over all rows."""
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    prices = tables.clean_prices(spark, staging_root)
    sentiment = tables.clean_sentiment(spark, staging_root)
    build_star(store, Star(rows_before(prices, cutoff), rows_before(sentiment, cutoff), as_of))
    incremental_run(store, prices, sentiment, as_of)
    return star_counts(store)


def incremental_upsert(
    spark: SparkSession, staging_root: str, warehouse_root: str,
    cutoff: str = "2024-01-20 00:00:00", overlap_days: int = 2,
) -> DataFrame:
    """Store the price fact of rows before ``cutoff``, merge the fact of rows from
    ``cutoff - overlap`` on, and return the stored result."""
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    prices = tables.clean_prices(spark, staging_root)
    start = F.lit(cutoff).cast("timestamp") - F.expr(f"INTERVAL {int(overlap_days)} DAYS")
    store.publish(PRICE_FACT, dated(marts.fact_price_snapshots(rows_before(prices, cutoff))), [DATE_PARTITION])
    merge_price_fact(store, marts.fact_price_snapshots(prices.where(F.col("fetch_timestamp") >= start)))
    return store.read(PRICE_FACT, _stored_schema(PRICE_FACT)).drop(DATE_PARTITION)


def fact_sentiment_upsert(
    spark: SparkSession, staging_root: str, warehouse_root: str,
    cutoff: str = "2024-01-20 00:00:00", overlap_days: int = 2,
) -> DataFrame:
    """Store the sentiment fact of rows before ``cutoff``, merge a later batch, return it."""
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    sentiment = tables.clean_sentiment(spark, staging_root)
    start = F.lit(cutoff).cast("timestamp") - F.expr(f"INTERVAL {int(overlap_days)} DAYS")
    store.publish(SENT_FACT, marts.fact_sentiment(rows_before(sentiment, cutoff)))
    batch = marts.fact_sentiment(sentiment.where(F.col("fetch_timestamp") >= start))
    merged = upsert_sentiment(store.read(SENT_FACT, _stored_schema(SENT_FACT)), batch).checkpoint(eager=True)
    store.publish(SENT_FACT, merged)
    return store.read(SENT_FACT, _stored_schema(SENT_FACT))


def quality_checks_run(spark: SparkSession, staging_root: tables.Roots, warehouse_root: str, fail_on_star: bool = True) -> DataFrame:
    """Run the 23 checks on the staging views and the stored star; record and gate.

    Results are written as the table ``quality_results``; the run raises when any
    check on a star table fails (staging failures are only reported).
    """
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    models = {"stg_prices": tables.clean_prices(spark, staging_root), "stg_sentiment": tables.clean_sentiment(spark, staging_root)}
    models.update(read_star(store))
    store.publish("quality_results", quality.quality_report(models))
    results = store.read("quality_results")
    failed = quality.star_failed(results).count()
    if fail_on_star and failed:
        raise RuntimeError(f"{failed} star quality checks failed")
    return results


def single_model_refresh(
    spark: SparkSession, staging_root: tables.Roots, warehouse_root: str, model: str = PRICE_FACT, as_of=None,
) -> DataFrame:
    """Store one star table anew from all of staging and run its checks against the tables as stored.

    The other tables keep their rows. A fact refreshed alone may therefore name
    coins or fetch times that an older dimension lacks: its relationship checks
    report such rows, which stay. The staging views always show all rows.
    """
    known = {c.model for c in quality.CHECKS}
    if model not in known:
        raise ValueError(f"{model} is none of {sorted(known)}")
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    star = Star(tables.clean_prices(spark, staging_root), tables.clean_sentiment(spark, staging_root), as_of)
    if model in S.STAR_TABLES:
        rows = gate_required(star.tables()[model], S.STAR_TABLES[model])
        store.publish(model, *((dated(rows), [DATE_PARTITION]) if model in DATED_TABLES else (rows,)))
    return quality.quality_report({"stg_prices": star.prices, "stg_sentiment": star.sentiment, **read_star(store)}, only=[model])


def market_insights_run(spark: SparkSession, warehouse_root: str, k: int = 10) -> DataFrame:
    """Write top coins, leaders' price trends and sentiment against price; return the summary."""
    session.configure(spark)
    store = TableStore(spark, warehouse_root)
    star = read_star(store)
    fact, coins, times = star[PRICE_FACT], star["dim_coin"], star["dim_timestamp"]
    store.publish("report_top_coins", insights.top_coins_by_market_cap(fact, coins, k))
    store.publish("report_price_trends", insights.price_trends(fact, coins, times))
    store.publish("report_sentiment_vs_price", insights.sentiment_vs_price(star[SENT_FACT], fact, times))
    return insights.insight_summary(store.read("report_sentiment_vs_price"))


def write_envelopes(envelopes: DataFrame, landing_root: str, bucket: str) -> DataFrame:
    """Write each envelope as one indented JSON file at <root>/<bucket>/<file_path>.

    Runs inside executor tasks (Arrow batches through ``mapInPandas``) with a
    filesystem client for the root's scheme; returns (path, bytes) per file.
    A file already holding the same bytes is left alone, so reruns and task
    retries change nothing; only a newer response for the same second
    replaces a landed file.
    """
    docs = envelopes.select(
        F.concat(F.lit(bucket + "/"), F.col("file_path")).alias("path"),
        feeds.envelope_text(envelopes).alias("text"),
    )
    root = landing_root.rstrip("/")

    def write(batches):
        import posixpath

        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        for pdf in batches:
            sizes = []
            for path, text in zip(pdf["path"], pdf["text"]):
                full = posixpath.join(base, path)
                data = text.encode("utf-8")
                info = fs.get_file_info(full)
                same = False
                if info.type == pafs.FileType.File and info.size == len(data):
                    with fs.open_input_stream(full) as existing:
                        same = existing.read() == data
                if not same:
                    fs.create_dir(posixpath.dirname(full), recursive=True)
                    with fs.open_output_stream(full) as out:
                        out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "bytes": pd.Series(sizes, dtype="int64")})

    return docs.mapInPandas(write, "path string, bytes long")


def feed_capture_to_landing(spark: SparkSession, responses: DataFrame, landing_root: str, bucket: str = "capture") -> DataFrame:
    """Validate captured responses, land accepted ones as envelope files, return the triage.

    When several accepted responses of a feed fall in one second, the latest
    received one is written to that second's file.
    """
    session.configure(spark)
    env = feeds.envelope_wrap(responses)
    latest = env.groupBy("file_path").agg(F.max(F.struct("fetch_timestamp", "request_id")).alias("_w"))
    chosen = env.join(
        latest.select("file_path", F.col("_w.request_id").alias("request_id")), ["file_path", "request_id"]
    )
    write_envelopes(chosen, landing_root, bucket).agg(F.count("*")).collect()
    return triage(responses)


def triage(responses: DataFrame) -> DataFrame:
    """(request_id, feed, accepted, reason, fetch_timestamp, file_path, num_records)."""
    t = feeds.triage_responses(responses)
    return t.select(
        "request_id",
        "feed",
        "accepted",
        "reason",
        F.col("received_at").alias("fetch_timestamp"),
        F.when(F.col("accepted"), K.landing_path("feed", "received_at")).alias("file_path"),
        F.when(F.col("accepted"), F.size("_records")).cast("long").alias("num_records"),
    )


def init_staging(spark: SparkSession, staging_root: str) -> None:
    """Create empty raw staging tables in a writable root (only where absent).

    A load appends here and reads it together with read-only base roots, so
    existing staging history is never copied.
    """
    for name in ("stg_prices_raw", "stg_sentiment_raw"):
        target = tables.table_path(staging_root, name)
        if read_or_none(spark, target) is not None:
            continue
        spark.createDataFrame([], tables.INPUT_SCHEMAS[name]).write.mode("append").parquet(target)


def quarantine_files(assessed: DataFrame, quarantine_root: str) -> None:
    """Append the broken files of a load with their reason, except those recorded there before."""
    broken = assessed.where(F.col("status") == "quarantined").select("file_path", "feed", "reason", "fetch_timestamp")
    known = read_or_none(assessed.sparkSession, quarantine_root, broken.schema)
    if known is not None:
        same = [F.col(f"broken.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("file_path", "reason", "fetch_timestamp")]
        broken = broken.alias("broken").join(known.alias("known"), same, "left_anti")
    broken.write.mode("append").parquet(quarantine_root)


def landing_to_staging_load(
    spark: SparkSession, objects: DataFrame, staging_root: str, quarantine_root: str,
    base_roots: tuple[str, ...] | list[str] = (),
    load_log: str | None = None,
) -> DataFrame:
    """Load landed objects into the raw staging tables, each file once.

    Rows are appended under ``staging_root``; ``base_roots`` hold earlier,
    read-only staging. Files already loaded (their envelope fetch time is in
    the feed's staging table, base or appended) are skipped, so a rerun or a
    restart appends nothing twice. Broken files are written with their reason
    to ``quarantine_root``, once each. When ``load_log`` is given, each loaded
    file's (feed, fetch_timestamp, file_path, loaded_at) is appended there
    before its rows, for refreshes to find late fetches without scanning
    history. Returns (file_path, feed, status, rows).
    """
    session.configure(spark)
    init_staging(spark, staging_root)
    everything = [*base_roots, staging_root]
    staged_p = tables.raw_prices(spark, everything)
    staged_s = tables.raw_sentiment(spark, everything)
    assessed, others = landing.load_plan(objects, staged_p, staged_s)
    # The plan reads the staging tables it appends to; materialize it first.
    assessed = assessed.checkpoint(eager=True)
    loaded = assessed.where(F.col("status") == "loaded")
    prices = landing.flatten_prices(loaded).select(*landing.STAGING_PRICE_COLUMNS)
    sentiment = landing.flatten_sentiment(loaded).select(*landing.STAGING_SENTIMENT_COLUMNS)

    # The log comes before the rows: after a stop in between, the rows are
    # loaded and logged again, while a row without a log entry would never reach
    # the refreshes.
    if load_log:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        loaded.select("feed", "fetch_timestamp", "file_path", F.lit(now).alias("loaded_at")).write.mode(
            "append"
        ).parquet(load_log)
    # Three independent appends to different folders, run as concurrent jobs.
    in_parallel(
        lambda: quarantine_files(assessed, quarantine_root),
        lambda: prices.write.mode("append").parquet(tables.table_path(staging_root, "stg_prices_raw")),
        lambda: sentiment.write.mode("append").parquet(tables.table_path(staging_root, "stg_sentiment_raw")),
    )
    return landing.load_status(assessed, others)


def captured_objects(spark: SparkSession, landing_root: str) -> DataFrame:
    """Files that captures have landed; none before the first accepted response has made the folder."""
    try:
        return landing.read_landing_objects(spark, landing_root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], S.LANDING_FILES)


def hourly_refresh_run(
    spark: SparkSession,
    responses: DataFrame,
    objects: DataFrame,
    landing_root: str,
    staging_root: str,
    warehouse_root: str,
    as_of=None,
    base_roots: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Land captured responses, load landed files, refresh the star, run the checks.

    Staging is ``base_roots`` (read-only history) plus ``staging_root`` (where
    this job appends). Every step is idempotent, so a stopped run is simply
    started again.
    """
    feed_capture_to_landing(spark, responses, landing_root, "capture")
    captured = captured_objects(spark, landing_root)
    all_objects = objects.unionByName(captured.select(*objects.columns))
    log = f"{warehouse_root}/_load_log"
    landing_to_staging_load(
        spark, all_objects, staging_root, f"{warehouse_root}/_quarantine", base_roots=base_roots, load_log=log
    )
    everything = [*base_roots, staging_root]
    store = TableStore(spark, warehouse_root)
    pending = pending_loads(store, log)
    incremental_run(
        store, tables.clean_prices(spark, everything), tables.clean_sentiment(spark, everything), as_of, pending
    )
    if pending is not None:
        store.advance_mark("load_log", pending.agg(F.max("loaded_at")).first()[0])
    quality_checks_run(spark, everything, warehouse_root)
    return star_counts(store)


def warehouse_setup_run(
    spark: SparkSession, responses: DataFrame, objects: DataFrame, landing_root: str, staging_root: str, warehouse_root: str, as_of=None,
) -> DataFrame:
    """First-time setup: create the staging and star tables where absent, then land, load, refresh and check.

    Returns (table_name, row_count) of the two staging and four star tables; a
    table without any rows exists and counts 0. Tables that exist keep their
    rows, so running it again, or after a stop, ends with the same tables.
    """
    session.configure(spark)
    init_staging(spark, staging_root)
    create_warehouse_tables(TableStore(spark, warehouse_root))
    star = hourly_refresh_run(spark, responses, objects, landing_root, staging_root, warehouse_root, as_of)
    staging = {name: tables.read_input(spark, staging_root, name) for name in ("stg_prices_raw", "stg_sentiment_raw")}
    return table_counts(spark, staging).unionByName(star)


def pending_loads(store: TableStore, log: str) -> DataFrame | None:
    """Load-log entries newer than the last refresh that consumed the log.

    None means no bound is known (no log, or a stored fact that no refresh has
    reconciled with the log yet); refreshes then search all earlier rows.
    """
    entries = read_or_none(store.spark, log)
    if entries is None:
        return None
    consumed = store.mark("load_log")
    if consumed is None:
        return entries if store.current_version(PRICE_FACT) is None else None
    return entries.where(F.col("loaded_at") > F.lit(consumed))

