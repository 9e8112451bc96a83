"""Warehouse jobs: full builds, incremental refreshes, upserts, backfills and gates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapmart import schemas as S
from snapmart.operators.staging import stg_prices, stg_sentiment
from snapmart.plans import backfill, jobs
from snapmart.plans.star import Star
from snapmart.sources import tables
from snapmart.sources.storage import TableStore
from tests.builders import price_row, prices_df, sent_row, sentiment_df, write_root


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _same_tables(store: TableStore, star: Star):
    stored = jobs.read_star(store)
    for name, want in star.tables().items():
        assert _rows(stored[name]) == _rows(want), name


def test_full_build_writes_the_modelled_star_and_reruns_identically(spark, sf0001, scratch):
    out = jobs.star_schema_build(spark, sf0001, f"{scratch}/w")
    counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    star = Star.from_staging(spark, sf0001)
    assert counts == {n: df.count() for n, df in star.tables().items()}
    store = TableStore(spark, f"{scratch}/w")
    _same_tables(store, star)
    jobs.star_schema_build(spark, sf0001, f"{scratch}/w")
    _same_tables(TableStore(spark, f"{scratch}/w"), star)
    assert TableStore(spark, f"{scratch}/w").read("price_rows_without_coin").count() == \
        star.prices.where(F.col("coin_id").isNull()).count()


def test_incremental_equals_full_and_replay_is_a_no_op(spark, sf0001, scratch):
    w = f"{scratch}/w"
    jobs.star_incremental_refresh(spark, sf0001, w, cutoff="2024-01-20 00:00:00")
    star = Star.from_staging(spark, sf0001)
    _same_tables(TableStore(spark, w), star)
    store = TableStore(spark, w)
    jobs.incremental_run(store, star.prices, star.sentiment)
    _same_tables(TableStore(spark, w), star)


def test_late_rows_before_the_mark_are_upserted(spark, scratch):
    early = [price_row("2024-01-01 00:00:00", "a", 1, 1, 0), price_row("2024-01-03 00:00:00", "a", 3, 3, 0)]
    late = [price_row("2024-01-02 00:00:00", "a", 2, 2, 0), price_row("2024-01-02 00:00:00", "b", 5, 5, 0)]
    sent = [sent_row("2024-01-01 00:00:01", 10, "Fear", "2024-01-01 00:00:00")]
    store = TableStore(spark, f"{scratch}/w")
    s_df = stg_sentiment(sentiment_df(spark, sent))
    jobs.build_star(store, Star(stg_prices(prices_df(spark, early)), s_df))
    everything = stg_prices(prices_df(spark, early + late))
    jobs.incremental_run(store, everything, s_df)
    _same_tables(TableStore(spark, f"{scratch}/w"), Star(everything, s_df))


def test_required_column_gate_keeps_the_previous_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/w")
    good = spark.createDataFrame([("k", "c", None, None, None, None, True)], S.DIM_COIN)
    store.publish("dim_coin", jobs.gate_required(good, S.DIM_COIN))
    bad = good.withColumn("coin_id", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        store.publish("dim_coin", jobs.gate_required(bad, S.DIM_COIN))
    fresh = TableStore(spark, f"{scratch}/w")
    assert fresh.read("dim_coin").first()["coin_id"] == "c"


def test_upserts_equal_the_fact_over_all_rows(spark, sf0001, scratch):
    star = Star.from_staging(spark, sf0001)
    got = jobs.incremental_upsert(spark, sf0001, f"{scratch}/p")
    assert _rows(got) == _rows(star.fact_price_snapshots)
    got = jobs.fact_sentiment_upsert(spark, sf0001, f"{scratch}/s")
    assert _rows(got) == _rows(star.fact_sentiment)


def test_backfill_by_day_equals_full_and_resumes(spark, scratch):
    prices = [price_row(f"2024-01-0{d} {h:02d}:00:00", c, d * 10 + h, d * 100 + h, h - 1)
              for d in (1, 2, 3) for h in (1, 13) for c in ("a", "b")]
    prices.append(price_row("2024-01-02 13:00:00", "a", 7, 7, 0, last_updated="2024-01-02 12:59:00"))
    sent = [sent_row(f"2024-01-0{d} 01:00:01", 20 + d, "Fear", f"2024-01-0{d} 00:00:00") for d in (1, 2, 3)]
    sent.append(sent_row("2024-01-03 00:00:02", 22, "Fear", "2024-01-02 00:00:00"))
    root = write_root(spark, f"{scratch}/in", prices_df(spark, prices), sentiment_df(spark, sent))
    w = f"{scratch}/w"
    store = TableStore(spark, w)
    store.record_done("backfill_days", "2024-01-01")  # as if a first run stopped after day one...
    jobs.incremental_run(store, jobs.rows_before(tables.clean_prices(spark, root), "2024-01-02"),
                         jobs.rows_before(tables.clean_sentiment(spark, root), "2024-01-02"))
    out = backfill.daily_backfill_replay(spark, root, w)
    star = Star.from_staging(spark, root)
    assert {r["table_name"]: r["row_count"] for r in out.collect()} == {n: d.count() for n, d in star.tables().items()}
    _same_tables(TableStore(spark, w), star)
    assert TableStore(spark, w).done("backfill_days") == {"2024-01-01", "2024-01-02", "2024-01-03"}


def test_every_backfill_run_equals_a_full_build_so_far(spark, scratch, monkeypatch):
    prices = [price_row(f"2024-01-0{d} {h:02d}:00:00", c, d * 10 + h, d, h) for d in (2, 3, 5) for h in (1, 13) for c in ("a", f"b{d}")]
    prices += [price_row("2024-01-04 09:00:00", None, 1), price_row("2024-01-05 02:00:00", "a", 9, 9, 9, name="renamed")]
    sent = [sent_row(f"2024-01-0{d} 01:00:01", 20 + d, "Fear", f"2024-01-0{1 + d // 2} 00:00:00") for d in (1, 2, 3, 6)]
    root = write_root(spark, f"{scratch}/in", prices_df(spark, prices), sentiment_df(spark, sent))
    clean = tables.clean_prices(spark, root), tables.clean_sentiment(spark, root)
    commit, seen = backfill.commit_run, []

    def commit_and_compare(store, folders, day):
        if day.day.day == 5 and 5 not in seen:
            seen.append(5)
            raise RuntimeError("stopped before the fifth")
        commit(store, folders, day)
        end = f"2024-01-0{day.day.day + 1}"
        _same_tables(TableStore(spark, f"{scratch}/w"), Star(*(jobs.rows_before(rows, end) for rows in clean)))
        seen.append(day.day.day)

    monkeypatch.setattr(backfill, "commit_run", commit_and_compare)
    with pytest.raises(RuntimeError):
        backfill.daily_backfill_replay(spark, root, f"{scratch}/w")
    backfill.daily_backfill_replay(spark, root, f"{scratch}/w")
    assert seen == [1, 2, 3, 4, 5, 5, 6]


def test_empty_star_tables_and_sql_views(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/w")
    jobs.create_warehouse_tables(store)
    stored = jobs.read_star(TableStore(spark, f"{scratch}/w"))
    for name, schema in S.STAR_TABLES.items():
        assert stored[name].count() == 0
        assert [f.name for f in stored[name].schema.fields] == [f.name for f in schema.fields]
    star = Star.from_staging(spark, sf0001)
    star.register_views()
    n = spark.sql("SELECT count(*) FROM fact_price_snapshots f JOIN dim_coin c USING (coin_key)").first()[0]
    assert n == star.fact_price_snapshots.count()


def test_refresh_with_load_log_finds_late_fetches(spark, scratch):
    import datetime as dt

    early = [price_row("2024-01-01 00:00:00", "a", 1, 1, 0), price_row("2024-01-03 00:00:00", "a", 3, 3, 0)]
    late = [price_row("2024-01-02 00:00:00", "a", 2, 2, 0), price_row("2024-01-02 00:00:00", "b", 5, 5, 0)]
    sent = stg_sentiment(sentiment_df(spark, [sent_row("2024-01-01 00:00:01", 10, "Fear", "2024-01-01 00:00:00")]))
    store = TableStore(spark, f"{scratch}/w")
    jobs.build_star(store, Star(stg_prices(prices_df(spark, early)), sent))
    log = spark.createDataFrame([("prices", dt.datetime(2024, 1, 2), "f", dt.datetime(2024, 2, 1))],
                                "feed string, fetch_timestamp timestamp, file_path string, loaded_at timestamp")
    everything = stg_prices(prices_df(spark, early + late))
    jobs.incremental_run(store, everything, sent, loaded=log)
    _same_tables(TableStore(spark, f"{scratch}/w"), Star(everything, sent))


def test_late_fetch_of_a_stored_reading_wins_when_it_is_the_latest(spark, scratch):
    p = stg_prices(prices_df(spark, [price_row("2024-01-01 12:00:00", "a", 1, 1, 0)]))
    first = [sent_row("2024-01-01 10:00:00", 10, "Fear", "2024-01-01 00:00:00"),
             sent_row("2024-01-01 12:00:00", 30, "Fear", "2024-01-02 00:00:00")]
    late = [sent_row("2024-01-01 11:00:00", 20, "Fear", "2024-01-01 00:00:00")]
    store = TableStore(spark, f"{scratch}/w")
    jobs.build_star(store, Star(p, stg_sentiment(sentiment_df(spark, first))))
    everything = stg_sentiment(sentiment_df(spark, first + late))
    jobs.incremental_run(store, p, everything)
    _same_tables(TableStore(spark, f"{scratch}/w"), Star(p, everything))
