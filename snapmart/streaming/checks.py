"""Quality checks kept current on a streamed star, from what each micro-batch changes.

Failures are counted by part: staging rows by micro-batch, dated star tables by
fetch date. A micro-batch counts its own rows and the dates it touched and puts
those counts in place of the old ones, so replaying it counts nothing twice.
The report adds up all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators import quality
from snapmart.operators.staging import stg_prices, stg_sentiment
from snapmart.streaming.star import DATE, StreamStar

BATCH = "batch"
RESULTS = "quality_results"
COUNTS = "model string, column_name string, check_name string, failures long"
ORPHANS = "model string, column_name string, key string, rows long"
DATED = ("dim_timestamp", "fact_price_snapshots")
MOST_VERSIONS = 50  # partial versions of a count table before they are folded into one


class StreamChecks:
    """Counts behind the declared checks of a streamed star, stored beside its tables."""

    def __init__(self, star: StreamStar):
        self.star, self.store, self.spark = star, star.store, star.store.spark

    def _replace(self, name: str, counts: DataFrame, part: str, values: list[str], schema: str) -> None:
        self.store.overwrite_partitions(name, counts.checkpoint(), [part], also=values)
        if self.store.partial_versions(name) > MOST_VERSIONS:
            self.store.compact(name, [part], self._schema(schema, part))

    def _schema(self, schema: str, part: str):
        return self.spark.createDataFrame([], f"{schema}, {part} string").schema

    def _stored(self, name: str, schema: str, part: str) -> DataFrame:
        stored = self.store.read(name, self._schema(schema, part))
        return self.spark.createDataFrame([], schema) if stored is None else stored.drop(part)

    def count_batch(self, batch_id: int, prices: DataFrame, sentiment: DataFrame) -> None:
        """Failures among the cleaned staging rows of one micro-batch."""
        batch = F.lit(str(batch_id)).alias(BATCH)
        counts = quality.partition_failures("stg_prices", prices.select("*", batch), BATCH) \
            .unionByName(quality.partition_failures("stg_sentiment", sentiment.select("*", batch), BATCH))
        self._replace("staging_failures", counts, BATCH, [str(batch_id)], COUNTS)

    def count_dates(self, dates: list[str]) -> None:
        """Failures in the dated star tables on the given fetch dates, and their rows without a parent by key."""
        stored = {name: self.store.read(name) for name in DATED}
        touched = {name: rows.where(F.col(DATE).isin(dates)) for name, rows in stored.items() if rows is not None}
        counts = [quality.partition_failures(name, rows, DATE) for name, rows in touched.items()]
        self._replace("dated_failures", quality.union_all(counts), DATE, dates, COUNTS)
        orphans = []
        for name, rows in touched.items():
            related = [c for c in quality.CHECKS if c.kind == "relationships" and c.model == name]
            if related:
                # One pass counts the rows of every key; the few keys are then looked up, and not the rows.
                keys = rows.unpivot(DATE, [c.column for c in related], "column_name", "key") \
                    .groupBy(DATE, "column_name", "key").agg(F.count("*").alias("rows"))
                parents = [self._parents(c, dates).select(F.lit(c.column).alias("column_name"), F.col(c.parent_column).alias("key")) for c in related]
                orphans.append(quality.orphans_of(keys, "key", quality.union_all(parents), "key", "column_name")
                               .select(F.lit(name).alias("model"), "column_name", "key", "rows", DATE))
        if orphans:
            self._replace("dated_orphans", quality.union_all(orphans), DATE, dates, ORPHANS)

    def _parents(self, check: quality.Check, dates: list[str] | None = None) -> DataFrame:
        parents = self.store.read(check.parent_model)
        # A second's own date holds its row of the time dimension.
        return parents.where(F.col(DATE).isin(dates)) if dates and check.parent_model in DATED else parents

    def report(self) -> DataFrame:
        """All declared checks over the rows that have arrived so far.

        Stored orphans count only while their parent is still missing. Coins
        and sentiment readings are small tables and are checked whole.
        """
        failures = [self._stored("staging_failures", COUNTS, BATCH), self._stored("dated_failures", COUNTS, DATE)]
        orphans = self._stored("dated_orphans", ORPHANS, DATE)
        for c in quality.CHECKS:
            if c.kind == "relationships" and c.model in DATED and self.store.current_version(c.model) is not None:
                left = quality.orphans_of(orphans.where((F.col("model") == c.model) & (F.col("column_name") == c.column)),
                                          "key", self._parents(c), c.parent_column)
                failures.append(left.select("model", "column_name", F.lit(c.kind).alias("check_name"), F.col("rows").alias("failures")))
        small = {name: rows for name, rows in self.star.tables().items() if name not in DATED}
        if small:
            whole = {**small, **{name: rows for name, rows in self.star.tables().items() if name == "dim_timestamp"}}
            failures.append(quality.quality_report(whole, only=list(small)).drop("passed"))
        return quality.complete_report(self.spark, quality.union_all(failures))

    def apply(self, batch_id: int, raw_prices: DataFrame, raw_sentiment: DataFrame) -> None:
        """Count one micro-batch that the star has already merged, and record the results."""
        prices, sentiment = stg_prices(raw_prices), stg_sentiment(raw_sentiment)
        self.count_batch(batch_id, prices, sentiment)
        fetches = prices.select("fetch_timestamp").unionByName(sentiment.select("fetch_timestamp"))
        dates = sorted(r[0] for r in fetches.select(F.date_format("fetch_timestamp", "yyyyMMdd")).distinct().collect() if r[0])
        if dates:
            self.count_dates(dates)
        self.store.publish(RESULTS, self.report())
