"""Staging filled by a stream of landed files, where a newer copy of a file replaces the rows of an older one.

The batch load sees all copies of a path together and takes the latest. A
stream may meet an older copy first, so its staging is kept as stored tables by
the date of the landing folder: rows of one file can then be replaced, and only
the dates of arriving files are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart import schemas as S
from snapmart.plans import jobs
from snapmart.sources import landing, tables
from snapmart.sources.storage import TableStore

STAGING = {"stg_prices_raw": S.STG_PRICES_RAW, "stg_sentiment_raw": S.STG_SENTIMENT_RAW}
COPIES = "loaded_copies"  # the copy last taken of each logical path
LANDED = "landed_date"
KEYS = [T.StructField("logical_path", T.StringType()), T.StructField(LANDED, T.StringType())]
COPY_FIELDS = [T.StructField("taken_at", T.TimestampType()), T.StructField("taken_path", T.StringType())]


class StreamStaging:
    """Raw staging tables under the store's root, on top of read-only staging in ``base_roots``."""

    def __init__(self, store: TableStore, base_roots: Sequence[str] = ()):
        self.store = store
        self.base_roots = list(base_roots)

    def _stored(self, name: str) -> DataFrame:
        fields = COPY_FIELDS if name == COPIES else [T.StructField(f.name, f.dataType) for f in STAGING[name].fields]
        schema = T.StructType([*fields, *KEYS])
        rows = self.store.read(name, schema)
        return self.store.spark.createDataFrame([], schema) if rows is None else rows

    def rows(self, name: str) -> DataFrame:
        """The rows that the stream has added to a raw staging table."""
        return self._stored(name).select(*STAGING[name].names)

    def _base(self, name: str) -> DataFrame:
        spark = self.store.spark
        return tables.read_input(spark, self.base_roots, name) if self.base_roots else spark.createDataFrame([], STAGING[name])

    def load(self, objects: DataFrame, quarantine_root: str) -> None:
        """Take the files of one micro-batch that are new, or newer copies of files taken before.

        Such a file's rows become all that staging holds of its path: none, if
        the newer copy is broken. Copies are recorded last, so a micro-batch that
        stopped halfway is done again with the same result.
        """
        assessed, _ = landing.load_plan(objects, *(self._base(name) for name in STAGING))
        arrived = assessed.withColumn(LANDED, F.coalesce(F.date_format("folder_hour", "yyyyMMdd"), F.lit("none"))) \
            .withColumn("at", F.coalesce("modified_at", F.lit("0001-01-01").cast("timestamp"))).checkpoint()
        dates = sorted(r[0] for r in arrived.select(LANDED).distinct().collect())
        if not dates:
            return
        on_dates = F.col(LANDED).isin(dates)
        later = F.col("taken_at").isNull() | (F.col("at") > F.col("taken_at")) \
            | (F.col("at") == F.col("taken_at")) & (F.col("file_path") < F.col("taken_path"))
        taken = self._stored(COPIES).where(on_dates)
        files = arrived.join(taken.drop(LANDED), "logical_path", "left").where(later).drop("taken_at", "taken_path").checkpoint()
        paths = files.select("file_path", "logical_path", LANDED)

        def replace(name: str, rows: DataFrame) -> None:
            stored = self._stored(name)
            kept = stored.where(on_dates).join(paths.select("logical_path"), "logical_path", "left_anti")
            rows = kept.select(*stored.columns).unionByName(rows.select(*stored.columns)).checkpoint()
            self.store.overwrite_partitions(name, rows, [LANDED], also=dates)

        loaded = files.where(F.col("status") == "loaded")
        jobs.in_parallel(
            lambda: replace("stg_prices_raw", landing.flatten_prices(loaded).join(paths, "file_path")),
            lambda: replace("stg_sentiment_raw", landing.flatten_sentiment(loaded).join(paths, "file_path")),
            lambda: jobs.quarantine_files(files, quarantine_root),
        )
        replace(COPIES, files.select("logical_path", LANDED, F.col("at").alias("taken_at"), F.col("file_path").alias("taken_path")))
