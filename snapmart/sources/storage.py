"""Stored warehouse tables on plain Parquet: versions, partition upserts and marks.

Nothing is ever deleted or overwritten. Every write goes to a fresh folder
with a unique name and becomes visible only when a row naming it is appended
to the table's ``_versions`` log; a job that dies halfway leaves an unnamed
folder that readers never see, and a retry writes elsewhere.

A *full* version holds the whole table. A *partial* version holds only some
partitions (for example the fetch dates an upsert touched) and its log row
lists them; readers take each partition from the newest version holding it,
so an upsert never copies untouched partitions. A partial version may also
empty partitions. When partial versions pile up, :meth:`TableStore.compact`
writes a new full version.

Many versions can be written by one job: :meth:`TableStore.prepare` writes rows
that no reader sees, and :meth:`TableStore.commit_run` then makes parts of them
current, for several tables in one log row of ``_runs``.

Committed high-water marks live in an append-only log per feed
(``_marks/<feed>``), advanced only after the data they describe is written.
Different tables and marks live in different folders, so independent writes
may run as concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("partition_column", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("emptied", T.ArrayType(T.StringType())),
    ]
)
MARK_LOG = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("mark", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("commits", T.ArrayType(T.StructType([T.StructField("table_name", T.StringType()), *VERSION_LOG.fields]))),
        T.StructField("marks", T.MapType(T.StringType(), T.TimestampType())),
    ]
)


@dataclass(frozen=True)
class Part:
    """One partition of a prepared folder, to become that partition of its table or the ``whole`` of it."""

    table: str
    path: str
    column: str
    value: str
    whole: bool = False


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the listing now, so a missing folder raises here
        return df
    except AnalysisException:
        return None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution pack small partitions into few
    files and split a large (skewed) one across tasks, instead of every task
    writing a small file into every partition.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


class TableStore:
    """Versioned Parquet tables under one root folder.

    One store object is the single writer of its root: it remembers the
    version logs and marks it has read or committed, so a job asks them once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list] = {}
        self._marks: dict[str, object] = {}
        self._run_rows: list | None = None

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/_versions"

    def _runs(self) -> list:
        """Runs that committed several tables at once."""
        if self._run_rows is None:
            log = read_or_none(self.spark, f"{self.root}/_runs", RUN_LOG)
            self._run_rows = [] if log is None else log.collect()
        return self._run_rows

    def _log(self, name: str) -> list:
        if name not in self._logs:
            log = read_or_none(self.spark, self._log_path(name), VERSION_LOG)
            alone = [] if log is None else log.collect()
            together = [c for run in self._runs() for c in run["commits"] if c["table_name"] == name]
            self._logs[name] = sorted([*alone, *together], key=lambda r: r["version"])
        return self._logs[name]

    def _append(self, rows: list[tuple], schema: T.StructType, path: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def current_version(self, name: str) -> int | None:
        log = self._log(name)
        return log[-1]["version"] if log else None

    def _fresh_dir(self, name: str) -> str:
        version = (self.current_version(name) or 0) + 1
        return f"{self.table_dir(name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, name: str, path: str | None, column: str | None = None, parts: list[str] | None = None,
                emptied: list[str] | None = None) -> int:
        version = (self.current_version(name) or 0) + 1
        entry = (version, _now(), path, column, parts, emptied)
        self._append([entry], VERSION_LOG, self._log_path(name))
        self._log(name).append(dict(zip(VERSION_LOG.names, entry)))
        return version

    def commit_run(self, log: str, item: str, parts: list[Part], marks: dict[str, dt.datetime | None]) -> None:
        """Make prepared parts of several tables current, advance marks and record ``item`` as done, all or nothing."""
        commits = []
        for part in parts:
            whole = f"{part.path}/{part.column}={part.value}"
            entry = (whole, None, None, None) if part.whole else (part.path, part.column, [part.value], [])
            commits.append((part.table, (self.current_version(part.table) or 0) + 1, _now(), *entry))
        reached = {name: mark for name, mark in marks.items() if mark is not None}
        self._append([(log, item, commits, reached)], RUN_LOG, f"{self.root}/_runs")
        for table, *entry in commits:
            self._log(table).append(dict(zip(VERSION_LOG.names, entry)))
        self._runs().append({"log": log, "item": item, "commits": [], "marks": reached})
        self._marks.clear()

    def read_version(self, name: str, version: int) -> DataFrame:
        """A committed full version of a table (for comparing before and after)."""
        entry = next(r for r in self._log(name) if r["version"] == version)
        return self.spark.read.parquet(entry["path"])

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current table, or None when it was never committed.

        Each partition comes from the newest version holding it. Pass the
        schema for tables that may be empty (no file then carries one).
        """
        log = self._log(name)
        if not log:
            return None
        base = None
        owners: dict[str, str | None] = {}
        column = None
        for entry in log:
            if entry["partitions"] is None:
                base, owners = entry["path"], {}
            else:
                column = entry["partition_column"]
                for p in entry["partitions"]:
                    owners[p] = None if p in (entry["emptied"] or ()) else entry["path"]

        def reader(without: str | None = None):
            if schema is None:
                return self.spark.read
            kept = [f for f in schema.fields if f.name != without]
            return self.spark.read.schema(T.StructType(kept))

        base_df = None
        if base is not None:
            base_df = reader().parquet(base)
            if owners:
                base_df = base_df.where(~F.col(column).cast("string").isin(list(owners)))
        leaves = [f"{path}/{column}={value}" for value, path in owners.items() if path is not None]
        if not leaves:
            return base_df if base_df is not None else self.spark.createDataFrame([], schema)
        # All partitions owned by partial versions in one scan of their leaf
        # folders; the partition value is restored from each file's path.
        if schema is not None and column in schema.fieldNames():
            col_type = schema[column].dataType
        elif base_df is not None:
            col_type = base_df.schema[column].dataType
        else:
            col_type = T.StringType()
        owned = reader(column).parquet(*leaves)
        value = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]+)/", 1)
        owned = owned.withColumn(column, value.cast(col_type))
        if base_df is None:
            return owned
        return base_df.unionByName(owned.select(*base_df.columns))

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None, grouped: bool = False) -> int:
        """Write ``df`` as the table's next full version, then make it current.

        ``grouped`` rows already lie together by partition, as those read from a
        table with the same partitions do, and are written without a shuffle.
        """
        path = self._fresh_dir(name)
        writer = (df if grouped else _rebalanced(df, partition_by)).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._commit(name, path)

    def prepare(self, name: str, df: DataFrame, column: str, grouped: bool = False) -> str:
        """Write ``df`` partitioned by ``column`` to a folder that no reader sees before a commit; return the folder."""
        path = self._fresh_dir(name)
        (df if grouped else _rebalanced(df, [column])).write.mode("errorifexists").partitionBy(column).parquet(path)
        return path

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str], also: list[str] = (),
                             held: list[str] | None = None, grouped: bool = False) -> None:
        """Make the partitions present in ``df``, and those in ``also``, hold exactly its rows; others stay.

        The rows go to a fresh folder listed as the new owner of those
        partitions. Pass the partition values of ``df`` as ``held`` where they are
        known. Otherwise they are listed before the write, and ``df`` should be
        materialized (checkpointed). For ``grouped`` see :meth:`publish`.
        """
        if self.current_version(name) is None:
            self.publish(name, df, partition_by, grouped)
            return
        (column,) = partition_by
        if held is None:
            held = [r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()]
        emptied = sorted({*also} - {*held})
        if held or emptied:
            path = self.prepare(name, df, column, grouped) if held else None
            self._commit(name, path, column, sorted([*held, *emptied]), emptied)

    def partial_versions(self, name: str) -> int:
        """Partial versions since the last full one."""
        n = 0
        for entry in self._log(name):
            n = 0 if entry["partitions"] is None else n + 1
        return n

    def compact(self, name: str, partition_by: list[str], schema: T.StructType | None = None) -> None:
        """Write the current table as one full version, so reads touch one folder."""
        current = self.read(name, schema)
        if current is not None:
            self.publish(name, current.checkpoint(eager=True), partition_by)

    def mark(self, name: str):
        """The highest committed mark of a feed, or None."""
        if name not in self._marks:
            log = read_or_none(self.spark, f"{self.root}/_marks/{name}", MARK_LOG)
            marks = [None if log is None else log.agg(F.max("mark")).first()[0], *(run["marks"].get(name) for run in self._runs())]
            self._marks[name] = max((m for m in marks if m is not None), default=None)
        return self._marks[name]

    def advance_mark(self, name: str, mark) -> None:
        """Record a mark; the effective mark is the highest ever recorded."""
        if mark is None:
            return
        row = self.spark.createDataFrame([(name, mark, _now())], MARK_LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_marks/{name}")
        current = self.mark(name)
        self._marks[name] = mark if current is None or mark > current else current

    def done(self, log: str) -> set[str]:
        """Names recorded in a progress log (for resumable loops)."""
        df = read_or_none(self.spark, f"{self.root}/_progress/{log}")
        alone = set() if df is None else {r[0] for r in df.select("item").collect()}
        return alone | {run["item"] for run in self._runs() if run["log"] == log}

    def record_done(self, log: str, item: str) -> None:
        self.spark.createDataFrame([(item,)], "item string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/_progress/{log}"
        )


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of several tables, counted by Spark."""
    parts = [df.agg(F.count("*").cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
