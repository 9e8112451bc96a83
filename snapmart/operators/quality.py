"""Declarative data-quality checks: not-null, unique and relationships.

A check passes when it finds no failing rows. The declared suite has 23 checks
over six models; :func:`quality_report` counts failures per check in one lazy
plan, and the other functions return the failing rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | relationships
    parent_model: str | None = None
    parent_column: str | None = None


# The declared suite: 16 not-null, 4 unique and 3 relationship checks.
CHECKS: list[Check] = [
    Check("stg_prices", "coin_id", "not_null"),
    Check("stg_prices", "current_price", "not_null"),
    Check("stg_prices", "fetch_timestamp", "not_null"),
    Check("stg_sentiment", "value", "not_null"),
    Check("stg_sentiment", "fetch_timestamp", "not_null"),
    Check("dim_coin", "coin_key", "not_null"),
    Check("dim_coin", "coin_id", "not_null"),
    Check("dim_coin", "coin_key", "unique"),
    Check("dim_timestamp", "timestamp_key", "not_null"),
    Check("dim_timestamp", "timestamp", "not_null"),
    Check("dim_timestamp", "timestamp_key", "unique"),
    Check("fact_price_snapshots", "snapshot_id", "not_null"),
    Check("fact_price_snapshots", "coin_key", "not_null"),
    Check("fact_price_snapshots", "timestamp_key", "not_null"),
    Check("fact_price_snapshots", "current_price", "not_null"),
    Check("fact_price_snapshots", "snapshot_id", "unique"),
    Check("fact_price_snapshots", "coin_key", "relationships", "dim_coin", "coin_key"),
    Check("fact_price_snapshots", "timestamp_key", "relationships", "dim_timestamp", "timestamp_key"),
    Check("fact_sentiment", "sentiment_id", "not_null"),
    Check("fact_sentiment", "timestamp_key", "not_null"),
    Check("fact_sentiment", "sentiment_value", "not_null"),
    Check("fact_sentiment", "sentiment_id", "unique"),
    Check("fact_sentiment", "timestamp_key", "relationships", "dim_timestamp", "timestamp_key"),
]

ROW_IDS = {"fact_price_snapshots": "snapshot_id", "fact_sentiment": "sentiment_id"}
STAR_MODELS = {"dim_coin", "dim_timestamp", "fact_price_snapshots", "fact_sentiment"}


def _declared(kind: str, models: dict[str, DataFrame], only: list[str] | None) -> list[Check]:
    return [c for c in CHECKS if c.kind == kind and c.model in models and (only is None or c.model in only)]


def _row(model: str, column: str, kind: str, failures) -> list:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(kind).alias("check_name"),
            failures.cast("long").alias("failures")]


def quality_report(models: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    """Failures per check: NULL rows, repeated non-NULL values, or child rows without a parent.

    Not-null checks of one model share a single aggregate pass, whose counts are
    turned into one row each; all results are unioned into (model, column_name,
    check_name, failures, passed).
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in _declared("not_null", models, only):
        by_model.setdefault(c.model, []).append(c)
    for model, checks in by_model.items():
        counts = models[model].agg(*[F.count_if(F.col(c.column).isNull()).alias(f"n{i}") for i, c in enumerate(checks)])
        rows = [F.struct(*_row(model, c.column, "not_null", F.col(f"n{i}"))) for i, c in enumerate(checks)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    for c in _declared("unique", models, only):
        dupes = duplicate_values(models[c.model], c.column).agg(F.count("*").alias("n"))
        parts.append(dupes.select(*_row(c.model, c.column, "unique", F.col("n"))))
    for c in _declared("relationships", models, only):
        if c.parent_model not in models:
            continue
        orphans = orphans_of(models[c.model], c.column, models[c.parent_model], c.parent_column).agg(
            F.count("*").alias("n")
        )
        parts.append(orphans.select(*_row(c.model, c.column, "relationships", F.col("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def partition_failures(model: str, rows: DataFrame, part: str) -> DataFrame:
    """Not-null and unique failures of one model in each partition: (part, model, column_name, check_name, failures).

    They add up to the model's own failures where equal keys always lie in one
    partition, as keys that begin with or hash a fetch time do in fetch dates.
    """
    models = {model: rows}
    nulls, uniques = _declared("not_null", models, None), _declared("unique", models, None)
    if len(uniques) > 1:
        raise ValueError(f"{model} has more than one unique check; its rows can be grouped by one column only")
    failures = [F.count_if(F.col(c.column).isNull()) for c in nulls]
    if uniques:
        # Rows are counted by value first, and their NULLs with them, so that one pass serves all checks.
        value = uniques[0].column
        rows = rows.groupBy(part, value).agg(F.count("*").alias("_rows"), *[n.alias(f"_n{i}") for i, n in enumerate(failures)])
        failures = [*[F.sum(f"_n{i}") for i in range(len(nulls))], F.count_if(F.col(value).isNotNull() & (F.col("_rows") >= 2))]
    counts = rows.groupBy(part).agg(*[n.alias(f"n{i}") for i, n in enumerate(failures)])
    rows_of = [F.struct(*_row(model, c.column, c.kind, F.col(f"n{i}"))) for i, c in enumerate([*nulls, *uniques])]
    return counts.select(part, F.inline(F.array(*rows_of)))


def complete_report(spark: SparkSession, failures: DataFrame) -> DataFrame:
    """One row per declared check from partial counts (model, column_name, check_name, failures), 0 where there are none."""
    keys = ["model", "column_name", "check_name"]
    declared = spark.createDataFrame([(c.model, c.column, c.kind) for c in CHECKS], ", ".join(f"{k} string" for k in keys))
    total = failures.groupBy(*keys).agg(F.sum("failures").alias("failures"))
    out = declared.join(total, keys, "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("long"))
    return out.withColumn("passed", F.col("failures") == 0)


def duplicate_values(model: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring in two or more rows, with its count."""
    return (
        model.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def orphans_of(child: DataFrame, fk: str, parent: DataFrame, pk: str, *shared: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (NULL keys never fail).

    A parent row must also equal its child rows in the ``shared`` columns.
    """
    keys = parent.select(F.col(pk).alias(fk), *shared)
    return child.where(F.col(fk).isNotNull()).join(keys, [fk, *shared], "left_anti")


def duplicate_key_values(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, occurrences) for every value breaking a unique check."""
    parts = []
    for c in _declared("unique", models, None):
        parts.append(
            duplicate_values(models[c.model], c.column).select(
                F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                F.col("value").cast("string").alias("value"), "occurrences",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_check_rows(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model row and checked column holding NULL, the row as JSON text."""
    parts = []
    for c in _declared("not_null", models, None):
        df = models[c.model]
        row_text = F.to_json(
            F.struct(*[F.col(x) for x in df.columns]),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        parts.append(
            df.where(F.col(c.column).isNull()).select(
                F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), row_text.alias("row_text")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_fact_rows(models: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no dimension row, per relationship."""
    parts = []
    for c in _declared("relationships", models, None):
        if c.parent_model not in models:
            continue
        parts.append(
            orphans_of(models[c.model], c.column, models[c.parent_model], c.parent_column).select(
                F.lit(c.model).alias("model"),
                F.lit(c.column).alias("relationship"),
                F.col(ROW_IDS[c.model]).alias("row_id"),
                F.col(c.column).alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_failed(report: DataFrame) -> DataFrame:
    """Rows of a report for failing checks on star models (those gate a run)."""
    return report.where(F.col("model").isin(*STAR_MODELS) & ~F.col("passed"))
