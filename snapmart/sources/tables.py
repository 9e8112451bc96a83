"""Reading the warehouse's input tables.

Input tables are Parquet datasets named ``<root>/<name>.parquet``. They are
read with declared schemas, so no schema is inferred and only the columns a
plan uses are read (column pruning reaches the scan).

A root may also be a list of roots read as one table in one scan: a read-only
base (for example staging history) plus the folder a job appends to, so no
job ever copies the base to extend it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapmart import schemas as S
from snapmart.operators.staging import stg_prices, stg_sentiment

# One root, or several read together as one table.
Roots = str | Sequence[str]

INPUT_SCHEMAS = {
    "stg_prices_raw": S.STG_PRICES_RAW,
    "stg_sentiment_raw": S.STG_SENTIMENT_RAW,
    "landing_files": S.LANDING_FILES,
    "feed_responses": S.FEED_RESPONSES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: Roots, name: str) -> DataFrame:
    """One input table (from one root or several) with its declared schema."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    roots = [root] if isinstance(root, str) else list(root)
    return reader.parquet(*[table_path(r, name) for r in roots])


def raw_prices(spark: SparkSession, root: Roots) -> DataFrame:
    return read_input(spark, root, "stg_prices_raw")


def raw_sentiment(spark: SparkSession, root: Roots) -> DataFrame:
    return read_input(spark, root, "stg_sentiment_raw")


def clean_prices(spark: SparkSession, root: Roots) -> DataFrame:
    return stg_prices(raw_prices(spark, root))


def clean_sentiment(spark: SparkSession, root: Roots) -> DataFrame:
    return stg_sentiment(raw_sentiment(spark, root))
