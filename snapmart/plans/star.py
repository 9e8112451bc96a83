"""The star modelled lazily from staging, shared by reports and jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import marts
from snapmart.sources import tables


@dataclass
class Star:
    """Cleaned staging views and the four star models built from them.

    No model is computed until an action runs; each is the plan of its rule over
    the cleaned views. ``as_of`` is the build time stamped on dim_coin (default:
    the newest price fetch in the input). The rows of ``raw_prices``, if given,
    are counted to set how many tasks share the work on snapshot rows.
    """

    prices: DataFrame
    sentiment: DataFrame
    as_of: object = None
    raw_prices: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_staging(cls, spark: SparkSession, root: str, as_of=None) -> "Star":
        return cls(tables.clean_prices(spark, root), tables.clean_sentiment(spark, root), as_of, tables.raw_prices(spark, root))

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def expected_rows(self) -> int | None:
        return None if self.raw_prices is None else self._memo("expected_rows", self.raw_prices.count)

    @property
    def snapshot_rows(self) -> DataFrame:
        return self._memo("snapshot_rows", lambda: marts.snapshot_rows(self.prices, self.expected_rows))

    @property
    def dim_coin(self) -> DataFrame:
        return self._memo("dim_coin", lambda: marts.dim_coin(self.prices, self.as_of))

    @property
    def dim_timestamp(self) -> DataFrame:
        return self._memo("dim_timestamp", lambda: marts.dim_timestamp(self.prices, self.sentiment))

    @property
    def fact_price_snapshots(self) -> DataFrame:
        return self._memo("fact_price_snapshots", lambda: marts.price_fact_columns(self.snapshot_rows))

    @property
    def fact_sentiment(self) -> DataFrame:
        return self._memo("fact_sentiment", lambda: marts.fact_sentiment(self.sentiment))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_coin": self.dim_coin,
            "dim_timestamp": self.dim_timestamp,
            "fact_price_snapshots": self.fact_price_snapshots,
            "fact_sentiment": self.fact_sentiment,
        }

    def register_views(self) -> None:
        """Expose the cleaned views and the star models to SQL as temporary views."""
        views = {"stg_prices": self.prices, "stg_sentiment": self.sentiment, **self.tables()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def quality_models(self) -> dict[str, DataFrame]:
        """Models as the checks see them: facts as plain projections of every cleaned row."""
        return {
            "stg_prices": self.prices,
            "stg_sentiment": self.sentiment,
            "dim_coin": self.dim_coin,
            "dim_timestamp": self.dim_timestamp,
            "fact_price_snapshots": marts.price_fact_projection(self.prices),
            "fact_sentiment": marts.sentiment_fact_projection(self.sentiment),
        }
