"""snapmart: a Spark-native warehouse for periodic market snapshots.

The package turns captured price and sentiment feed responses into landed JSON
files, flattens landed files into raw staging tables, builds a star schema
(coin and time dimensions, price and sentiment facts) with idempotent
incremental loads in batch or Structured Streaming, runs declarative
data-quality checks, and answers analytic questions over the star.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schemas", "session"]
