"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its ``high`` node and that node's neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    return edges.join(least, "high")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = _with_least(both)
    return near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    near = _with_least(edges)
    return near.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")).where("high != low")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates large-star and small-star until the edges no longer change, when
    every node points straight at its component. A neighbourhood is only ever
    reduced to its minimum, never collected, so a node with very many edges
    costs no more than its edges. Each step is checkpointed. Edges from a node
    to itself and edges with NULLs are ignored; no edges give no nodes.
    """
    now = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")) \
        .distinct().checkpoint()
    seen = None
    while True:
        mark = tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        now = _small_star(_large_star(now).distinct()).distinct().checkpoint()
    roots = now.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
