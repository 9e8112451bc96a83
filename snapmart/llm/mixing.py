"""Mixing document sources to target weights by repeating and drawing documents.

Sources share a word budget by weight. No source may be repeated more than a
set number of times; what a capped source leaves over is shared among the
others by weight. Each document is then taken floor(rate) times, plus once
more when its hash falls below the fraction that remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.text import WORD

WEIGHTS = (5, 2, 1)  # of sources in code point order, repeating
BUDGET = 1.5  # words the mix takes, times the words of all documents
MOST_REPEATS = 2  # a source gives at most this many times its own words
STEPS = 4096  # resolution at which a source's draw is fitted to its target


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size): each source's share of the budget in words.

    Sources are weighed in code point order, NULL last. With every source's
    cap over weight ascending, the common level per unit of weight is the
    largest of (budget left after the caps before it) / (weight from it on).
    """
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = capped.withColumn("level", left_over / F.sum("weight").over(onward))
    return level.withColumn("target", F.least("cap", F.col("weight") * F.greatest(F.max("level").over(everything), F.lit(0.0)))) \
        .select("source", "source_size", "target")


def mix_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               keep: Sequence[str] = (), **shares) -> DataFrame:
    """Per document: id, size, source_size, target, copies and taken, the words the mix takes from it.

    A document is drawn once more when the hash of its id and text lies below a
    limit. The limit is the fraction of the source's rate, moved to where the
    words drawn come closest to the target, so that a few long documents do not
    push a source off it. Reruns agree, as nothing is random. ``keep`` names
    columns to carry along.

    A NULL or empty text has size 0 and is drawn like any other of its source;
    rows without a source form one. Repeated rows are drawn alike. An empty
    table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)).alias("draw"),
                        *[F.col(c).alias(f"kept_{c}") for c in keep])
    step = (F.col("draw") / F.lit((1 << 40) // STEPS)).cast("long")
    # Words per source and hash step: one row per source and step, whatever the number of documents.
    drawn = sized.groupBy("source", step.alias("step")).agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(drawn.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .withColumn("whole", F.floor("rate")).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("step")
    reached = drawn.withColumn("reached", F.sum("words").over(upto)).withColumnRenamed("source", "step_source")
    near = reached.join(targets, F.col("step_source").eqNullSafe(F.col("source"))) \
        .groupBy("source", "source_size", "target", "whole") \
        .agg(F.min_by(F.struct(F.col("step"), F.col("reached")), F.struct(F.abs(F.col("reached") - F.col("extra")), "step")).alias("best"),
             F.first("extra").alias("extra"))
    # No step at all is the better choice where even the first one overshoots by more than the whole draw.
    limit = F.when(F.col("extra") <= F.abs(F.col("best.reached") - F.col("extra")), F.lit(-1)).otherwise(F.col("best.step"))
    limits = near.select(F.col("source").alias("of_source"), "source_size", "target", "whole", limit.alias("limit"))
    copies = (F.col("whole") + F.when(step <= F.col("limit"), 1).otherwise(0)).cast("long")
    return sized.join(limits, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
        *[F.col(f"kept_{c}").alias(c) for c in keep if c != id_col])


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns, as often as ``mix_counts`` takes it."""
    counted = mix_counts(docs.withColumn("_row", F.struct("*")), keep=["_row"], **options)
    return counted.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")
