"""Dealing documents to shards by a consistent-hash ring with bounded loads.

Every shard owns many places on a ring of ticks. A document hashes to a tick
and belongs to the next place clockwise. Shards hold equally many rows, at most
one apart: what a shard can't hold goes on clockwise to the first one with
room, and everything else stays at home.

Ticks and places are tables of fixed size, whatever the number of documents.
How much of each tick stays, and where the rest goes, is settled on counts, so
a row needs only its rank within its tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.text import repeat_rows

SHARDS = 40
PLACES = 64  # on the ring, for each shard
TICKS = 1 << 16  # of the ring; the same for any number of shards, so that rows keep their tick
ROW_BYTES = 16  # what a row takes besides its text


def _zero() -> Column:
    return F.lit(0).cast("long")


def ring_places(docs: DataFrame, shards: int, places: int, ticks: int) -> DataFrame:
    """Places (place, tick, shard), numbered clockwise from 0."""
    owners = docs.sparkSession.range(shards * places).select(F.floor(F.col("id") / places).alias("shard"), (F.col("id") % places).alias("nth"))
    hashed = owners.select("shard", "nth", F.pmod(F.xxhash64(F.lit("place"), "shard", "nth"), F.lit(ticks)).alias("tick"))
    return hashed.select((F.row_number().over(Window.orderBy("tick", "shard", "nth")) - 1).cast("long").alias("place"), "tick", "shard")


def ring_ticks(places: DataFrame, ticks: int) -> DataFrame:
    """Each tick's (tick, place, shard): the next place clockwise; after the last one comes the first."""
    every = places.sparkSession.range(2 * ticks).select(F.col("id").alias("at"), (F.col("id") % ticks).alias("tick"))
    first_at = places.groupBy("tick").agg(F.min(F.struct("place", "shard")).alias("here"))
    # Backwards, as a window that grows takes one pass and one that shrinks takes as many as it has rows.
    backwards = Window.orderBy(F.desc("at"))
    reached = every.join(first_at, "tick", "left").withColumn("next", F.last("here", ignorenulls=True).over(backwards))
    return reached.where(F.col("at") < ticks).select("tick", "next.place", "next.shard")


def clockwise_turns(stops: DataFrame) -> DataFrame:
    """Number places (place, shard, leaving, room) by ``turn``, from where nobody is waiting.

    There are as many rows leaving as there is room. So there is a place after
    which leavers have never, going clockwise, found more room than they need:
    counted from there, the n-th leaver takes the n-th free slot.
    """
    ahead = stops.withColumn("ahead", F.sum(F.col("leaving") - F.col("room")).over(Window.orderBy("place")))
    last = ahead.agg(F.min_by("place", F.struct("ahead", "place")).alias("last"), F.count(F.lit(1)).alias("places"))
    return ahead.join(F.broadcast(last)).withColumn("turn", F.pmod(F.col("place") - F.col("last") - 1, F.col("places"))) \
        .select("place", "shard", "room", "turn")


def deal_ticks(ticks: DataFrame, places: DataFrame, total: int, shards: int) -> DataFrame:
    """Each tick's (tick, pieces) from (tick, place, shard, rows).

    ``pieces`` are (first, shard, slot): from the ``first``-th row of the tick
    on, rows fill that shard's slots one after the other.
    """
    def before(value: str, order: list[str], *within: str) -> Column:
        rows = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(rows), _zero())

    capacity = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    homes = ticks.withColumn("slot", before("rows", ["tick"], "shard")) \
        .withColumn("stay", F.greatest(F.least("rows", capacity - F.col("slot")), _zero())) \
        .withColumn("leaving", F.col("rows") - F.col("stay"))
    # A shard offers its room in equal parts at all its places.
    kept = places.join(homes.groupBy("place").agg(F.sum("stay").alias("stay"), F.sum("leaving").alias("leaving")), "place", "left") \
        .withColumn("kept", F.coalesce(F.sum("stay").over(Window.partitionBy("shard")), _zero()))
    nth = F.row_number().over(Window.partitionBy("shard").orderBy("place"))
    of_shard = F.count(F.lit(1)).over(Window.partitionBy("shard"))
    free = kept.withColumn("free", capacity - F.col("kept")).withColumn("nth", nth).withColumn("of_shard", of_shard)
    part = F.floor(F.col("free") / F.col("of_shard")) + (F.col("nth") <= F.col("free") % F.col("of_shard")).cast("long")
    stops = free.select("place", "shard", "kept", F.coalesce("leaving", _zero()).alias("leaving"), part.alias("room"))
    turns = clockwise_turns(stops).join(stops.select("place", "kept"), "place")

    # Leavers of ticks and free slots of places both tile the same numbers: a piece starts wherever one of either does.
    leavers = homes.where("leaving > 0").join(turns.select("place", "turn"), "place").withColumn("first", before("leaving", ["turn", "tick"]))
    runs = turns.where("room > 0").withColumn("first", before("room", ["turn"])).withColumn("slot", F.col("kept") + before("room", ["turn"], "shard"))
    starts = leavers.select("first", F.struct("tick", "stay", "first").alias("of")) \
        .join(runs.select("first", F.struct("first", "shard", "slot").alias("into")), "first", "full")
    so_far = Window.orderBy("first")
    starts = starts.select("first", F.last("of", True).over(so_far).alias("of"), F.last("into", True).over(so_far).alias("into"))
    away = starts.select("of.tick", (F.col("of.stay") + F.col("first") - F.col("of.first")).alias("first"), "into.shard",
                         (F.col("into.slot") + F.col("first") - F.col("into.first")).alias("slot"))
    staying = homes.where("stay > 0").select("tick", _zero().alias("first"), "shard", "slot")
    return staying.unionByName(away).groupBy("tick").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "slot"))).alias("pieces"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  places: int = PLACES, ticks: int = TICKS) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    Shards are numbered from 0 and hold equally many rows, at most one apart.
    ``slot`` numbers the rows of a shard from 0 without gaps. ``size`` is the
    UTF-8 length of the text and ``ROW_BYTES``; a NULL text has length 0.

    The ring place of a row follows from its id and text, so reruns agree and
    one id on very many different rows doesn't meet in one task. With another
    number of shards most rows stay where they are. Repeated rows
    are counted before the shuffle and take neighbouring slots. An empty table
    gives an empty result; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.groupBy(F.pmod(F.xxhash64("id", "text_crc32", "size"), F.lit(ticks)).alias("tick"), "id", "size", "text_crc32") \
        .agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    # Both tables have as many rows as the ring has ticks or places, and serve several steps.
    ring = ring_places(docs, shards, places, ticks).checkpoint()
    counts = ring_ticks(ring, ticks).join(rows.groupBy("tick").agg(F.sum("copies").alias("rows")), "tick", "left") \
        .withColumn("rows", F.coalesce("rows", _zero())).checkpoint()
    dealt = deal_ticks(counts, ring, counts.agg(F.sum("rows")).first()[0], shards)

    before = Window.partitionBy("tick").orderBy("id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("before", F.coalesce(F.sum("copies").over(before), _zero())).join(dealt, "tick")
    rank = F.col("before") + F.col("copy") - 1
    placed = ranked.select("*", repeat_rows().alias("copy")).withColumn(
        "piece", F.element_at(F.filter("pieces", lambda p: p["first"] <= rank), -1))
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("piece.shard").cast("int").alias("shard"),
                         (F.col("piece.slot") + rank - F.col("piece.first")).alias("slot"))
