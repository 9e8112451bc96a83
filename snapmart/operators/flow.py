"""Following each feed hour by hour: requested, accepted, landed, staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.sources import feeds, landing

LAYERS = ["requests", "accepted", "landed", "staged"]


def _hourly(rows: DataFrame, feed: str | Column, hour: str | Column, **counts: Column) -> DataFrame:
    """(feed, hour) with the given counts; layers without one count 0."""
    counted = rows.groupBy(F.col(feed) if isinstance(feed, str) else feed.alias("feed"), F.date_trunc("hour", hour).alias("hour")) \
        .agg(*[count.alias(name) for name, count in counts.items()])
    return counted.select("feed", "hour", *[(F.col(c) if c in counts else F.lit(0)).cast("long").alias(c) for c in LAYERS])


def feed_flow_hourly(responses: DataFrame, objects: DataFrame, staged_prices: DataFrame, staged_sentiment: DataFrame) -> DataFrame:
    """One row per feed and UTC hour in which anything happened.

    ``requests`` and ``accepted`` count captured responses, ``landed`` the
    landed files, copies of one path once and broken files too, and ``staged``
    the fetches in raw staging. ``reached`` names the furthest layer;
    ``missed_before`` counts the hours without anything since the feed's last
    one. Files are counted by path: no content is read.
    """
    triaged = feeds.triage_responses(responses)
    files = landing.with_manifest(objects).where(F.col("feed").isNotNull() & F.col("is_json"))
    layers = [
        _hourly(triaged, "feed", "requested_at", requests=F.count(F.lit(1)), accepted=F.count_if("accepted")),
        _hourly(files, "feed", "folder_hour", landed=F.count_distinct("logical_path")),
        _hourly(staged_prices, F.lit("prices"), "fetch_timestamp", staged=F.count_distinct("fetch_timestamp")),
        _hourly(staged_sentiment, F.lit("sentiment"), "fetch_timestamp", staged=F.count_distinct("fetch_timestamp")),
    ]
    both = layers[0]
    for layer in layers[1:]:
        both = both.unionByName(layer)
    hours = both.where(F.col("hour").isNotNull()).groupBy("feed", "hour").agg(*[F.sum(c).alias(c) for c in LAYERS])
    reached = F.when(F.col("staged") > 0, "staged").when(F.col("landed") > 0, "landed").when(F.col("accepted") > 0, "accepted").otherwise("requested")
    before = F.lag("hour").over(Window.partitionBy("feed").orderBy("hour"))
    missed = (F.unix_seconds("hour") - F.unix_seconds(before)) / 3600 - 1
    return hours.select("feed", "hour", *LAYERS, reached.alias("reached"), missed.cast("long").alias("missed_before"))
