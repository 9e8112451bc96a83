"""Captured feed responses: decoding, validation, envelopes and request audit.

A collector captures each request to the price or sentiment feed with its
status and body. These functions decide which responses may be landed, wrap
them in the landing envelope and decode their records, all as column
expressions over one parse of each body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions import json as J
from snapmart.functions import keys as K
from snapmart.schemas import DOUBLE_MEASURES

# Keys the first record of each feed must hold for a response to be landed.
PRICE_REQUIRED_KEYS = ["id", "symbol", "name", "current_price", "market_cap"]
SENTIMENT_REQUIRED_KEYS = ["value", "value_classification", "timestamp"]
# Envelope source written for each feed.
FEED_SOURCES = {"prices": "coingecko", "sentiment": "feargreed_index"}


def _records(feed: Column, doc: Column) -> Column:
    """The record array of a body: the body itself for prices, its data for sentiment."""
    return F.when(feed == "prices", J.as_array(doc)).when(
        feed == "sentiment", J.as_array(J.field(doc, "data"))
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Per response: accepted or the first reason it is not, with its parsed records.

    Reasons in order: 'http' (status not 200), 'json' (unparseable, a price body
    that is not an array, a sentiment body that is not an object), 'empty' (no
    non-empty record array) and 'keys' (the first record misses a required key).
    """
    doc = J.parse("body")
    feed = F.col("feed")
    records = _records(feed, F.col("_doc"))
    required = F.when(feed == "prices", F.array(*[F.lit(k) for k in PRICE_REQUIRED_KEYS])).otherwise(
        F.array(*[F.lit(k) for k in SENTIMENT_REQUIRED_KEYS])
    )
    first = J.as_object(F.col("_records")[0])
    missing = F.when(first.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(required, lambda k: ~F.map_contains_key(first, k))
    )
    shaped = F.when(feed == "prices", J.is_array(F.col("_doc"))).otherwise(J.is_object(F.col("_doc")))
    staged = responses.withColumn("_doc", doc).withColumn("_records", records)
    nonempty = F.coalesce(F.size("_records") > 0, F.lit(False))
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http"))
        .when(F.col("_doc").isNull() | ~shaped, F.lit("json"))
        .when(~nonempty, F.lit("empty"))
        .when(F.size(missing) > 0, F.lit("keys"))
    )
    return staged.withColumn("_missing", F.when((F.col("http_status") == 200) & nonempty, missing)).withColumn(
        "reason", reason
    ).withColumn("accepted", F.col("reason").isNull())


def _validate(responses: DataFrame, feed: str) -> DataFrame:
    t = triage_responses(responses.where(F.col("feed") == feed))
    return t.select("request_id", F.col("accepted").alias("valid"), F.col("_missing").alias("missing_keys"))


def validate_price_payloads(responses: DataFrame) -> DataFrame:
    """One row per price response: may it be landed, and which required keys are missing."""
    return _validate(responses, "prices")


def validate_sentiment_payloads(responses: DataFrame) -> DataFrame:
    """One row per sentiment response: may it be landed, and which required keys are missing."""
    return _validate(responses, "sentiment")


def envelope_wrap(responses: DataFrame) -> DataFrame:
    """Accepted responses wrapped in the landing envelope, with their landing path.

    ``records`` is the JSON text of the record array, values unchanged.
    """
    t = triage_responses(responses).where(F.col("accepted"))
    source = F.when(F.col("feed") == "prices", F.lit(FEED_SOURCES["prices"])).otherwise(
        F.lit(FEED_SOURCES["sentiment"])
    )
    return t.select(
        "request_id",
        "feed",
        F.col("received_at").alias("fetch_timestamp"),
        K.iso_text("received_at").alias("fetch_text"),
        source.alias("source"),
        F.size("_records").cast("long").alias("num_records"),
        K.landing_path("feed", "received_at").alias("file_path"),
        F.to_json(F.col("_records")).alias("records"),
    )


def envelope_text(env: DataFrame) -> Column:
    """The indented envelope document of an ``envelope_wrap`` row."""
    return F.concat(
        F.lit('{\n  "fetch_timestamp": "'), env["fetch_text"],
        F.lit('",\n  "source": "'), env["source"],
        F.lit('",\n  "num_records": '), env["num_records"].cast("string"),
        F.lit(',\n  "data": '), env["records"],
        F.lit("\n}"),
    )


def decode_price_responses(responses: DataFrame) -> DataFrame:
    """One typed row per coin record of successful price responses.

    position is the 1-based place in the array; elements that are not objects
    keep their places but give no row. Wrong kinds, nulls and absent keys give NULL.
    """
    doc = J.parse("body")
    ok = responses.where((F.col("feed") == "prices") & (F.col("http_status") == 200)).withColumn(
        "_arr", J.as_array(doc)
    )
    elems = ok.select("request_id", F.posexplode("_arr").alias("_pos", "_e")).where(J.is_object(F.col("_e")))
    e = F.col("_e")
    return elems.select(
        "request_id",
        (F.col("_pos") + 1).cast("long").alias("position"),
        *price_record_columns(e),
    )


def price_record_columns(e: Column) -> list[Column]:
    """Typed staging columns of one price record (a VARIANT object)."""
    cols = [
        J.as_text(J.field(e, "id")).alias("coin_id"),
        J.as_text(J.field(e, "symbol")).alias("symbol"),
        J.as_text(J.field(e, "name")).alias("name"),
    ]
    for m in ["current_price", "market_cap"]:
        cols.append(J.as_double(J.field(e, m)).alias(m))
    cols.append(J.as_integer(J.field(e, "market_cap_rank")).alias("market_cap_rank"))
    for m in DOUBLE_MEASURES[2:]:
        cols.append(J.as_double(J.field(e, m)).alias(m))
    cols.append(J.as_iso_timestamp(J.field(e, "last_updated")).alias("last_updated"))
    return cols


def decode_sentiment_responses(responses: DataFrame) -> DataFrame:
    """One typed row per index reading of successful sentiment responses."""
    doc = J.parse("body")
    ok = responses.where((F.col("feed") == "sentiment") & (F.col("http_status") == 200)).withColumn(
        "_arr", J.as_array(J.field(doc, "data"))
    )
    elems = ok.where(F.size("_arr") > 0).select(
        "request_id", F.posexplode("_arr").alias("_pos", "_e")
    ).where(J.is_object(F.col("_e")))
    e = F.col("_e")
    return elems.select(
        "request_id",
        (F.col("_pos") + 1).cast("long").alias("position"),
        J.as_integer(J.field(e, "value")).alias("value"),
        F.try_variant_get(J.field(e, "value_classification"), "$", "string").alias("value_classification"),
        J.as_epoch_timestamp(J.field(e, "timestamp")).alias("reading_timestamp"),
        J.as_integer(J.field(e, "time_until_update")).alias("time_until_update"),
    )


def capture_audit(responses: DataFrame) -> DataFrame:
    """Requests per feed, UTC hour and outcome, with mean latency of answered ones."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status == 200, F.lit("ok"))
        .when(status == 429, F.lit("rate_limited"))
        .when((status >= 500) & (status <= 599), F.lit("server_error"))
        .otherwise(F.lit("other"))
    )
    latency = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return responses.groupBy(
        "feed", F.date_trunc("hour", "requested_at").alias("hour"), outcome.alias("outcome")
    ).agg(F.count("*").alias("requests"), F.avg(latency).alias("mean_latency_s"))
