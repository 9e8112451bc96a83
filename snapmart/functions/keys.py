"""Key, time-text and path expressions shared by the models.

All functions return ``Column`` expressions, so they stay inside whole-stage
codegen. Timestamps are rendered in the session time zone, which the library
sets to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text stood in for NULL inside hashed keys.
NULL_SENTINEL = "_null_"
# Timestamps are hashed as this text (microseconds, UTC).
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Time dimension key: the fetch second.
TIMESTAMP_KEY_FORMAT = "yyyyMMddHHmmss"
# Expiry of an open-ended dimension row.
OPEN_END = "2099-12-31 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Text of a value as it enters a hashed key."""
    col = _col(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, KEY_TIMESTAMP_FORMAT)
    return col.cast("string")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' texts joined by '-', NULL as a sentinel.

    Pass timestamp parts through :func:`key_text` with their type first.
    """
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_SENTINEL)) for p in parts]))


def coin_key(coin_id: str | Column = "coin_id") -> Column:
    return surrogate_key(_col(coin_id))


def snapshot_id(coin_id: str | Column = "coin_id", fetch_timestamp: str | Column = "fetch_timestamp") -> Column:
    return surrogate_key(_col(coin_id), F.date_format(_col(fetch_timestamp), KEY_TIMESTAMP_FORMAT))


def sentiment_id(reading_timestamp: str | Column = "timestamp") -> Column:
    return surrogate_key(F.date_format(_col(reading_timestamp), KEY_TIMESTAMP_FORMAT))


def timestamp_key(ts: str | Column = "fetch_timestamp") -> Column:
    """Sortable 14-character second key; fractions of a second are dropped."""
    return F.date_format(_col(ts), TIMESTAMP_KEY_FORMAT)


def key_date(key: str | Column = "timestamp_key") -> Column:
    """UTC date named by a time key (its first eight characters)."""
    return F.to_date(F.substring(_col(key), 1, 8), "yyyyMMdd")


def key_hour(key: str | Column = "timestamp_key") -> Column:
    """UTC hour of day named by a time key."""
    return F.substring(_col(key), 9, 2).cast("long")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def iso_text(ts: str | Column) -> Column:
    """ISO-8601 text with '+00:00'; six fraction digits, omitted when zero."""
    col = _col(ts)
    whole = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(whole, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("+00:00"))
    )


def landing_path(feed: str | Column, ts: str | Column) -> Column:
    """raw/<feed>/YYYY/MM/DD/HH/<feed>_YYYYMMDD_HHMMSS.json from a UTC instant."""
    f = _col(feed)
    t = _col(ts)
    return F.concat(
        F.lit("raw/"), f, F.lit("/"), F.date_format(t, "yyyy/MM/dd/HH"), F.lit("/"),
        f, F.lit("_"), F.date_format(t, "yyyyMMdd_HHmmss"), F.lit(".json"),
    )
