"""Calendar parts of a UTC instant, as the time dimension carries them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_year(ts: str | Column) -> Column:
    """Sunday-based week 0-53: days before the year's first Sunday are week 0.

    Spark's ``weekofyear`` is the ISO week, which differs on most days.
    """
    t = _col(ts)
    return F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / 7).cast("long")


def calendar_parts(ts: str | Column) -> list[Column]:
    """date, hour, day_of_week (Sunday 1), names, week, month, quarter, year, is_weekend."""
    t = _col(ts)
    dow = F.dayofweek(t)
    return [
        F.to_date(t).alias("date"),
        F.hour(t).cast("long").alias("hour"),
        dow.cast("long").alias("day_of_week"),
        F.date_format(t, "EEEE").alias("day_name"),
        week_of_year(t).alias("week_of_year"),
        F.month(t).cast("long").alias("month"),
        F.date_format(t, "MMMM").alias("month_name"),
        F.quarter(t).cast("long").alias("quarter"),
        F.year(t).cast("long").alias("year"),
        dow.isin(1, 7).alias("is_weekend"),
    ]
