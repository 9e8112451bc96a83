"""Display helpers for reports: unit scaling and rounding for presentation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def billions(c: str | Column) -> Column:
    """A USD amount in billions (market caps are shown this way)."""
    col = F.col(c) if isinstance(c, str) else c
    return col / F.lit(1e9)


FRACTION = 1 << 55  # a fraction in these parts is exact wherever it could be a half of the last digit shown


def rounded_text(c: str | Column, digits: int, suffix: str = "") -> Column:
    """A number as text with at most two decimals, for display only; reports themselves stay unrounded.

    The exact value decides, a half going to the even digit, and a negative one
    keeps its minus sign even where only zeros are left. Spark's own formats
    round the shortest decimal text of a number instead, so whole numbers do
    the rounding here.
    """
    if not 0 <= digits <= 2:
        raise ValueError("digits must be 0, 1 or 2")
    value = F.col(c) if isinstance(c, str) else c
    size, scale = F.abs(value), 10**digits
    parts = F.floor((size - F.floor(size)) * F.lit(float(FRACTION))) * F.lit(scale)
    down = F.floor(size) * scale + F.shiftright(parts, 55)
    rest = parts.bitwiseAND(F.lit(FRACTION - 1))
    up = (rest > FRACTION // 2) | ((rest == FRACTION // 2) & (down % 2 == 1))
    shown = (down + up.cast("long")).cast("string")
    if digits:
        shown = F.lpad(shown, F.greatest(F.length(shown), F.lit(digits + 1)), F.lit("0"))
        shown = F.concat(F.substring(shown, F.lit(1), F.length(shown) - digits), F.lit("."), F.right(shown, F.lit(digits)))
    return F.concat(F.when(value < 0, "-").otherwise(""), shown, F.lit(suffix))
