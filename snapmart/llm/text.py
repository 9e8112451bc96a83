"""Shared text rules: white space, words and row identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space; Python's bytes.split() without arguments splits on the same set.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, LOWER)


def one_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) white-space separated words of a UTF-8 text."""
    return text.lower().split() if text else []


def as_bytes(text: str | bytes | None) -> bytes:
    """The UTF-8 bytes of a text; NULL has none, and bytes stay as they are."""
    return text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass") if text else b""


def repeat_rows(copies: str = "copies") -> Column:
    """Generator giving each aggregated row back as many times as it was counted: 1, 2, ... copies."""
    return F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))
