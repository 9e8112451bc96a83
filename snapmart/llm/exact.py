"""Exact deduplication by progressive refinement.

Texts are compared by length first, then by a hash of their first characters,
and only groups that still hold two or more texts are compared by their full
digest. Only ids, lengths and hashes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.text import one_spaced, repeat_rows

PREFIX_CHARS = 128
LEVELS = ("length", "prefix")


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that two or more rows share."""
    return rows.groupBy(*keys).agg(F.sum("copies").alias("rows")).where("rows > 1").select(*keys)


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after replacing each run of white
    space by one space; a NULL text counts as an empty one. Of equal texts the
    row with the smallest id stays. Rows without an id stay only where no equal
    text has one. Of repeated rows (same id, equal text) exactly one is kept.
    An empty table gives an empty result; other columns are not read.
    """
    text = one_spaced(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.length("text").alias("length"), F.xxhash64(F.left("text", F.lit(PREFIX_CHARS))).alias("prefix"),
        F.sha2("text", 256).alias("digest"))
    # One light row per distinct document; the checkpoint lets every level reuse a single reading of the texts.
    rows = rows.groupBy("id", "length", "prefix", "digest").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    surviving = rows
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        surviving = surviving.join(_repeated(surviving, keys), keys, "left_semi")
    groups = surviving.groupBy("digest").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size")) \
        .where("group_size > 1")
    joined = rows.join(groups, "digest", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("digest").alias("text_sha256"),
        repeat_rows().alias("copy"),
    ).select(F.col("id").alias(id_col), "keep_id", "group_size",
             (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``text_groups`` keeps: one for each distinct text."""
    key = lambda digest: F.concat_ws(":", F.col(id_col).cast("string"), digest).alias("key")
    kept = text_groups(docs, id_col, text_col).where("kept").select(key(F.col("text_sha256")))
    # Each row travels as one value, so no column of it can clash with the key.
    rows = docs.select(F.struct("*").alias("row"), key(F.sha2(one_spaced(F.col(text_col)), 256)))
    # Repeated rows share id and text, so each of them is found; one is enough. The join has already brought them together.
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return rows.join(kept, "key", "left_semi").withColumn("nth", first).where("nth = 1").select("row.*")
