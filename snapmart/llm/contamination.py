"""Benchmark decontamination: finds passages of evaluation items in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.batches import by_bytes
from snapmart.llm.text import as_bytes
from snapmart.llm.wumanber import PatternSearch

WINDOW_WORDS = 13
HIT_SHARE = 20  # a document is contaminated when at least one word in this many is hit
BLOCK_BYTES = 2_000_000  # item text searched for in one pass over the documents
BATCH_BYTES = 4_000_000

# Words are runs of ASCII letters and digits and of any character beyond ASCII; the rest becomes a space.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
                    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return as_bytes(text).translate(_WORD_BYTES).split()


def item_windows(items: list[tuple], window: int) -> dict[bytes, set]:
    """Each distinct window of item words, as bytes with a space on either side, with the ids of its items."""
    owners: dict[bytes, set] = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" " + b" ".join(words[i : i + window]) + b" "].add(item_id)
    return owners


def _search(docs: list[list[bytes]], search: PatternSearch, patterns: list[bytes], owners: list[set]) -> tuple[list, list]:
    """For each document's words: which are hit, as (first, end) spans, and the items found."""
    text = b"\n".join(b" " + b" ".join(words) + b" " for words in docs)
    # A space stands before every word, so spaces up to a place count the words before it.
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    firsts = np.cumsum([0] + [len(words) + 1 if words else 2 for words in docs])
    spans: list[list] = [[] for _ in docs]
    found: list[set] = [set() for _ in docs]
    hits = list(search.occurrences(text))
    if hits:
        place = np.searchsorted(spaces, np.array([start for start, _ in hits]))
        document = np.searchsorted(firsts, place, "right") - 1
        for (_, number), at, doc in zip(hits, place.tolist(), document.tolist()):
            first = at - int(firsts[doc])
            spans[doc].append((first, first + patterns[number].count(b" ") - 1))
            found[doc] |= owners[number]
    return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as few, ordered, disjoint spans."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])


def _searching(items, window: int):
    """Batches (id, text, n_words, spans, items) with what one block of items adds to the last three."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = item_windows(items.value, window)
        patterns, owners = list(windows), list(windows.values())
        search = PatternSearch(patterns)
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                docs = [plain_words(t) for t in part.column("text").to_pylist()]
                spans, found = _search(docs, search, patterns, owners)
                before = [[(s["first"], s["end"]) for s in old] for old in part.column("spans").to_pylist()]
                spans = [[{"first": a, "end": b} for a, b in merged(old + new)] for old, new in zip(before, spans)]
                found = [sorted({*old, *(str(i) for i in new if i is not None)})
                         for old, new in zip(part.column("items").to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text"), pa.array([len(d) for d in docs], pa.int64()),
                     pa.array(spans, pa.list_(SPAN)), pa.array(found, pa.list_(pa.string()))],
                    ["id", "text", "n_words", "spans", "items"])

    return search_batches


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: id, n_words, spans of hit words, items found, n_hit and contaminated.

    Texts are compared as words of ASCII letters and digits and characters
    beyond ASCII, A-Z lower-cased. A document word is hit when it lies in an
    occurrence of ``window`` consecutive words of an item (of the whole item
    where that is shorter). ``spans`` are the hit words as (first, end) ranges,
    ``items`` the ids of the items found, as sorted strings.

    A NULL or empty text has no words and is clean; an item without words is
    never found; one without an id marks words but is not listed. Repeated rows
    are judged alike, and an empty benchmark finds nothing. The benchmark is
    searched for in blocks of ``BLOCK_BYTES``, each in one pass that the texts
    flow through, so it may be of any size.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<first: long, end: long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    # A schema object rather than a text, as the id may be a whole row with columns of any name.
    results = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema.fields])
    for block in range(max(1, blocks)):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part])
        found = found.mapInArrow(_searching(shared, window), results)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    found = found.withColumn("n_hit", n_hit)
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))
    columns = [F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items", contaminated.alias("contaminated")]
    return found.select(*columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that are not contaminated."""
    judged = find_contamination(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), benchmark, "_row", "_text", **options)
    return judged.where(~F.col("contaminated")).select("_row.*")
