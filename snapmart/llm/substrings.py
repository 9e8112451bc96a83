"""Removes passages of 50 bytes or more that an earlier document already has.

1. Every 50-byte window chooses an anchor, the 24 bytes in it with the smallest
   hash, so equal windows have equal anchors wherever they stand. Neighbouring
   windows mostly share theirs: an anchor and the bytes of its windows are one
   context.
2. Hashes of all contexts are dealt out by anchor. A context that an earlier
   document has too is covered whole. One that differs from other documents'
   contexts around the same anchor is left to be compared by the first document
   that has it.
3. Only for these are bytes sent. They are compared window by window in a suffix
   array, or by the hashes of their windows where very many share one anchor.
4. The covered bytes are cut from each document.

Between documents and tasks go packed arrays, one row for many contexts. What was
found out about a context goes back to its document as a mark, a run of its bytes
that an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes
from snapmart.llm.shingles import MULTIPLIERS, mixed
from snapmart.llm.suffixes import suffix_array
from snapmart.llm.text import as_bytes
from snapmart.session import new_run_dir

LENGTH, ANCHOR, WORD = 50, 24, 8
PLACE_BITS = 24
PART_BYTES = 16_000_000  # texts whose contexts one call judges, on average
HELD_CONTEXTS = 500_000  # contexts that a task gathers before it deals them out
SORT_BYTES = 300_000  # contexts compared together
HOT_CONTEXTS = 2_000  # an anchor with more differing contexts is compared by hashes of windows instead
BUCKET_CONTEXTS = 5_000  # contexts that one call compares, on average
BATCH_BYTES = 500_000  # keeps the arrays of a batch in the processor's cache
LAST = (1 << 63) - 1  # stands for a missing id, which is after all others
# Marks: first byte of a run times 256, plus its end. Empty runs ask for a comparison.
WHOLE, DIFFERS, DIFFERS_HOT = 255, 0, 257
# Packed columns: a document is known by its id, or without one by a hash of its text.
OWNER = {"key": np.int64, "named": np.bool_}
CONTEXTS = {**OWNER, "context": np.uint64, "anchor": np.uint32}
MARKS = {**OWNER, "context": np.uint64, "mark": np.uint16}
WINDOWS = {**MARKS, "window": np.uint64}


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number, its halves folded together."""
    words = np.ndarray(len(data) - WORD + 1, np.uint64, data, strides=(1,)).copy()
    return words ^ (words >> np.uint64(32))


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    count = len(words) + WORD - size
    total = np.zeros(count, np.uint64)
    for at, by in zip([*range(0, size - WORD, WORD), size - WORD], MULTIPLIERS):
        total += words[at : at + count] * by
    return mixed(total)


def _runs(inside: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of places ``inside``; ``joined`` tells which places go on to the next."""
    on = inside[:-1] & inside[1:] & joined
    return np.flatnonzero(inside & ~np.append(False, on)), np.flatnonzero(inside & ~np.append(on, False))


def _whole_windows(sizes: np.ndarray) -> np.ndarray:
    """For each byte of texts joined: whether the window from there on lies in one text."""
    whole = np.maximum(sizes - LENGTH + 1, 0)
    return np.repeat(np.tile([True, False], len(sizes)), np.stack([whole, sizes - whole], axis=1).ravel())


def contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of all contexts in order: document, first byte in all texts joined, end, and hashes of the anchor and of the whole."""
    sizes, data = np.fromiter(map(len, texts), np.int64, len(texts)), b"".join(texts)
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = _hashes(_words(data), ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    # The smallest hash of a window, the first of equal ones; its low bits hold the place.
    chosen = _least((hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low), LENGTH - ANCHOR + 1)
    first, last = _runs(_whole_windows(sizes)[: len(chosen)], chosen[1:] == chosen[:-1])
    anchor = first + ((chosen[first] & low).astype(np.int64) - first) % (1 << PLACE_BITS)
    end = last + LENGTH
    # Four pieces as long as an anchor, two from either end, cover the longest context.
    whole = (end - first).astype(np.uint64)
    for at, by in zip((first, first + ANCHOR, end - 2 * ANCHOR, end - ANCHOR), MULTIPLIERS):
        whole += hashes[at] * by
    # Chosen hashes are small ones; mixing spreads them over all numbers again.
    return np.searchsorted(np.cumsum(sizes), first, "right"), first, end, mixed(hashes[anchor]), mixed(whole)


def _in_document(document: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Hash of each context together with the number of its document."""
    return mixed(context + mixed(document.astype(np.uint64) + np.uint64(1)))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as rows that begin at ``cuts``, the last of which is the end."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values.view(np.uint8))])


def _packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with the packed values of its members."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)), *(_binary(v[order], cuts) for v in columns.values())],
                                      ["part", *columns])


def _packed_schema(kinds: dict[str, type]) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in kinds)])


def _unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(v.as_buffer() for v in table[name]), kind) for name, kind in kinds.items()]


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal values together, the first place of each group in it, and the groups' sizes."""
    order = np.argsort(values)
    ordered = values[order]
    start = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order, start, np.diff(np.append(start, len(values)))


def _owners(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return part.column("key").to_numpy(zero_copy_only=False), part.column("named").to_numpy(zero_copy_only=False)


def _all_contexts(parts: int):
    """Hashes of the distinct contexts of each document, packed by anchor."""
    def deal(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, named, context, anchor = map(np.concatenate, zip(*held))
        low = anchor.astype(np.uint32)
        return _packed(((anchor >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), dict(zip(CONTEXTS, (key, named, context, low))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                document, _, _, anchor, context = contexts([as_bytes(t) for t in part.column("text").to_pylist()])
                own = np.sort(np.unique(_in_document(document, context), return_index=True)[1])
                key, named = _owners(part)
                held.append((key[document[own]], named[document[own]], context[own], anchor[own]))
                size += len(own)
                if size >= HELD_CONTEXTS:
                    yield deal(held)
                    held, size = [], 0
        if size:
            yield deal(held)

    return find


def _to_documents(parts: int, *columns: np.ndarray) -> pa.Table:
    """Marks packed by the document they go back to."""
    part = (mixed(columns[0].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    return pa.Table.from_batches([_packed(part, dict(zip(MARKS, columns)))])


def _judge(parts: int, hot_contexts: int):
    """Marks of contexts that an earlier document has, or that differ from others around their anchor."""
    def judge(table: pa.Table) -> pa.Table:
        key, named, context, anchor = _unpacked(table, CONTEXTS)
        ids = np.where(named, key, LAST)
        order, start, sizes = _groups(context)
        least = np.minimum.reduceat(ids[order], start)
        around, first, members = _groups(anchor[order[start]])
        several = np.minimum.reduceat(least[around], first) < np.maximum.reduceat(least[around], first)
        differs, hot = np.zeros(len(start), bool), np.zeros(len(start), bool)
        differs[around], hot[around] = np.repeat(several, members), np.repeat(members > hot_contexts, members)
        covered = ids[order] > np.repeat(least, sizes)
        mark = np.where(covered, WHOLE, np.repeat(np.where(hot, DIFFERS_HOT, DIFFERS), sizes)).astype(np.uint16)
        kept = covered | np.repeat(differs, sizes)
        order = order[kept]
        return _to_documents(parts, key[order], named[order], context[order], mark[kept])

    return judge


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document with all its marks, and whether any asks for a comparison."""
    key, named, context, mark = _unpacked(table, MARKS)
    order = np.lexsort((mark, context, named, key))
    key, named, context, mark = (v[order] for v in (key, named, context, mark))
    other = np.append(True, (key[1:] != key[:-1]) | (named[1:] != named[:-1]))
    new = other | np.append(True, (context[1:] != context[:-1]) | (mark[1:] != mark[:-1]))
    key, named, context, mark, start = key[new], named[new], context[new], mark[new], np.flatnonzero(other[new])
    asks = np.logical_or.reduceat((mark == DIFFERS) | (mark == DIFFERS_HOT), start)
    cuts = np.append(start, len(key))
    return pa.table([pa.array(key[start]), pa.array(named[start]), _binary(context, cuts), _binary(mark, cuts), pa.array(asks)],
                    ["key", "named", "contexts", "marks", "asks"])


def _marked(part: pa.RecordBatch, document: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of marked contexts among those given, and their marks; a context comes once for each mark it has."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(part.column("contexts")), 0), np.int64) // 8
    known, marks = (np.frombuffer(b"".join(v.as_buffer() for v in part.column(name) if v.is_valid), kind)
                    for name, kind in (("contexts", np.uint64), ("marks", np.uint16)))
    wanted, own = _in_document(np.repeat(np.arange(len(sizes)), sizes), known), _in_document(document, context)
    order = np.argsort(own, kind="stable")
    low, high = (np.searchsorted(own[order], wanted, side) for side in ("left", "right"))
    times = high - low
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return order[np.repeat(low, times) + nth], np.repeat(marks, times)


DIFFERING = "key long, named boolean, context long, anchor long, hot boolean, bytes binary"


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of contexts that have to be compared, once for each document."""
    for batch in batches:
        for part in by_bytes(batch, "text", BATCH_BYTES):
            texts = [as_bytes(t) for t in part.column("text").to_pylist()]
            document, first, end, anchor, context = contexts(texts)
            at, mark = _marked(part, document, context)
            asks = (mark == DIFFERS) | (mark == DIFFERS_HOT)
            at, mark = at[asks], mark[asks]
            once = np.unique(_in_document(document[at], context[at]), return_index=True)[1]
            at, hot, data = at[once], mark[once] == DIFFERS_HOT, b"".join(texts)
            key, named = _owners(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[document[at]]), pa.array(named[document[at]]), pa.array(context[at].view(np.int64)), pa.array(anchor[at].view(np.int64)),
                 pa.array(hot), pa.array([data[a:b] for a, b in zip(first[at].tolist(), end[at].tolist())], pa.binary())],
                ["key", "named", "context", "anchor", "hot", "bytes"])


def _sorted_windows(contexts_: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and first byte of all windows, ordered by their bytes, and a number that equal windows share."""
    sizes = np.array([len(c) + 1 for c in contexts_])
    symbols = np.concatenate([np.append(np.frombuffer(c, np.uint8).astype(np.int64) + 2, 1) for c in contexts_] + [[0]])
    order = np.array(suffix_array(symbols.tolist()))
    starts = np.cumsum(sizes) - sizes
    order = order[order < len(symbols) - 1]
    of = np.searchsorted(starts, order, "right") - 1
    whole = order - starts[of] + LENGTH < sizes[of]
    order, of = order[whole], of[whole]
    windows = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.uint16), LENGTH)[order]
    number = np.cumsum(np.append(False, (windows[1:] != windows[:-1]).any(axis=1))) if len(order) else order
    return of, order - starts[of], number


def _shared_pieces(contexts_: list[bytes], least: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Pieces of the contexts whose windows may occur in several documents, with their first byte and context."""
    sizes, data = np.array([len(c) for c in contexts_]), b"".join(contexts_)
    hashes = _hashes(_words(data), LENGTH)
    inside = _whole_windows(sizes)[: len(hashes)]
    places = np.flatnonzero(inside)
    ids = np.repeat(least, sizes)[places]
    order = np.lexsort((ids, hashes[places]))
    hashes, ids = hashes[places][order], ids[order]
    group = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    ends = np.append(group[1:], len(hashes))
    inside[places[order]] = np.repeat(ids[group] != ids[ends - 1], ends - group)
    first, last = _runs(inside, np.ones(len(inside) - 1, bool))
    of = np.searchsorted(np.cumsum(sizes), first, "right")
    return [data[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())], first - (np.cumsum(sizes) - sizes)[of], of


def _compare(parts: int):
    """Marks for the bytes of each context that an earlier document has in another context."""
    def compare(table: pa.Table) -> pa.Table:
        key, named, context, anchor = (table[c].to_numpy() for c in ("key", "named", "context", "anchor"))
        least, texts = np.where(named, key, LAST), table["bytes"].to_pylist()
        order, start, sizes = _groups(anchor)
        found, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
        at = 0
        lengths = np.cumsum([0, *(len(texts[i]) for i in order)])
        for end in [*start[1:].tolist(), len(order)]:
            if lengths[end] - lengths[at] < SORT_BYTES and end < len(order):
                continue
            rows = order[at:end]
            at = end
            piece, begin, of = _shared_pieces([texts[i] for i in rows], least[rows])
            if not len(of):
                continue
            within, first, number = _sorted_windows(piece)
            of, first = of[within], first + begin[within]
            lowest = np.full(number[-1] + 1, LAST)
            np.minimum.at(lowest, number, least[rows[of]])
            covered = lowest[number] < least[rows[of]]
            # Windows in a row make one run.
            places = np.unique(of[covered] * 256 + first[covered])
            new = np.diff(places, prepend=-2, append=1 << 62) != 1
            a, b = places[new[:-1]], places[new[1:]]
            found.append(rows[a // 256])
            marks.append((a % 256 * 256 + b % 256 + LENGTH).astype(np.uint16))
        rows = np.concatenate(found)
        return _to_documents(parts, key[rows], named[rows], context[rows].view(np.uint64), np.concatenate(marks))

    return compare


def _all_windows(parts: int):
    """Hashes of all windows of contexts, packed by hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("bytes").to_pylist()
            sizes = np.array([len(t) for t in texts])
            hashes = _hashes(_words(b"".join(texts)), LENGTH)
            places = np.flatnonzero(_whole_windows(sizes)[: len(hashes)])
            of = np.searchsorted(np.cumsum(sizes), places, "right")
            first = places - (np.cumsum(sizes) - sizes)[of]
            key, named = _owners(batch)
            context = batch.column("context").to_numpy().view(np.uint64)
            columns = key[of], named[of], context[of], (first * 256 + first + LENGTH).astype(np.uint16), hashes[places]
            yield _packed((hashes[places] % np.uint64(parts)).astype(np.int32), dict(zip(WINDOWS, columns)))

    return find


def _repeated_windows(parts: int):
    """Marks for windows that an earlier document has."""
    def judge(table: pa.Table) -> pa.Table:
        key, named, context, mark, window = _unpacked(table, WINDOWS)
        ids = np.where(named, key, LAST)
        order, start, sizes = _groups(window)
        order = order[ids[order] > np.repeat(np.minimum.reduceat(ids[order], start), sizes)]
        return _to_documents(parts, key[order], named[order], context[order], mark[order])

    return judge


def _written(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder in columns, where they take a fraction of a checkpoint's room."""
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(path)
    # Executors drop the shuffle files of finished steps when the driver collects its garbage, which may take it half an hour.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(path)


def _document_marks(packed: DataFrame) -> DataFrame:
    return _written(packed.groupBy("part").applyInArrow(_by_document, "key long, named boolean, contexts binary, marks binary, asks boolean"))


def _compared(differing: DataFrame, parts: int) -> DataFrame:
    """Packed marks of the contexts that share an anchor with differing ones."""
    counts = {r.hot: r["count"] for r in differing.groupBy("hot").count().collect()}
    buckets = counts.get(False, 0) // BUCKET_CONTEXTS + 1
    few = differing.where("not hot").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    marks = few.groupBy("bucket").applyInArrow(_compare(parts), _packed_schema(MARKS))
    windows = differing.where("hot").mapInArrow(_all_windows(counts.get(True, 0) // BUCKET_CONTEXTS + 1), _packed_schema(WINDOWS))
    return marks.union(windows.groupBy("part").applyInArrow(_repeated_windows(parts), _packed_schema(MARKS)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the marked bytes."""
    for batch in batches:
        for part in by_bytes(batch, "text", BATCH_BYTES):
            texts = [as_bytes(t) for t in part.column("text").to_pylist()]
            sizes, data = np.array([len(t) for t in texts], np.int64), np.frombuffer(b"".join(texts), np.uint8)
            document, first, end, _, context = contexts(texts)
            at, mark = _marked(part, document, context)
            change = np.bincount(first[at] + mark // 256, minlength=len(data) + 1) \
                - np.bincount(np.minimum(first[at] + mark % 256, end[at]), minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            ends = np.cumsum(sizes)
            goes_on = np.ones(len(data), bool)
            goes_on[ends[sizes > 0] - 1] = False
            a, b = _runs(gone, goes_on[:-1]) if len(data) else (ends[:0], ends[:0])
            of = np.searchsorted(ends, a, "right")
            starts, removed = ends - sizes, np.bincount(of, b + 1 - a, len(sizes)).astype(np.int64)
            spans = pa.StructArray.from_arrays([pa.array(a - starts[of]), pa.array(b + 1 - starts[of])], ["first", "end"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(removed),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(sizes) + 1)).astype(np.int32)), spans),
                 _binary(data[~gone], np.append(0, np.cumsum(sizes - removed)))],
                ["id", "n_bytes", "n_removed", "spans", "kept"])


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_removed, ``spans`` cut out as (first, end) bytes, and ``kept``, the bytes left.

    A byte goes when any 50-byte string over it also starts in a document with
    a smaller id. Texts count as UTF-8 bytes and are compared as given, not as
    cut, and never across documents. What is kept may therefore begin or end
    inside a character.

    A NULL or empty text has no bytes. A row without an id comes after all
    others and never takes bytes from another such row. Rows that share an id
    take nothing from each other. An empty table gives an empty result.
    """
    ids = F.col(id_col).cast("long")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(ids, F.xxhash64(text_col)).alias("key"), ids.isNotNull().alias("named"),
                        F.col(text_col).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    owner = ["key", "named"]
    found = texts.select(*owner, "text").mapInArrow(_all_contexts(parts), _packed_schema(CONTEXTS))
    marks = _document_marks(found.groupBy("part").applyInArrow(_judge(parts, HOT_CONTEXTS), _packed_schema(MARKS)))
    differing = _written(texts.select(*owner, "text").join(marks.where("asks"), owner).mapInArrow(_differing, DIFFERING))
    more = _document_marks(_compared(differing, parts)).select(*owner, F.col("contexts").alias("more_contexts"), F.col("marks").alias("more_marks"))
    every = marks.join(more, owner, "left").select(
        *owner, *(F.concat(c, F.coalesce(f"more_{c}", F.lit(b""))).alias(c) for c in ("contexts", "marks")))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes long, n_removed long, spans array<struct<first: long, end: long>>, kept binary"
    return texts.join(every, owner, "left").select("id", "text", "contexts", "marks").mapInArrow(_cut, schema).withColumnRenamed("id", id_col)
