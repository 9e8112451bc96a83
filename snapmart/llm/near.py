"""Near-duplicate documents by minimum hashes of their word shingles.

1. Every text becomes a set of word shingles with a sketch: minima under many
   universal hashes, in bands. Equal sets are one node from here on.
2. Nodes that agree on a band are candidates. Each links to the smallest node of
   its band key only, and the connected groups of these links hold every pair
   that could be similar.
3. Inside a group, signatures rule out nodes without a similar partner, and the
   full shingle sets of the rest are compared exactly. Groups too large for one
   task are split at random, twice, which joins tightly similar texts at linear
   cost; only band keys that then still hold several components are compared
   in full, block by block.
4. Connected components of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm import shingles as S
from snapmart.llm.batches import by_bytes
from snapmart.llm.components import connected_components
from snapmart.llm.text import as_bytes, words_of

SIMILAR_PCT = 80
SIGNATURE_SHARE = 0.62  # signatures of truly similar sets agree on less than this once in ten million pairs
GROUP_NODES, GROUP_SHINGLES = 1024, 2_000_000  # what one task compares at once
BATCH_BYTES = 8_000_000

SKETCH = "id {id}, place long, n_shingles long, node binary, bands array<long>, signature binary"


def _node(shingles: np.ndarray) -> bytes:
    return S.hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = S.WordHashes()
    for batch in batches:
        for part in by_bytes(batch, "text", BATCH_BYTES):
            rows = []
            for text in part.column("text").to_pylist():
                found = S.shingle_set(words_of(as_bytes(text)), hashes)
                if len(found):
                    least = S.minima(found)
                    rows.append((len(found), _node(found), S.band_keys(least), S.signature(least)))
                else:
                    rows.append((0, None, None, None))
            sizes, nodes, bands, signatures = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("place"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["id", "place", "n_shingles", "node", "bands", "signature"])


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= SIMILAR_PCT * union, as a square table."""
    n = len(sets)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1  # only shingles of two sets or more count
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, 4_000_000 // n)
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((n, min(width, int(shared.sum()) - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float64)
    common = common.astype(np.float64)
    similar = 100 * common >= SIMILAR_PCT * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    return similar


def _compare(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the similar nodes of one task's group, at most one per node."""
    table = table.select(["node", "signature", "text"])
    nodes, marks = table.column("node").to_pylist(), table.column("signature").to_pylist()
    first = {node: i for i, node in enumerate(nodes)}
    rows = np.array(sorted(first.values()), np.int64)
    marks = np.frombuffer(b"".join(marks[i] for i in rows), np.uint8).reshape(len(rows), -1)
    alike = np.array([((marks == m).mean(axis=1) >= SIGNATURE_SHARE).sum() > 1 for m in marks], bool)
    rows = rows[alike]
    links: list[tuple[bytes, bytes]] = []
    if len(rows) > 1:
        hashes, texts = S.WordHashes(), table.column("text")
        similar = similar_pairs([S.shingle_set(words_of(as_bytes(texts[i].as_py())), hashes) for i in rows.tolist()])
        label = np.arange(len(rows))
        while True:  # the smallest number within reach, one link further each time
            lower = np.where(similar, label[None, :], len(rows)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        links = [(nodes[rows[i]], nodes[rows[j]]) for i, j in enumerate(label) if i != j]
    return pa.table([pa.array([a for a, _ in links], pa.binary()), pa.array([b for _, b in links], pa.binary())], ["a", "b"])


def _links(members: DataFrame, *keys: str) -> DataFrame:
    return members.select(*keys, "node", "signature", "text").groupBy(*keys).applyInArrow(_compare, "a binary, b binary")


def _candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, group) of every node that agrees with another on a band, and all (node, band) rows of those bands."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    banded = banded.join(shared, "band").select("node", "band", "least").checkpoint()
    return connected_components(banded.select("node", "least")).withColumnRenamed("component", "group"), banded.select("node", "band")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_shingles, component_id, kept, and the row's ``place``, a hash of its id and text.

    Documents whose sets of four-word shingles have a Jaccard similarity of at
    least 0.8 are linked; ``component_id`` is the smallest id reachable over
    links, the document's own included, and ``kept`` marks the document with
    that id. Words are lower-cased (A-Z) and separated by white space; a text
    with fewer than four words is one shingle.

    A NULL, empty or blank text has no shingles and stands alone. Rows without
    an id take part, and their group's id is NULL only if none of it has an id.
    Repeated rows and repeated ids are judged like any others. An empty table
    gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("place"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(_sketches, SKETCH.format(id=id_type)).checkpoint()
    whole = sketches.where("node IS NOT NULL")
    # One row for each distinct set, with the place of one text that has it.
    nodes = whole.groupBy("node").agg(F.min("place").alias("place"), F.first("n_shingles").alias("n_shingles"),
                                      F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    groups, banded = _candidates(nodes)
    sizes = groups.join(nodes.select("node", "n_shingles"), "node").groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_NODES), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).cast("int").alias("parts"))
    members = groups.join(sizes, "group").join(nodes.select("node", "place", "signature"), "node")
    found = texts.select("place", "text").join(members, "place").dropDuplicates(["place", "node"]).checkpoint()
    split = F.when(F.col("parts") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0)))
    dealt = found.withColumn("salt", F.explode(split)).withColumn("part", F.pmod(F.xxhash64("node", "salt"), F.col("parts")))
    links = _links(dealt, "group", "salt", "part").checkpoint()
    if found.where("parts > 1").limit(1).count():
        links = links.union(_unresolved_links(found.where("parts > 1"), banded, links))
    components = connected_components(links)
    rows = sketches.select("id", "place", "n_shingles", "node").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    joined = rows.join(least, "component", "left")
    component_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                         F.col("id").eqNullSafe(component_id).alias("kept"), "place", "component")


def _unresolved_links(found: DataFrame, banded: DataFrame, links: DataFrame) -> DataFrame:
    """Links within those band keys of large groups that still hold several components."""
    components = connected_components(links)
    placed = banded.join(found.select("node"), "node").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    unresolved = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other"),
                                            F.count(F.lit(1)).alias("nodes")) \
        .where("one != other").select("band", F.ceil(F.col("nodes") / GROUP_NODES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each node meets every block of its band key once: its own block as (b, b), the others in either order.
    met = placed.select("node", "band").join(unresolved, "band").withColumn("block", block) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "band", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    return _links(met.join(found.select("node", "signature", "text"), "node"), "band", "one", "other").checkpoint()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without those that repeat an earlier text nearly; one of each group stays.

    Rows that equal each other in id and text are one document and stay or go together.
    """
    groups = near_groups(docs, id_col, text_col).where("component IS NOT NULL").withColumnRenamed(id_col, "_id")
    keeper = groups.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "place")).alias("keeper"))
    going = groups.join(keeper, "component").where(F.col("place") != F.col("keeper.place")).select("_id", "place").distinct()
    # Each row travels as one value, so no column of it can clash with those compared here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(id_col, text_col).alias("row_place"))
    same = (F.col("row_place") == F.col("place")) & F.col("row_id").eqNullSafe(F.col("_id"))
    return rows.join(going, same, "left_anti").select("row.*")
