"""Ranked search for documents by the words of a query text.

Documents are ranked by rare words found often in short texts. The index keeps
them by length: all documents of one length normaliser form a stratum, and
within it each term's documents lie together by how often they have the term.
So a term's share of the score is worked out once per frequency, and the
largest score that a stratum could hold is known before it is read. Strata are
visited from the most promising on, until none can change the best ``k``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes, by_size
from snapmart.llm.contamination import plain_words
from snapmart.session import new_run_dir

BEST = 10
LENGTH_PERCENT = 75  # of the normaliser that follows a document's length
SATURATION = 8  # times the normaliser: how slowly further occurrences of a term add less
BLOCK_TERMS = 200_000  # terms of query texts that are searched for in one pass over the index
BATCH_BYTES = 2_000_000
BATCH_POSTINGS = 300_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) as (id, n, terms, tfs): the number of words, each distinct one and how often it occurs."""
    for batch in batches:
        for part in by_bytes(batch, "text", BATCH_BYTES):
            counts = [Counter(plain_words(text)) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([c.total() for c in counts], pa.int64()),
                 pa.array([b" ".join(c) for c in counts], pa.binary()).cast(pa.string()),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                ["id", "n", "terms", "tfs"])


def count_terms(texts: DataFrame) -> DataFrame:
    """(id, n, terms, tfs) of each (id, text); the terms are joined by spaces, which none of them holds."""
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_counted, f"id {id_type}, n long, terms string, tfs array<int>")


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``folder``, a new one, and return it: (id, n, terms, tfs) in order of length.

    Documents without a term are left out. Very many documents of one length
    are spread over several tasks and files by id.
    """
    read = docs.sparkSession.read
    count_terms(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).where("n > 0").write.parquet(f"{folder}/unordered")
    order = ["n", F.col("id").asc_nulls_last()]
    read.parquet(f"{folder}/unordered").repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/by-length")
    return read.parquet(f"{folder}/by-length")


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after the other."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins, and the end."""
    new = np.zeros(len(keys[0]) + 1, bool)
    new[[0, -1]] = True
    for key in keys:
        new[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(new) if len(keys[0]) else np.zeros(1, np.int64)


class Strata:
    """Documents of one batch, in order of their normaliser ``m``, ready to be searched for numbered terms."""

    def __init__(self, m: np.ndarray, lengths: np.ndarray, terms: np.ndarray, tfs: np.ndarray, vocabulary: int, saturation: int):
        """``terms`` and ``tfs`` hold all documents' postings, ``lengths`` of them each; unknown terms are -1."""
        self.first_doc = _starts(m)
        stratum_of = np.repeat(np.arange(len(self.first_doc) - 1), np.diff(self.first_doc))
        doc, known = np.repeat(np.arange(len(m)), lengths), terms >= 0
        doc, term, tf = doc[known], terms[known], tfs[known]
        order = np.lexsort((doc, tf, term, stratum_of[doc]))
        self.docs, term, tf = doc[order], term[order], tf[order]
        stratum = stratum_of[self.docs]
        # Groups of equal stratum, term and frequency: all their documents get the same impact.
        self.first_posting = _starts(stratum, term, tf)
        heads = self.first_posting[:-1]
        self.term, self.stratum = term[heads], stratum[heads]
        self.impact = 1_000_000_000 * tf[heads] // (1000 * tf[heads] + saturation * m[self.docs[heads]])
        self.first_group = np.searchsorted(self.stratum, np.arange(len(self.first_doc)))
        # The most frequent group of a term comes last in its stratum and bounds what the term can add there.
        tops = _starts(self.stratum, self.term)[1:] - 1
        tops = tops[np.argsort(self.term[tops], kind="stable")]
        self.top_stratum, self.top_impact = self.stratum[tops], self.impact[tops]
        self.first_top = np.searchsorted(self.term[tops], np.arange(vocabulary + 1))

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each stratum, a score that none of its documents exceeds."""
        sizes = self.first_top[terms + 1] - self.first_top[terms]
        tops = _ranges(self.first_top[terms], sizes)
        out = np.zeros(len(self.first_doc) - 1, np.int64)
        np.add.at(out, self.top_stratum[tops], self.top_impact[tops] * np.repeat(weights, sizes))
        return out

    def scores(self, stratum: int, weight_of: np.ndarray) -> np.ndarray:
        """Scores of the stratum's documents; ``weight_of`` has a weight for every term, 0 where it isn't asked for."""
        first, end = self.first_group[stratum : stratum + 2]
        weight = weight_of[self.term[first:end]]
        asked = np.flatnonzero(weight) + first
        sizes = self.first_posting[asked + 1] - self.first_posting[asked]
        out = np.zeros(self.first_doc[stratum + 1] - self.first_doc[stratum], np.int64)
        found = self.docs[_ranges(self.first_posting[asked], sizes)] - self.first_doc[stratum]
        np.add.at(out, found, np.repeat(weight[asked - first] * self.impact[asked], sizes))
        return out

    def best(self, ids: list, order: np.ndarray, terms: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, k: int,
             best: list[tuple]) -> list[tuple]:
        """``best`` (-score, id is None, id) with this batch's documents added, cut to the first ``k``.

        ``order`` has the place of each document's id among all ids.
        """
        bounds = self.bounds(terms, weights)
        for stratum in np.argsort(-bounds, kind="stable"):
            least = -best[-1][0] if len(best) == k else 1
            if bounds[stratum] < least:
                break
            scores = self.scores(stratum, weight_of)
            top = np.flatnonzero(scores >= least)
            # A stratum may hold several lengths, so its documents don't come in order of their ids.
            top = top[np.lexsort((order[self.first_doc[stratum] + top], -scores[top]))[:k]]
            found = [(-int(scores[t]), ids[self.first_doc[stratum] + t]) for t in top]
            best = sorted([*best, *((score, i is None, i or 0) for score, i in found)])[:k]
        return best


def _searching(asked, k: int, documents: int, words: int, length_percent: int, saturation: int):
    """Batches of the index as (asked, id, score): the best documents of this task for each query text."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {term: i for i, term in enumerate({t for _, terms, _ in asked.value for t in terms})}
        known = pa.array(vocabulary, pa.string())
        queries = [(np.array([vocabulary[t] for t in terms]), np.array(weights, np.int64)) for _, terms, weights in asked.value]
        best: list[list] = [[] for _ in queries]
        id_type = None
        for batch in batches:
            for part in by_size(batch, pc.list_value_length(batch.column("tfs")), BATCH_POSTINGS):
                id_type, ids = part.schema.field("id").type, part.column("id").to_pylist()
                n = part.column("n").to_numpy()
                m = 100 - length_percent + length_percent * n * documents // words
                terms = pc.index_in(pc.split_pattern(part.column("terms"), " ").flatten(), value_set=known)
                strata = Strata(m, pc.list_value_length(part.column("tfs")).to_numpy(), pc.fill_null(terms, -1).to_numpy(),
                                part.column("tfs").flatten().to_numpy().astype(np.int64), len(vocabulary), saturation)
                order = pc.rank(part.column("id"), "ascending", null_placement="at_end", tiebreaker="first").to_numpy()
                weight_of = np.zeros(len(vocabulary), np.int64)
                for number, (codes, weights) in enumerate(queries):
                    weight_of[codes] = weights
                    best[number] = strata.best(ids, order, codes, weights, weight_of, k, best[number])
                    weight_of[codes] = 0
        found = [(key, None if none else i, -score) for (key, _, _), rows in zip(asked.value, best) for score, none, i in rows]
        if found:
            keys, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                                             ["asked", "id", "score"])

    return search_batches


def weigh_terms(counted: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """(id, terms, weights) of query texts (id, terms, tfs): rare terms weigh more, repeated ones as often as they are asked for."""
    holding = index.select(F.explode(F.split("terms", " ")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    asked = counted.select("id", F.explode(F.arrays_zip(F.split("terms", " ").alias("term"), "tfs")).alias("t")).select("id", "t.*")
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2).cast("double") / (2 * F.col("df") + 1))).cast("long")
    weighed = asked.join(holding, "term").select("id", "term", (weight * F.col("tfs")).alias("weight"))
    return weighed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t")) \
        .select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text",
                   length_percent: int = LENGTH_PERCENT, saturation: int = SATURATION) -> DataFrame:
    """The ``k`` best documents of each query: its id, rank (from 1), the document's id and score.

    Terms are words of ASCII letters and digits and characters beyond ASCII,
    A-Z lower-cased. A term's weight falls with the share of documents that
    have it. Its impact grows with its frequency in the document, ever more
    slowly, and falls with the document's length. A score sums weight times
    impact, all in whole numbers, so no order of adding changes it.

    Only scores above 0 count; equal ones rank by ascending id, rows without an
    id last. NULL and empty texts are neither found nor find anything. Repeated
    documents are ranked each, repeated queries answered once. Empty tables
    give an empty result; other columns are not read. Ids of documents must be
    numbers.

    The index lies in a new folder under the shared root. Query texts pass
    through the driver in blocks of about ``BLOCK_TERMS`` terms, each sought in
    one pass over the index.
    """
    spark = docs.sparkSession
    index = build_index(docs, new_run_dir(spark, "lexical-index"), id_col, text_col)
    documents, words = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    texts = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    key = F.sha2("text", 256)
    counted = count_terms(texts.select(key.alias("id"), "text").distinct()).where("n > 0")
    asked = weigh_terms(counted, index, documents).checkpoint()
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    id_type = index.schema["id"].dataType.simpleString()
    found = spark.createDataFrame([], f"asked string, id {id_type}, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in part])
        found = found.unionByName(index.mapInArrow(
            _searching(shared, k, documents, words, length_percent, saturation), found.schema))
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return texts.select("query", key.alias("asked")).join(best, "asked").select(
        F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
