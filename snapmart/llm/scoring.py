"""Log-probabilities of whole documents under a language model learned from the corpus.

A token's probability is that of its class after the two classes before it,
times its share of the class. The most frequent words are classes of their own;
the others share classes by their ending, where each has its share of the
class's count and one more share is left for unseen words. Counts cover every
training document, and each task fits the class model to its own documents
before the fits are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes
from snapmart.llm.bilinear import CONTEXT, Bilinear
from snapmart.llm.text import as_bytes, words_of

OWN_CLASS = 511  # most frequent words
ENDINGS = 256
END = b"\n"  # the token after the last word; no word contains white space
END_CLASS = OWN_CLASS + ENDINGS
CLASSES = END_CLASS + 1
SENT_WORDS = 400_000  # counts of this many frequent words are sent to every task; rarer ones are joined
ROUNDS = 2  # times that fits are averaged; each document takes part in one of them
MERGE_BY = (64, 8, 1)  # tasks that average fits, step by step
HELD_WORDS = 500_000
BATCH_BYTES = 4_000_000


def tokens_of(text: str | None) -> list[bytes]:
    return [*words_of(as_bytes(text)), END]


class WordClasses(dict):
    """Class of each word: its own for frequent words, else one shared by words with the same ending."""

    def __init__(self, own: list[bytes]):
        super().__init__({w: i for i, w in enumerate(own)} | {END: END_CLASS})
        self.own = own

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.__init__(self.own)
        value = self[word] = OWN_CLASS + crc32(word[-3:]) % ENDINGS
        return value


@dataclass
class Model:
    """What every task needs to score texts."""

    words: list[bytes]  # most frequent first
    classes: np.ndarray  # of these words and of the end
    counts: np.ndarray  # of these words
    ends: int  # training texts
    distinct: int
    total: int
    share_log: np.ndarray  # log10 of what a class's counts are divided by; 0 for classes of one word
    blended: np.ndarray
    following: np.ndarray
    bias: np.ndarray
    log_totals: np.ndarray

    @cached_property
    def rows(self) -> "Tokens":
        """Row number of each word; built once in each worker, which keeps the model between its tasks."""
        return Tokens([*self.words, END])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    whole = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens_of(text))
            if len(counts) > HELD_WORDS:
                yield whole()
                counts.clear()
    yield whole()


def _fit(shared, turn: int):
    """Fit the class model to a task's documents; gives one row with its weights and how many tokens it saw."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, model = shared.value
        classes, square, seen = WordClasses(own), {}, 0
        start = [END_CLASS] * CONTEXT
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                words = [w for t in part.column("text").to_pylist() for w in (*tokens_of(t), END)]  # two ends between texts
                ids = np.fromiter(map(classes.__getitem__, words), np.int64, len(words))
                model.fit(np.concatenate([start, ids]), turn * 1_000_003 + seen, square)
                seen += len(ids)
        if seen:
            yield _weights_row(model.p, seen)

    return fit


def _weights_row(p: dict[str, np.ndarray], seen: int) -> pa.RecordBatch:
    packed = np.concatenate([v.ravel() for v in p.values()]).astype(np.float32).tobytes()
    return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = None, 0
    for batch in batches:
        for weights, n in zip(batch.column("weights"), batch.column("seen").to_pylist()):
            share = np.frombuffer(weights.as_py(), np.float32).astype(np.float64) * n
            total, seen = share if total is None else total + share, seen + n
    if seen:
        yield _weights_row({"": total / seen}, seen)


def _fitted(texts: DataFrame, own: list[bytes], shares: np.ndarray) -> Bilinear:
    model = Bilinear(shares)
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast((own, model))
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        rows = part.mapInArrow(_fit(shared, turn), "weights binary, seen long")
        for tasks in MERGE_BY:
            rows = rows.repartition(tasks).mapInArrow(_average, "weights binary, seen long")
        for row in rows.collect():
            packed, at = np.frombuffer(row.weights, np.float32), 0
            for name, v in model.p.items():
                model.p[name] = packed[at : at + v.size].reshape(v.shape).copy()
                at += v.size
    return model


def _class_totals(own: list[bytes]):
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(own)
        counts, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            ids = [classes[w] for w in batch.column("word").to_pylist()]
            counts += np.bincount(ids, np.asarray(batch.column("n")), CLASSES).astype(np.int64)
            words += np.bincount(ids, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int64()), pa.array(counts), pa.array(words)], ["class", "n", "words"])

    return total


def learn(docs: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """Fit a model to all texts of ``docs``; gives it with the counts of the words too rare to be part of it."""
    texts = docs.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    # The lowest count at which the words counted as often or oftener are few enough to send.
    least, kept = 1, 0
    for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        if kept + r.words > SENT_WORDS:
            least = r.n + 1
            break
        kept += r.words
    frequent = counts.where((F.col("n") >= least) & (F.col("word") != F.lit(bytearray(END)))).toArrow()
    order = sorted(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
    words, sent = [w for w, _ in order], np.array([n for _, n in order], np.int64)
    own = words[:OWN_CLASS]
    totals = counts.mapInArrow(_class_totals(own), "class long, n long, words long").groupBy("class") \
        .agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect()
    in_class, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in totals:
        in_class[r["class"]], distinct[r["class"]] = r.n, r.words
    shares = (in_class + 0.5) / (in_class + 0.5).sum()
    model = _fitted(texts, own, shares)
    share_log = np.log10(in_class + 0.5 * (distinct + 1))
    share_log[:OWN_CLASS] = share_log[END_CLASS] = 0
    classes = WordClasses(own)
    return Model(words, np.fromiter((classes[w] for w in [*words, END]), np.int64, len(words) + 1), sent, int(in_class[END_CLASS]), int(distinct.sum()), int(in_class.sum()), share_log, model.blended(), model.p["next"], model.p["bias"],
                 model.log_totals()), counts.where(F.col("n") < least)


class Tokens(dict):
    """Row number of each word: the model's first, then those met in a batch."""

    def __init__(self, words: list[bytes]):
        super().__init__({w: i for i, w in enumerate(words)})
        self.known, self.met = len(words), []

    def __missing__(self, word: bytes) -> int:
        self.met.append(word)
        value = self[word] = self.known + len(self.met) - 1
        return value

    def forget(self) -> None:
        for word in self.met:
            del self[word]
        self.met = []


SCORED = "id {id}, place long, word binary, n long, n_tokens long, n_known long, log_counts double, log_model double, documents long"
FIELDS = [f.split()[0] for f in SCORED.split(", ")]


def _score(shared):
    """One row per document, and one for each distinct word in it whose count has to be looked up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        table, classes = m.rows, WordClasses(m.words[:OWN_CLASS])
        table.forget()
        known_logs = np.log10(np.append(m.counts, m.ends) + 0.5)
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                docs = [tokens_of(t) for t in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, docs), np.int64, len(docs))
                ids = np.fromiter((table[w] for d in docs for w in d), np.int64, int(sizes.sum()))
                kind = np.append(m.classes, [classes[w] for w in table.met]).astype(np.int64)[ids]
                starts, document = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(docs)), sizes)
                first = np.roll(kind, 2)
                second = np.roll(kind, 1)
                second[starts] = first[starts] = END_CLASS
                first[np.minimum(starts + 1, len(first) - 1)[sizes > 1]] = END_CLASS
                log_class = np.empty(len(ids))
                for k in range(0, len(ids), 65_536):
                    s = slice(k, k + 65_536)
                    guess = m.blended[0][first[s]] + m.blended[1][second[s]]
                    log_class[s] = np.einsum("nd,nd->n", guess, m.following[kind[s]]) + m.bias[kind[s]] - m.log_totals[first[s], second[s]]
                rare = ids >= table.known
                logs = np.where(rare, 0.0, known_logs[np.minimum(ids, table.known - 1)])
                # A word with a class of its own has no share of it; the others have their count's.
                shared_class = (kind >= OWN_CLASS) & (kind < END_CLASS)
                log_model = log_class / np.log(10) - m.share_log[kind] - np.where(shared_class, 0.0, logs)
                per_doc = lambda v: np.add.reduceat(v, starts)
                known = ~rare if m.ends else ~rare & (ids != table.known - 1)
                pairs, times = np.unique(document[rare] * len(table) + ids[rare], return_counts=True)
                of, word = pairs // len(table), pairs % len(table) - table.known
                n, none = len(docs), np.zeros(len(pairs))
                places = part.column("place").to_numpy()
                # Documents carry a word of their own that no count matches, so that they spread over tasks.
                unmatched = [b" %d" % p for p in places.tolist()]
                both = lambda a, b, kind: pa.array(np.concatenate([a, b]), kind)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part.column("id"), part.column("id").take(pa.array(of))]), both(places, places[of], pa.int64()),
                    pa.array([*unmatched, *(table.met[w] for w in word.tolist())], pa.binary()), both(np.zeros(n, np.int64), times, pa.int64()),
                    both(sizes, none.astype(np.int64), pa.int64()), both(per_doc(known.astype(np.int64)), none.astype(np.int64), pa.int64()),
                    both(per_doc(logs), none, pa.float64()), both(per_doc(log_model), none, pa.float64()),
                    both(np.ones(n, np.int64), none.astype(np.int64), pa.int64())], FIELDS)
                table.forget()

    return score


def score_documents(docs: DataFrame, learn_from: Callable[[Column], Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score, both log10 probabilities.

    The model learns from the documents for which ``learn_from`` (a condition on
    the id column) holds; the others are held out. Tokens are the words (A-Z
    lower-cased, separated by white space) and one end. ``n_known`` counts those
    that occur in the training documents. ``base_score`` is the text's
    probability by word counts alone, with half a count added to each.

    A NULL or empty text is its end token only. A NULL id is held out. Repeated
    rows score alike. Without training documents every token is unknown. An
    empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("place"),
                        F.coalesce(learn_from(F.col(id_col)), F.lit(False)).alias("learns"))
    model, rare = learn(texts.where("learns"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.select("id", "place", "text").mapInArrow(_score(shared), SCORED.format(id=id_type))
    counted = scored.join(rare.withColumnRenamed("n", "count"), "word", "left")
    log_count = F.col("log_counts") + F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    sums = counted.groupBy("id", "place").agg(
        F.sum("documents").alias("copies"), F.sum("n_tokens").alias("n_tokens"), F.sum(log_count).alias("log_counts"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum("log_model").alias("log_model"))
    each = lambda c: F.col(c) / F.col("copies")  # repeated rows were summed together
    base = each("log_counts") - each("n_tokens") * F.log10(F.lit(model.total + 0.5 * (model.distinct + 1)))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        F.col("id").alias(id_col), (~F.coalesce(learn_from(F.col("id")), F.lit(False))).alias("held_out"),
        each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (each("log_model") + each("log_counts")).alias("score"))
