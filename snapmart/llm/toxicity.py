"""Toxicity scores of whole documents from a small recurrent network.

The network reads overlapping windows of words; a document is as toxic as its
worst window. It learns from document labels, each turn from the window of each
document that scores highest so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.activations import sigmoid
from snapmart.llm.batches import by_bytes
from snapmart.llm.gru import Adam, Recurrent
from snapmart.llm.text import as_bytes, words_of

WINDOW, STRIDE = 48, 32
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3500  # labelled documents that the network learns from, at most
SAMPLE_TASKS = 24
LEARN_WINDOWS = 40  # a document with more windows is learned from by so many of its most telling ones
LEARN_BYTES = 1000  # of a single word in them
VOCABULARY, TURNS, STEPS, BATCH, RATE = 20_000, 5, 40, 64, 0.01  # STEPS batches between two looks for the worst windows
THRESHOLD = 0.3
TABLE_WORDS = 300_000  # words whose inputs a task keeps at hand
WINDOWS_AT_ONCE = 4096
PIECES_AT_ONCE = 500  # looked through together while the network learns
BATCH_BYTES = 8_000_000
AROUND = b".,;:!?\"'()[]{}<>*&%$#@-_"


def windows_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first word of overlapping windows that cover documents of ``sizes`` words, each at least one."""
    count = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    document = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    return document, np.minimum(nth * STRIDE, np.maximum(0, sizes - WINDOW)[document])  # the last one ends with the text


class WordInputs(dict):
    """Row number of each word met; the network's inputs for new ones are computed together."""

    def __init__(self, network: Recurrent):
        self.network, self.fresh, self.gates = network, [], {way: np.zeros((0, 0), np.float32) for way in "fb"}

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        self[word] = len(self)
        return len(self) - 1

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def computed(self) -> dict[str, np.ndarray]:
        if self.fresh:
            x = self.network.features([w.strip(AROUND) or w for w in self.fresh])
            for way in "fb":
                new = self.network.projected(x, way)
                self.gates[way] = np.concatenate([self.gates[way], new]) if len(self.gates[way]) else new
            self.fresh = []
        return self.gates


def document_scores(docs: list[list[bytes]], inputs: WordInputs) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each document's worst window (-inf without words), and that window's first word."""
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    worst, where = np.full(len(docs), -np.inf), np.zeros(len(docs), np.int64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return worst, where
    rows = inputs.rows([w for d in docs for w in d])
    gates, offsets = inputs.computed(), np.cumsum(sizes) - sizes
    document, first = windows_of(sizes[filled])
    document = filled[document]
    for k in range(0, len(document), WINDOWS_AT_ONCE):
        of, start = document[k : k + WINDOWS_AT_ONCE], first[k : k + WINDOWS_AT_ONCE]
        place = start + np.arange(WINDOW)[:, None]
        real = place < sizes[of]
        found = inputs.network.scores(gates, rows[offsets[of] + np.where(real, place, 0)], real)
        order = np.lexsort((-start, found, of))  # the last of each document is its worst window, the first of equals
        last = order[np.append(of[order][1:] != of[order][:-1], True)]
        better = last[found[last] > worst[of[last]]]
        worst[of[better]], where[of[better]] = found[better], start[better]
    return worst, where


def last_of_each(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Place of the highest value of each group, the first of equals; groups in order."""
    order = np.lexsort((-np.arange(len(value)), value, group))
    return order[np.append(group[order][1:] != group[order][:-1], True)] if len(order) else order


def train(texts: list[str | list[bytes]], toxic: list[int], seed: int = 0) -> Recurrent:
    """Fit a network to labelled documents, each given as its text or as a list of pieces of it."""
    same: dict[bytes, bytes] = {}  # one object for each distinct word
    docs = [[[same.setdefault(w, w) for w in words_of(as_bytes(piece))] for piece in (t if isinstance(t, list) else [t])] for t in texts]
    docs = [[piece for piece in d if piece] for d in docs]
    labels = np.array([t for t, d in zip(toxic, docs) if d], np.float32)
    docs = [d for d in docs if d]
    pieces, owner = [piece for d in docs for piece in d], np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    bare = [[same.setdefault(b, b) for b in (w.strip(AROUND) or w for w in piece)] for piece in pieces]
    seen, in_toxic, last = Counter(), Counter(), np.cumsum([len(d) for d in docs]).tolist()
    for d, end, label in zip(docs, last, labels):
        words = set().union(*bare[end - len(d) : end])
        seen.update(words)
        if label:
            in_toxic.update(words)
    known = sorted((w for w, n in seen.items() if n > 2), key=lambda w: (-seen[w], w))[:VOCABULARY]
    network, rng, adam = Recurrent(known, seed), np.random.default_rng(seed), Adam(RATE)
    if not len(docs):
        return network
    # Before the network knows anything, a document's worst window is around its most telling word.
    share = float(labels.mean())
    telling = {w: in_toxic[w] / (seen[w] + 3) - share for w in known}
    network.p["words"][1:] *= 0.1
    network.p["words"][1:, 0] = [4 * telling[w] for w in known]  # the network starts from what single words tell
    most = [max(range(len(piece)), key=lambda i: telling.get(piece[i], -1.0)) for piece in bare]
    worst = last_of_each(owner, np.array([telling.get(piece[i], -1.0) for piece, i in zip(bare, most)]))
    first = np.array([max(0, min(len(bare[k]) - WINDOW, most[k] - int(rng.integers(WINDOW)))) for k in worst])
    for turn in range(TURNS):
        if turn:
            # The inputs of all words at once would take most of the memory.
            scored = [document_scores(pieces[k : k + PIECES_AT_ONCE], WordInputs(network)) for k in range(0, len(pieces), PIECES_AT_ONCE)]
            odds, starts = map(np.concatenate, zip(*scored))
            worst = last_of_each(owner, odds)
            first = starts[worst]
        for _ in range(STEPS):
            chosen = rng.choice(len(docs), min(BATCH, len(docs)), replace=False)
            cut = [bare[worst[i]][first[i] : first[i] + WINDOW] for i in chosen]
            words = sorted({w for c in cut for w in c})
            number = {w: j for j, w in enumerate(words)}
            window, real = np.zeros((WINDOW, len(cut)), np.int64), np.zeros((WINDOW, len(cut)), bool)
            for j, c in enumerate(cut):
                window[: len(c), j], real[: len(c), j] = [number[w] for w in c], True
                window[len(c) :, j] = window[0, j]
            adam.step(network.p, network.gradients(words, window, real, labels[chosen]))
    return network


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and in how many toxic ones, each word stands."""
    seen, in_toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = {w.strip(AROUND) or w for w in words_of(as_bytes(text))}
            seen.update(words)
            if label:
                in_toxic.update(words)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64()),
                                      pa.array([in_toxic[w] for w in seen], pa.int64())], ["word", "seen", "in_toxic"])


def telling_pieces(text: str | None, telling: dict[bytes, float]) -> list[bytes]:
    """The whole text in one piece, or of a long one the windows with the most telling words."""
    words = [w[:LEARN_BYTES] for w in words_of(as_bytes(text))]
    first = windows_of(np.array([len(words)]))[1]
    if len(first) <= LEARN_WINDOWS:
        return [b" ".join(words)]
    values = np.array([telling.get(w.strip(AROUND) or w, -1.0) for w in words])
    inside = values[first[:, None] + np.arange(WINDOW)]
    best = np.lexsort((-inside.mean(axis=1), -inside.max(axis=1)))[:LEARN_WINDOWS]
    return [b" ".join(words[k : k + WINDOW]) for k in sorted(first[best].tolist())]


def learn(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column], id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Recurrent:
    """Fit a network to a bounded sample of the labelled documents for which ``learn_from`` holds.

    ``learn_from`` is a condition on the id column. The sample is drawn by a hash of
    the id, whatever a document's length, so reruns agree. Long documents are cut into windows
    where they are read, and those with the words that tell most are learned from.
    Rows without a label, and labels without a document, are not used; repeated rows count once.
    """
    labelled = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("long").alias("label"))
    texts = docs.where(learn_from(F.col(id_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    known = texts.select("id", "digest").join(labelled, "id").distinct().withColumn("place", F.xxhash64("id"))
    toxic, clean = (known.where(F.col("label") == label).orderBy("place", "id", "digest").limit(most)
                    for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)))
    sample = texts.join(F.broadcast(toxic.union(clean)), ["id", "digest"]).repartition(SAMPLE_TASKS, "id", "digest") \
        .dropDuplicates(["id", "digest"]).select("place", "digest", "label", "text").checkpoint()
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    tells = F.col("in_toxic") / (F.col("seen") + 3) - share
    counts = sample.select("text", "label").mapInArrow(_count_words, "word binary, seen long, in_toxic long").groupBy("word") \
        .agg(F.sum("seen").alias("seen"), F.sum("in_toxic").alias("in_toxic")).where("seen > 2")
    telling = {bytes(r.word): r.tells for r in counts.select("word", tells.alias("tells")).orderBy(F.desc("tells"), "word").limit(VOCABULARY).collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.array([telling_pieces(t, telling) for t in batch.column("text").to_pylist()], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("place", "digest", "label")), pieces], ["place", "digest", "label", "pieces"])

    rows = sample.mapInArrow(cut, "place long, digest long, label long, pieces array<binary>").toArrow().sort_by(
        [("label", "descending"), ("place", "ascending"), ("digest", "ascending")])
    return train(rows["pieces"].to_pylist(), rows["label"].to_pylist())


def score_toxicity(docs: DataFrame, network: Recurrent, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of each document with ``score``: from 0 to 1, how likely its worst window is toxic.

    All windows of the whole text count. A NULL, empty or blank text scores 0.
    Only the text is looked at, so repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = docs.select(*columns).withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = WordInputs(shared.value)
        for batch in batches:
            for part in by_bytes(batch, "_scored", BATCH_BYTES):
                if len(inputs) > TABLE_WORDS:
                    inputs = WordInputs(shared.value)
                worst, _ = document_scores([words_of(as_bytes(t)) for t in part.column("_scored").to_pylist()], inputs)
                scores = sigmoid(np.maximum(worst, -700.0)) * np.isfinite(worst)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(scores, pa.float64())], [*columns, "score"])

    return docs.select(*columns, F.col(text_col).alias("_scored")).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, network: Recurrent, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    scored = score_toxicity(docs.withColumn("_row", F.struct(*docs.columns)), network, ["_row"], text_col)
    return scored.where(F.col("score") < threshold).select("_row.*")
