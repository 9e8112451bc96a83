"""Learned scores on held-out documents, and their treatment of odd rows."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmart.llm import scoring, toxicity
from snapmart.llm.activations import sigmoid
from snapmart.llm.bilinear import Bilinear
from snapmart.llm.gru import Recurrent
from snapmart.llm.queries import not_in_fold, toxicity_scores
from tests.llm.rows import documents


def test_gradients_match_differences():
    network, rng = Recurrent([b"aa", b"bb", b"cc"]), np.random.default_rng(0)
    network.p = {k: 3 * v.astype(np.float64) for k, v in network.p.items()}
    words, window, real, labels = [b"aa", b"bb", b"zz", b"cc"], rng.integers(0, 4, (5, 3)), np.ones((5, 3), bool), np.array([1, 0, 1.0])
    real[3:, 1] = False

    def loss():
        x = network.features(words)
        odds = network.scores({way: network.projected(x, way) for way in "fb"}, window, real)
        return -np.log(sigmoid(odds * (2 * labels - 1))).mean()

    for name, slope in network.gradients(words, window, real, labels).items():
        at, values = np.abs(slope).argmax(), network.p[name].reshape(-1)
        was = values[at]
        values[at] = was + 0.01
        up = loss()
        values[at] = was - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(slope.reshape(-1)[at], rel=0.02), name
        values[at] = was


def test_toxic_documents_are_found(spark, data_dir):
    """Held-out labels: a few clean-looking texts are labelled toxic at random, so recall stays below one."""
    root = f"{data_dir}/sf0.01"
    scored = toxicity_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in scored)
    assert hits >= 0.5 * sum(r.toxic for r in scored) and hits >= 0.7 * sum(r.predicted for r in scored)


def test_toxicity_of_odd_texts(spark):
    """The insult is an example made up for the test."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["sun", "rain", "wind", "snow", "hail"]) for _ in range(n))
    train = [prose(60) for _ in range(200)] + [f"{prose(30)} nitwit, {prose(20)}" for _ in range(60)]
    network = toxicity.train(train, [0] * 200 + [1] * 60)
    texts = [None, "", " \n", "rain", "Nitwit!", prose(5000) + " nitwit " + prose(5000), prose(10_000), "x" * 200_000]
    docs = documents(spark, [*enumerate(texts), (5, texts[5])])
    got = toxicity.score_toxicity(docs, network, ["doc_id"]).collect()
    assert len(got) == len(texts) + 1 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.score >= toxicity.THRESHOLD} == {4, 5} and all(r.score == 0 for r in got if r.doc_id < 3)
    left = toxicity.drop_toxic(docs, network)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 1, 2, 3, 6, 7}
    assert toxicity.score_toxicity(docs.limit(0), network, ["doc_id"]).count() == 0


def test_toxic_wording_of_long_documents_is_learned(spark):
    """All labelled documents are long; the insult in some of them is made up for the test."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["sun", "rain", "wind", "snow", "hail"]) for _ in range(n))
    texts = [f"{prose(rng.randrange(1900))} {'nitwit, ' if i % 3 == 0 else ''}{prose(2000)}" for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    network = toxicity.learn(documents(spark, enumerate(texts)), labels, lambda doc_id: doc_id >= 0)
    got = toxicity.score_toxicity(documents(spark, [(0, prose(3000)), (1, f"{prose(1500)} nitwit {prose(1500)}"), (2, "rain")]), network, ["doc_id"])
    assert {r.doc_id for r in got.collect() if r.score >= toxicity.THRESHOLD} == {1}


def test_learning_takes_little_memory(monkeypatch):
    """Learning looks through its texts, made up here of words that occur once, in portions."""
    monkeypatch.setattr(toxicity, "TURNS", 2)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    rng = random.Random(4)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(60)) for _ in range(4000)]
    tracemalloc.start()
    toxicity.train(texts, [i % 2 for i in range(4000)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_class_model_is_normalised():
    model = Bilinear(np.array([0.5, 0.3, 0.2]))
    model.fit(np.tile([0, 1, 2], 3000), 0, {})
    first, second = model.blended()
    chances = [[np.exp((first[a] + second[b]) @ model.p["next"].T + model.p["bias"] - model.log_totals()[a, b]) for b in range(3)] for a in range(3)]
    assert np.allclose(np.sum(chances, axis=2), 1, atol=1e-4) and chances[0][1][2] > 0.8


def test_class_model_learns_from_every_token():
    """Each class stands in one stretch of the text only, so a stretch that is left out leaves its classes as they were."""
    classes = np.repeat(np.arange(40), 500)
    model = Bilinear(np.full(40, 1 / 40))
    start = model.p["given"].copy()
    model.fit(classes, 0, {})
    assert (model.p["given"] != start).any(axis=1).all()


@pytest.mark.parametrize("sent", [400_000, 20])  # all counts sent to the tasks; most of them joined
def test_probabilities(spark, data_dir, monkeypatch, sent):
    monkeypatch.setattr(scoring, "SENT_WORDS", sent)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    rows += [(1000, None), (1001, "  "), (None, "never seen words"), (3, "repeated id"), (3, "repeated id")]
    learns = not_in_fold(5, 1)
    docs = documents(spark, rows)
    got = scoring.score_documents(docs, learns).collect()
    split = [(i, [*(t or "").encode().lower().split(), b"\n"]) for i, t in rows]
    fold = {r[0]: r[1] for r in docs.select("doc_id", learns(F.col("doc_id"))).collect()}
    counts = Counter(w for i, words in split for w in words if fold[i])
    total = counts.total()
    base = lambda words: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
    want = [(i, not fold[i], len(words), sum(counts[w] > 0 for w in words), total, round(base(words), 4)) for i, words in split]
    assert sorted(map(str, want)) == sorted(str((*r[:5], round(r.base_score, 4))) for r in got)
    held = [r for r in got if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert scoring.score_documents(docs.limit(0), learns).count() == 0
