"""Ranked search against scores worked out for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from snapmart.llm import ranking
from tests.llm.rows import documents


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in found)


def plain_ranking(docs, queries, k=10):
    counted = [(i, terms_of(t)) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for query, text in set(queries):
        scored = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * times * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in terms_of(text).items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        for rank, (score, none, i) in enumerate(sorted(scored)[:k], 1):
            yield query, rank, None if none else i, -score


def test_ranking(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "日本", "İ"]
    prose = lambda n: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, prose(rng.choice([3, 3, 8, 20, 21, 90]))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(15)]  # ties beyond the tenth place
    docs += [(300, None), (301, " .,; "), (302, "W1 w1\nW1"), (None, docs[7][1]), (303, "w2 " * 30_000), (5, docs[5][1])]
    rng.shuffle(docs)
    queries = [(i, prose(rng.randrange(1, 40))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, ""), (23, "nowhere to be found")]
    queries += [(None, "w3 w4"), (0, "w5 w5 w5 w1"), (20, docs[7][1])]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for block in (200_000, 40):  # one pass, several passes
        monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
        got = ranking.rank_documents(documents(spark, docs), asked).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_ranking(docs, queries)))
    assert ranking.rank_documents(documents(spark, docs).limit(0), asked).count() == 0
    assert ranking.rank_documents(documents(spark, docs), asked.limit(0)).count() == 0


def test_equal_scores_of_different_lengths_rank_by_id(spark):
    """Long texts that differ by a word or two have one normaliser; made-up texts, the longer ones with smaller ids."""
    docs = [(i, "sought " + "filler " * (4000 - i)) for i in range(30)]
    queries = [(1, "sought")]
    got = ranking.rank_documents(documents(spark, docs), spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_ranking(docs, queries)))
