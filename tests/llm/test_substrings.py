"""Suffix arrays and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random

import pytest

from snapmart.llm import substrings
from snapmart.llm.suffixes import suffix_array
from snapmart.session import new_run_dir
from tests.llm.rows import documents


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(1500):
        s = [rng.randrange(1, 1 + rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(30))] + [0]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def plain_cut(rows):
    last = float("inf")
    data = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    earliest = {}
    for i, b in data:
        for k in range(len(b) - 49):
            earliest[b[k : k + 50]] = min(i, earliest.get(b[k : k + 50], last))
    for (i, _), (order, b) in zip(rows, data):
        gone = set()
        for k in range(len(b) - 49):
            if earliest[b[k : k + 50]] < order:
                gone |= set(range(k, k + 50))
        spans = sum(k in gone and k - 1 not in gone for k in range(len(b)))
        yield str((i, len(b), len(gone), spans, bytes(c for k, c in enumerate(b) if k not in gone)))


@pytest.mark.parametrize("hot", [2000, 3])  # all contexts sorted; most compared by grouping
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_CONTEXTS", hot)
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["an", "er", "on", "ti", "é", "."]) * rng.randrange(1, 3) for _ in range(n))
    shared = [prose(n) for n in (8, 16, 20, 60, 200)]
    texts = [(i, prose(rng.randrange(40)) + "".join(rng.choice(shared) + prose(rng.randrange(3)) for _ in range(rng.randrange(4))) + prose(9))
             for i in range(60)]
    texts += [(60, texts[5][1]), (61, texts[5][1]), (62, None), (63, ""), (64, "a" * 49), (65, "a" * 50), (66, "a" * 400), (67, "ba" * 99),
              (5, shared[3]), (None, shared[4]), (None, shared[4] + "x"), (7, texts[7][1]), (68, "a" * 51)]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    got = substrings.cut_repeated_passages(docs).collect()
    assert sorted(str((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))) for r in got) == sorted(plain_cut(texts))
    assert substrings.cut_repeated_passages(docs.limit(0)).count() == 0


def test_only_differing_surroundings_are_sent(spark, monkeypatch):
    """Copies and unrelated texts are told by hashes alone; bytes go only where texts part around something they share."""
    folders = []
    monkeypatch.setattr(substrings, "new_run_dir", lambda *a: folders.append(new_run_dir(*a)) or folders[-1])
    rng = random.Random(3)
    made_up = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    def sent(texts):
        folders.clear()
        got = substrings.cut_repeated_passages(documents(spark, texts)).collect()
        assert sorted(str((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))) for r in got) == sorted(plain_cut(texts))
        written = [spark.read.parquet(f) for f in folders]
        return sum(r.size or 0 for w in written if "bytes" in w.columns for r in w.selectExpr("sum(octet_length(bytes)) AS size").collect())

    texts = [made_up(3000) for _ in range(8)]
    assert sent(list(enumerate(texts + texts))) == 0
    shared = made_up(1000)
    assert 0 < sent([(i, t + shared + made_up(900)) for i, t in enumerate(texts)]) < 8 * 400
