"""Near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random

import pytest

from snapmart.llm import near
from snapmart.llm.components import connected_components
from tests.llm.rows import documents


def closed(nodes, linked):
    """Smallest node within reach of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(rng.randrange(200, 400),) * 2 for _ in range(9)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(5, 4), (4, 5), (4, 5)]
    want = closed({n for e in edges for n in e}, edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()))
    assert got == {n: c for n, c in want.items() if any(a != b and n in (a, b) for a, b in edges)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_set(text):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


@pytest.mark.parametrize("most", [1024, 12])  # groups in one task; groups split over several
def test_near_groups(spark, monkeypatch, most):
    monkeypatch.setattr(near, "GROUP_NODES", most)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["an", "er", "on", "ti", "sh", "é"]) for _ in range(rng.randrange(1, 4)))
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three four", "one two three four five"]
    for size, copies, edits in ((200, 40, 6), (80, 30, 3), (1500, 5, 40), (12, 6, 1)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(edits + 1)):
                words[rng.randrange(len(words))] = word()
            texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [" ".join(word() for _ in range(60)) for _ in range(40)] + texts[20:30]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = {i: plain_set(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = closed(sets, linked)
    docs = documents(spark, rows)
    got = near.near_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in sets if want[i] == i)


def test_near_groups_of_odd_rows(spark):
    docs = documents(spark, [(None, "a b c d e"), (2, "a b c d e"), (2, "x y z"), (2, "x y z"), (None, None), (None, "q"), (1, "x y z")])
    got = sorted(str((r.doc_id, r.n_shingles, r.component_id, r.kept)) for r in near.near_groups(docs).collect())
    assert got == sorted(map(str, [(None, 2, 2, False), (2, 2, 2, True), (2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True),
                                   (None, 0, None, True), (None, 1, None, True)]))
    assert near.drop_near_duplicates(docs).count() == 4
    assert near.near_groups(docs.limit(0)).count() == 0
