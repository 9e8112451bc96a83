"""Exact duplicates and source mixing against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from snapmart.llm import exact, mixing
from tests.llm.rows import documents


def test_exact_groups(spark):
    long = "word " * 50_000
    texts = [(5, "a b"), (3, "a \t\nb"), (9, "a  b "), (4, None), (2, ""), (7, long), (6, long + " "), (8, long + "x"), (5, "a b"), (None, "a b"),
             (None, "only"), (1, "é b"), (10, "É b")]
    got = exact.text_groups(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = [(i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    docs = documents(spark, texts)
    left = exact.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r.doc_id) for r in kept)
    assert exact.text_groups(docs.limit(0)).count() == 0


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_mix(spark):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 7 if i % 3 else 0}") for i in range(700)]
    rows += [(1000, None, "s1"), (1001, " \n", None), (1002, "a b c", None), (1002, "a b c", None), (None, "x", "empty"), (1003, "", "none")]
    docs = documents(spark, rows)
    got = mixing.mix_counts(docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    targets, taken = plain_targets(sizes), defaultdict(int)
    source = {i: s for i, _, s in rows}
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s], abs=1e-6) and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 17, s
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_counts(docs.repartition(5)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_counts(docs.limit(0)).count() == 0
