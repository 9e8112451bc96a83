"""Shards hold equally many rows, in gapless slots, and most rows stay when one is added."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from snapmart.llm import sharding
from tests.llm.rows import documents


def checked(rows, texts, shards):
    assert sorted(((r.doc_id is None, r.doc_id), r.size, r.text_crc32) for r in rows) == \
        sorted(((i is None, i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even(spark, shards):
    # A third of the rows are one row repeated; one id has many texts.
    texts = [(i, f"text {i}") for i in range(300)] + [(7, "again")] * 200 + [(8, f"é{i}") for i in range(90)] + [(None, None), (None, ""), (9, None)]
    rows = sharding.assign_shards(documents(spark, texts), shards).collect()
    checked(rows, texts, shards)
    assert Counter(rows) == Counter(sharding.assign_shards(documents(spark, texts[::-1]).repartition(5), shards).collect())


def test_few_and_no_rows(spark):
    texts = [(1, "a"), (2, "b"), (3, "c")]
    checked(sharding.assign_shards(documents(spark, texts), 5).collect(), texts, 5)
    assert sharding.assign_shards(documents(spark, texts).limit(0)).count() == 0


def test_most_rows_stay_when_a_shard_is_added(spark):
    docs = documents(spark, [(i, "x") for i in range(4000)])
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, n).collect()} for n in (20, 21))
    assert sum(before[i] != after[i] for i in before) < 4000 / 5
