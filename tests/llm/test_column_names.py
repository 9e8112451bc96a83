"""Stages that return whole rows keep them whatever their columns are called."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapmart.llm import contamination, exact, mixing, near
from tests.llm.rows import documents

NAMES = ["place", "_key", "key", "my-col", "row", "id", "nth", "component", "digest", "spans", "_place"]
WORDS = " ".join(f"w{i}" for i in range(60))


@pytest.mark.parametrize("stage, kept", [
    (exact.drop_exact_duplicates, [1, 3, 4]),
    (near.drop_near_duplicates, [1, 4]),
    (lambda docs: contamination.drop_contaminated(docs, docs.sparkSession.createDataFrame([(1, "only this")], "item_id long, text string")), [1, 2, 3]),
    (mixing.mix_documents, None),
], ids=["exact", "near", "contamination", "mixing"])
def test_any_column_name(spark, stage, kept):
    docs = documents(spark, [(1, WORDS), (2, WORDS), (3, WORDS + " more"), (4, "only this")])
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])
    found = stage(docs)
    assert found.columns == docs.columns
    whole = Counter(docs.collect())
    rows = found.collect()
    assert set(rows) <= set(whole)
    if kept is not None:
        assert sorted(r.doc_id for r in rows) == kept
    assert stage(docs.limit(0)).count() == 0
