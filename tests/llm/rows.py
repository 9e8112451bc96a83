"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long, length string"


def documents(spark, texts, source="s"):
    """Rows (id, text) or (id, text, source) as documents, with an extra column that operators use as a name themselves."""
    rows = [(r[0], r[1], "en", r[2] if len(r) > 2 else source, None, "extra") for r in texts]
    return spark.createDataFrame(rows, DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
