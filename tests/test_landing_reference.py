"""Capture and landing queries equal their reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from snapmart.plans import pipeline
from snapmart.sources import reference_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.LANDING_SQL))
def test_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = spark_rows(getattr(pipeline, name)(spark, root))
    want = duck_rows(duck(root), reference_sql.LANDING_SQL[name])
    assert_same_rows(got, want, ordered=name == "landing_file_batch")
