"""Working through Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose rows' ``sizes`` sum up to about ``most``; a larger row comes alone."""
    sizes = np.asarray(pc.fill_null(sizes, 0), dtype=np.int64)
    piece = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for first, end in zip(cuts, cuts[1:]):
        if end > first:
            yield batch.slice(first, end - first)


def by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose texts hold about ``most`` bytes; a longer text comes alone."""
    return by_size(batch, pc.binary_length(batch.column(column)), most)
