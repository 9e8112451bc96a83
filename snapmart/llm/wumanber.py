"""Multi-pattern search in the manner of Wu and Manber, over many texts at once.

A table gives for each hashed block of bytes how far a search may move on when
the block ends the window it looks at. Where the move is zero, a bucket of
patterns filed under that block's hash is compared with the text directly.
Many places of a long buffer are searched in step, one numpy operation each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

TABLE_BITS = 20
STRIDE = 4096  # bytes that one place of the search covers
LONG = 32  # patterns of this many bytes or more are searched by longer blocks
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(buffer: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` bytes ending at each of ``ends``."""
    value = np.zeros(len(ends), np.uint64)
    for back in range(block):
        value = (value << np.uint64(8)) | buffer[ends - back]
    return ((value * MIX) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class _Table:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: Sequence[bytes], numbers: Sequence[int], block: int):
        self.block, self.window = block, min(map(len, patterns))
        moves = self.window - block
        self.shift = np.full(1 << TABLE_BITS, moves + 1, np.int32)
        self.buckets: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[: self.window] for p in patterns), np.uint8)
        starts = np.arange(len(patterns), dtype=np.int64) * self.window
        for end in range(block - 1, self.window):  # later blocks need shorter moves and overwrite longer ones
            found = _hashes(heads, starts + end, block)
            self.shift[found] = np.minimum(self.shift[found], self.window - 1 - end)
        for pattern, number, where in zip(patterns, numbers, found.tolist()):
            self.buckets[where].append((pattern, number))

    def candidates(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows whose last block ends a pattern's window, and its hash."""
        at = np.arange(self.window - 1, len(buffer), STRIDE, dtype=np.int64)
        until = np.minimum(at + STRIDE, len(buffer))
        starts, hashes = [], []
        while len(at):
            found = _hashes(buffer, at, self.block)
            move = self.shift[found]
            hit = move == 0
            if hit.any():
                starts.append(at[hit] - self.window + 1)
                hashes.append(found[hit])
            at = at + np.maximum(move, 1)
            going = at < until
            at, until = at[going], until[going]
        none = np.zeros(0, np.int64)
        return np.concatenate(starts or [none]), np.concatenate(hashes or [none])


class PatternSearch:
    """Finds every occurrence of any of ``patterns`` (each at least three bytes long)."""

    def __init__(self, patterns: Sequence[bytes]):
        if any(len(p) < 3 for p in patterns):
            raise ValueError("patterns need at least three bytes")
        self.tables = []
        for block, fits in ((8, lambda n: n >= LONG), (3, lambda n: n < LONG)):
            chosen = [i for i, p in enumerate(patterns) if fits(len(p))]
            if chosen:
                self.tables.append(_Table([patterns[i] for i in chosen], chosen, block))

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(start, pattern number) of every occurrence in ``text``, by table, then by place searched."""
        buffer = np.frombuffer(text, np.uint8)
        for table in self.tables:
            starts, hashes = table.candidates(buffer)
            for start, where in zip(starts.tolist(), hashes.tolist()):
                for pattern, number in table.buckets.get(where, ()):
                    if text.startswith(pattern, start):
                        yield start, number
