"""Word shingles as sets of 64-bit hashes, and their minimum-hash sketches."""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 4
BANDS, BAND_ROWS = 28, 5  # a pair of similarity 0.8 misses every band once in 70,000 pairs; one of 0.3 meets in 1 of 15
CACHE_WORDS = 500_000


def _odd(seed: str, size: int) -> np.ndarray:
    """Fixed odd 64-bit multipliers, the same in every task."""
    raw = b"".join(hashlib.blake2b(f"{seed}{i}".encode(), digest_size=8).digest() for i in range(size))
    return np.frombuffer(raw, np.uint64) | np.uint64(1)


PLACES = _odd("place", SHINGLE_WORDS + 1)
MULTIPLIERS = _odd("minimum", BANDS * BAND_ROWS)
BAND_MIX = _odd("band", BAND_ROWS)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    """64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``SHINGLE_WORDS`` words; of all words together where there are fewer."""
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, PLACES[-1] * np.uint64(size), np.uint64)
    for i in range(size):
        total = mixed(total + values[i : i + runs] * PLACES[i])
    return np.unique(total)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of a non-empty set under each of the universal hashes x -> m * x mod 2**64."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(shingles[first : first + 512], MULTIPLIERS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band, equal for two sets only if all minima of the band are."""
    rows = mixed(least).reshape(BANDS, BAND_ROWS)
    return mixed((rows * BAND_MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def signature(least: np.ndarray) -> bytes:
    """One byte of each minimum: the share of equal bytes estimates the similarity of two sets, never from below."""
    return (mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes()
