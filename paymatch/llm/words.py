"""Words of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; longer texts go alone.
BLOCK = 1 << 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, doubled up so that it takes few steps."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
    return powers[:n]


def _hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of a block of texts."""
    text = np.frombuffer(data, np.uint8)
    gap = np.concatenate([[True], (text == 32) | ((text >= 9) & (text <= 13)), [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mixed(text + np.uint64(1)) * _powers(_BASE, len(text)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)[starts]
    return mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text the hashes of its words, in order; A-Z count as a-z.

    A word is a run of characters other than the space and U+0009 to U+000D.  Null and blank
    texts have none.
    """
    block, size = [], 0

    def flush():
        data = b"\n".join(block)
        hashes, starts = _hashes(data)
        ends = np.cumsum([len(t) + 1 for t in block])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text.as_py() or "").encode().translate(_LOWER)
        if block and size + len(data) > BLOCK:
            yield from flush()
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield from flush()


def windows(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash for each position, of the words at ``places`` after it."""
    n = len(hashes) - max(places)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for rank, place in enumerate(places):
        total = (total ^ hashes[place:place + n]) * np.uint64(_BASE) + np.uint64(rank)
        total ^= total >> np.uint64(32)
    return mixed(total)


def shingles(hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``n`` words in a row; of all words if there are fewer."""
    if not len(hashes):
        return hashes
    return np.unique(windows(hashes, tuple(range(min(n, len(hashes))))))
