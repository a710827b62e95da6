"""Hashed words and word shingles of many texts at once, as whole-array steps.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A
word's hash is a polynomial of its bytes over the 64-bit integers, so the words of
many texts take a few passes over arrays instead of a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablescope.llm.frames import text_chunks

CHUNK_BYTES = 1 << 18  # of text at once, which bounds the arrays of each step

_random = np.random.default_rng(20240229)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[_LETTER]
_VALUE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a change of any bit over all 64."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the polynomial's base and of its inverse, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(1 << (n - 1).bit_length(), CHUNK_BYTES)
            ones = np.ones(size, np.uint64)
            self.up, self.down = ones.copy(), ones
            self.up[1:], self.down[1:] = np.uint64(_BASE), np.uint64(_INVERSE)
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)


_powers = _Powers()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin (with the
    end of the last)."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = solid[inner]  # a text may end without white space
    starts = np.flatnonzero(begins)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    _powers.reach(len(data))
    sums = np.add.reduceat(_VALUE[data] * _powers.up[: len(data)], starts)
    return mix(sums * _powers.down[starts]), ends


def shingle_hashes(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words inside each text, and where each text's
    begin. A text of fewer words gives its whole sequence as one; an empty text none."""
    counts = np.diff(ends)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    total = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(total[-1]) + np.repeat(ends[:-1] - total[:-1], n)
    last = np.repeat(ends[1:], n)
    h = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        h = h * _STEP + np.where(at < last, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else h
    return mix(h), total


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_chunks(texts, CHUNK_BYTES):
        h, at = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            x = np.sort(h[a:b])
            yield x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x
