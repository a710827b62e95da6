"""Suffix sorting by external induced sorting, with common-prefix lengths.

A suffix is L if it is larger than the next one and S otherwise; an S suffix after an L
one is a seed. Once the seeds are in order, all others follow: taken in order, each
suffix puts the one before it into a queue for its first character. The queues of all
characters form a monotone priority queue of (character, arrival): whatever it gives
out is next in order. Each entry carries the length it shares with the entry before it,
which is one more than the least such length met since that queue was last fed.

Seeds are ordered by first inducing from them unsorted, which sorts the stretches from
seed to seed, then naming the stretches by rank and sorting the string of names the same
way. A string of names that fits into memory is sorted there by doubling.

Whole runs of queue entries are handled as arrays, and queues spill to temporary files.
The text, its prefix hashes and the suffix types stay in memory, about 20 bytes for each
character, so callers keep shards small. Common prefixes are exact up to ``depth``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from tablescope.llm.shingles import mix

MEMORY = 64 << 20  # bytes that the queues of one sort keep in memory
IN_MEMORY_NAMES = 1 << 23
TOGETHER = 1 << 20  # entries of a queue that are handled as one run


class Queue:
    """Positions with common-prefix lengths, first in first out; old parts on disk."""

    def __init__(self, store: Store):
        self.store, self.parts = store, []

    def put(self, positions: np.ndarray, shared: np.ndarray) -> None:
        if len(positions):
            self.parts.append(self.store.keep(positions, shared))

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Everything put so far and, while it is read, put later."""
        while self.parts:
            ready, self.parts = self.parts, []
            while ready:
                size, n = 0, 0
                while n < len(ready) and (n == 0 or size < TOGETHER):
                    size += len(ready[n][0]) if isinstance(ready[n][0], np.ndarray) else ready[n][1]
                    n += 1
                found = [self.store.get(part) for part in ready[:n]]
                del ready[:n]
                yield found[0] if n == 1 else tuple(np.concatenate(x) for x in zip(*found))


class Store:
    """Holds queue parts in memory up to a limit, the rest in one temporary file."""

    def __init__(self, limit: int = MEMORY):
        self.limit, self.used, self.file = limit, 0, None

    def keep(self, positions: np.ndarray, shared: np.ndarray):
        size = positions.nbytes + shared.nbytes
        if self.used + size <= self.limit:
            self.used += size
            return positions, shared
        self.file = self.file or tempfile.TemporaryFile()
        start = self.file.seek(0, 2)
        self.file.write(positions.tobytes())
        self.file.write(shared.tobytes())
        return start, len(positions)

    def get(self, part):
        if isinstance(part[0], np.ndarray):
            self.used -= part[0].nbytes + part[1].nbytes
            return part
        start, n = part
        self.file.seek(start)
        return np.frombuffer(self.file.read(8 * n), np.int64), np.frombuffer(self.file.read(2 * n), np.int16)

    def close(self) -> None:
        if self.file:
            self.file.close()


class Prefixes:
    """Common-prefix lengths of any two suffixes, by halving over polynomial hashes."""

    BASE = 0xC2B2AE3D27D4EB4F
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, text: np.ndarray, depth: int):
        self.n, self.depth = len(text), depth
        up = np.full(self.n + 1, self.BASE, np.uint64)
        up[0] = 1
        np.multiply.accumulate(up, out=up)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])
        down = np.full(self.n + 1, self.INVERSE, np.uint64)
        down[0] = 1
        self.down = np.multiply.accumulate(down)

    def hashes(self, at: np.ndarray, size) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.down[at]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.depth, self.n - np.maximum(a, b))
        while len(a) and (low < high).any():
            half = (low + high + 1) // 2
            same = self.hashes(a, half) == self.hashes(b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low.astype(np.int16)


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The last character must be the smallest and unique."""
    step = np.sign(np.diff(text.astype(np.int64)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(step[np.minimum(following, len(step) - 1)] > 0, True) if len(step) else np.ones(1, bool)


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, shared: np.ndarray, store: Store, depth: int, prefixes: Prefixes | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes in descending order, as runs of (positions, length shared with the
    next larger suffix), from the seeds in ascending order with their shared lengths."""
    top = int(text.max()) + 1
    first = np.searchsorted(text[seeds], np.arange(top + 1))
    large = [Queue(store) for _ in range(top)]
    least = np.full(top, depth, np.int16)  # since each queue was last fed
    done = [Queue(store) for _ in range(top)]

    def feed(queues: list[Queue], positions: np.ndarray, shared: np.ndarray, wanted: np.ndarray) -> None:
        """Puts the suffixes before ``positions`` into their queues where wanted."""
        chars = text[positions - 1]
        at = np.flatnonzero(wanted)
        order = at[np.argsort(chars[at], kind="stable")]
        found, start = np.unique(chars[order], return_index=True)
        for c, rows in zip(found.tolist(), np.split(order, start[1:])):
            # least over the stretch that ends at each row, the first from the run's beginning
            lows = np.minimum.reduceat(shared, np.concatenate([[0], rows + 1])[: len(rows) + (rows[-1] + 1 < len(shared))])
            tail = lows[len(rows)] if len(lows) > len(rows) else depth
            lows = lows[: len(rows)].copy()
            lows[0] = min(lows[0], least[c])
            queues[c].put(positions[rows] - 1, np.minimum(lows + 1, depth).astype(np.int16))
            least[c] = tail
        rest = np.ones(len(least), bool)
        rest[found] = False
        if len(shared):
            np.minimum(least, shared.min(), out=least, where=rest)

    for c in range(top):
        fresh = True
        for positions, lows in large[c].take():
            if fresh:
                lows = lows.copy()
                lows[0], fresh = 0, False
            done[c].put(positions, lows)
            feed(large, positions, lows, (positions > 0) & (text[positions - 1] >= c))
        positions, lows = seeds[first[c] : first[c + 1]], shared[first[c] : first[c + 1]]
        if len(positions):
            lows = lows.copy()
            lows[0] = 0 if fresh else _border(prefixes, done[c], positions[0], store)
            feed(large, positions, lows, positions > 0)

    large, least = [Queue(store) for _ in range(top)], np.full(top, depth, np.int16)
    # no suffix follows the last one, so nothing would put it there
    large[int(text[-1])].put(np.array([len(text) - 1]), np.zeros(1, np.int16))
    for c in range(top - 1, -1, -1):
        last = None
        for positions, lows in large[c].take():
            if last is None:
                lows = lows.copy()
                lows[0] = 0
            yield positions, lows
            feed(large, positions, lows, (positions > 0) & (text[positions - 1] <= c) & small[positions - 1])
            last = positions[-1]
        # L suffixes come before the S ones of a character; their lengths move by one in this direction
        parts = list(done[c].take())
        after = None
        for positions, lows in reversed(parts):
            if after is None:
                after = 0 if last is None or prefixes is None else prefixes.shared(np.array([last]), positions[-1:])[0]
            turned = np.concatenate([[after], lows[:0:-1]]).astype(np.int16)
            after = lows[0]
            yield positions[::-1], turned
            feed(large, positions[::-1], turned, (positions[::-1] > 0) & (text[positions[::-1] - 1] < c))


def _border(prefixes: Prefixes | None, queue: Queue, seed: int, store: Store) -> int:
    """The length that a character's first seed shares with its last L suffix."""
    if prefixes is None:
        return 0
    part = queue.parts[-1]
    if isinstance(part[0], np.ndarray):
        last = part[0][-1:]
    else:
        store.file.seek(part[0] + 8 * (part[1] - 1))
        last = np.frombuffer(store.file.read(8), np.int64)
    return int(prefixes.shared(last, np.array([seed]))[0])


def _double(names: np.ndarray, rounds: int) -> np.ndarray:
    """The order of a string's suffixes by their first ``2 ** rounds`` names."""
    rank, step = names.astype(np.int64), 1
    for _ in range(rounds):
        if rank.max() + 1 == len(rank):
            break
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        key = rank * (rank.max() + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(rank), np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        rank, step = new, step * 2
        if step >= len(rank):
            break
    return np.argsort(rank, kind="stable")


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = MEMORY, names_in_memory: int = IN_MEMORY_NAMES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of (positions, length shared with the next larger suffix), in descending
    order by the first ``depth`` characters. ``text`` holds numbers; its last is the
    smallest and occurs once."""
    if len(text) == 1:
        yield np.zeros(1, np.int64), np.zeros(1, np.int16)
        return
    small = suffix_types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    prefixes = Prefixes(text, depth)
    if len(seeds) > 1:
        store = Store(memory)
        loose = seeds[np.argsort(text[seeds], kind="stable")]
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        found = [p[is_seed[p]] for p, _ in induce(text, small, loose, np.zeros(len(loose), np.int16), store, depth, None)]
        store.close()
        stretches = np.concatenate(found)[::-1]
        size = np.minimum(np.append(np.diff(seeds), 0)[np.searchsorted(seeds, stretches)] + 1, len(text) - stretches)
        label = mix(prefixes.hashes(stretches, size)) ^ size.astype(np.uint64)
        names = np.zeros(len(text), np.int64)
        names[stretches] = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        names = names[seeds]
        if names.max() + 1 == len(names):
            order = np.argsort(names)
        elif len(names) <= names_in_memory:
            order = _double(names, depth.bit_length())
        else:
            order = np.concatenate([p for p, _ in sorted_suffixes(names, depth, memory, names_in_memory)])[::-1]
        seeds = seeds[order]
    lows = np.concatenate([[0], prefixes.shared(seeds[:-1], seeds[1:])]).astype(np.int16) if len(seeds) else np.zeros(0, np.int16)
    store = Store(memory)
    yield from induce(text, small, seeds, lows, store, depth, prefixes)
    store.close()
