"""Short codes for vectors: each part of a vector becomes the number of its nearest
codebook entry (product quantisation), with codebooks trained on all vectors.

Components are whole numbers, floor(1024 x), and every distance that decides is exact, so
codes don't depend on how rows are dealt. An entry moves to the floor of its parts' mean;
of equally near entries the first wins.

From round to round a part keeps its distance to its own entry, the least distance to
the other entries of each group, and the round in which each was measured. All earlier
codebooks are kept too. So the bound that holds now follows from how far an entry
really is from where it was in that round, which is less than the sum of its steps if
it turned back or aside. Only groups whose bound reaches the part's own distance are
scanned again.

Vectors that are null or hold null or non-finite components are left out. The vector
with the smallest id sets the length; those of other lengths have no code and no error.
Rows that repeat an id have a code each. Errors beyond 63 bits are null.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.frames import discard, stage
from tablescope.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
GROUPS = 8
BLOCK = 4096  # vectors handled at once
LONG = 1 << 63
_STATE = np.dtype([("code", np.uint8), ("near", np.float32), ("near_at", np.uint8), ("other", np.float32, GROUPS), ("other_at", np.uint8, GROUPS)])
_ROOM = 1e-6  # by which stored distances are rounded outwards


def _integers(x: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(x)


def whole(x: np.ndarray) -> np.ndarray:
    """Floats that hold whole numbers, as Python's integers if sums of their squares could
    be rounded."""
    fits = not x.size or 8 * x.shape[-1] * float(np.abs(x).max()) ** 2 < 2.0**53
    return x if fits else _integers(x)


def _alike(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as Python's integers if one needs them."""
    return (_integers(x), _integers(entries)) if x.dtype != entries.dtype else (x, entries)


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of both."""
    x, entries = _alike(x, entries)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def _lengths(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(np.float64))


class History:
    """The codebooks of one part position in all rounds, and how far entries are now from
    where they were in each."""

    def __init__(self, books: list[np.ndarray]):
        self.now = len(books) - 1
        self.entries = books[-1]
        self.starts = list(range(0, len(self.entries), -(-len(self.entries) // GROUPS)))
        self.moved = np.stack([_lengths(np.diagonal(squares(self.entries, old))) for old in books]) * (1 + _ROOM)
        self.farthest = np.full((len(books), GROUPS), 0.0)
        self.farthest[:, : len(self.starts)] = np.maximum.reduceat(self.moved, self.starts, axis=1)

    def errors(self, x: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Exact squared distances of parts to the entries that their codes name."""
        x, entries = _alike(x, self.entries)
        return ((x - entries[codes]) ** 2).sum(axis=1)

    def assign(self, x: np.ndarray, state: np.ndarray) -> int:
        """Brings ``state`` up to date for parts ``x``; the number of distances computed."""
        near = state["near"] + self.moved[state["near_at"], state["code"]]
        other = state["other"] - self.farthest[state["other_at"], np.arange(GROUPS)]
        live = np.flatnonzero(other.min(axis=1) <= near)
        if not len(live):
            return 0
        own, code = self.errors(x[live], state["code"][live]), state["code"][live].astype(np.int64)
        near = _lengths(own) * (1 + _ROOM)
        asked = other[live] <= near[:, None]
        asked[np.arange(len(live)), np.searchsorted(self.starts, code, "right") - 1] = True  # its entry may lose its place
        best, work, found = own.copy(), len(live), []
        for g, start in enumerate(self.starts):
            rows = np.flatnonzero(asked[:, g])
            if not len(rows):
                continue
            d = squares(x[live[rows]], self.entries[start : start + -(-len(self.entries) // GROUPS)])
            work += d.size
            first = d.argmin(axis=1)
            least = d[np.arange(len(rows)), first]
            rest = d.astype(np.float64)
            rest[np.arange(len(rows)), first] = np.inf
            found.append((g, rows, first + start, _lengths(least), _lengths(rest.min(axis=1))))
            better = (least < best[rows]) | ((least == best[rows]) & (first + start < code[rows]))
            best[rows[better]], code[rows[better]] = least[better], (first + start)[better]
        for g, rows, first, least, second in found:
            state["other"][live[rows], g] = np.where(first == code[rows], second, least) * (1 - _ROOM)
            state["other_at"][live[rows], g] = self.now
        state["code"][live], state["near"][live], state["near_at"][live] = code, _lengths(best) * (1 + _ROOM), self.now
        return work


def _fresh(n: int, groups: int) -> np.ndarray:
    """The state before any distance is known."""
    state = np.zeros((PARTS, n), _STATE)
    state["near"], state["other"] = np.inf, np.inf
    state["other"][:, :, :groups] = -np.inf
    return state


def _cut(v: np.ndarray) -> list[np.ndarray]:
    return np.array_split(v, PARTS, axis=-1)


def _round(blocks: DataFrame, label: str, books: list[list[np.ndarray]]) -> DataFrame:
    """Assigns the parts of all blocks anew; each task adds a row with its sums for the
    next codebooks."""
    schema = f"ids array<long>, labels array<{label}>, vectors binary, state binary, sums binary"
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = [History(list(part)) for part in zip(*shared.value)]
        width = sum(h.entries.shape[1] for h in history)
        sums = [np.zeros((len(h.entries), 1 + h.entries.shape[1]), object) for h in history]
        row = None
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = np.frombuffer(batch.column("vectors")[i].as_py(), np.float64).reshape(-1, width)
                old = batch.column("state")[i].as_py()
                state = np.frombuffer(old, _STATE).reshape(PARTS, -1).copy() if old else _fresh(len(vectors), len(history[0].starts))
                for x, s, h, total in zip(_cut(vectors), state, history, sums):
                    x = whole(x)
                    h.assign(x, s)
                    part = np.zeros(total.shape, x.dtype)
                    np.add.at(part, s["code"], np.concatenate([np.ones((len(x), 1), x.dtype), x], axis=1))
                    total += _integers(part)
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([row.column("ids"), row.column("labels"), row.column("vectors"), pa.array([state.tobytes()]), pa.nulls(1, pa.binary())], names=["ids", "labels", "vectors", "state", "sums"])
        if row is not None:
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, row.column(c).type) for c in ("ids", "labels", "vectors", "state")], pa.array([pickle.dumps(sums)], pa.binary())], names=row.schema.names)

    return blocks.mapInArrow(run, schema)


def _next_books(assigned: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the floor of its parts' mean; unused ones stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.column(0):
                sums = pickle.loads(row.as_py())
                total = sums if total is None else [a + b for a, b in zip(total, sums)]
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([pickle.dumps(total)], pa.binary())})

    total = None
    # at most 64 sums of the codebooks' size come to the driver, one after the other
    for r in assigned.where("sums is not null").select("sums").coalesce(64).mapInArrow(add_up, "sums binary").toLocalIterator():
        sums = pickle.loads(r.sums)
        total = sums if total is None else [a + b for a, b in zip(total, sums)]
    out = []
    for entries, sums in zip(books, total):
        used = sums[:, 0] > 0
        means = _integers(entries)
        means[used] = sums[used, 1:] // sums[used, :1]
        out.append(whole(means.astype(np.float64)) if all(abs(v) < 2**53 for v in means.flat) else means)
    return out


def encode(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, embedding, label), as rows (vec_id, label, code: two
    hex digits a part, error: exact squared distance to what the code stands for), and
    the codebooks of the parts. ``entries`` is 256 at most."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    clean = vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", "label", F.expr("transform(embedding, x -> cast(x as double))").alias("v"), F.size("embedding").alias("dim"))
    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    width = clean.where("dim > 0").orderBy("vec_id", "v").select("dim").first()
    if width is None:
        return clean.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), []
    width = width[0]
    alike = clean.where(F.col("dim") == width)
    first = np.array([r.v for r in alike.orderBy("vec_id", "v").limit(entries).select("v").collect()])
    books = [[whole(part) for part in _cut(np.floor(first * SCALE))]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, BLOCK):
                batch = whole_batch.slice(at, BLOCK)
                v = np.floor(batch.column("v").flatten().to_numpy(zero_copy_only=False) * SCALE)
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(c)])) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([v.tobytes()], pa.binary()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())], names=["ids", "labels", "vectors", "state", "sums"])

    blocks = alike.select("vec_id", "label", "v").mapInArrow(pack, f"ids array<long>, labels array<{label}>, vectors binary, state binary, sums binary")
    before = None
    for _ in range(rounds):
        blocks = stage(_round(blocks, label, books), "codes-round")
        books.append(_next_books(blocks, books[-1]))
        if before is not None:
            discard(before)
        before, blocks = blocks, blocks.where("ids is not null")

    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = [History(list(part)) for part in zip(*shared.value)]
        for batch in batches:
            for i in range(batch.num_rows):
                x = np.frombuffer(batch.column("vectors")[i].as_py(), np.float64).reshape(-1, width)
                old = batch.column("state")[i].as_py()
                state = np.frombuffer(old, _STATE).reshape(PARTS, -1).copy() if old else _fresh(len(x), len(history[0].starts))
                error = 0
                for part, s, h in zip(_cut(x), state, history):
                    part = whole(part)
                    h.assign(part, s)
                    error = error + _integers(h.errors(part, s["code"]))
                codes = np.ascontiguousarray(state["code"].T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, batch.column("labels")[i].values, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array([e if e < LONG else None for e in error], pa.int64())],
                    names=["vec_id", "label", "code", "error"],
                )

    coded = stage(blocks.mapInArrow(finish, schema), "codes")
    if before is not None:
        discard(before)
    rest = clean.where(F.col("dim") != width).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return coded.unionByName(rest), books[-1]


def codebook_digest(books: list[np.ndarray]) -> str:
    return sha256(",".join(str(int(v)) for part in books for entry in part for v in entry).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every stored vector, with the error of all that share its label."""
    coded, books = encode(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    met = coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return met.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
