"""Packing documents into as few training sequences as possible.

Documents become token ids with an end id after each. A document longer than a
sequence is cut into full pieces; its first piece takes what is left over. Full
pieces are sequences of their own. The others are dealt at random into blocks of a
few thousand, each packed by a grouping genetic algorithm: an offspring takes its
mother's sequences, receives whole well-filled sequences of its father, loses those
that held the same documents, and the displaced documents fill new sequences to the brim
as far as they can; the others go where they fit best.
Every block evolves on several islands at once, as rows of a table; between epochs
each island's best packing migrates to the next one, and the best of all stays.

A block leaves at most a little room in its last sequences, so the total stays close
to the number of tokens divided by the capacity. A null text holds just the end id.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.bpe import WORDS, Encoder, Vocabulary, tokenizer_file
from tablescope.llm.frames import stage, text_of
from tablescope.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
OFFSPRING = 8
TASKS_A_CORE = 16  # at most, in one epoch
PATIENCE = 5  # generations without a gain before an island's epoch ends

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
Packing = list[list[int]]


def rank_encoder(content: str) -> tiktoken.Encoding:
    """A compiled encoder for a byte-level tokenizer file whose ids follow its merge order."""
    v = Vocabulary(content)
    if np.any(np.diff(v.merged) <= 0):
        raise ValueError("the tokenizer's ids don't follow its merge order")
    tokens = {v.token_bytes[a:b].tobytes(): i for i, (a, b) in enumerate(zip(v.token_starts[:-1], v.token_starts[1:]))}
    special = {t.encode() for t in v.special}
    return tiktoken.Encoding("file", pat_str=WORDS.pattern, mergeable_ranks={t: i for t, i in tokens.items() if t not in special}, special_tokens=v.special)


class TextEncoder:
    """Ids of whole texts: the compiled encoder, or the patient one for texts whose long
    runs of white space are too much for the former's pattern matcher."""

    def __init__(self, content: str):
        self.content, self.fast, self.patient = content, rank_encoder(content), None

    def __call__(self, text: str) -> np.ndarray:
        try:
            if any(t in text for t in self.fast.special_tokens_set):
                return self.fast.encode_to_numpy(text, allowed_special="all")
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            self.patient = self.patient or Encoder(Vocabulary(self.content))
            return self.patient.encode([text])[0]


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but perhaps the first."""
    first = size % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, size, capacity))]


def token_pieces(docs: DataFrame, content: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: its id, the piece's number, start, length and the
    CRC-32 of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(shared.value)
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                out += [(doc, k, s, n, zlib.crc32(ids[s : s + n])) for k, (s, n) in enumerate(cut(len(ids), capacity))]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", text_of()).mapInArrow(run, PIECE)


def best_fit(packing: Packing, room: list[int], items: list[int], sizes: list[int], capacity: int) -> None:
    """Puts items, in the order given, each into the fullest sequence that can take it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a sequence has room r
    for b, r in enumerate(room):
        by_room[r].append(b)
        open_rooms |= 1 << r
    for i in items:
        size = sizes[i]
        fits = open_rooms >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms &= ~(1 << r)
            packing[b].append(i)
        else:
            b, r = len(packing), capacity
            packing.append([i])
            room.append(r)
        r -= size
        room[b] = r
        by_room[r].append(b)
        open_rooms |= 1 << r


def fill(items: list[int], sizes: list[int], capacity: int) -> tuple[Packing, list[int], list[int]]:
    """Sequences of ``items`` with room for one token at most, that room, and the items left over.
    Each takes the largest item left and up to three that complete it; if there are none,
    it takes the next largest and tries again."""
    by_size: list[list[int]] = [[] for _ in range(capacity + 1)]
    there = turned = 0  # bits s and capacity - s are set while an item has size s
    hopeless = bytearray(capacity + 1)  # items only ever go, so a room that none complete stays so

    def put(i: int) -> None:
        nonlocal there, turned
        by_size[sizes[i]].append(i)
        there |= 1 << sizes[i]
        turned |= 1 << (capacity - sizes[i])

    def take(size: int) -> int:
        nonlocal there, turned
        i = by_size[size].pop()
        if not by_size[size]:
            there &= ~(1 << size)
            turned &= ~(1 << (capacity - size))
        return i

    def pair(room: int, but: int = 0) -> int:
        """The larger of two sizes that make up ``room``, besides one item of size ``but``."""
        pairs = there & (turned >> (capacity - room))
        while pairs:
            a = pairs.bit_length() - 1
            b = room - a
            if len(by_size[a]) > (a == b) + (a == but) and (b != but or a == b or len(by_size[b]) > 1):
                return a
            pairs &= ~(1 << a | 1 << b)
        return 0

    def completion(room: int) -> list[int] | None:
        """Up to three sizes that make up ``room``."""
        if room <= 0 or there >> room & 1:
            return [room] if room > 0 else []
        a = pair(room)
        if a:
            return [a, room - a]
        smaller = there & ((1 << room) - 1) if room <= 3 * there.bit_length() else 0
        while smaller:
            a = smaller.bit_length() - 1
            if 3 * a < room:
                return None  # the largest of three is no smaller than their mean
            smaller ^= 1 << a
            if there & (turned >> (capacity - room + a)):
                b = pair(room - a, a)
                if b:
                    return [a, b, room - a - b]
        return None

    for i in items:
        put(i)
    full, rooms, left = [], [], []
    while there:
        size = there.bit_length() - 1
        sequence, room = [take(size)], capacity - size
        while True:
            found = None
            for rest in (0, 1) if room else (0,):
                if not hopeless[room - rest]:
                    found = completion(room - rest)
                    if found is not None:
                        break
                    hopeless[room - rest] = 1
            if found is not None:
                full.append(sequence + [take(s) for s in found])
                rooms.append(rest)
                break
            fits = there & ((1 << room) - 1)
            if not fits:
                left += sequence
                break
            size = fits.bit_length() - 1
            sequence.append(take(size))
            room -= size
    return full, rooms, left


def fitness(room: list[int], capacity: int) -> tuple[int, int]:
    """Fewer sequences first; among equals, the more uneven filling, which leaves
    the room in one place."""
    return len(room), -sum([(capacity - r) ** 2 for r in room])


def rooms(packing: Packing, sizes: list[int], capacity: int) -> list[int]:
    return [capacity - sum(sizes[i] for i in b) for b in packing]


def fewest_sequences(sizes: list[int], capacity: int) -> int:
    """A lower bound for any packing. Items over half a sequence never share one, and
    those of ``k`` tokens or more fit only beside items that leave as much room."""
    ordered = np.sort(np.array(sizes, np.int64))
    sums = np.concatenate([[0], np.cumsum(ordered)])
    k = np.arange(capacity // 2 + 1)
    low, half, high = np.searchsorted(ordered, k), np.searchsorted(ordered, capacity // 2, "right"), np.searchsorted(ordered, capacity - k, "right")
    room = (high - half) * capacity - (sums[high] - sums[half])
    more = np.maximum(0, -(-(sums[half] - sums[low] - room) // capacity))
    return int(len(ordered) - half + more.max())


def crossover(mother: Packing, father: Packing, room: tuple[list[int], list[int]], sizes: list[int], capacity: int, rng: random.Random) -> tuple[Packing, list[int]]:
    """An offspring and the room in its sequences, from both parents and theirs."""
    child, left = [], []
    taken = bytearray(len(sizes))
    for b, r in zip(father, room[1]):
        if r <= 1 and rng.random() < 0.5:
            child.append(b[:])
            left.append(r)
            for i in b:
                taken[i] = 1
    displaced = []
    for b, r in zip(mother, room[0]):
        for i in b:
            if taken[i]:
                displaced += [i for i in b if not taken[i]]
                break
        else:
            if r <= 1 or rng.random() < 0.5:
                child.append(b[:])
                left.append(r)
            else:
                displaced += b
    full, more, displaced = fill(displaced, sizes, capacity)
    child += full
    left += more
    displaced.sort(key=lambda i: -sizes[i])
    best_fit(child, left, displaced, sizes, capacity)
    return child, left


def evolve(sizes: list[int], elites: list[Packing], capacity: int, seed: int, population: int = POPULATION, offspring: int = OFFSPRING) -> Packing:
    """One island's epoch: the best packing bred from ``elites`` and new packings, in
    generations of ``offspring``. It ends once ``PATIENCE`` generations in a row bring no
    gain, or no packing can have fewer sequences."""
    rng = random.Random(seed)
    least = fewest_sequences(sizes, capacity)
    scored: list[tuple[tuple[int, int], Packing, list[int]]] = []

    def add(packing: Packing, room: list[int]) -> None:
        scored.append((fitness(room, capacity), packing, room))

    for p in elites:
        add(p, rooms(p, sizes, capacity))
    while len(scored) < population:
        noise = 0 if not scored else capacity // 16
        items = sorted(range(len(sizes)), key=lambda i: -sizes[i] - rng.uniform(0, noise))
        fresh: Packing = []
        room: list[int] = []
        best_fit(fresh, room, items, sizes, capacity)
        add(fresh, room)
        if len(fresh) == least:
            break
    scored.sort(key=lambda x: x[0])
    idle = 0
    while offspring and idle < PATIENCE and scored[0][0][0] > least:
        best = scored[0][0]
        for _ in range(offspring):
            mother, father = rng.sample(scored[: max(2, population)], 2)
            add(*crossover(mother[1], father[1], (mother[2], father[2]), sizes, capacity, rng))
            scored.sort(key=lambda x: x[0])
            scored = scored[:population]
            if scored[0][0][0] == least:
                break
        idle = 0 if scored[0][0] < best else idle + 1
    return scored[0][1]


def _labels(packing: Packing, size: int) -> list[int]:
    out = [0] * size
    for b, items in enumerate(packing):
        for i in items:
            out[i] = b
    return out


def _packing(labels: list[int]) -> Packing:
    out: Packing = [[] for _ in range(max(labels) + 1)]
    for i, b in enumerate(labels):
        out[b].append(i)
    return out


ISLAND = "block long, island int, sizes array<int>, best array<int>, n_sequences int"


def run_epoch(islands: DataFrame, epoch: int, capacity: int, tasks: int) -> DataFrame:
    """``islands`` (block, island, sizes, elites as arrays of sequence numbers) with the
    best packing each island finds. A task breeds its islands one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                [r] = batch.slice(k, 1).to_pylist()
                elites = [_packing(e) for e in r["elites"]]
                best = evolve(r["sizes"], elites, capacity, seed=hash((r["block"], r["island"], epoch)))
                row = {"block": r["block"], "island": r["island"], "sizes": r["sizes"], "best": _labels(best, len(r["sizes"])), "n_sequences": len(best)}
                types = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("sizes", pa.list_(pa.int32())), ("best", pa.list_(pa.int32())), ("n_sequences", pa.int32())])
                yield pa.RecordBatch.from_pylist([row], types)

    return islands.repartition(tasks, "block", "island").mapInArrow(run, ISLAND)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block: int = BLOCK, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """``pieces`` with the sequence that holds each one and its offset there."""
    names = pieces.columns
    pieces = stage(pieces, "pack-pieces")
    whole = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    part = pieces.where(F.col("length") < capacity)
    n_blocks = -(-part.count() // block) or 1
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    blocks = part.groupBy(number.alias("block")).agg(F.collect_list(F.struct(*names)).alias("pieces"))
    blocks = stage(blocks, "pack-blocks")

    seeds = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.expr("transform(pieces, p -> cast(p.length as int))").alias("sizes"))
    world = seeds.withColumn("elites", F.array().cast("array<array<int>>"))
    tasks = min(n_blocks * islands, TASKS_A_CORE * pieces.sparkSession.sparkContext.defaultParallelism)
    world = stage(run_epoch(world, 0, capacity, tasks), "pack-epoch")
    for epoch in range(1, epochs):
        migrants = world.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("migrant"))
        world = world.join(migrants, ["block", "island"]).select("block", "island", "sizes", F.array("best", "migrant").alias("elites"))
        world = stage(run_epoch(world, epoch, capacity, tasks), "pack-epoch")
    best = world.groupBy("block").agg(F.min_by("best", F.struct("n_sequences", "island")).alias("best"))

    placed = blocks.join(best, "block").select("block", F.explode(F.arrays_zip("pieces", "best")).alias("p")).select("p.pieces.*", (F.col("block") * block * 16 + F.col("p.best")).alias("sequence_id"))
    before = F.sum("length").over(_in_sequence())
    placed = placed.withColumn("offset", F.coalesce(before, F.lit(0)).cast("long"))
    return placed.unionByName(whole)


def _in_sequence():
    from pyspark.sql import Window

    return Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file()))
