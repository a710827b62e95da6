"""Removal of passages that occurred before, by suffix sorting in shards.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier in the corpus
(in a document with a smaller id, or earlier in the same one).

Equal strings must meet in one shard. A string's smallest hash of ``SEED`` bytes depends
on its content alone, so it names the shard. Neighbouring strings with the same smallest
seed travel together as one stretch. Stretches go without their text at first: seeds
that occur once are done with; of equal stretches the earliest stays, which also keeps
a passage that a third of all documents share down to one row a task. The different
stretches of a repeated seed then get their text and are sorted by seed, on disk where
they are many. So a task takes seed after seed, a few megabytes at once, however much it
has to do, and sorts the suffixes of these shards by external induced sorting; where neighbours share ``LENGTH`` bytes, all but the
earliest are repeats.

A line that very many documents share, with different text around it, would bring all
its stretches to one task. Those of such a frequent seed are split into their strings
instead, which meet by two hashes of their own; each task sends only the earliest of equal ones.

A null text is empty. Rows without an id are left alone. Rows that repeat an id are taken
for the same document. Cuts may part a character; ``remove_repeats`` drops such rests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.frames import stage, text_chunks, text_of
from tablescope.llm.shingles import mix
from tablescope.llm.suffix_sort import MEMORY, sorted_suffixes
from tablescope.sources.tables import read_table

LENGTH = 100
SEED = 28
CHUNK_BYTES = 1 << 19
FLUSH = 1 << 18  # stretches a task collects before it sends them
TASK_BYTES = 64 << 20  # text whose stretches one task takes, seed by seed
BUCKET_BYTES = 4 << 20  # text whose stretches are compared at once
SHARD_BYTES = 8 << 20  # stretches that are sorted at once; all of a seed stay together
FREQUENT = 2000  # different stretches of a seed that may meet in one task
FREQUENT_AT_ONCE = 256  # the same among those that a task sends together

_VALUE, _SECOND_VALUE = np.random.default_rng(20240301).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


_UP, _DOWN = _powers(_BASE, 2 * CHUNK_BYTES), _powers(_INVERSE, 2 * CHUNK_BYTES)


def stretches(data: np.ndarray, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same smallest seed: the
    first string's start, the number of strings, the seed's hash, the bytes' hash, and
    the seed's place after the start."""
    n = len(data) - length + 1
    if n < 1:
        e = np.zeros(0, np.int64)
        return e, e, e.astype(np.uint64), e.astype(np.uint64), e
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _UP[: len(data)], out=sums[1:])
    h = mix((sums[seed:] - sums[:-seed]) * _DOWN[: len(data) - seed + 1])
    low = np.uint64((1 << 21) - 1)
    key = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # of equal seeds the first
    width = length - seed + 1
    padded = np.full(-(-len(key) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(key)] = key
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:n], ahead[width - 1 : width - 1 + n])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(start, n))
    content = mix((sums[start + count + length - 1] - sums[start]) * _DOWN[start] + count.astype(np.uint64))
    at = (least[start] & low).astype(np.int64)
    return start, count, h[at], content, at - start


def document_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, tuple]]:
    """The stretches of each text; long ones in overlapping parts."""
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for s in range(a, max(a + 1, b - length + 1), CHUNK_BYTES):
            start, *rest = stretches(data[s : min(b, s + CHUNK_BYTES + length - 1)], length)
            if len(start):
                yield i, (start + (s - a), *rest)


def earliest(seed: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal stretches together, earliest first, and where in it a
    stretch has an earlier equal one. The same place twice is no repeat."""
    order = np.lexsort((start, doc, content, seed))
    s, c, d, p = seed[order], content[order], doc[order], start[order]
    new = np.concatenate([[True], (s[1:] != s[:-1]) | (c[1:] != c[:-1])])
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return order, (d != d[head]) | (p != p[head])


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans, as maximal ones."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.concatenate([[0], np.cumsum(doc[1:] != doc[:-1])])
    reach = np.maximum.accumulate(end + group * (1 << 33)) - group * (1 << 33)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
    at = np.flatnonzero(new)
    return doc[at], start[at], reach[np.append(at[1:], len(doc)) - 1]


SPAN_NAMES = ["seed", "at", "doc_id", "start", "end"]
SPANS = "seed long, at long, doc_id long, start long, end long"


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray, seed: np.ndarray | None = None, at: np.ndarray | None = None) -> pa.RecordBatch:
    first = [pa.nulls(len(doc), pa.int64())] * 2 if seed is None else [pa.array(seed.view(np.int64)), pa.array(at)]
    return pa.RecordBatch.from_arrays([*first, *(pa.array(x.astype(np.int64)) for x in (doc, start, end))], names=SPAN_NAMES)


FIELD_NAMES = ("seeds", "contents", "docs", "starts", "counts", "places")


def field_types(length: int) -> tuple:
    """The types that hold a stretch's fields; it has fewer strings than each has bytes."""
    small = np.min_scalar_type(length)
    return np.uint64, np.uint64, np.int64, np.int32, small, small


def whole_groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by their first column, in lists of about ``limit`` bytes that never
    part equal values."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        new = np.flatnonzero(np.diff(keys, prepend=keys[0] if last is None else last))
        last = keys[-1]
        if len(new) and size + batch.nbytes >= limit:
            yield [*held, batch.slice(0, new[-1])]
            held, size, batch = [], 0, batch.slice(new[-1])
        held.append(batch)
        size += batch.nbytes
    if held:
        yield held


def compare_stretches(docs: DataFrame, length: int, buckets: int, tasks: int) -> DataFrame:
    """Spans (seed, at, doc_id, start, end): with a null seed, bytes to remove; otherwise a
    stretch whose seed also occurs in others, so that its text has to be compared. The
    seed's place ``at`` is -1 if the seed is frequent."""
    types = field_types(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            doc = np.repeat(np.array([d for d, _ in held], np.int64), [len(x[0]) for _, x in held])
            start, count, seed, content, place = (np.concatenate(x) for x in zip(*(x for _, x in held)))
            order, again = earliest(seed, content, doc, start)
            doc, start, count, seed, content, place = (x[order] for x in (doc, start, count, seed, content, place))
            gone = merge_spans(doc[again], start[again], (start + count + length - 1)[again])
            kept = [x[~again] for x in (seed, content, doc, start, count, place)]
            _, first, of, seen = np.unique(kept[0], return_index=True, return_inverse=True, return_counts=True)
            often = seen[of] > FREQUENT_AT_ONCE
            split = [x[often] for x in (kept[2], kept[3], kept[3] + kept[4] + length - 1)]
            # a stretch without strings tells the others of a frequent seed
            told = np.zeros(len(often), bool)
            told[first] = often[first]
            kept[4] = np.where(told, 0, kept[4])
            kept = [x[~often | told] for x in kept]
            bucket = (kept[0] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            cuts = list(zip(first.tolist(), np.append(first[1:], len(order)).tolist()))
            packed = [pa.array([x[order[a:b]].astype(t).tobytes() for a, b in cuts], pa.binary()) for x, t in zip(kept, types)]
            spans = [pa.nulls(len(cuts), pa.binary())] * 3
            names = ["bucket", *FIELD_NAMES, "span_docs", "span_starts", "span_ends", "gone"]
            yield pa.RecordBatch.from_arrays([pa.array(found), *packed, *spans, pa.nulls(len(cuts), pa.bool_())], names=names)
            for spans, is_gone in ((gone, True), (split, False)):
                if len(spans[0]):
                    where = pa.array([int(spans[0][0]) % buckets], pa.int64())
                    packed = [pa.array([x.astype(np.int64).tobytes()], pa.binary()) for x in spans]
                    yield pa.RecordBatch.from_arrays([where, *[pa.nulls(1, pa.binary())] * len(FIELD_NAMES), *packed, pa.array([is_gone])], names=names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                for i, found in document_stretches(data, offsets, length):
                    held.append((ids[first + i], found))
                    size += len(found[0])
                    if size >= FLUSH:
                        yield from flush()
                        held, size = [], 0
        if held:
            yield from flush()

    def frequent(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return _spans(doc, start, end, np.zeros(len(doc), np.uint64), np.full(len(doc), -1))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for together in whole_groups(batches, BUCKET_BYTES):
            yield from compare(together)

    def compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = [[] for _ in FIELD_NAMES]
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column(1)[row].is_valid:
                    for part, i, t in zip(parts, range(1, 7), types):
                        part.append(np.frombuffer(batch.column(i)[row].as_py(), t))
                else:
                    spans = [np.frombuffer(batch.column(i)[row].as_py(), np.int64) for i in (7, 8, 9)]
                    yield _spans(*spans) if batch.column(10)[row].as_py() else frequent(*spans)
        if not parts[0]:
            return
        seed, content, doc, start, count, place = (np.concatenate(p) for p in parts)
        _, at, seen = np.unique(seed, return_inverse=True, return_counts=True)
        often = seen[at] > 1
        seed, content, doc, start, count, place = (x[often] for x in (seed, content, doc, start.astype(np.int64), count.astype(np.int64), place.astype(np.int64)))
        if not len(seed):
            return
        told = count == 0
        if told.any():
            often = np.isin(seed, seed[told])
            yield frequent(*(x[often & ~told] for x in (doc, start, start + count + length - 1)))
            seed, content, doc, start, count, place = (x[~often] for x in (seed, content, doc, start, count, place))
            if not len(seed):
                return
        order, again = earliest(seed, content, doc, start)
        seed, doc, start, end, place = seed[order], doc[order], start[order], (start + count + length - 1)[order], place[order]
        yield _spans(*merge_spans(doc[again], start[again], end[again]))
        seed, doc, start, end, place = (x[~again] for x in (seed, doc, start, end, place))
        _, at, seen = np.unique(seed, return_inverse=True, return_counts=True)
        different = seen[at] > 1
        place = np.where(seen[at] > FREQUENT, -1, place)
        yield _spans(*(x[different] for x in (doc, start, end, seed, place)))

    fields = ", ".join(f"{n} binary" for n in [*FIELD_NAMES, "span_docs", "span_starts", "span_ends"])
    packed = docs.where("doc_id is not null").select("doc_id", text_of()).mapInArrow(run, f"bucket long, {fields}, gone boolean")
    return packed.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, SPANS)


def may_repeat(texts: list[bytes], seed: np.ndarray, place: np.ndarray, length: int, steps: int = 4) -> np.ndarray:
    """Where a stretch can share ``length`` bytes with another one of its seed. They would
    hold the seed, so also one of ``steps`` slightly shorter strings at a fixed distance
    before it; most stretches that only share a short line do not."""
    step = -(-(length - SEED) // steps)  # rounded up, or the last places of a seed had no such string
    size = length - step
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    keys, inside = np.zeros((len(texts), steps), np.uint64), np.zeros((len(texts), steps), bool)
    before = step * np.arange(steps)
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(begins // CHUNK_BYTES)) + 1):
        data = np.frombuffer(b"".join(texts[part[0] : part[-1] + 1]), np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _UP[: len(data)], out=sums[1:])
        first = place[part][:, None] - before
        inside[part] = (first >= 0) & (first + size <= sizes[part][:, None])
        at = np.where(inside[part], first + (begins[part] - begins[part[0]])[:, None], 0)
        hashes = (sums[np.minimum(at + size, len(data))] - sums[at]) * _DOWN[at]
        keys[part] = mix(hashes + np.arange(1, steps + 1, dtype=np.uint64)) ^ seed[part][:, None]
    _, of, seen = np.unique(keys[inside], return_inverse=True, return_counts=True)
    shared = np.zeros(inside.shape, bool)
    shared[inside] = seen[of] > 1
    return shared.any(axis=1)


def repeats_in_shard(texts: list[bytes], doc: np.ndarray, start: np.ndarray, length: int, memory: int = MEMORY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of a shard's stretches that also start earlier in one of the others."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int16) + np.int16(2)
    text[begins + sizes] = 1  # between stretches
    text[-1] = 0
    out: list[tuple] = []
    pending: list[tuple[np.ndarray, np.ndarray]] = []

    def settle(positions: np.ndarray, shared: np.ndarray) -> None:
        of = np.searchsorted(begins, positions, "right") - 1
        inside = positions - begins[of]
        group = np.cumsum(shared < length)
        whole = inside + length <= sizes[of]
        of, inside, group = of[whole], inside[whole], group[whole]
        d, p = doc[of], start[of] + inside
        order = np.lexsort((p, d, group))
        d, p, group = d[order], p[order], group[order]
        if not len(d):
            return
        head = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(d)), 0))
        later = (d != d[head]) | (p != p[head])
        out.append(merge_spans(d[later], p[later], p[later] + length))

    size = 0
    for positions, shared in sorted_suffixes(text, length, memory):
        # a group may go on in the next run; hold everything from its beginning
        pending.append((positions, shared))
        size += len(positions)
        cut = np.flatnonzero(shared < length) if size > 1 << 18 else ()
        if len(cut):
            last = cut[-1]
            rest = positions[last:], shared[last:]
            pending[-1] = positions[:last], shared[:last]
            settle(np.concatenate([p for p, _ in pending]), np.concatenate([s for _, s in pending]))
            pending, size = [rest], len(rest[0])
    settle(np.concatenate([p for p, _ in pending]), np.concatenate([s for _, s in pending]))
    return merge_spans(*(np.concatenate(x) for x in zip(*out))) if out else (doc[:0], start[:0], start[:0])


def string_hashes(text: bytes, length: int, value: np.ndarray = _VALUE) -> np.ndarray:
    """The hash of each string of ``length`` bytes."""
    data = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * _UP[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _DOWN[: len(data) - length + 1])


def earliest_strings(hashes: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """The earliest of equal strings (both hashes, document, start), and the spans of the
    others. Strings are equal if two independent hashes are, 128 bits in all."""
    order, again = earliest(hashes, second, doc, start)
    hashes, second, doc, start = (x[order] for x in (hashes, second, doc, start))
    return [x[~again] for x in (hashes, second, doc, start)], merge_spans(doc[again], start[again], start[again] + length)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes to remove, as (doc_id, start, end); they may overlap."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_of())), F.lit(0))).first()[0]
    tasks = max(size // TASK_BYTES + 1, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    found = stage(compare_stretches(docs, length, max(size // BUCKET_BYTES + 1, tasks), tasks), "repeats-found")

    asked = found.where("seed is not null").groupBy("doc_id").agg(F.collect_list(F.struct("seed", "at", "start", "end")).alias("asked"))
    texts = docs.select("doc_id", text_of().alias("text"))

    # a row with bytes is a stretch, one with an end a span to remove, any other a string whose hashes are its seed and place
    names = ["seed", "at", "doc_id", "start", "end", "bytes"]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings: list[tuple[np.ndarray, ...]] = []
        size = 0

        def without_text(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(columns[0]), 100_000):
                part = [pa.array(x[i : i + 100_000].astype(np.int64)) for x in columns]
                yield pa.RecordBatch.from_arrays([*part, pa.nulls(len(part[0]), pa.binary())], names=names)

        def flush() -> Iterator[pa.RecordBatch]:
            (hashes, second, doc, start), gone = earliest_strings(*(np.concatenate(x) for x in zip(*strings)), length)
            yield from without_text(hashes.view(np.int64), second.view(np.int64), doc, start, np.zeros(len(doc)))
            yield from without_text(gone[0], np.zeros(len(gone[0])), *gone)

        for batch in batches:
            rows: list[tuple] = []
            for doc, text, asked in zip(*(batch.column(i) for i in range(3))):
                doc, text = doc.as_py(), text.as_py().encode()
                for a in asked.as_py():
                    part = text[a["start"] : a["end"]]
                    if a["at"] >= 0:
                        rows.append((a["seed"], a["at"], doc, a["start"], 0, part))
                        continue
                    hashes = string_hashes(part, length)
                    strings.append((hashes, string_hashes(part, length, _SECOND_VALUE), np.full(len(hashes), doc), a["start"] + np.arange(len(hashes))))
                    size += len(hashes)
                    if size >= FLUSH:
                        yield from flush()
                        strings, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (*[pa.int64()] * 5, pa.binary()))], names=names)
        if strings:
            yield from flush()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for together in whole_groups(batches, SHARD_BYTES):
            yield from sort_shard(pa.Table.from_batches(together))

    def sort_shard(held: pa.Table) -> Iterator[pa.RecordBatch]:
        seed, at, doc, start, end = (held.column(i).to_numpy() for i in range(5))
        has_text = held.column(5).is_valid().to_numpy()
        gone = end > 0
        yield _spans(doc[gone], start[gone], end[gone])
        single = ~has_text & ~gone
        if single.any():
            yield _spans(*earliest_strings(*(x[single] for x in (seed.view(np.uint64), at.view(np.uint64), doc, start)), length)[1])
        texts = held.column(5).drop_null().to_pylist()
        seed, at, doc, start = (x[has_text] for x in (seed, at, doc, start))
        found = np.flatnonzero(may_repeat(texts, seed.view(np.uint64), at, length)) if texts else ()
        if len(found):
            yield _spans(*repeats_in_shard([texts[i] for i in found], doc[found], start[found], length))

    shards = texts.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(slices, "seed long, at long, doc_id long, start long, end long, bytes binary")
    sorted_ = shards.repartition(tasks, "seed").sortWithinPartitions("seed").mapInArrow(sort, SPANS)
    return found.where("seed is null").unionByName(sorted_).select("doc_id", "start", "end")


def without_repeats(docs: DataFrame, length: int = LENGTH, removed: str = "removed", kept: str = "kept") -> DataFrame:
    """``docs`` with two more columns: ``removed``, the maximal byte spans to remove as (start,
    end), and ``kept``, the other bytes of the text. Columns of these names are replaced."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("__spans"))
    joined = docs.join(spans, "doc_id", "left")

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for t, row in zip(text, spans):
            t, left, at = t.as_py().encode(), [], 0
            start, end = (np.array([s[k] for s in row.as_py() or []], np.int64) for k in ("start", "end"))
            _, start, end = merge_spans(np.zeros(len(start), np.int64), start, end)
            gone = list(zip(start.tolist(), end.tolist()))
            for a, b in gone:
                left.append(t[at:a])
                at = b
            removed.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(left) + t[at:])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["removed", "kept"])

    others = [c for c in docs.columns if c not in (removed, kept)]
    merged = joined.withColumn("__cut", cut(text_of(), "__spans"))
    return merged.select(*others, F.col("__cut.removed").alias(removed), F.col("__cut.kept").alias(kept))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from their text, all columns kept. Documents of
    which nothing is left keep an empty text."""

    @F.arrow_udf("string")
    def decode(kept: pa.Array) -> pa.Array:
        return pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())

    return without_repeats(docs, length, "__removed", "__kept").withColumn("text", decode("__kept")).select(*docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier text, in how many
    spans, and the digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.octet_length(text_of()).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
