"""Near-duplicate texts: an exact Jaccard join on word shingles.

Two sets with a Jaccard similarity of at least ``t`` share an element among the first
``n - ceil(t n) + 1`` of each, whatever order all sets are sorted in. The order used here
starts with the shingles that are rarest in the corpus (by a sketch of all counts), so
boilerplate and passages that texts have in common rarely make a candidate.

Posting lists of these prefixes are not expanded into pairs. The most typical member of a
list, the pivot, is compared with all others, and members that are in one component by
then need no comparison. The few that the pivot's component did not take in meet the
others of all lists with that pivot, in blocks. Short signatures of the sets rule out
most pairs before any text moves. What remains is compared in full, which makes the
components exact.

Sets that are equal are joined beforehand and represented by their smallest document.
Texts without words have an empty set and are linked with nothing. Rows that repeat an
id are one document with several texts, linked by any of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.exact_dedup import build_filter, filter_test
from tablescope.llm.frames import stage, text_of
from tablescope.llm.shingles import mix, shingle_sets
from tablescope.sources.tables import read_table

WORDS = 5
PERCENT = 75  # least similarity
COUNTERS = 1 << 21
ORDER = np.uint64(0x2545F4914F6CDD1D)
USUAL, STEPS = 32, 8  # level of a mean count, and levels for a standard deviation near it
FREQUENT = 54  # level of counts that exceed the mean by 8 standard deviations
BUCKET = 400_000  # postings that one task sorts together
FLUSH = 1 << 19  # shingles that a task holds before it counts them or hands on their postings
CELLS = 7  # bits of a signature for each element that similar sets may differ in
LEAST_CELLS = 256
BLOCK = 4096  # members that meet outsiders in one task
AT_ONCE = 1 << 16  # pairs of signatures
COMPARED = 1 << 21  # bytes of signatures compared at once
TOGETHER = 250  # texts of a block that meets others in one task


def _set_key(s: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([len(s) and mix(s).sum(), len(s) and mix(s ^ ORDER).sum()], np.uint64).tobytes()


def signature(shingles: np.ndarray, percent: int) -> bytes:
    """For each cell of the elements' hash a bit: whether an odd number of them falls there.
    Every element that only one of two sets has flips one bit, so the sets differ in at
    least as many elements as their signatures in bits."""
    differ = 2 * len(shingles) * (100 - percent) // (100 + percent)
    cells = max(1 << (CELLS * differ).bit_length(), LEAST_CELLS)
    return np.packbits(np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def _prefix_size(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1 if n else 0


def may_link(x: np.ndarray, y: np.ndarray, n1: np.ndarray, n2: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these signatures and sizes can be similar."""
    possible = (100 * n1 >= percent * n2) & (100 * n2 >= percent * n1)
    own = np.array([[len(v) for v in s] for s in (x, y)], np.int64).reshape(2, -1)
    for c1, c2 in np.unique(own[:, possible], axis=1).T.tolist():
        alike = np.flatnonzero(possible & (own[0] == c1) & (own[1] == c2))
        step = max(COMPARED // max(c1, c2), 1)
        for rows in (alike[k : k + step] for k in range(0, len(alike), step)):
            bits = _folded(x[rows], min(c1, c2)) ^ _folded(y[rows], min(c1, c2))
            differ = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            possible[rows] = (100 + percent) * differ <= (100 - percent) * (n1[rows] + n2[rows])
    return possible


def _folded(signatures: np.ndarray, size: int) -> np.ndarray:
    """The signatures as rows of ``size`` bytes, as if they had been made with fewer cells."""
    return np.bitwise_xor.reduce(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1, size), axis=1)


def could_link(percent: int):
    """``may_link`` as a column function."""

    @F.arrow_udf("boolean")
    def possible(x: pa.Array, y: pa.Array, n1: pa.Array, n2: pa.Array) -> pa.Array:
        return pa.array(may_link(*(c.to_numpy(zero_copy_only=False) for c in (x, y, n1, n2)), percent))

    return possible


def shingle_statistics(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, np.ndarray]:
    """Per document its set's size, key and signature; and the level of each counter, higher
    for more frequent shingles. Levels are fine near the mean: where many shingles share a
    counter, a passage of a few dozen texts raises it by a few standard deviations only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "n", "key", "signature", "sketch"]
        for batch in batches:
            sizes, keys, signatures, pending, held = [], [], [], [], 0
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                keys.append(_set_key(s))
                signatures.append(signature(s, percent))
                pending.append(s)
                held += len(s)
                if held >= FLUSH:
                    np.add(counts, np.bincount(_counter(np.concatenate(pending)), minlength=COUNTERS), out=counts, casting="unsafe")
                    pending, held = [], 0
            if pending:
                np.add(counts, np.bincount(_counter(np.concatenate(pending)), minlength=COUNTERS), out=counts, casting="unsafe")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), pa.nulls(len(sizes), pa.binary())], names=names)
        packed = zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes(), 1)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([packed], pa.binary())], names=names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for packed in batch.column(0):
                total += np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
        yield pa.RecordBatch.from_pydict({"sketch": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    rows = stage(docs.select("doc_id", text_of()).mapInArrow(run, "doc_id long, n long, key binary, signature binary, sketch binary"), "jaccard-sets")
    total = np.zeros(COUNTERS, np.float64)
    # at most 64 sums of one fixed size come to the driver, one after the other
    for r in rows.where("sketch is not null").select("sketch").coalesce(64).mapInArrow(add_up, "sketch binary").toLocalIterator():
        total += np.frombuffer(zlib.decompress(r.sketch), np.uint32)
    mean = max(total.mean(), 1.0)
    levels = np.clip(USUAL + STEPS * np.arcsinh((total - mean) / np.sqrt(mean)), 0, 255).astype(np.uint8)
    return rows.where("n is not null").select("doc_id", "n", "key", "signature"), levels


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """A set's first elements in the global order, as many as a partner must meet."""
    n = len(shingles)
    size = _prefix_size(n, percent)
    place = (levels[_counter(shingles)].astype(np.uint64) << np.uint64(56)) | (mix(shingles ^ ORDER) >> np.uint64(8))
    return shingles[np.argpartition(place, size - 1)[:size]] if 0 < size < n else shingles


def posting_lists(docs: DataFrame, levels, words: int, percent: int, buckets: int) -> DataFrame:
    """Lists of documents that share a prefix element, as rows (list, doc_id). Equal
    lists of rare elements come once; frequent ones are left to later aggregation,
    so that no task has to hold a very long list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate([t for _, t in held])
            docs = np.repeat(np.array([d for d, _ in held], np.int64), [len(t) for _, t in held])
            common = levels.value[_counter(tokens)] >= FREQUENT
            bucket = (np.where(common, mix(docs.view(np.uint64)), tokens) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            tokens, docs, common = tokens[order], docs[order], common[order]
            found, first = np.unique(bucket[order], return_index=True)
            ends = np.append(first[1:], len(order))
            cuts = list(zip(first.tolist(), ends.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (tokens, docs, common))], names=["bucket", "tokens", "docs", "common"]
            )

        for batch in batches:
            for doc, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                if doc is None or not len(s) or (key := _set_key(s)) in seen:
                    continue
                seen.add(key)
                held.append((doc, prefix(s, levels.value, percent)))
                size += len(held[-1][1])
                if size >= FLUSH:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        parts = [[np.frombuffer(x.as_py(), t) for b in held for x in b.column(i)] for i, t in ((1, np.uint64), (2, np.int64), (3, np.bool_))]
        if not parts[0]:
            return
        tokens, docs, common = (np.concatenate(p) for p in parts)
        if common.any():
            yield pa.RecordBatch.from_arrays([pa.array(tokens[common].view(np.int64)), pa.array(docs[common])], names=["list", "doc_id"])
        tokens, docs = tokens[~common], docs[~common]
        order = np.argsort(tokens, kind="stable")
        tokens, docs = tokens[order], docs[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(tokens)))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        if not len(starts):
            return
        inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        docs = docs[inside]
        at = np.cumsum(sizes) - sizes
        names = mix(np.add.reduceat(mix(docs.view(np.uint64)), at))
        _, once = np.unique(names, return_index=True)
        keep = np.zeros(len(names), bool)
        keep[once] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)[np.repeat(keep, sizes)].view(np.int64)), pa.array(docs[np.repeat(keep, sizes)])], names=["list", "doc_id"])

    packed = docs.select("doc_id", text_of()).mapInArrow(run, "bucket long, tokens binary, docs binary, common binary")
    return packed.repartition(buckets, "bucket").mapInArrow(lists, "list long, doc_id long")


def meeting_places(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the ``cell`` in which their texts meet. A text and all its partners
    share a cell named by the smallest of them, so that most texts move once, however many
    partners they have. A large cell is dealt into blocks, and each two blocks have their own."""
    ends = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stage(ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "jaccard-least")
    one, other = (least.select(F.col("a").alias(i), F.col("least").alias(f"least_{i}")) for i in ("a", "b"))
    met = stage(pairs.join(one, "a").join(other, "b").select("a", "b", F.least("least_a", "least_b").alias("family")), "jaccard-families")
    sizes = met.select("family", F.explode(F.array("a", "b")).alias("node")).distinct().groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("blocks"))
    i, j = (F.pmod(F.xxhash64(c), "blocks") for c in ("a", "b"))
    return met.join(sizes, "family").select(F.xxhash64("family", F.least(i, j), F.greatest(i, j)).alias("cell"), "a", "b")


def compare(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of documents whose sets are similar."""

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, {}
        for batch in batches:
            linked = []
            for at, a, b, s in zip(*(batch.column(i).to_pylist() for i in range(3)), shingle_sets(batch.column(3), words)):
                if at != cell:
                    cell, held = at, {}
                if b is None:  # a text; those of a cell come before its pairs
                    held.setdefault(a, []).append(s)
                linked.append(b is not None and any(similar(x, y) for x in held.get(a, ()) for y in held.get(b, ())))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stage(meeting_places(pairs), "jaccard-asked")
    guests = stage(pairs.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "jaccard-guests")
    # a filter of the ids spares the other texts the shuffle
    asked = filter_test(docs.sparkSession, build_filter(guests.select(F.xxhash64("doc_id").alias("h")), guests.count(), repeated=False))
    texts = docs.select("doc_id", text_of().alias("text")).where(asked(F.xxhash64("doc_id"))).join(guests, "doc_id")
    rows = texts.select("cell", F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "text").unionByName(pairs.withColumn("text", F.lit("")))
    rows = rows.repartition("cell").sortWithinPartitions("cell", F.col("b").asc_nulls_first())
    return stage(rows.mapInArrow(judge, "a long, b long"), "jaccard-links")


def meet_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that signatures allow between different components ``g`` of the members
    of one ``pivot``. ``members`` (pivot, rep, n, signature, g, out, size): of each pair one at
    least is ``out``. Those go to every block, and only pairs that may link leave the task."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            where, block, rep, n, g, out, guest, signs = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(8))
            new = (where[1:] != where[:-1]) | (block[1:] != block[:-1]) | (guest[1:] != guest[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(where)]
            found = []
            for first, end in zip(cuts[:-1], cuts[1:]):
                run = tuple(c[first:end] for c in (rep, n, g, out, signs))
                if at != (where[first], block[first]):
                    at, held = (where[first], block[first]), []
                if not guest[first]:
                    held = [np.concatenate(c) for c in zip(held, run)] if held else run
                    continue
                step = max(AT_ONCE // max(len(held[0]), 1), 1)
                for k in range(0, end - first if held else 0, step):
                    x = tuple(c[k : k + step] for c in run)
                    apart = (x[2][:, None] != held[2]) & (~held[3] | (x[0][:, None] > held[0]))
                    apart &= (100 * x[1][:, None] >= percent * held[1]) & (100 * held[1] >= percent * x[1][:, None])
                    i, j = np.nonzero(apart)
                    if len(i):
                        near = may_link(x[4][i], held[4][j], x[1][i], held[1][j], percent)
                        found.append((x[0][i[near]], held[0][j[near]]))
            if found:
                a, b = (np.concatenate(c) for c in zip(*found))
                both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = members.withColumn("guest", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    guests = members.where("out").withColumn("guest", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.unionByName(guests).select("pivot", "block", "rep", "n", "g", "out", "guest", "signature")
    rows = rows.repartition("pivot", "block").sortWithinPartitions("pivot", "block", "guest")
    return rows.mapInArrow(meet, "a long, b long").distinct()


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, the size of its shingle set, and the smallest document
    reachable over links of at least ``percent`` similarity."""
    sizes, levels = shingle_statistics(docs, words, percent)
    levels = docs.sparkSession.sparkContext.broadcast(levels)
    same = sizes.where("n > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("signature").alias("signature"))
    same = stage(same, "jaccard-same")
    of = stage(sizes.select("doc_id", "n", "key").join(same.select("key", "rep"), "key", "left").select("doc_id", "n", "rep"), "jaccard-of")

    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = int(total * (100 - percent) / 100 / BUCKET) + 1
    buckets = max(buckets, docs.sparkSession.sparkContext.defaultParallelism)
    lists = stage(posting_lists(docs, levels, words, percent, buckets), "jaccard-postings")
    members = stage(lists.join(of.where("rep is not null").select("doc_id", "rep").distinct(), "doc_id").select("list", "rep").distinct(), "jaccard-lists")

    # a text that others were made from shares lists with more of them than they do with each other
    counts = members.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
    sized = stage(members.join(counts, "list"), "jaccard-sized")
    typical = sized.groupBy("rep").agg(F.sum("size").alias("weight"))
    pivots = sized.join(typical, "rep").groupBy("list").agg(F.max(F.struct("weight", -F.col("rep"), "rep")).getField("rep").alias("pivot"))
    spokes = stage(sized.join(pivots, "list"), "jaccard-spokes")

    one, other = (same.select(F.col("rep").alias(i), F.col("signature").alias(f"s_{i}"), F.col("n").alias(f"n_{i}")) for i in ("a", "b"))
    pairs = spokes.where("rep <> pivot").select(F.greatest("rep", "pivot").alias("a"), F.least("rep", "pivot").alias("b")).distinct()
    pairs = pairs.join(one, "a").join(other, "b").where(could_link(percent)("s_a", "s_b", "n_a", "n_b")).select("a", "b").distinct()
    pairs = stage(pairs, "jaccard-pairs")
    links = compare(docs, pairs, words, percent)
    groups = stage(connected_components(links), "jaccard-groups")

    # members that the pivot's component did not take in, and whom they might still match;
    # texts that share a passage share many lists, but mostly one pivot
    rest = spokes.where("rep <> pivot").select("pivot", "rep").distinct()
    rest = rest.join(groups.select(F.col("node").alias("rep"), F.col("component").alias("g")), "rep", "left").withColumn("g", F.coalesce("g", "rep"))
    rest = rest.join(groups.select(F.col("node").alias("pivot"), F.col("component").alias("pg")), "pivot", "left").withColumn("out", F.col("g") != F.coalesce("pg", "pivot"))
    rest = stage(rest.select("pivot", "rep", "g", "out"), "jaccard-rest")
    open_ones = rest.groupBy("pivot").agg(F.count(F.lit(1)).alias("size"), F.max("out").alias("any")).where("any and size > 1").select("pivot", "size")
    rest = rest.join(open_ones, "pivot").join(same.select("rep", "n", "signature"), "rep")
    more = stage(meet_in_blocks(rest, percent).join(pairs, ["a", "b"], "left_anti"), "jaccard-more")
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.unionByName(compare(docs, more, words, percent)))

    found = of.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of similar ones."""
    groups = similar_documents(docs, words, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
