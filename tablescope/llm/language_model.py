"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long, trained on all given
texts. A byte is predicted from its longest known context; if it never followed
there, the model pays for an escape and goes on with the shorter context, where the
symbols already ruled out no longer count (exclusion). The chance of an escape is
estimated by the number of distinct symbols that followed a context. The trie is held
as sorted arrays, and many positions walk it together.

Counts cover all training texts, in a table that grows with them. The predictions of
frequent grams (at most ``MAX_NODES``) are broadcast. All others, known or new, are looked
up in the whole table, which is dealt out by the last bytes of the contexts.

Beside it stands a unigram baseline over lower-case words with add-one smoothing. The
counts of frequent words (at most ``MAX_WORDS``) are broadcast; the others are joined.

Texts are scored with A-Z in lower case and an end symbol. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.frames import stage, text_chunks, text_of
from tablescope.llm.shingles import word_hashes
from tablescope.sources.tables import read_table

ORDER = 5
CHUNK_BYTES = 1 << 21
MAX_NODES = 4_000_000
SHARED = 3  # grams of so many bytes are few enough for every task
TASK_GRAMS = 1_000_000  # distinct grams whose contexts meet in one task
MAX_WORDS = 1_000_000
END_OF_TEXT = np.uint64(1)  # no word has this hash but by a chance of 2^-64
PENDING = 1 << 22  # counts a task holds before it sums them up

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end: the byte with its ``order``
    predecessors as one number (zeros before the start), and where each text begins."""
    sizes = np.diff(offsets)
    begins = np.concatenate([[0], np.cumsum(sizes + order + 1)])
    padded = np.zeros(begins[-1], np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins[:-1] + order - offsets[:-1], sizes)] = _LOWER[data]
    grams = np.zeros(max(0, len(padded) - order), np.uint64)
    for k in range(order + 1):
        grams = (grams << np.uint64(8)) | padded[k : len(padded) - order + k]
    # the last ``order`` windows of a text reach into the next one
    inside = np.ones(len(padded), bool)
    for k in range(1, order + 1):
        inside[begins[1:] - k] = False
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    return grams[inside[: len(grams)]], at


def _sum_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, n = np.concatenate(keys), np.concatenate(counts)
    unique, at = np.unique(key, return_inverse=True)
    return unique, np.bincount(at, weights=n, minlength=len(unique)).astype(np.int64)


class _Counter:
    """Counts of 64-bit keys, summed up whenever many are pending."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        unique, n = np.unique(keys, return_counts=True)
        self.keys.append(unique)
        self.counts.append(n)
        if len(self.keys) > 1 and sum(map(len, self.keys)) > max(PENDING, 2 * len(self.keys[0])):
            unique, n = _sum_up(self.keys, self.counts)
            self.keys, self.counts = [unique], [n]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return _sum_up(self.keys, self.counts) if self.keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts of all byte grams (kind 0) and words (kind 1) of the one text column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Counter(), _Counter()
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                grams.add(byte_grams(data, offsets)[0])
                words.add(np.concatenate([word_hashes(data, offsets)[0], np.full(len(offsets) - 1, END_OF_TEXT)]))
        for kind, c in enumerate((grams, words)):
            keys, n = c.total()
            for i in range(0, len(keys), 100_000):
                k = keys[i : i + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k), kind, np.int32)), pa.array(k), pa.array(n[i : i + 100_000])], names=["kind", "key", "n"])

    return texts.mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


class ContextTrie:
    """Levels of the trie from the longest contexts down to none. At each level:
    sorted grams with counts, sorted contexts with their total and distinct followers,
    and both again for what the next shorter context has besides them. ``grams`` may be
    those of some contexts only if ``short`` has all grams of ``SHARED`` bytes, sorted,
    with their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None, order: int = ORDER):
        at = np.argsort(grams)
        grams, counts = grams[at], counts[at].astype(np.float64)
        self.levels = []
        for k in range(order, -1, -1):
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            followers = np.diff(np.append(first, len(grams))).astype(np.float64)
            level = {"grams": grams, "counts": counts, "contexts": contexts, "totals": totals, "followers": followers}
            self.levels.append(level)
            if k:
                endings = grams & np.uint64((1 << (8 * k)) - 1)
                if k == SHARED and short is not None:
                    link = np.searchsorted(short[0], endings)
                    grams, counts = short
                else:
                    grams, link = np.unique(endings, return_inverse=True)
                    counts = np.bincount(link, weights=counts, minlength=len(grams))
                level["below"] = link, first
        for level, shorter in zip(self.levels, self.levels[1:]):
            link, first = level.pop("below")
            own = np.searchsorted(shorter["contexts"], shorter["grams"] >> np.uint64(8))[link[first]] if len(first) else first
            seen = np.add.reduceat(shorter["counts"][link], first) if len(first) else np.zeros(0)
            level["other_totals"] = shorter["totals"][own] - seen
            level["other_followers"] = shorter["followers"][own] - level["followers"]

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        live = np.arange(len(grams))
        total, followers = np.full(len(grams), -1.0), np.zeros(len(grams))  # -1: no context known yet
        for k, level in zip(range(len(self.levels) - 1, -1, -1), self.levels):
            if not len(level["grams"]):
                continue
            gram = grams[live] & np.uint64((1 << (8 * (k + 1))) - 1)
            context = gram >> np.uint64(8)
            c = np.minimum(np.searchsorted(level["contexts"], context), len(level["contexts"]) - 1)
            there = level["contexts"][c] == context
            fresh = there & (total[live] < 0)
            t = np.where(fresh, level["totals"][c], total[live])
            q = np.where(fresh, level["followers"][c], followers[live])
            g = np.minimum(np.searchsorted(level["grams"], gram), len(level["grams"]) - 1)
            hit = level["grams"][g] == gram
            pays = there & (t > 0)
            out[live[pays]] += np.log10(np.where(hit, level["counts"][g], q)[pays] / (t + q)[pays])
            if "other_totals" in level:
                total[live] = np.where(there, level["other_totals"][c], total[live])
                followers[live] = np.where(there, level["other_followers"][c], followers[live])
            live = live[~hit]
        out[live] -= np.log10(max(1.0, 256.0 - len(self.levels[-1]["grams"])))
        return out


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows from the smallest power of two up that leaves at most ``limit``."""
    steps = [F.count(F.when(F.col("n") >= 2**k, 1)).alias(str(k)) for k in range(48)]
    sizes = counts.agg(*steps).first()
    return counts.where(F.col("n") >= next(2**k for k in range(48) if sizes[k] <= limit))


def _by_key(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a table of two columns, sorted, and their values."""
    found = found.toArrow()
    keys = found.column(0).to_numpy().view(np.uint64)
    at = np.argsort(keys)
    return keys[at], found.column(1).to_numpy()[at]


def frequent_predictions(grams: DataFrame, limit: int) -> DataFrame:
    """The log10 probability of the most frequent grams (key, log10), each after its full context."""
    context = F.shiftright("key", 8)
    contexts = grams.groupBy(context.alias("context")).agg((F.sum("n") + F.count(F.lit(1))).alias("all"))
    found = _most_frequent(grams, limit).join(contexts, context == F.col("context"))
    return found.select("key", F.log10(F.col("n") / F.col("all")).alias("log10"))


def predictions(grams: DataFrame, asked: DataFrame) -> DataFrame:
    """The log10 probability (key, log10) of each of the distinct grams ``asked`` (key),
    from the counts of all ``grams``."""
    ending = F.col("key").bitwiseAND(F.lit((1 << (8 * SHARED)) - 1))
    context = grams.sparkSession.sparkContext
    short = context.broadcast(_by_key(grams.groupBy(ending.alias("key")).agg(F.sum("n").cast("double").alias("n"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        keys, n = (np.concatenate(x) for x in zip(*parts))
        wanted = np.sort(keys[n == 0])
        if not len(wanted):
            return
        trie = ContextTrie(keys[n > 0], n[n > 0], short.value)
        for i in range(0, len(wanted), 100_000):
            k = wanted[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(trie.log10(k))], names=["key", "log10"])

    both = grams.select("key", "n").unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
    tasks = grams.count() // TASK_GRAMS + context.defaultParallelism
    return both.repartition(tasks, F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * SHARED)) - 1))).mapInArrow(run, "key long, log10 double")


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value, or 0, and whether it is known. Each distinct key is looked up
    once, in sorted order, which keeps to near memory."""
    if not len(known):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    codes, distinct = pd.factorize(keys)
    order = np.argsort(distinct)
    at = np.empty(len(distinct), np.int64)
    at[order] = np.minimum(np.searchsorted(known, distinct[order]), len(known) - 1)
    hit = known[at] == distinct
    return np.where(hit, values[at], 0.0)[codes], hit[codes]


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), trained on the texts of ``training``:
    the model's log10 probability, and the unigram baseline with its counts."""
    counts = stage(count_corpus(training.select(text_of())), "lm-counts")
    words = counts.where("kind = 1").select("key", "n")
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    context = docs.sparkSession.sparkContext
    all_grams = counts.where("kind = 0").select("key", "n")
    likely = context.broadcast(_by_key(frequent_predictions(all_grams, MAX_NODES)))
    frequent = context.broadcast(_by_key(_most_frequent(words, MAX_WORDS)))
    floor = float(np.log10(train_tokens + vocabulary + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = frequent.value
        weight = np.log10(n + 1.0)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                grams, at = byte_grams(data, offsets)
                found, sure = look_up(grams, *likely.value)
                score = np.add.reduceat(found, at[:-1])
                open_ends = np.concatenate([[0], np.cumsum(~sure)])[at]
                unsure = pa.ListArray.from_arrays(pa.array(open_ends, pa.int32()), pa.array(grams[~sure].view(np.int64)))
                hashes, ends = word_hashes(data, offsets)
                # each text's words, then its end
                hashes = np.insert(hashes, ends[1:], END_OF_TEXT)
                ends = ends + np.arange(len(ends))
                found = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[found] == hashes if len(known) else np.zeros(len(hashes), bool)
                gained = np.add.reduceat(np.where(hit, weight[found], 0.0) if len(known) else np.zeros(len(hashes)), ends[:-1])
                hits = np.add.reduceat(hit.astype(np.int64), ends[:-1])
                rare_ends = np.concatenate([[0], np.cumsum(~hit)])[ends]
                rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(hashes[~hit].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(ends)), pa.array(hits), pa.array(gained), pa.array(score), rare, unsure],
                    names=["doc_id", "n_tokens", "hits", "gained", "score", "rare", "unsure"],
                )

    schema = "doc_id long, n_tokens long, hits long, gained double, score double, rare array<long>, unsure array<long>"
    scored = stage(docs.select("doc_id", text_of()).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "lm-scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare_hits"), F.sum(F.log10(F.col("n") + 1)).alias("rare_gained"))
    unsure = scored.select("row", F.explode("unsure").alias("key"))
    unsure = unsure.join(predictions(all_grams, unsure.select("key").distinct()), "key").groupBy("row").agg(F.sum("log10").alias("unsure_score"))
    joined = scored.drop("rare", "unsure").join(rare, "row", "left").join(unsure, "row", "left")

    def with_rare(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(F.col(b), F.lit(0))

    return joined.select(
        "doc_id",
        "n_tokens",
        with_rare("hits", "rare_hits").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (with_rare("gained", "rare_gained") - F.col("n_tokens") * floor).alias("base_score"),
        with_rare("score", "unsure_score").alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document under a model of six sevenths of them, chosen
    by a checksum of their id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
