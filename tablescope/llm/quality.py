"""Document quality by the votes of similar labelled documents.

A document's terms are its byte trigrams, hashed to ``BUCKETS`` counts, and the share
of words that repeat the word before. The leading directions of the labelled
documents' terms span a latent-semantic space. The labelled vectors there are
broadcast; every document's cosines with all of them are computed exactly, block by
block, and its ``NEIGHBOURS`` nearest vote with their label, weighted by similarity.

The classifier is fitted on at most ``SAMPLE`` labelled documents, picked by a hash of
their id, which also bounds what is broadcast. Scores cover whole texts. A null text
counts as empty. Without any labelled document every score is 1: nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.frames import text_chunks, text_of
from tablescope.llm.shingles import word_hashes
from tablescope.sources.tables import read_table

BUCKETS = 2048
SAMPLE = 6000
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 4
KEEP_FROM = 0.3
CHUNK_BYTES = 1 << 20


def term_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length term vectors, one matrix per run of rows."""
    for first, end, data, offsets in text_chunks(texts, CHUNK_BYTES):
        out = np.zeros((end - first, BUCKETS + 1), np.float32)
        b = data.astype(np.uint32)
        grams = ((b[:-2] | (b[1:-1] << 8) | (b[2:] << 16)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        words, ends = word_hashes(data, offsets)
        for i in range(end - first):
            counts = np.bincount(grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)], minlength=BUCKETS)
            out[i, :-1] = counts / max(1.0, float(np.sqrt(np.dot(counts, counts))))
            w = words[ends[i] : ends[i + 1]]
            out[i, -1] = np.mean(w[1:] == w[:-1]) if len(w) > 1 else 0.0
        yield out


class Voters:
    """Labelled vectors in the latent-semantic space."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.mean = terms.mean(axis=0) if len(terms) else np.zeros(BUCKETS + 1, np.float32)
        centred = terms - self.mean
        self.axes = np.ascontiguousarray(np.linalg.eigh(centred.T @ centred)[1][:, -DIMENSIONS:], dtype=np.float32)
        self.vectors = self.project(terms)

    def project(self, terms: np.ndarray) -> np.ndarray:
        z = (terms - self.mean) @ self.axes
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def vote(self, terms: np.ndarray, block: int = 256) -> np.ndarray:
        out = np.ones(len(terms))
        k = min(NEIGHBOURS, len(self.labels))
        for i in range(0, len(terms) if k else 0, block):
            cosines = self.project(terms[i : i + block]) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
            out[i : i + block] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0.0, 1.0)


def fit_voters(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Voters:
    """Voters from the documents that ``labels`` (doc_id and the 0/1 label) covers."""
    # the sample's size bounds the broadcast side
    picked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("y"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(picked), "doc_id").select("y", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for terms in term_vectors(batch.column(1)):
                packed = pa.array([t.astype(np.float16).tobytes() for t in terms], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(terms)), packed], names=["y", "terms"])
                first += len(terms)

    found = [(r.y, np.frombuffer(r.terms, np.float16)) for r in rows.mapInArrow(run, "y double, terms binary").toLocalIterator()]
    terms = np.array([t for _, t in found], np.float32).reshape(-1, BUCKETS + 1)
    return Voters(terms, np.array([y for y, _ in found]))


def quality_score(spark: SparkSession, voters: Voters) -> Callable[[Column], Column]:
    """A column function from text to the chance of label 1."""
    shared = spark.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [shared.value.vote(t) for t in term_vectors(text)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return lambda text: score(F.coalesce(text, F.lit("")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document. A fifth of the documents, by a checksum of
    their id, never lends its label and so tests the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    voters = fit_voters(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, voters)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
