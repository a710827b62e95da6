"""Exact top-k search by inner product, with a ball tree in every shard.

Vectors are dealt into shards of a few thousand. A shard's ball tree halves its
vectors along their widest direction; a node keeps its centre and radius, so no vector
below it can score above ``query . centre + |query| * radius``. Each query visits a
shard's leaves from the highest bound down and stops at the first that can't reach its
k-th score so far. That score is shared: a pilot shard gives every query its first
k-th score, and later shards start from the best of those before them.

Queries are handled in blocks, each met once with every shard. Components are whole
numbers, floor(1024 x), so scores are exact; of equal scores the smaller id wins.
Vectors that are null or hold null or non-finite components take no part. Vectors of
different lengths are only compared with their like. Rows that repeat an id count as
further candidates; as queries they count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.frames import stage
from tablescope.sources.tables import read_table

SCALE = 1024
SHARD = 8192
QUERY_BLOCK = 1024
LEAF = 128


class BallTree:
    """The leaves of a ball tree over integer vectors, and its inner nodes' bounds."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors = vectors.astype(np.float64)  # sums stay below 2^53 and so exact
        self.nodes: list[tuple[np.ndarray, float, int, int]] = []  # centre, radius, then children or (-1, leaf number)
        self.leaves: list[np.ndarray] = []
        self._build(np.arange(len(vectors)), leaf)

    def _build(self, rows: np.ndarray, leaf: int) -> int:
        v = self.vectors[rows]
        centre = v.mean(axis=0)
        radius = float(np.sqrt(((v - centre) ** 2).sum(axis=1).max()))
        me = len(self.nodes)
        self.nodes.append((centre, radius, -1, -1))
        if len(rows) <= leaf or radius == 0:
            self.nodes[me] = (centre, radius, -1, len(self.leaves))
            self.leaves.append(rows)
            return me
        far = v[((v - centre) ** 2).sum(axis=1).argmax()] - centre
        order = np.argsort(v @ far, kind="stable")
        half = len(rows) // 2
        self.nodes[me] = (centre, radius, self._build(rows[order[:half]], leaf), self._build(rows[order[half:]], leaf))
        return me

    def leaf_bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For every query and leaf, the highest possible score; minus infinity below
        nodes that can't reach the query's ``least``."""
        out = np.full((len(queries), len(self.leaves)), -np.inf)
        norms = np.sqrt((queries**2).sum(axis=1))
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, q = todo.pop()
            centre, radius, left, right = self.nodes[node]
            bound = queries[q] @ centre + norms[q] * radius
            bound += 1e-9 * (1 + np.abs(bound) + norms[q] * radius)  # rounding never hides a hit
            reach = bound >= least[q]
            q, bound = q[reach], bound[reach]
            if not len(q):
                continue
            if left < 0:
                out[q, right] = bound
            else:
                todo += [(left, q), (right, q)]
        return out


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int, least: np.ndarray):
        self.own, self.k, self.least = ids, k, least.astype(np.float64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, q: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(ids == self.own[q][:, None], -np.inf, scores)
        s = np.concatenate([self.scores[q], scores], axis=1)
        i = np.concatenate([self.ids[q], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((i, -s), axis=1)[:, : self.k]
        self.scores[q], self.ids[q] = np.take_along_axis(s, order, 1), np.take_along_axis(i, order, 1)
        self.least[q] = np.maximum(self.least[q], self.scores[q, -1])


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Offers a shard's vectors to every query, the most promising leaves first."""
    queries = queries.astype(np.float64)
    bounds = tree.leaf_bounds(queries, best.least)
    order = np.argsort(-bounds, axis=1)
    for turn in range(bounds.shape[1]):
        leaf = order[:, turn]
        live = np.flatnonzero(bounds[np.arange(len(leaf)), leaf] >= best.least)
        live = live[np.isfinite(bounds[live, leaf[live]])]
        if not len(live):
            break
        for number in np.unique(leaf[live]):
            q = live[leaf[live] == number]
            rows = tree.leaves[number]
            best.offer(q, queries[q] @ tree.vectors[rows].T, ids[rows])


PACKED = "ids binary, vectors binary"


def _pack(df: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (dim, id, v) as matrices of at most ``size`` rows; all of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def flush(dim: int) -> pa.RecordBatch:
            rows = held.pop(dim)
            ids = np.array([i for i, _ in rows], np.int64).tobytes()
            return pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": [ids], "vectors": [np.concatenate([v for _, v in rows]).tobytes()]})

        for batch in batches:
            for dim, i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows = held.setdefault(dim, [])
                rows.append((i, v.values.to_numpy(zero_copy_only=False).astype(np.int64)))
                if len(rows) == size:
                    yield flush(dim)
        for dim in list(held):
            yield flush(dim)

    return stage(df.mapInArrow(run, f"dim int, {PACKED}"), f"search-{name}").withColumn("mark", F.xxhash64("ids"))


def _search_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Searches each row's shard (ids, vectors) for its query block (q_ids, q_vectors,
    least: the k-th scores so far)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: tuple[bytes, BallTree] | None = None
        shared: dict[bytes, np.ndarray] = {}  # k-th scores of query blocks met in this task
        for batch in batches:
            for row in range(batch.num_rows):
                dim, ids, vectors, q_ids, q_vectors, least = (batch.column(i)[row].as_py() for i in range(6))
                if built is None or built[0] != ids:
                    built = ids, BallTree(np.frombuffer(vectors, np.int64).reshape(-1, dim))
                queries = np.frombuffer(q_vectors, np.int64).reshape(-1, dim)
                own = np.frombuffer(q_ids, np.int64)
                start = np.frombuffer(least, np.float64) if least else np.full(len(own), -np.inf)
                best = Best(own, k, np.maximum(start, shared.get(q_ids, start)))
                search(built[1], np.frombuffer(ids, np.int64), queries, best)
                shared[q_ids] = best.least
                q, rank = np.nonzero(np.isfinite(best.scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[q]), pa.array(best.ids[q, rank]), pa.array(best.scores[q, rank].astype(np.int64))], names=["query_id", "vec_id", "score"]
                )

    columns = pairs.select("dim", "ids", "vectors", "q_ids", "q_vectors", "least")
    return columns.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors of every query: query_id, rank, vec_id, score.
    ``vectors`` has vec_id and embedding."""
    x = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(sound)
    rows = clean.select(F.size("embedding").alias("dim"), "vec_id", x.alias("v"))
    shards = _pack(rows, SHARD, "shard")
    queries = clean.where(is_query).dropDuplicates(["vec_id"]).select(F.size("embedding").alias("dim"), "vec_id", x.alias("v"))
    blocks = _pack(queries, QUERY_BLOCK, "block").select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))

    shards = shards.join(shards.groupBy("dim").agg(F.min("mark").alias("first")), "dim")
    pilot = shards.where("mark = first").join(blocks, "dim").withColumn("least", F.lit(None).cast("binary"))
    first = stage(_search_pairs(pilot, k), "search-pilot")
    reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)

    others = shards.where("mark > first").join(_with_least(blocks, reached), "dim")
    found = first.unionByName(_search_pairs(others.repartition("mark", "q_ids"), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_least(blocks: DataFrame, reached: DataFrame) -> DataFrame:
    """Query blocks with the k-th score that each of their queries has reached."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(1).to_pylist():
                own = np.frombuffer(block, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(own), pa.binary()), pa.array(own), pa.array(np.arange(len(own), dtype=np.int32))], names=["q_ids", "query_id", "place"])

    @F.arrow_udf("binary")
    def packed(least: pa.Array) -> pa.Array:
        return pa.array([np.array([-np.inf if x is None else x for x in row], np.float64).tobytes() for row in least.to_pylist()], pa.binary())

    each = blocks.mapInArrow(ids, "q_ids binary, query_id long, place int").join(reached.select("query_id", "least"), "query_id", "left")
    lists = each.groupBy("q_ids").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "least"))), lambda s: s["least"]).alias("least"))
    return blocks.join(lists.select("q_ids", packed("least").alias("least")), "q_ids")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
