"""Groups of nearly equal vectors: an exact cosine join in epsilon grid order.

Directions at least as similar as the threshold lie within a distance ``eps`` on the unit
sphere. Vectors are sorted by their cells in a grid of that width over their leading
principal axes. An interval of this order lies in a box; two intervals whose boxes are
farther apart than ``eps`` hold no link and are skipped whole, others are halved and
met again. The recursion runs first over blocks of thousands of vectors, as joins, and
then inside each pair of blocks that is left, down to tiles of some hundred vectors.

Tiles that lie within ``eps`` as a whole are linked without a look at their pairs. Other
tiles are multiplied in single precision, and what comes near the threshold again in
double precision. No pair leaves a task: it gives out how many links each vector has and
which vectors hang together.

Equal vectors are represented by one, which stands for their number. Vectors that are
null, zero or empty or hold null or non-finite components are linked with nothing, and
vectors of different lengths are not linked. Rows that repeat an id are vectors of their
own. The axes are fitted on ``SAMPLE`` vectors; they decide only how much is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.frames import discard, positions, stage
from tablescope.sources.tables import read_table

PERCENT = 90  # least cosine
SAMPLE = 2048
AXES = 8
BLOCK = 8192
TILE = 256
FAN = 16  # intervals that an interval of blocks is cut into


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, however large or small they are."""
    v = v / np.exp2(np.frexp(np.abs(v).max(axis=1, keepdims=True))[1].astype(np.float64))
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By vector length, the directions in which the sampled vectors vary most."""
    rows: dict[int, list] = {}
    for r in vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).select("v").collect():
        rows.setdefault(len(r.v), []).append(r.v)
    return {dim: np.linalg.eigh(np.cov(unit(np.array(v, float)).T.reshape(dim, -1), ddof=0).reshape(dim, dim))[1][:, ::-1][:, :AXES] for dim, v in rows.items()}


def _project(u: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes; zero for axes that short vectors lack."""
    own = axes.get(u.shape[1])
    p = u[:, :AXES] if own is None else u @ own
    return np.pad(p, ((0, 0), (0, AXES - p.shape[1])))


class Side:
    """A block's vectors with the boxes and balls of its tiles."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, axes: dict[int, np.ndarray]):
        self.raw, self.sizes = vectors, sizes
        self.unit = unit(vectors.astype(np.float64))
        self.single = self.unit.astype(np.float32)
        self.starts = np.arange(0, len(vectors), TILE)
        p = _project(self.unit, axes)
        self.low, self.high = np.minimum.reduceat(p, self.starts), np.maximum.reduceat(p, self.starts)
        tiles = [self.unit[a : a + TILE] for a in self.starts]
        self.centres = np.array([t.mean(axis=0) for t in tiles])
        self.radii = np.array([np.sqrt(((t - c) ** 2).sum(axis=1).max()) for t, c in zip(tiles, self.centres)])


def near_tiles(x: Side, y: Side, eps: float, same: bool) -> Iterator[tuple[int, int]]:
    """Pairs of tiles whose boxes are not farther apart than ``eps``, by halving intervals."""
    todo = [(0, len(x.starts), 0, len(y.starts))]
    while todo:
        a, b, c, d = todo.pop()
        if same and d <= a:
            continue  # met the other way round
        gap = np.maximum(0, np.maximum(x.low[a:b].min(axis=0) - y.high[c:d].max(axis=0), y.low[c:d].min(axis=0) - x.high[a:b].max(axis=0)))
        if (gap * gap).sum() > eps * eps:
            continue
        if b - a == 1 == d - c:
            yield a, c
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _surely(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the cosine of two vectors reaches the threshold, in exact arithmetic."""
    x, y = ([Fraction(float(c)) for c in v] for v in (x, y))
    both, xx, yy = (sum(a * b for a, b in zip(*p)) for p in ((x, y), (x, x), (y, y)))
    return both > 0 and (100 * both) ** 2 >= percent**2 * xx * yy


def tile_links(x: Side, y: Side, i: int, j: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Rows and columns that may be linked, and which are; None if there are none."""
    a, b = (slice(s.starts[k], s.starts[k] + TILE) for s, k in ((x, i), (y, j)))
    least = percent / 100
    room = 1e-6 * max(8, x.unit.shape[1])
    eps = np.sqrt(2 - 2 * least)
    if np.sqrt(((x.centres[i] - y.centres[j]) ** 2).sum()) + x.radii[i] + y.radii[j] < eps - 1e-9:
        n, m = len(x.unit[a]), len(y.unit[b])
        return np.arange(n) + a.start, np.arange(m) + b.start, np.ones((n, m), bool)
    close = x.single[a] @ y.single[b].T >= least - room
    if not close.any():
        return None
    rows, columns = np.flatnonzero(close.any(axis=1)) + a.start, np.flatnonzero(close.any(axis=0)) + b.start
    cosine = x.unit[rows] @ y.unit[columns].T
    linked = cosine >= least
    for r, c in np.argwhere(np.abs(cosine - least) < 1e-13):
        linked[r, c] = _surely(x.raw[rows[r]], y.raw[columns[c]], percent)
    return rows, columns, linked


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[k] and b[k]; ``roots`` names each member's smallest."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def block_links(x: Side, y: Side, same: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Over the vectors of both blocks (of one, if it is the ``same``): how many rows each
    is linked to in the other, and the first member of its group."""
    n = len(x.unit)
    links, roots = np.zeros(n if same else n + len(y.unit), np.int64), np.arange(n if same else n + len(y.unit))
    shift = 0 if same else n
    for i, j in near_tiles(x, y, np.sqrt(2 - 2 * percent / 100) + 1e-9, same):
        found = tile_links(x, y, i, j, percent) if not same or i <= j else None
        if found is None:
            continue
        rows, columns, linked = found
        if same and i == j:
            linked &= rows[:, None] != columns
        links[rows] += linked @ y.sizes[columns]
        if not same or i < j:
            links[columns + shift] += linked.T @ x.sizes[rows]
        r, c = np.nonzero(linked)
        _unite(roots, rows[r], columns[c] + shift)
    return links, roots


def _blocks(distinct: DataFrame, axes: dict[int, np.ndarray], eps: float) -> DataFrame:
    """Runs of up to BLOCK vectors (node, n, v) of one length in epsilon grid order, numbered by
    ``position``, with the box that each lies in."""
    boxes = [f"{side}{k}" for side in ("low", "high") for k in range(AXES)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            out = np.zeros((len(lengths), AXES), np.int32)
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                v = batch.column("v").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                out[at] = np.floor(_project(unit(v.astype(np.float64)), axes) / eps)
            grid = pa.ListArray.from_arrays(pa.array(np.arange(len(lengths) + 1) * AXES, pa.int32()), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(lengths.astype(np.int32)), grid, *batch.columns], names=["dim", "cells", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            v = rows["v"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            p = _project(unit(v.astype(np.float64)), axes)
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (rows["node"].to_numpy(), rows["n"].to_numpy(), v)]
            return pa.RecordBatch.from_arrays([pa.array([v.shape[1]], pa.int32()), *packed, *[pa.array([x]) for x in (*p.min(axis=0), *p.max(axis=0))]], names=["dim", "nodes", "sizes", "vectors", *boxes])

        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = [0, *(np.flatnonzero(dims[1:] != dims[:-1]) + 1).tolist(), len(dims)]
            for a, b in zip(cuts, cuts[1:]):
                while a < b:
                    if held and (held[0].column("dim")[0].as_py() != dims[a] or sum(h.num_rows for h in held) == BLOCK):
                        yield flush()
                        held.clear()
                    take = min(b - a, BLOCK - sum(h.num_rows for h in held))
                    held.append(batch.slice(a, take))
                    a += take
        if held:
            yield flush()

    kind = distinct.schema["v"].dataType.simpleString()
    grid = stage(distinct.mapInArrow(cells, f"dim int, cells array<int>, node long, n long, v {kind}"), "links-cells")
    ordered = grid.orderBy("dim", "cells", "node").mapInArrow(pack, "dim int, nodes binary, sizes binary, vectors binary, " + ", ".join(f"{b} double" for b in boxes))
    blocks = stage(ordered.withColumn("row", F.monotonically_increasing_id()), "links-blocks")
    discard(grid)
    return blocks


def near_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs (a, b) of block numbers, a <= b, whose boxes are not farther apart than ``eps``:
    intervals of FAN^k blocks are met first, then the intervals inside those left."""
    sides = [f"{side}{k}" for side in ("low", "high") for k in range(AXES)]
    boxes = blocks.select("position", "dim", *sides)
    n, height = blocks.count(), 1
    while FAN**height < n:
        height += 1

    def level(k: int) -> DataFrame:
        ends = [F.min("dim").alias("d0"), F.max("dim").alias("d1"), *[(F.min if s.startswith("low") else F.max)(s).alias(s) for s in sides]]
        return boxes.groupBy(F.floor(F.col("position") / FAN**k).alias("i")).agg(*ends)

    def side(x: DataFrame, name: str) -> DataFrame:
        return x.select(F.floor(F.col("i") / FAN).alias(f"{name}_in"), *[F.col(c).alias(f"{name}_{c}") for c in x.columns])

    def gap(k: int) -> Column:
        return F.pow(F.greatest(F.lit(0.0), F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}")), 2)

    pairs = boxes.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).limit(1)
    for k in range(height - 1, -1, -1):
        inside = level(k)
        met = pairs.join(side(inside, "a"), F.col("a") == F.col("a_in")).join(side(inside, "b"), F.col("b") == F.col("b_in"))
        alike = (F.col("a_d0") <= F.col("b_d1")) & (F.col("b_d0") <= F.col("a_d1"))
        near = sum((gap(j) for j in range(1, AXES)), gap(0)) <= eps * eps
        pairs = stage(met.where("a_i <= b_i").where(alike & near).select(F.col("a_i").alias("a"), F.col("b_i").alias("b")), "links-pairs")
    return pairs


def similar_vectors(vectors: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, how many others have at least
    ``percent`` hundredths as cosine with it, and the smallest vec_id reachable over such links."""
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    element = element if element in ("float", "double") else "double"
    v = F.col("embedding").cast(f"array<{element}>")
    rows = vectors.select("vec_id", v.alias("v"))
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    clean = rows.where(sound)
    eps = float(np.sqrt(2 - 2 * percent / 100)) + 1e-9
    distinct = clean.groupBy("v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = stage(distinct.select(F.monotonically_increasing_id().alias("node"), "n", "v", "first"), "links-distinct")
    axes = principal_axes(distinct)
    blocks = positions(_blocks(distinct.select("node", "n", "v"), axes, eps), [], ["row"], "links-order")
    pairs = near_blocks(blocks, eps)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.float32 if element == "float" else np.float64

        def side(row: dict, name: str) -> tuple[np.ndarray, Side]:
            nodes, sizes = (np.frombuffer(row[f"{name}_{c}"], np.int64) for c in ("nodes", "sizes"))
            return nodes, Side(np.frombuffer(row[f"{name}_vectors"], kind).reshape(len(nodes), -1), sizes, axes)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                nodes, x = side(row, "a")
                same = row["a"] == row["b"]
                others, y = (nodes, x) if same else side(row, "b")
                if x.unit.shape[1] != y.unit.shape[1]:
                    continue
                links, roots = block_links(x, y, same, percent)
                nodes = nodes if same else np.concatenate([nodes, others])
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[roots[found]])], names=["node", "links", "root"])

    def packed(name: str) -> DataFrame:
        return blocks.select(F.col("position").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("nodes", "sizes", "vectors")])

    found = stage(pairs.join(packed("a"), "a").join(packed("b"), "b").mapInArrow(meet, "node long, links long, root long"), "links-found")
    groups = connected_components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stage(known.join(least, "component").select(F.col("v").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"), "links-known")
    linked = clean.join(known, F.col("v") == F.col("of")).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal vectors that each belongs to, and whether it is the one to keep."""
    groups = similar_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
