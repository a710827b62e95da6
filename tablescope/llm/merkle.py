"""A Merkle manifest of a table: one digest that stands for all rows, and proofs for each.

Rows are leaves of one hash tree per group; the groups' roots, in order of their names,
are leaves of a last tree. In every tree, ``fanout`` consecutive nodes become the digest
of their concatenation; the last run may be shorter and may be a single node.

Leaves are dealt into aligned blocks, each a whole subtree. The blocks then climb
together: in each round a block meets one partner from each of the subtrees beside its
own, takes over their digests, and hashes the common parent itself. Every block so ends
with the root and with all digests that its rows' proofs need above it; nothing is
handed down again. A round moves one digest for each block and partner.

Digests are lower-case hex SHA-256 and enter further digests as that text. Rows without
a group come first, as a group of their own. Rows that repeat an id are leaves of their
own, in order of their digests. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.frames import positions, stage
from tablescope.sources.tables import read_table

FANOUT = 2
LEVELS = 14  # of a block's subtree
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: list[Column]) -> Column:
    """The digest of a row's values, each with its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels of a subtree: ``height`` steps up, or to a single node if that is None."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        levels.append(_parents(levels[-1], fanout))
    return levels


def _height(blocks: int, levels: int) -> int | None:
    return levels if blocks > 1 else None


def _pack(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Blocks (tree, block, blocks, node, ids, leaves, claims) of consecutive leaves with
    the root of each, from rows (tree, position, size, id, leaf, claim)."""

    def root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_levels(rows, fanout, _height(n, levels))[-1][0] for n, rows in zip(batch.column("blocks").to_pylist(), batch.column("leaves").to_pylist())]
            yield batch.append_column("node", pa.array(nodes, pa.string()))

    width = fanout**levels
    cut = leaves.withColumns({"block": F.floor(F.col("position") / width), "blocks": F.ceil(F.col("size") / width)})
    rows = F.sort_array(F.collect_list(F.struct("position", "id", "leaf", "claim")))  # no more than a block
    packed = cut.groupBy("tree", "block", "blocks").agg(rows.alias("r")).select("tree", "block", "blocks", F.col("r.id").alias("ids"), F.col("r.leaf").alias("leaves"), F.col("r.claim").alias("claims"))
    kind = leaves.schema["id"].dataType.simpleString()
    return packed.mapInArrow(root, f"tree string, block long, blocks long, ids array<{kind}>, leaves array<string>, claims array<string>, node string")


def climb(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Butterfly exchange among the nodes of each tree: from (tree, block, blocks, node)
    to (tree, block, top, steps), ``top`` being the tree's root and ``steps`` what stands
    left and right of the way up."""
    nodes = stage(nodes.withColumn("steps", F.expr("cast(array() as array<struct<left:string,right:string>>)")), "merkle-nodes")
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    stride = 1
    while stride < most:
        own = F.floor(F.col("block") / stride)
        first = own - own % fanout
        beside = F.filter(F.sequence(first, first + fanout - 1), lambda k: (k != own) & (k * stride < F.col("blocks")))
        asked = nodes.where(F.col("blocks") > stride).select("tree", "block", "blocks", own.alias("own"), F.explode(beside).alias("k"))
        partner = F.least(F.col("k") * stride + F.col("block") % stride, F.col("blocks") - 1)
        answers = asked.withColumn("partner", partner).join(nodes.select("tree", F.col("block").alias("partner"), F.col("node").alias("digest")), ["tree", "partner"])
        side = {name: F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.when(test, F.struct("k", "digest")))), lambda s: s["digest"])) for name, test in (("left", F.col("k") < F.col("own")), ("right", F.col("k") > F.col("own")))}
        met = nodes.join(answers.groupBy("tree", "block").agg(*[c.alias(n) for n, c in side.items()]), ["tree", "block"], "left").fillna("", ["left", "right"])
        grows = F.col("blocks") > stride
        parent = F.sha2(F.concat("left", "node", "right"), 256)
        step = F.array(F.struct("left", "right"))
        nodes = stage(met.select("tree", "block", "blocks", F.when(grows, parent).otherwise(F.col("node")).alias("node"), F.when(grows, F.concat("steps", step)).otherwise(F.col("steps")).alias("steps")), "merkle-nodes")
        stride *= fanout
    return nodes.select("tree", "block", F.col("node").alias("top"), "steps")


def manifest(leaves: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Per row of ``leaves`` (tree, id, leaf, claim): the root of its group and of all, the
    digest of its proof, and the root that ``claim`` leads to when it takes the leaf's
    place. ``claim`` is the digest of the row as found now; it is verified if that is the root."""
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # sorts like the name, without null
    rows = positions(stage(leaves.withColumn("tree", name), "merkle-leaves"), ["tree"], ["id", "leaf", "claim"], "merkle-order")
    blocks = stage(_pack(rows, fanout, levels), "merkle-blocks")
    ways = climb(blocks.select("tree", "block", "blocks", "node"), fanout)

    groups = ways.where("block = 0").select(F.lit("").alias("all"), "tree", F.col("top").alias("node"))
    groups = stage(positions(groups, ["all"], ["tree"], "merkle-groups"), "merkle-groups")
    above = climb(groups.select(F.col("all").alias("tree"), F.col("position").alias("block"), F.col("size").alias("blocks"), "node"), fanout)
    above = groups.select("tree", F.col("position").alias("group")).join(above.select(F.col("block").alias("group"), F.col("top").alias("root"), F.col("steps").alias("last")), "group")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {k: batch.column(k)[i].as_py() for k in ("blocks", "leaves", "claims", "top", "root", "way")}
                tree = _levels(block["leaves"], fanout, _height(block["blocks"], levels))
                sides = []  # of every node with a parent in this block
                for level in tree[:-1]:
                    runs = [level[k : k + fanout] for k in range(0, len(level), fanout)]
                    sides.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
                upper = [(s["left"], s["right"]) for s in block["way"]]
                proofs, folded = [], []
                for at, digest in enumerate(block["claims"]):
                    way = []
                    for side in sides:
                        way.append(side[at])
                        at //= fanout
                    way += upper
                    proofs.append(sha256("".join(left + right for left, right in way).encode()).hexdigest())
                    for left, right in way:
                        digest = sha256((left + digest + right).encode()).hexdigest()
                    folded.append(digest)
                n = len(folded)
                columns = [batch.column("ids")[i].values, pa.array(block["leaves"]), pa.array([block["top"]] * n), pa.array([block["root"]] * n), pa.array(proofs), pa.array(folded)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([f == block["root"] for f in folded])], names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    whole = blocks.drop("node").join(ways, ["tree", "block"]).join(above, "tree").withColumn("way", F.concat("steps", "last"))
    kind = leaves.schema["id"].dataType.simpleString()
    return whole.drop("steps", "last").mapInArrow(prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language, checked against a copy in which some
    rows claim a character more than they have."""
    docs = read_table(spark, tables_dir, "documents").select(*FIELDS)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = [F.col(c).cast("decimal(20,0)") + altered.cast("int") if c == "n_chars" else F.col(c) for c in FIELDS]
    leaf = row_digest([F.col(c) for c in FIELDS])
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf.alias("leaf"), F.when(altered, row_digest(found)).alias("claim"))
    return manifest(leaves.withColumn("claim", F.coalesce("claim", "leaf"))).withColumnRenamed("id", "doc_id")
