"""A signed-off list of a dataset's documents: hash trees, with a proof for every document.

Each document is a leaf. The leaves of a language, in order of their ids, form a hash tree, and
the trees' roots form one more tree above them. Whoever holds the last root can check any single
document with its proof, the digests of the nodes beside its path, without the other documents.

A tree grows by appending. A leaf starts as an open subtree with an empty proof. When the subtree
beside an open one is complete, both become one, and each of them extends the proofs of the
other's leaves by its own root. Trees are cut into aligned blocks of ``BLOCK`` leaves, which tasks
build side by side. The root of a finished block is in turn appended to the tree of blocks above,
until one node is left. So no task holds more than a block, however many documents a language has.

An odd last node of a level is hashed alone. A tree of one leaf is that leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves of one aligned subtree that a single task builds; a power of two.
BLOCK = 1 << 12
#: Proof steps from a leaf upwards: the digests before and after a node, where there are any.
STEPS = T.ArrayType(T.StructType().add("before", "binary").add("after", "binary"))


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 (hex) over fields that are each written as byte count, colon and value, or ``-`` for null."""
    def part(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(part(f) for f in fields)), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf (hex) and a proof lead to."""
    def text(digest: Column) -> Column:
        return F.coalesce(F.lower(F.hex(digest)), F.lit(""))

    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(text(step["before"]), node, text(step["after"])), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 (hex) over the proof's digests, written as hex, from the leaf upwards."""
    beside = F.transform(steps, lambda step: F.lower(F.hex(F.coalesce(step["before"], step["after"]))))
    return F.sha2(F.array_join(beside, ""), 256)


class OpenSubtrees:
    """Appends nodes to one aligned block, and keeps a proof for each of them."""

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[tuple[int, int, bytes]] = []  # height, first node, root; heights fall
        self.before: list[np.ndarray] = []
        self.after: list[np.ndarray] = []
        self.size = 0

    def append(self, digests: Sequence[bytes]) -> None:
        start, self.size = self.size, self.size + len(digests)
        fresh = np.full((len(digests), self.levels), None, object)
        self.before = [np.concatenate([*self.before, fresh])]
        self.after = [np.concatenate([*self.after, fresh.copy()])]
        for place, digest in enumerate(digests, start):
            height, first = 0, place
            while self.open and self.open[-1][0] == height:
                _, other, root = self.open.pop()
                self._extend(height, other, first, place + 1, root, digest)
                digest = _node(root, digest)
                height, first = height + 1, other
            self.open.append((height, first, digest))

    def close(self) -> bytes:
        """Completes the last subtrees, which have fewer nodes, and returns the block's root."""
        height, first, digest = self.open.pop()
        while height < self.levels:
            if self.open and self.open[-1][0] == height:
                _, other, root = self.open.pop()
                self._extend(height, other, first, self.size, root, digest)
                digest, first = _node(root, digest), other
            else:
                digest = _node(digest)
            height += 1
        return digest

    def _extend(self, height: int, left: int, right: int, end: int, left_root: bytes, right_root: bytes) -> None:
        self.after[0][left:right, height] = right_root
        self.before[0][right:end, height] = left_root

    def proofs(self) -> list[list[dict]]:
        return [
            [{"before": b, "after": a} for b, a in zip(before, after, strict=True)]
            for before, after in zip(self.before[0].tolist(), self.after[0].tolist(), strict=True)
        ]


def _node(*children: bytes) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``place``, their number within ``tree`` from 0, and ``nodes``, the tree's size.

    Rows are sorted over all tasks by ranges. Each task then numbers its own rows, and the counts
    of the tasks before it are added, so the largest tree needs no task of its own.
    """
    checkpoint_dir(leaves.sparkSession)
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("row", 33)
    runs = ranged.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    sums = runs.select(F.col("tree").alias("of"), F.col("task").alias("in_task"), "first", before.alias("offset"), F.sum("rows").over(tree).alias("nodes"))
    placed = ranged.join(sums, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("in_task")))
    return placed.withColumn("place", F.col("row") - F.col("first") + F.col("offset")).drop("of", "in_task", "first", "offset", "row")


def _grow_blocks(nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Builds every aligned block of ``nodes``: a row per node with its proof up to the block's root, and that root."""
    schema = nodes.select("tree", "place", "nodes", "digest", *keep).schema
    names = list(schema.names)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, subtrees, waiting = None, None, []

        def finished() -> pa.RecordBatch:
            root = subtrees.close()
            table = pa.Table.from_batches(waiting).combine_chunks()
            columns = [table[c].combine_chunks() for c in names]
            steps = pa.array(subtrees.proofs(), pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))
            return pa.RecordBatch.from_arrays([*columns, steps, pa.array([root] * len(table), pa.binary())], names=[*names, "steps", "root"])

        for batch in batches:
            trees, blocks = batch["tree"].to_pylist(), (np.asarray(batch["place"]) // BLOCK).tolist()
            sizes, digests = batch["nodes"].to_pylist(), batch["digest"].to_pylist()
            start = 0
            for end in range(1, len(batch) + 1):
                if end < len(batch) and (trees[end], blocks[end]) == (trees[start], blocks[start]):
                    continue
                if (key := (trees[start], blocks[start])) != current:
                    if waiting:
                        yield finished()
                    levels = min(BLOCK, sizes[start]) - 1
                    current, subtrees, waiting = key, OpenSubtrees(levels.bit_length()), []
                subtrees.append(digests[start:end])
                waiting.append(batch.slice(start, end - start))
                start = end
        if waiting:
            yield finished()

    block = F.floor(F.col("place") / BLOCK)
    dealt = nodes.select(names).repartition("tree", block).sortWithinPartitions("tree", "place")
    return dealt.mapInArrow(grow, schema.add("steps", STEPS).add("root", "binary"))


def _floors(leaves: DataFrame, order: Sequence[str], keep: Sequence[str]) -> list[DataFrame]:
    """The blocks over the leaves, the blocks over their roots, and so on, until each tree is one block."""
    nodes = _numbered(leaves.select(*dict.fromkeys(["tree", "digest", *order, *keep])), order)
    largest = nodes.agg(F.max("nodes")).first()[0] or 0
    floors = [_grow_blocks(nodes, keep).checkpoint()]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        nodes = floors[-1].where(F.col("place") % BLOCK == 0).select(
            "tree", F.floor(F.col("place") / BLOCK).alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.col("root").alias("digest")
        )
        floors.append(_grow_blocks(nodes, ()).checkpoint())
    return floors


def _proven(floors: list[DataFrame], roots: Sequence[str]) -> DataFrame:
    """The leaves with their whole proofs, and with the columns ``roots`` of the last floor.

    A node of a floor has at most ``BLOCK`` nodes below it, so no join has a larger group.
    """
    *floors, proven = floors
    for below in reversed(floors):
        above = proven.select(F.col("tree").alias("of"), F.col("place").alias("block"), F.col("steps").alias("more"), *roots)
        joined = below.drop("root").join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.floor(below["place"] / BLOCK) == F.col("block")))
        proven = joined.withColumn("steps", F.concat("steps", "more")).drop("of", "block", "more")
    return proven


def hash_trees(leaves: DataFrame, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One hash tree for each value of ``tree``, over the binary ``digest`` of its rows by ``order``.

    Returns a row per leaf: ``tree``, ``digest``, the columns to ``keep``, ``steps`` (its proof) and
    ``root`` (of its tree). A null ``tree`` is a tree like others. Without leaves there are no rows.
    """
    return _proven(_floors(leaves, order, keep), ["root"]).select("tree", "digest", *keep, "steps", "root")


def manifest(documents: DataFrame, claim: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` and ``steps``, its proof.

    Digests are hex text, those within ``steps`` binary. Documents of a language are in order of
    their ids; those that share an id, or have none, are in order of their digests, and equal rows
    are leaves of their own. Nulls in any field, empty and very long texts are digested like other
    values. ``claim`` is one more column, computed from the documents and returned as ``claim``.
    """
    leaves = documents.select(
        F.col("lang").alias("tree"), "doc_id", F.unhex(leaf_digest(*FIELDS)).alias("digest"),
        F.unhex(claim if claim is not None else F.lit(None).cast("string")).alias("claim"),
    )
    *floors, top = _floors(leaves, ["doc_id", "digest"], ["doc_id", "claim"])
    top = top.withColumnRenamed("root", "subroot")
    subroots = top.select("tree", "subroot").distinct().select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("subroot").alias("digest"))
    above = hash_trees(subroots, ["lang"], ["lang"]).select("lang", F.col("steps").alias("more"), "root")
    top = top.join(above, F.col("tree").eqNullSafe(F.col("lang"))).withColumn("steps", F.concat("steps", "more")).drop("lang", "more")
    hexed = [F.lower(F.hex(c)).alias(name) for c, name in (("digest", "leaf"), ("subroot", "subroot"), ("root", "root"), ("claim", "claim"))]
    return _proven([*floors, top], ["subroot", "root"]).select("doc_id", *hexed, "steps")


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, checked after some documents were tampered with.

    Where 7 divides the CRC of its id, a document's character count is raised by one before its
    leaf is computed again. ``verified`` tells whether the document still leads to the root.
    """
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    length = F.col("n_chars") + F.when(tampered, 1).otherwise(0)
    claim = leaf_digest("doc_id", "source", "lang", length, "text")
    proven = manifest(read_table(spark, data_dir, "documents"), claim)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
        folded_root(F.col("claim"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
