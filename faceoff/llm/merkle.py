"""A manifest of a dataset as a hash tree, with a witness for every row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last
tree, whose root stands for the dataset.  Two neighbours become the digest of their
joined digests; a last node without a neighbour becomes the digest of itself.  A row's
witness lists its neighbours up to the root, so whoever holds the root can check a row
without seeing any other.

Leaves are appended to aligned blocks, one block per group of rows and all blocks at
once.  A block keeps a stack of open subtrees; whenever two of equal height join, the
witnesses of their leaves grow by one entry.  The blocks' roots are then appended in the
same way, until one node per tree is left, and each row's witness is continued with that
of its block.  No task ever sees more than one block, whatever a group's size.

Defined cases: null fields count as ``-``.  The null group comes first.  Rows that share
an id are ordered by their digests, repeated rows are leaves of their own, and rows
without an id come first.  An empty table has an empty manifest.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StringType, StructField, StructType

from faceoff.sources.tables import run_folder, write_and_reload

WITNESS = ArrayType(StructType([StructField("left", BooleanType()), StructField("digest", BinaryType())]))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (hexadecimal) of the fields as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and the neighbours in ``witness`` lead to."""
    def above(node: Column, beside: Column) -> Column:
        other = F.coalesce(F.lower(F.hex(beside["digest"])), F.lit(""))
        return F.sha2(F.when(beside["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)
    return F.aggregate(witness, leaf, above)


def witness_digest(witness: Column) -> Column:
    """SHA-256 of a witness's digests in hexadecimal, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda w: F.lower(F.hex(w["digest"]))), ""), 256)


class OpenTree:
    """A hash tree that grows by appends and keeps the witness of every leaf up to date."""

    def __init__(self) -> None:
        self.open: list[tuple[int, int, str]] = []  # first leaf, height and digest of every complete subtree
        self.witnesses: list[list[tuple[bool, bytes | None]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._join(len(self.witnesses) - 1, 0, digest)

    def _join(self, first: int, height: int, digest: str) -> None:
        while self.open and self.open[-1][1] == height:
            start, _, before = self.open.pop()
            right, left = (False, bytes.fromhex(digest)), (True, bytes.fromhex(before))
            for witness in self.witnesses[start:first]:
                witness.append(right)
            for witness in self.witnesses[first:]:
                witness.append(left)
            first, height, digest = start, height + 1, sha256((before + digest).encode()).hexdigest()
        self.open.append((first, height, digest))

    def close(self, height: int = 0) -> str:
        """Complete the tree, to ``height`` at least, and return its root."""
        while len(self.open) > 1 or self.open[-1][1] < height:
            first, level, digest = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append((False, None))
            self._join(first, level + 1, sha256(digest.encode()).hexdigest())
        return self.open[-1][2]


def _numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree by ``order`` and the tree's ``size``; no tree passes through one task."""
    keys = ["tree", *order]
    sorted_nodes = write_and_reload(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                                    .withColumn("at", F.monotonically_increasing_id()), folder)
    sorted_nodes = sorted_nodes.withColumn("part", F.shiftright("at", 33))
    parts = sorted_nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row per sorted partition
    parts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return sorted_nodes.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _append_block(block_height: int):
    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = OpenTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(block_height if block["size"][0].as_py() > 1 << block_height else 0)
        offsets = np.cumsum([0, *map(len, tree.witnesses)])
        entries = list(chain.from_iterable(tree.witnesses))
        beside = pa.StructArray.from_arrays([pa.array([e[0] for e in entries], pa.bool_()), pa.array([e[1] for e in entries], pa.binary())],
                                            names=["left", "digest"])
        return (block.append_column("witness", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), beside))
                .append_column("root", pa.array([root] * len(block), pa.string())))
    return append


def _witnesses(nodes: DataFrame, block_height: int, folder: str) -> DataFrame:
    """``nodes`` (with ``tree``, ``place``, ``size`` and ``digest``) and their tree's ``root`` and ``witness``."""
    columns, levels = nodes.columns, []
    while True:
        schema = StructType([*nodes.schema.fields, StructField("witness", WITNESS), StructField("root", StringType())])
        grown = nodes.groupBy("tree", F.shiftright("place", block_height).alias("block")).applyInArrow(_append_block(block_height), schema)
        levels.append(write_and_reload(grown, f"{folder}/level_{len(levels)}"))
        if levels[-1].where(F.col("size") > 1 << block_height).isEmpty():
            break
        first = F.col("place").bitwiseAND((1 << block_height) - 1) == 0
        nodes = levels[-1].where(first).select(
            "tree", F.shiftright("place", block_height).alias("place"), F.col("root").alias("digest"),
            F.shiftright(F.col("size") + ((1 << block_height) - 1), block_height).alias("size"))
    found = levels.pop()
    while levels:
        above = found.select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), F.col("root").alias("top"))
        found = (levels.pop().drop("root").withColumn("block", F.shiftright("place", block_height)).join(above, ["tree", "block"])
                 .withColumns({"witness": F.concat("witness", "rest"), "root": F.col("top")}))
    return found.select(*columns, "witness", "root")


def build_manifest(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf",
                   block_height: int = 10) -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (their group's root), ``root`` and ``witness``.

    ``leaf_col`` holds a digest in hexadecimal.  Groups are ordered by name, leaves by id.
    A block has two to the power of ``block_height`` leaves.
    """
    folder = run_folder(leaves.sparkSession, "manifest")
    group = F.col(group_col).cast("string")
    nodes = leaves.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
                          F.col(leaf_col).alias("digest"), F.struct(*leaves.columns).alias("row"))
    leaves = _witnesses(_numbered(nodes, ["id", "digest"], f"{folder}/leaves"), block_height, f"{folder}/groups")
    tops = leaves.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = _witnesses(_numbered(tops, ["name"], f"{folder}/subroots"), block_height, f"{folder}/top").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    return leaves.join(tops, "tree").select("row.*", "subroot", F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"))
