"""Merkle manifests: one digest for a whole dataset, and a proof for every record in it.

The records of a group, ordered by id, are the leaves of a tree whose nodes
hash runs of three; the groups' roots are the leaves of one more tree.  Trees
are stored as subtrees of 2187 leaves, so that a task holds one subtree at a
time, whatever the size of a group.  A subtree's digests stand in van Emde Boas
order: the upper half of its levels first, then each subtree below, all split
the same way again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.llm.common import stored

RUN = 3


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record's values in hex: each as its UTF-8 length, ':' and text, or '-' if null."""
    return F.sha2(F.concat(*[_field(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _size(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


def address(levels: int, level: int, index):
    """Where the ``index``-th node of ``level`` (0: leaves) stands in a subtree of ``levels`` levels."""
    at = index * 0
    while levels > 1:
        upper = levels // 2
        lower = levels - upper
        if level >= lower:
            levels, level = upper, level - lower
        else:
            width = RUN ** (lower - 1 - level)
            at = at + _size(upper) + index // width * _size(lower)
            index, levels = index % width, lower
    return at


@cache
def _addresses(levels: int, level: int) -> list[int]:
    return address(levels, level, np.arange(RUN ** (levels - 1 - level))).tolist()


def _height(size: int, most: int) -> int:
    """Levels above the leaves in the subtrees of a tree with ``size`` leaves."""
    return next(h for h in range(most + 1) if h == most or RUN**h >= size)


class Subtree:
    """Digests of one stored subtree; missing nodes of an incomplete one are zeros."""

    def __init__(self, leaves: int, height: int, nodes: bytes):
        self.leaves, self.height, self.text = leaves, height, nodes.hex()

    @classmethod
    def build(cls, digests: list[str], height: int) -> bytes:
        nodes = bytearray(32 * _size(height + 1))
        for level in range(height + 1):
            for at, digest in zip(_addresses(height + 1, level), digests):
                nodes[32 * at : 32 * at + 32] = bytes.fromhex(digest)
            digests = [_digest("".join(digests[i : i + RUN])) for i in range(0, len(digests), RUN)]
        return bytes(nodes)

    def node(self, level: int, index: int) -> str:
        at = 64 * _addresses(self.height + 1, level)[index]
        return self.text[at : at + 64]

    def siblings(self, index: int) -> list[tuple[str, str]]:
        """What stands left and right of a leaf, then of each node above it, within their runs."""
        steps, count = [], self.leaves
        for level in range(self.height):
            first = index - index % RUN
            run = [self.node(level, i) for i in range(first, min(first + RUN, count))]
            steps.append(("".join(run[: index - first]), "".join(run[index - first + 1 :])))
            index, count = index // RUN, -(-count // RUN)
        return steps


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with each one's place in its tree, by id and digest, and the tree's size.

    A range sort spreads a large tree over many tasks; places within a task
    are then shifted by what the tasks before it hold.
    """
    laid = stored(
        rows.repartitionByRange("tree", "id")
        .sortWithinPartitions("tree", "id", "digest")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
        "merkle-leaves",
    )
    of_tree = Window.partitionBy("tree")
    parts = (
        laid.groupBy("tree", "part")
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select(
            "tree",
            "part",
            F.sum("n").over(of_tree).alias("size"),
            (F.sum("n").over(of_tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        )
    )
    return laid.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {RUN**height}"))


def _grow(nodes: DataFrame, height: int) -> list[tuple[DataFrame, DataFrame]]:
    """(nodes, subtrees over them) of every tree; the subtrees' roots are the next nodes."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        tree, block, size = group[["tree", "block", "size"]].iloc[0]
        own = _height(size, height)
        row = (tree, block, size, len(group), own, Subtree.build(group["digest"].tolist(), own))
        return pd.DataFrame([row], columns=["tree", "block", "size", "leaves", "height", "nodes"])

    levels, span = [], RUN**height
    while True:
        blocks = stored(
            _in_blocks(nodes, height)
            .select("tree", "block", "size", "place", "digest")
            .groupBy("tree", "block")
            .applyInPandas(build, "tree string, block long, size long, leaves int, height int, nodes binary")
            # The root of a subtree always stands first.
            .withColumn("root", F.lower(F.hex(F.substring("nodes", 1, 32)))),
            "merkle-subtrees",
        )
        levels.append((nodes, blocks))
        nodes = blocks.where(f"size > {span}").select(
            "tree", F.col("block").alias("place"), F.expr(f"(size + {span - 1}) div {span}").alias("size"), F.col("root").alias("digest")
        )
        if not nodes.take(1):
            return levels


def _roots(levels: list[tuple[DataFrame, DataFrame]], height: int) -> DataFrame:
    tops = [blocks.where(f"size <= {RUN**height}").select("tree", "root") for _, blocks in levels]
    found = tops[0]
    for top in tops[1:]:
        found = found.union(top)
    return found


_PATH = "left array<string>, right array<string>, subroot string, root string"


def _each_node(nodes: DataFrame, subtrees: DataFrame, height: int, row: Callable, schema: str) -> DataFrame:
    """``row(node, way, subtree)`` of every node; ``way`` holds what stands left and right of it, level by level up."""
    names = [part.split()[0] for part in schema.split(", ")]

    def visit(nodes: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for b in blocks.itertuples():
            subtree, above = Subtree(b.leaves, b.height, b.nodes), list(zip(b.left, b.right))
            rows += [row(n, subtree.siblings(n.place % RUN**height) + above, b) for n in nodes.itertuples()]
        return pd.DataFrame(rows, columns=names)

    grouped = _in_blocks(nodes, height).groupBy("tree", "block")
    return grouped.cogroup(subtrees.groupBy("tree", "block")).applyInPandas(visit, schema)


def _with_paths(levels: list[tuple[DataFrame, DataFrame]], height: int, tops: DataFrame) -> DataFrame:
    """The lowest subtrees with the siblings on the way from each one's root to the dataset's.

    ``tops`` holds those of every whole tree: tree, left, right, subroot, root.
    """

    def path(n, way, b):
        return n.tree, n.place, [left for left, _ in way], [right for _, right in way], b.subroot, b.root

    known, span = None, RUN**height
    for i in range(len(levels) - 1, -1, -1):
        blocks = levels[i][1].drop("root")
        found = blocks.where(f"size <= {span}").join(tops, "tree")
        if known is not None:
            found = found.unionByName(blocks.where(f"size > {span}").join(known, ["tree", "block"]))
        if i:
            known = _each_node(levels[i][0].select("tree", "place"), found, height, path, f"tree string, block long, {_PATH}")
            known = stored(known, "merkle-paths")
    return found


def verify_records(
    records: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "source",
    leaf_col: str = "leaf",
    received_col: str | None = None,
    with_proof: bool = False,
    height: int = 7,
) -> DataFrame:
    """The dataset's manifest, and whether each record as received belongs to it.

    ``leaf_col`` holds the digest of the original record (see
    ``record_digest``), ``received_col`` that of the copy to check, by default
    the same.  One row per record: its id, leaf, subroot (its group's root),
    root (the dataset's), proof_sha256 (over all siblings on the way up),
    folded_root (from the received digest and the siblings) and verified.
    ``with_proof`` adds the siblings themselves as ``proof``, one text per
    level.  Null groups and ids come first; repeated rows are leaves of their
    own, ordered by digest.  No records give no rows.  A task holds one
    subtree of ``height`` levels above its leaves at a time.
    """
    leaves = stored(
        records.select(
            F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
            F.col(id_col).alias("id"),
            F.col(leaf_col).alias("digest"),
            F.col(received_col or leaf_col).alias("received"),
        ),
        "merkle-records",
    )
    ranked = _ranked(leaves)
    groups = _grow(ranked, height)
    subroots = _roots(groups, height).select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"))
    whole = _ranked(subroots)
    above = _grow(whole, height)
    nothing = F.array().cast("array<string>")
    top = _roots(above, height).select("tree", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"), "root")

    def subroot_path(n, way, b):
        return n.id, [left for left, _ in way], [right for _, right in way], n.digest, b.root

    tops = _each_node(whole, _with_paths(above, height, top), height, subroot_path, f"tree string, {_PATH}")

    def prove(n, way, b):
        proof, folded = [left + right for left, right in way], n.received
        for left, right in way:
            folded = _digest(left + folded + right)
        row = (n.id, n.digest, b.subroot, b.root, _digest("".join(proof)), folded, folded == b.root)
        return (*row, proof) if with_proof else row

    schema = (
        "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        + ", proof array<string>" * with_proof
    )
    # Ids travel as text: pandas would turn whole numbers beside a null into inexact ones.
    named = ranked.withColumn("id", F.col("id").cast("string"))
    found = _each_node(named, _with_paths(groups, height, stored(tops, "merkle-paths")), height, prove, schema)
    return found.select(F.col("id").cast(leaves.schema["id"].dataType).alias(id_col), *found.columns[1:])
