"""Prove that documents belong to a data set: a Merkle tree over all rows, and a proof for each.

Every row has a digest, its leaf. The leaves of a group, such as a language,
form a binary tree, and the groups' roots form another one above them. Who holds
only the last root can check a row with the digests beside its path upwards.

The proofs of neighbouring leaves share nearly all their digests. So each block
of leaves first works out which nodes it can't derive itself, reads just these
from the tree, derives all others, and writes out the single proofs.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.llm.blocks import in_blocks
from chartsift.llm.numbering import numbered
from chartsift.session import keep

#: Levels of the tree that one block of nodes covers.
LEVELS = 12
_NODE = "tree long, level int, position long, digest string"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of some values, in lower-case hexadecimal digits; each stands there as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def parent(node: Column, beside: Column) -> Column:
        digest = beside["digest"]
        return F.sha2(F.when(digest.isNull(), node).when(beside["before"], F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, parent)


def _height(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _hashed(digests: np.ndarray) -> np.ndarray:
    """The next level: digests of two at a time, the last perhaps alone."""
    pairs = digests.tolist()
    left, right = pairs[::2], [*pairs[1::2], b""]
    return np.array([sha256(a + b).hexdigest() for a, b in zip(left, right)], "S64")


def _nodes(levels: int):
    """All nodes above one block of neighbouring nodes, as far as it has them whole."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["position"].to_numpy())
        digests = table["digest"].to_numpy()[order].astype("S64")
        tree, block, low, size = (table[c][0].as_py() for c in ("tree", "block", "level", "size"))
        out = []
        for level in range(low + 1, min(low + levels, (size - 1).bit_length()) + 1):
            digests = _hashed(digests)
            first = block << (low + levels - level)
            out.append((np.full(len(digests), level, np.int32), first + np.arange(len(digests)), digests))
        level, position, digests = (np.concatenate(c) for c in zip(*out))
        same = [pa.array(np.full(len(level), value)) for value in (tree, size)]
        return pa.table([same[0], pa.array(level), pa.array(position), pa.array(digests.astype(str)), same[1]], ["tree", "level", "position", "digest", "size"])

    return run


def tree_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves``: ``tree``, ``level`` (0 for leaves), ``position`` in it, ``digest`` and ``size``.

    ``leaves`` has ``tree``, ``position`` (from 0, without gaps), ``digest``
    and ``size``, the tree's number of leaves. Two neighbours have one parent,
    and so has the last node where it is left alone, until one node remains.
    """
    nodes = [leaves.select("tree", F.lit(0).alias("level"), "position", "digest", "size")]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    for low in range(0, (largest - 1).bit_length(), levels):
        below = nodes[-1].where((F.col("level") == low) & (_height(F.col("size")) > low))
        below = below.withColumn("block", F.shiftright("position", levels))
        nodes.append(keep(in_blocks(below, ["tree", "block"], ["level", "position", "digest", "size"], _nodes(levels), f"{_NODE}, size long")))
    every = nodes[0]
    for part in nodes[1:]:
        every = every.union(part)
    return every


def _missing(table: pa.Table) -> pa.Table:
    """The fewest nodes that, with a block's leaves, give all proofs of these leaves."""
    path, size = np.unique(table["position"].to_numpy()), table["size"][0].as_py()
    levels, positions = [], []
    for level in range((size - 1).bit_length()):
        beside = np.setdiff1d(path ^ 1, path, assume_unique=True)
        beside = beside[beside <= (size - 1) >> level]
        levels.append(np.full(len(beside), level, np.int32))
        positions.append(beside)
        path = np.unique(path >> 1)
    levels, positions = (np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in ((np.int32, levels), (np.int64, positions)))
    same = [pa.array(np.full(len(levels), table[c][0].as_py(), np.int64)) for c in ("tree", "block")]
    return pa.table([*same, pa.array(levels), pa.array(positions)], ["tree", "block", "level", "position"])


def _proofs(table: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, from these leaves and the nodes read for them."""
    level, position, own = (table[c].to_numpy() for c in ("level", "position", "own"))
    digest = table["digest"].to_numpy().astype("S64")
    leaves, size = position[own], table["size"].filter(table["own"])[0].as_py()
    path, known = position[own], digest[own]
    steps, height = [], (size - 1).bit_length()
    for at in range(height):
        read = ~own & (level == at)
        path, known = np.concatenate([path, position[read]]), np.concatenate([known, digest[read]])
        path, first = np.unique(path, return_index=True)
        known = known[first]
        beside = (leaves >> at) ^ 1
        exists = beside <= (size - 1) >> at
        steps.append((beside < leaves >> at, exists, known[np.searchsorted(path, np.where(exists, beside, leaves >> at))]))
        # every node here has its neighbour too, if there is one, so parents stand at each second place
        path, known = path[::2] >> 1, _hashed(known)
    if steps:
        before, exists, digests = (np.stack(c, 1).ravel() for c in zip(*steps))
    else:
        before, exists, digests = np.zeros(0, bool), np.zeros(0, bool), np.zeros(0, "S64")
    proof = pa.StructArray.from_arrays([pa.array(before), pa.array(digests.astype(str), mask=~exists)], ["before", "digest"])
    proof = pa.ListArray.from_arrays(np.arange(len(leaves) + 1, dtype=np.int32) * height, proof)
    return pa.table([*(table[c].filter(table["own"]) for c in ("tree", "row")), proof], ["tree", "row", "proof"])


def tree_proofs(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree``, ``row`` and ``proof`` for ``leaves``, which are all or some of those that ``nodes`` was built from.

    ``leaves`` has the columns that :func:`tree_nodes` reads, and ``row``. A
    proof holds the node beside the leaf's path at each level, from below:
    ``digest``, null where there is none, and whether it comes ``before``.
    """
    keys = ["tree", "block"]
    leaves = leaves.withColumn("block", F.shiftright("position", levels))
    missing = keep(in_blocks(leaves, keys, ["position", "size"], _missing, "tree long, block long, level int, position long"))
    lowest = missing.agg(F.min("level")).first()[0]
    wanted = nodes.where(F.col("level") >= (lowest or 0)).select("tree", "level", "position", "digest")
    row = leaves.schema["row"].dataType
    read = missing.join(wanted, ["tree", "level", "position"])
    read = read.select(*keys, "level", "position", "digest", F.lit(None).cast("long").alias("size"), F.lit(False).alias("own"), F.lit(None).cast(row).alias("row"))
    own = leaves.select(*keys, F.lit(0).alias("level"), "position", "digest", "size", F.lit(True).alias("own"), "row")
    columns = ["level", "position", "digest", "size", "own", "row"]
    schema = f"tree long, row {row.simpleString()}, proof array<struct<before: boolean, digest: string>>"
    return in_blocks(own.union(read), keys, columns, _proofs, schema)


def with_proofs(leaves: DataFrame, group: str, order: list[str], asked: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (``leaf``, ...) with ``subroot``, ``root`` and ``proof``.

    Each value of ``group``, null too, has a tree of its own, whose leaves
    stand in the order of ``order``, then of their digests; its root is
    ``subroot``. The groups' roots, in the order of their values with null
    first, have the tree that ends in ``root``. ``proof`` leads from the leaf
    to ``root``; see :func:`folded`. Only the rows for which ``asked`` is true
    are returned, by default all. Columns of the three names are replaced. A task
    builds ``levels`` levels of a tree at once.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    asked = F.lit(True) if asked is None else F.coalesce(asked, F.lit(False))
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate(order)]
    rows = keep(leaves.select(F.struct(*names).alias("row"), F.col(group).alias("group"), *keys, F.col("leaf").alias("digest"), asked.alias("asked")))
    rows = numbered(rows, ["group", *(f"key{i}" for i in range(len(order))), "digest"], "number")
    # a tree goes by the number of its first leaf
    trees = keep(rows.groupBy(F.col("group").alias("of")).agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    rows = keep(rows.join(trees, F.col("group").eqNullSafe(F.col("of"))).select("tree", (F.col("number") - F.col("tree")).alias("position"), "digest", "size", "asked", "row"))

    def last(nodes: DataFrame) -> DataFrame:
        return nodes.where(F.col("level") == _height(F.col("size")))

    nodes = tree_nodes(rows, levels)
    subroots = numbered(keep(last(nodes).select("tree", "digest")), ["tree"], "position")
    subroots = subroots.select(F.lit(-1).cast("long").alias("tree"), "position", "digest", F.lit(trees.count()).cast("long").alias("size"), F.struct("tree", "digest").alias("row"))
    above = tree_nodes(subroots, levels)
    root = last(above).first()
    above = keep(tree_proofs(subroots, above, levels).select(F.col("row.tree").alias("tree"), F.col("row.digest").alias("subroot"), F.col("proof").alias("upper")))
    proven = tree_proofs(rows.where("asked"), nodes, levels).join(above, "tree")
    root = F.lit(root and root["digest"]).cast("string").alias("root")
    return proven.select("row.*", "subroot", root, F.concat("proof", "upper").alias("proof"))
