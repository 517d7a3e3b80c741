"""Shards of near-equal bytes by a k-d tree over document metadata.

All documents start in one node. A node is split in two along the axis (source,
language or length) on which its documents spread most, at the weighted median: the place with the wanted
share of the node's bytes on either side. The places are found by adding up
bytes by leading digits of a sort key, so no pass gathers or sorts documents,
and the tree is a few expressions that any later read can apply again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.session import keep

SHARDS = 16
#: Bytes of text that a shard should have.
TARGET_BYTES = 64 << 20
#: How far a split may miss the median, as a share of a shard's bytes. Equal texts are parted only if together they are larger.
TOLERANCE = 0.005
#: Documents numbered by one task.
ROWS_NUMBERED = 50_000

_AXIS_MAX = (1 << 32) - 1


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text, and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def metadata_axes(docs: DataFrame) -> list[Column]:
    """Source and language, each value at a place of its own, and length, from 0 to 1; columns that ``docs`` lacks give no axis."""
    named = [F.col(c).cast("string") for c in ("source", "lang") if c in docs.columns]
    return [*(checksum(value) / float(_AXIS_MAX) for value in named), F.least(F.log2(byte_size(F.col("text"))) / 40, F.lit(1.0))]


def checksum(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value.cast("long")), 8, "0")


def _points(docs: DataFrame, axes: Sequence[Column]) -> DataFrame:
    """Size, axes, and what breaks ties on an axis: the text, then the row's id."""
    text = F.coalesce("text", F.lit(""))
    ties = F.concat(_hex(F.pmod(F.xxhash64(text), F.lit(1 << 32))), _hex(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))))
    scaled = F.array(*((F.greatest(F.lit(0.0), F.least(F.lit(1.0), a)) * _AXIS_MAX).cast("long") for a in axes))
    return docs.select("*", byte_size(F.col("text")).alias("_size"), scaled.alias("_axes"), ties.alias("_ties"))


def _looked_up(values: dict[int, object], node: Column) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), node)


class KdTree:
    """Splits found so far; leaves are numbered from 0 in tree order."""

    def __init__(self, n_leaves: int):
        self.levels: list[dict[int, tuple[int, str]]] = []
        #: node -> (first leaf, number of leaves)
        self.nodes = {0: (0, n_leaves)}

    def node(self) -> Column:
        """The node of a row that has ``_axes`` and ``_ties``."""
        node = F.lit(0)
        for level in self.levels:
            key = self.key({n: axis for n, (axis, _) in level.items()}, node)
            goes_right = F.coalesce(key >= _looked_up({n: cut for n, (_, cut) in level.items()}, node), F.lit(False))
            node = node * 2 + goes_right.cast("int")
        return node

    @staticmethod
    def key(axis: dict[int, int], node: Column) -> Column:
        return F.concat(_hex(F.get("_axes", _looked_up(axis, node))), F.col("_ties"))

    def leaf(self) -> Column:
        return _looked_up({n: first for n, (first, _) in self.nodes.items()}, self.node())


def fit(points: DataFrame, n_axes: int, n_shards: int = SHARDS, tolerance: float = TOLERANCE) -> KdTree:
    """The tree that splits ``points`` into ``n_shards`` leaves of near-equal bytes."""
    tree = KdTree(n_shards)
    while max(n for _, n in tree.nodes.values()) > 1:
        placed = points.withColumn("node", tree.node())
        spreads = [F.stddev_pop(F.get("_axes", F.lit(k))).alias(f"spread_{k}") for k in range(n_axes)]
        found = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("_size").alias("bytes"), *spreads).collect()}
        split = {n: leaves for n, (_, leaves) in tree.nodes.items() if leaves > 1}
        axis = {n: max(range(n_axes), key=lambda k, n=n: found[n][f"spread_{k}"] if n in found else 0) for n in split}
        cuts = _cuts(placed, axis, {n: (found[n]["bytes"] if n in found else 0, leaves) for n, leaves in split.items()}, tolerance)
        tree.levels.append({n: (axis[n], cuts[n]) for n in split})
        nodes = {}
        for n, (first, leaves) in tree.nodes.items():
            nodes[2 * n] = (first, leaves - leaves // 2)
            if leaves > 1:
                nodes[2 * n + 1] = (first + leaves - leaves // 2, leaves // 2)
        tree.nodes = nodes
    return tree


def _cuts(placed: DataFrame, axis: dict[int, int], wanted: dict[int, tuple[int, int]], tolerance: float) -> dict[int, str]:
    """For each node, the key from which its rows go right."""
    prefix = dict.fromkeys(wanted, "")
    missing = {n: size * (leaves - leaves // 2) / leaves for n, (size, leaves) in wanted.items()}
    cuts: dict[int, str] = {}
    key = KdTree.key(axis, F.col("node"))
    for length in range(0, 24, 2):
        if not prefix:
            break
        here = placed.where(F.col("node").isin([*prefix])).withColumn("key", key).where(F.startswith("key", _looked_up(prefix, F.col("node"))))
        sums: dict[int, list[tuple[str, int]]] = {n: [] for n in prefix}
        for node, digits, size in here.groupBy("node", F.substring("key", length + 1, 2)).agg(F.sum("_size")).collect():
            sums[node].append((digits, size))
        for n, parts in sums.items():
            size, leaves = wanted[n]
            for digits, part in sorted(parts):
                if part > missing[n]:
                    break
                missing[n] -= part
            else:
                digits, part = "G", 0  # sorts after every hexadecimal digit: all rows go left
            if part <= tolerance * size / leaves or length == 22:
                goes_left = part and missing[n] * 2 > part
                cuts[n] = prefix[n] + digits + "G" * bool(goes_left)
            else:
                prefix[n] += digits
        prefix = {n: p for n, p in prefix.items() if n not in cuts}
    return cuts


def assigned(docs: DataFrame, target_bytes: int = TARGET_BYTES, axes: Sequence[Column] | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with the column ``shard``, from 0; no row moves.

    Nodes are split until each leaf has about ``target_bytes``, or less. The
    tree is part of the query, so there should be some thousand leaves at most:
    larger collections need larger shards. A column called ``shard`` is replaced.
    """
    axes = list(axes or metadata_axes(docs))
    points = _points(docs, axes)
    kept = keep(points.select("_size", "_axes", "_ties"))
    n_shards = max(1, -(-(kept.agg(F.sum("_size")).first()[0] or 0) // target_bytes))
    return points.withColumn("shard", fit(kept, len(axes), n_shards).leaf()).select(*(c for c in docs.columns if c != "shard"), "shard")


def shards(docs: DataFrame, n_shards: int = SHARDS, axes: Sequence[Column] | None = None) -> DataFrame:
    """Where each row of ``docs`` (``doc_id``, ``text``, and ``source`` and ``lang`` if it has them) is stored.

    Returns ``doc_id``; ``size``, the text's UTF-8 bytes and one more (a null
    text has none); ``text_crc32``; ``law``, always ``bytes``: the shards' sizes
    are near equal; ``shard``; ``slot``, numbering the shard's rows from 0
    without gaps; ``grown_shard``, always null, as another number of shards
    moves most rows. Equal texts of several sources or languages stand together
    at one of them. Other columns are ignored.
    """
    axes = list(axes or metadata_axes(docs))
    copy = F.xxhash64(F.coalesce("text", F.lit(""))).alias("_copy")
    points = keep(_points(docs, axes).select("doc_id", copy, "_size", "_axes", "_ties", checksum(F.col("text")).alias("text_crc32")))
    apart = points.groupBy("_copy").agg(F.min("_axes").alias("_first"), F.max("_axes").alias("_last")).where("_first != _last")
    points = points.join(keep(apart.select("_copy", "_first")), "_copy", "left")
    points = keep(points.withColumn("_axes", F.coalesce("_first", "_axes")).drop("_copy", "_first"))
    placed = points.withColumn("shard", fit(points, len(axes), n_shards).leaf())
    parts = max(1, -(-points.count() // (n_shards * ROWS_NUMBERED)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "_ties"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    numbered = placed.withColumn("in_part", F.row_number().over(Window.partitionBy("shard", "part").orderBy("_ties", "doc_id")))
    return numbered.join(counts.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        "doc_id",
        F.col("_size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + F.col("in_part") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table in 16 shards."""
    return shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
