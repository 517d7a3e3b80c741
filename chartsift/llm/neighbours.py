"""Approximate nearest neighbours by largest inner product, on a neighbour graph.

NN-descent builds the graph: starting from neighbours within random leaves, it
goes by the rule that a neighbour's neighbour is likely a neighbour. In every
turn each node introduces its neighbours to each other, by joins, and all keep
the nearest they have met. A query walks the graph greedily: it looks at the
neighbours of the nearest nodes it knows until it has looked at enough of them.

Equal vectors are one node, however many there are. The graph works on vectors
of 8-bit components, each with a scale of its own, lengthened by one component
so that the largest inner product becomes the smallest distance. Few nodes are
near to very long vectors, so every query is held against the longest ones too.
Results are ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.llm.blocks import in_blocks
from chartsift.session import keep

NEIGHBOURS = 20
#: Links of a node in the graph.
DEGREE = 32
TREES = 8
#: Vectors compared with each other in a leaf of a random tree.
LEAF_ROWS = 400
#: Turns end when less than this share of the links is new, or after so many.
FEW_NEW = 0.02
MOST_TURNS = 12
#: Neighbours, of either direction, that a node introduces to each other in a turn.
INTRODUCED = 40
#: Nodes that a query keeps in view, how many of them it looks around in a step, and its steps.
IN_VIEW = 160
LOOKED_AROUND = 64
STEPS = 5
#: Longest vectors that every query is held against.
LONGEST = 64

_MET = "node long, ids array<long>, nearness array<float>"


def _codes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of a column of byte strings, as rows of a matrix; the squared length and the extra component come last."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1)
    scale, *more = np.ascontiguousarray(rows[:, -12:]).view(np.float32).T
    return np.column_stack([rows[:, :-12] * scale[:, None], *more])


def _lists(rows: np.ndarray, dtype) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(np.ascontiguousarray(rows, dtype).reshape(-1)))


def _introduced(most: int):
    """Every row of a block meets the others; it keeps the nearest."""

    def run(table: pa.Table) -> pa.Table:
        ids, vectors = table["id"].to_numpy(), _codes(table["code"])
        x, (square, extra) = vectors[:, :-2], vectors[:, -2:].T
        near = x @ x.T - (square[:, None] + square + (extra[:, None] - extra) ** 2) / 2
        np.fill_diagonal(near, -np.inf)
        k = min(most, len(ids) - 1)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
        return pa.table({"node": ids, "ids": _lists(ids[best], np.int64), "nearness": _lists(np.take_along_axis(near, best, 1), np.float32)})

    return run


def _nearest_met(most: int):
    """The nearest of all that one node has met."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["ids"].combine_chunks().flatten().to_numpy(), return_index=True)
        near = table["nearness"].combine_chunks().flatten().to_numpy()[first]
        best = np.lexsort((ids, -near))[:most]
        return pa.table({"node": table["node"].slice(0, 1), "ids": _lists(ids[best][None], np.int64), "nearness": _lists(near[best][None], np.float32)})

    return run


def _nodes(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: ``id`` (the smallest vec_id), ``embedding``, and the smallest ids that share it, as many as any result needs."""
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).withColumn("same", F.xxhash64("embedding"))
    place = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    first = usable.withColumn("place", place).where(F.col("place") <= NEIGHBOURS + 1)
    return first.groupBy("same").agg(F.min("vec_id").alias("id"), F.min_by("embedding", "vec_id").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))


def _coded(nodes: DataFrame) -> DataFrame:
    """``id`` and ``code``: vectors, all made equally long by the extra component, whose distances order as inner products with any query do."""
    longest = nodes.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            scale, square = np.abs(x).max(1) / 127, (x**2).sum(1)
            more = np.column_stack([scale, square, np.sqrt(np.maximum(0, longest - square))]).astype(np.float32)
            codes = np.hstack([np.rint(x / scale[:, None]).astype(np.int8), more.view(np.int8)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "code"])

    return keep(nodes.select("id", "embedding").mapInArrow(run, "id long, code binary"))


def _leaves(coded: DataFrame, trees: int) -> DataFrame:
    """Puts every node into one leaf of each random tree; crowded leaves are cut."""
    n = coded.count()
    planes = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_ROWS))))
    middle = coded.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // 2000))) == 0).select("code").toArrow()
    # The median, as one very long vector would draw the mean away from all others.
    middle = np.median(np.delete(_codes(middle["code"]), -2, 1), 0) if len(middle) else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.delete(_codes(batch["code"]), -2, 1) - middle
            normals = np.random.default_rng(5).normal(size=(x.shape[1], trees * planes)).astype(np.float32)
            sides = (x @ normals > 0).reshape(len(x), trees, planes)
            leaves = (sides * (1 << np.arange(planes))).sum(2)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["code"], _lists(leaves, np.int64)], ["id", "code", "leaves"])

    placed = coded.mapInArrow(run, "id long, code binary, leaves array<long>").select("id", "code", F.posexplode("leaves").alias("tree", "leaf"))
    crowd = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / (2 * LEAF_ROWS)).alias("parts"))
    return placed.join(crowd, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id", "tree"), F.col("parts")))


def neighbour_graph(coded: DataFrame, degree: int = DEGREE, trees: int = TREES, turns: int = MOST_TURNS) -> DataFrame:
    """``node`` with the ``ids`` and ``nearness`` of its nearest neighbours found, from ``id`` and ``code``."""
    met = in_blocks(_leaves(coded, trees), ["tree", "leaf", "part"], ["id", "code"], _introduced(degree // 2), _MET)
    graph = keep(in_blocks(met, ["node"], ["ids", "nearness"], _nearest_met(degree), _MET))
    for turn in range(turns):
        links = graph.select(F.col("node").alias("host"), F.explode("ids").alias("id"))
        links = links.union(links.select("id", "host")).distinct()
        chosen = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("host", "id", F.lit(turn))))
        guests = links.withColumn("chosen", chosen).where(F.col("chosen") <= INTRODUCED).join(coded, "id")
        met = in_blocks(guests, ["host"], ["id", "code"], _introduced(degree // 4), _MET)
        before, graph = graph, keep(in_blocks(graph.union(met), ["node"], ["ids", "nearness"], _nearest_met(degree), _MET))
        both = graph.select("node", "ids").join(before.select("node", F.col("ids").alias("old")), "node")
        new, every = both.agg(F.sum(F.size(F.array_except("ids", "old"))), F.sum(F.size("ids"))).first()
        if (new or 0) <= FEW_NEW * (every or 0):
            break
    return graph


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How near the neighbours of a looked-at node are to the query."""
    for batch in batches:
        ids, near, seen = [], [], batch["seen"].to_pylist()
        for query, neighbours, codes in zip(_codes(batch["query"]) if len(batch) else (), batch["ids"], batch["codes"]):
            ids.append(neighbours.values.to_numpy())
            near.append(_codes(codes.values)[:, :-2] @ query[:-2])
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, t), *x])) for x, t in ((ids, np.int64), (near, np.float32))]
        yield pa.RecordBatch.from_arrays([batch["node"], *lists, pa.array(seen, pa.int64())], ["node", "ids", "nearness", "seen"])


def _in_view(table: pa.Table) -> pa.Table:
    """Merges what a query knows: the nearest nodes, and which of them it has looked around."""
    seen = {s for s in table["seen"].to_pylist() if s is not None}
    seen |= {s for old in table["looked"].to_pylist() if old for s in old}
    best = _nearest_met(IN_VIEW)(table)
    return best.append_column("looked", pa.array([sorted(seen)], pa.list_(pa.int64())))


def greedy_search(starts: DataFrame, graph: DataFrame, coded: DataFrame, steps: int = STEPS) -> DataFrame:
    """``node`` (the query) and ``ids``, the nearest nodes that it met on its way.

    ``starts`` has ``node``, ``query`` (its code) and ``start``, the graph node where it begins.
    """
    linked = graph.select("node", F.posexplode("ids").alias("place", "id")).join(coded, "id")
    linked = linked.groupBy(F.col("node").alias("seen")).agg(F.collect_list(F.struct("id", "code")).alias("links"))
    linked = keep(linked.select("seen", F.col("links.id").alias("ids"), F.col("links.code").alias("codes")))
    queries = keep(starts)
    frontier = queries.select("node", F.col("start").alias("seen"))
    view = None
    for _ in range(steps):
        found = frontier.join(queries.select("node", "query"), "node").join(linked, "seen")
        found = found.select("node", "query", "seen", "ids", "codes").mapInArrow(_around, f"{_MET}, seen long").withColumn("looked", F.expr("cast(null as array<long>)"))
        known = found if view is None else found.unionByName(view.withColumn("seen", F.expr("cast(null as long)")))
        view = keep(in_blocks(known, ["node"], ["ids", "nearness", "seen", "looked"], _in_view, f"{_MET}, looked array<long>"))
        fresh = F.slice(F.array_except("ids", "looked"), 1, LOOKED_AROUND)
        frontier = view.select("node", F.explode(fresh).alias("seen"))
    return view.select("node", "ids")


def nearest(vectors: DataFrame, query_ids: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows found for each of the ``query_ids`` (``vec_id``) among all rows of ``vectors``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the original vectors in double precision; ties go to the smaller
    vec_id. Vectors that are null, zero or hold a null or non-finite component
    take no part, neither do rows without a vec_id. All vectors have one length.
    """
    nodes = keep(_nodes(vectors))
    coded = _coded(nodes)
    graph = neighbour_graph(coded)
    asked = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = asked.select(F.col("vec_id").cast("long").alias("query_id"), F.xxhash64("embedding").alias("same")).dropDuplicates(["query_id"])
    asked = keep(asked.join(nodes.select("same", "id"), "same"))
    # Queries with equal vectors walk once.
    starts = asked.select(F.col("id").alias("node")).distinct().join(coded.select(F.col("id").alias("node"), F.col("code").alias("query")), "node")
    found = greedy_search(starts.withColumn("start", F.col("node")), graph, coded)
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest = [r["id"] for r in nodes.select("id", length.alias("length")).orderBy(F.desc("length"), "id").limit(LONGEST).collect()]
    others = F.array(F.col("node"), *map(F.lit, longest)).cast("array<long>")
    pairs = found.select("node", F.explode(F.array_union("ids", others)).alias("id")).distinct()
    vector = nodes.select("id", "embedding", "vec_ids")
    pairs = pairs.join(vector, "id").join(nodes.select(F.col("id").alias("node"), F.col("embedding").alias("query")), "node")
    score = F.aggregate(F.zip_with("embedding", "query", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "id"))
    pairs = pairs.select("node", "id", "vec_ids", score.alias("score")).withColumn("best", best).where(F.col("best") <= k + 1)
    each = asked.join(pairs, asked.id == pairs.node).select("query_id", F.explode("vec_ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, among all rows."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
