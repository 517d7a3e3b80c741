"""Near-duplicate documents: an n-gram Jaccard join over a forest of MinHash prefix trees.

Every text gets one label of MinHash values for each tree. Sorted by labels, the
texts of a tree form a trie: those below one of its nodes share a prefix. Texts
first meet at the longest prefixes, where hardly any but close copies do. Those
whose whole signatures agree well enough form groups. Then the prefix is
shortened, but only at nodes that still hold texts of several groups, until it is
so short that a pair at the wanted similarity shares one in some tree with the
target probability. Inside each group, every pair's exact Jaccard similarity
decides.

Groups may be large. They are compared in blocks of bounded size, spread over
tasks, and a block returns one row for each text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.blocks import in_blocks
from chartsift.llm.groups import components
from chartsift.llm.membership import listed, unlisted
from chartsift.llm.texts import range_hashes, shingle_hashes, text_slices, word_hashes
from chartsift.session import keep

WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
TARGET_RECALL = 0.995
#: Texts compared at once; larger groups are cut into blocks of about this size.
BLOCK_ROWS = 512
#: Signatures of texts at the wanted similarity agree at least this much less than it, with all but certainty.
SIGNATURE_SLACK = 0.25


def shortest_prefix(similarity: float, target_recall: float, trees: int, depth: int) -> int:
    """Where shortening may stop: pairs at ``similarity`` then meet in some tree with the target probability."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= target_recall:
            return length
    return 1


def _signatures(n_values: int, width: int):
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 1 << 63, n_values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch["text"]):
                words, at = word_hashes(data, bounds)
                copies = range_hashes(words, at[:-1], at[1:])
                shingles, s_at = shingle_hashes(words, at, width)
                values = np.zeros((end - first, n_values), np.uint32)
                if filled := np.flatnonzero(np.diff(s_at)).tolist():
                    starts = s_at[filled]
                    for k, factor in enumerate(factors):
                        values[filled, k] = np.minimum.reduceat(shingles * factor, starts) >> np.uint64(32)
                flat = pa.array(values.reshape(-1).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(copies.view(np.int64)),
                        pa.array(np.diff(at)),
                        pa.ListArray.from_arrays(np.arange(end - first + 1, dtype=np.int32) * n_values, flat),
                    ],
                    ["doc_id", "copies", "n_words", "signature"],
                )

    return run


def _stars(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its connected component."""
    label = np.arange(len(similar))
    while True:
        least = np.where(similar, label[None, :], len(label)).min(1, initial=len(label))
        new = np.minimum(label, least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _agreeing(values: np.ndarray, least: float) -> np.ndarray:
    """Which of some signatures agree in at least this share of their values."""
    if len(values) < 64:
        agree = (values[:, None] == values[None]).sum(2)
    else:
        agree = np.zeros((len(values), len(values)), np.uint16)
        for column in values.T:
            agree += column[:, None] == column[None, :]
    return agree >= least * values.shape[1]


def trie_groups(labels: np.ndarray, signatures: np.ndarray, shortest: int, least: float) -> np.ndarray:
    """For each row, the first row of its group, in a trie of sorted ``labels``.

    Rows that share a whole label are compared first. The prefix then shrinks to
    ``shortest`` values, and only nodes with several groups are looked at again.
    """
    group = np.arange(len(labels))
    shared = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(1)
    for length in range(labels.shape[1], shortest - 1, -1):
        starts = np.flatnonzero(np.append(True, shared < length))
        ends = np.append(starts[1:], len(labels))
        apart = np.minimum.reduceat(group, starts) < np.maximum.reduceat(group, starts)
        for i, j in zip(starts[apart], ends[apart]):
            # mostly the groups' first rows agree; if not, all rows are compared
            heads, own = np.unique(group[i:j], return_inverse=True)
            group[i:j] = heads[_stars(_agreeing(signatures[heads], least))][own]
            if len(heads) < j - i and (group[i:j] != i).any():
                similar = _agreeing(signatures[i:j], least) | (group[i:j, None] == group[None, i:j])
                group[i:j] = i + _stars(similar)
    return group


def _met(depth: int, shortest: int, least: float):
    """Links texts below one node of a tree, each to the first of its group there."""

    def run(table: pa.Table) -> pa.Table:
        values = table["signature"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        first = table["tree"][0].as_py() * depth
        labels = values[:, first : first + depth]
        order = np.lexsort(labels.T[::-1])
        ids, group = table["text_id"].to_numpy()[order], trie_groups(labels[order], values[order], shortest, least)
        return pa.table({"a": ids, "b": ids[group]}).filter(pa.array(group != np.arange(len(ids))))

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch["text"]):
                shingles, at = shingle_hashes(*word_hashes(data, bounds), width)
                sets = [np.unique(shingles[i:j]).view(np.int64) for i, j in zip(at[:-1], at[1:])]
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first, end - first) for c in ("text_id", "candidates", "part", "parts")), pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(sets))],
                    ["text_id", "candidates", "part", "parts", "shingles"],
                )

    return run


def shared_counts(sets: list[np.ndarray], chunk: int = 4096) -> np.ndarray:
    """How many elements each pair of sets shares, by products of 0/1 matrices over some elements at a time."""
    lengths = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = count[place] > 1
    place, row = (np.cumsum(count > 1) - 1)[place[shared]], row[shared]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, chunk):
        i, j = np.searchsorted(place, [start, start + chunk])
        has = np.zeros((len(sets), chunk), np.float32)
        has[row[i:j], place[i:j] - start] = 1
        out += has @ has.T
    return out


def _verified(similarity: float):
    """Exact similarities within a block, or between the two parts of a block of two."""

    def run(table: pa.Table) -> pa.Table:
        sets = [x.values.to_numpy() for x in table["shingles"]]
        distinct = sorted({(i, s.tobytes()): k for k, (i, s) in enumerate(zip(table["text_id"].to_pylist(), sets))}.values())
        table, sets = table.take(distinct), [sets[k] for k in distinct]
        ids, part = table["text_id"].to_numpy(), table["part"].to_numpy()
        shared, lengths = shared_counts(sets), np.array([len(s) for s in sets], np.float64)
        similar = shared >= similarity * (lengths[:, None] + lengths[None, :] - shared) - 1e-6
        similar &= ids[:, None] != ids[None, :]
        if table["low"][0] != table["high"][0]:
            similar &= part[:, None] != part[None, :]
        return pa.table({"text_id": ids, "first": ids[_stars(similar)], "n_links": similar.sum(1, dtype=np.int64)})

    return run


def paired_parts(rows: DataFrame) -> DataFrame:
    """Copies each row to the blocks that pair its part with every part of its group, itself included."""
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return rows.select("*", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")


def near_duplicates(
    docs: DataFrame,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    trees: int = TREES,
    depth: int = DEPTH,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with its group of near duplicates.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, in lower case. Texts with the same words are copies. Two
    other texts are linked if the sets of their runs of ``words`` words have a
    Jaccard similarity of at least ``similarity``; a shorter text has one run.

    Returns ``doc_id``; ``class_id``, the smallest doc_id that copies and links
    lead to; ``copy_of``, the smallest doc_id among the row's copies;
    ``n_links``, the number of different texts linked to the row's text;
    ``n_words``. Null and wordless texts are copies of each other. A row without
    doc_id has null ids and joins no group. Other columns are ignored.
    """
    shortest = shortest_prefix(similarity, target_recall, trees, depth)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = keep(docs.mapInArrow(_signatures(trees * depth, words), "doc_id long, copies long, n_words long, signature array<int>"))
    texts = keep(
        signed.where("doc_id is not null")
        .groupBy("copies", "n_words")
        .agg(F.min("doc_id").alias("text_id"), F.min_by("signature", "doc_id").alias("signature"))
    )

    # the tries are dealt out by their nodes at the shortest prefix; who meets nobody there meets nobody below
    node = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.xxhash64(F.slice("signature", t * depth + 1, shortest)))).alias("tree", "node")
    placed = texts.where("n_words > 0").select("text_id", node)
    crowd = placed.groupBy("tree", "node").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = placed.join(crowd, ["tree", "node"]).withColumn("parts", F.ceil(F.col("crowd") / BLOCK_ROWS).cast("int"))
    met = met.withColumn("part", F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int"))
    met = paired_parts(met.join(texts.select("text_id", "signature"), "text_id"))
    links = in_blocks(met, ["tree", "node", "low", "high"], ["text_id", "signature"], _met(depth, shortest, similarity - SIGNATURE_SLACK), "a long, b long")
    candidates = keep(components(links))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    placed = candidates.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("candidates"), "parts", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    )
    sets = (
        listed(docs, placed)
        .select(F.col("doc_id").alias("text_id"), "candidates", "part", "parts", "text")
        .mapInArrow(_shingle_sets(words), "text_id long, candidates long, part int, parts int, shingles array<long>")
    )
    sets = paired_parts(sets)
    verified = keep(in_blocks(sets, ["candidates", "low", "high"], ["text_id", "part", "shingles"], _verified(similarity), "text_id long, first long, n_links long"))
    counted = verified.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    grouped = components(verified.where("text_id != first").select(F.col("text_id").alias("a"), F.col("first").alias("b")))

    found = texts.select("copies", "n_words", "text_id").join(counted, "text_id", "left").join(grouped, F.col("text_id") == F.col("node"), "left")
    found = found.select("copies", "n_words", F.col("text_id").alias("copy_of"), F.coalesce("component", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return signed.select("doc_id", "copies", "n_words").join(found, ["copies", "n_words"], "left").select(
        "doc_id",
        F.when(known, F.col("class_id")).alias("class_id"),
        F.when(known, F.col("copy_of")).alias("copy_of"),
        F.when(known, F.col("n_links")).otherwise(0).alias("n_links"),
        "n_words",
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the row whose doc_id is smallest, whole.

    Rows without a doc_id stay. If several rows share the doc_id that stays, one of them does.
    """
    docs = docs.select("*")
    extra = keep(near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct())
    repeated = keep(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = unlisted(docs, extra)
    return unlisted(kept, repeated).unionByName(listed(kept, repeated).select(docs.columns).dropDuplicates(["doc_id"])).select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
