"""A quality classifier: labelled neighbours in a latent-semantic space vote on every document.

The terms of a document are the shapes of its character triples (small letter,
capital, digit, space, each common mark, ...) and how often its words recur
shortly after each other. A truncated singular value decomposition of the
labelled sample's weighted term counts gives every document a short vector.
The labelled vectors, a bounded number, go to every task, which computes the
cosine of each of its documents with each of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.membership import chosen
from chartsift.llm.texts import fold, text_slices, word_hashes

#: Most labelled documents that vote.
MAX_LABELLED = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Documents that score at least this much are kept.
KEEP_FROM = 0.3
#: Texts whose counts of all terms, and whose cosines with all voters, are held at once.
_COUNTED, _COMPARED = 128, 512

_SHAPES = " \n.,|!*-'\"()/:;#$%&="
_N_SHAPES = len(_SHAPES) + 6
_GAPS = (1, 2, 3, 8)
_N_TERMS = _N_SHAPES**3 + len(_GAPS)


def _shape_table() -> np.ndarray:
    """Small letter 0, capital 1, digit 2, start and continuation of longer characters 3 and 4, other bytes 5, then single marks."""
    table = np.full(256, 5, np.int64)
    for byte in range(256):
        char = chr(byte)
        if byte >= 192:
            table[byte] = 3
        elif byte >= 128:
            table[byte] = 4
        elif char.islower():
            table[byte] = 0
        elif char.isupper():
            table[byte] = 1
        elif char.isdigit():
            table[byte] = 2
        elif char in _SHAPES:
            table[byte] = 6 + _SHAPES.index(char)
    return table


_TABLE = _shape_table()


def term_shares(data: np.ndarray, bounds: np.ndarray, terms: np.ndarray | None = None) -> np.ndarray:
    """For each text, the square root of each term's share of its triples or words; only ``terms``, if given."""
    n = len(bounds) - 1
    shapes = _TABLE[data]
    place = np.full(_N_TERMS, -1) if terms is not None else np.arange(_N_TERMS)
    if terms is not None:
        place[terms] = np.arange(len(terms))
    width = _N_TERMS if terms is None else len(terms)
    triples = (shapes[:-2] * _N_SHAPES + shapes[1:-1]) * _N_SHAPES + shapes[2:]
    row = np.repeat(np.arange(n), np.diff(bounds))
    found = place[triples]
    use = (found >= 0) & (row[:-2] == row[2:]) if len(data) > 2 else np.zeros(0, bool)
    counts = np.bincount(row[: len(triples)][use] * width + found[use], minlength=n * width).reshape(n, width).astype(np.float32)
    counts /= np.maximum(np.diff(bounds) - 2, 1)[:, None]
    words, at = word_hashes(data, bounds)
    row = np.repeat(np.arange(n), np.diff(at))
    for k, gap in enumerate(_GAPS):
        if (column := place[_N_SHAPES**3 + k]) >= 0:
            same = (words[gap:] == words[:-gap]) & (row[gap:] == row[:-gap])
            counts[:, column] = np.bincount(row[gap:][same], minlength=n) / np.maximum(np.diff(at), 1)
    return np.sqrt(counts)


class LatentVectors:
    """Projects texts to unit vectors of a latent-semantic space."""

    def __init__(self, shares: np.ndarray, terms: np.ndarray, dimensions: int):
        self.terms = terms
        self.weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(0))).astype(np.float32) + 1
        weighted = shares * self.weights
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.basis = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions]).astype(np.float32)

    def of(self, shares: np.ndarray) -> np.ndarray:
        vectors = (shares * self.weights) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, the first in a hashed order of their ids."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    known = known.where(usable).groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's non-zero terms, which are few."""
    for batch in batches:
        for first, end, data, bounds in text_slices(batch["text"], rows=_COUNTED):
            shares = term_shares(data, bounds)
            row, term = np.nonzero(shares)
            at = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
            values = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (term.astype(np.int32), shares[row, term])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), batch["label"].slice(first, end - first), *values], ["doc_id", "label", "terms", "shares"])


def _voters(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int, max_terms: int = 1500) -> tuple[LatentVectors, np.ndarray, np.ndarray] | None:
    sample = labelled_texts(docs, labels, label, usable, limit).mapInArrow(_sample_terms, "doc_id long, label double, terms array<int>, shares array<float>").toArrow().sort_by("doc_id")
    if not len(sample):
        return None
    row = np.repeat(np.arange(len(sample)), [len(x) for x in sample["terms"]])
    term = sample["terms"].combine_chunks().flatten().to_numpy()
    seen = np.bincount(term, minlength=_N_TERMS)
    terms = np.sort(np.argsort(-seen, kind="stable")[: min(max_terms, (seen > 0).sum())])
    place = np.full(_N_TERMS, -1)
    place[terms] = np.arange(len(terms))
    shares, use = np.zeros((len(sample), len(terms)), np.float32), place[term] >= 0
    shares[row[use], place[term[use]]] = sample["shares"].combine_chunks().flatten().to_numpy()[use]
    space = LatentVectors(shares, terms, DIMENSIONS)
    return space, space.of(shares), sample["label"].to_numpy()


def _votes(space: LatentVectors, vectors: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """For each row of term shares, its neighbours' mean label weighted by cosine similarity."""
    k = min(NEIGHBOURS, len(vectors))
    cosines = space.of(shares) @ vectors.T
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(np.float64)
    return np.clip((weights * labels[near]).sum(1) / weights.sum(1), 0, 1)


def scored(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with ``score``, from 0 to 1: how likely its label is 1.

    ``labels`` has ``doc_id`` and the label; ``usable`` is a condition on
    doc_id that voters meet. Of labels that repeat a doc_id the largest counts;
    null and other values are no labels. Null texts score as empty ones, whose
    neighbours are all voters alike. Without any voter every score is 0.5.
    """
    names = [c for c in docs.columns if c != "score"]
    docs = docs.select(names)
    fitted = _voters(docs, labels, label, F.lit(True) if usable is None else usable, max_labelled)
    if fitted is None:
        return docs.withColumn("score", F.lit(0.5))
    sent = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, vectors, marks = sent.value
        for batch in batches:
            scores = [_votes(space, vectors, marks, term_shares(data, bounds, space.terms)) for _, _, data, bounds in text_slices(batch["text"], rows=_COMPARED)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*names, "score"])

    schema = docs.withColumn("score", F.lit(0.0).cast("double")).schema
    return docs.mapInArrow(run, schema)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score as good, whole."""
    return chosen(docs, lambda rows: scored(rows, labels), F.col("score") >= KEEP_FROM)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 0
    found = scored(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), usable=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
