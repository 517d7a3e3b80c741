"""Toxicity by weak supervision.

Many simple voters look at a document: one for each entry of a lexicon of word
beginnings, which is mined from labelled documents, and some patterns of
writing. None is trusted by itself. A generative label model estimates from
their votes alone how often each fires on toxic and on clean documents, and
how far voters repeat each other, and so gives every document of the sample a
probability of being toxic. A linear classifier learns these, and scores all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.quality import labelled_texts
from chartsift.llm.texts import WORD_BYTES, fold
from chartsift.session import keep

#: Most labelled documents that the voters and the classifier learn from.
MAX_LABELLED = 20_000
MAX_TERMS = 400
#: Bytes of the beginnings looked at; longer ones stand for whole words.
BEGINNINGS = (4, 6, 9, 12)
#: A lexicon entry occurs in so many toxic documents and in such a share of them at least, and mostly in toxic ones.
LEAST_TOXIC = 4
LEAST_SHARE = 0.01
LEAST_PRECISION = 0.9

_LETTERS = bytes(b if b and not 48 <= b <= 57 else 32 for b in WORD_BYTES.tolist())
_PATTERNS = (
    re.compile(r"(?i)\b(you|your|du|tu|usted|vous)\b[^.!?\n]{0,40}!"),
    re.compile(r"[A-Z]{4,}[^a-z\n]{0,4}[A-Z]{4,}[^a-z\n]{0,4}[A-Z]{4,}"),
    re.compile(r"!{2,}|\?!|!\?"),
)


def beginnings(text: str | None) -> set[bytes]:
    """How the text's words begin, in lower case; a short word stands for itself."""
    words = set((text or "").encode().translate(_LETTERS).split())
    return {w[:n] for n, shorter in zip(BEGINNINGS, (-1, *BEGINNINGS)) for w in words if len(w) > shorter}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0.0: Counter(), 1.0: Counter()}
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts[label].update(beginnings(text.as_py()))
        terms = [*(counts[0.0].keys() | counts[1.0].keys())]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0.0, 1.0))], ["term", "clean", "toxic"])


def mined_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[bytes]:
    """Word beginnings that occur almost only in texts labelled 1, the commonest first."""
    counts = sample.mapInArrow(_counted, "term binary, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sure = F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.5) >= LEAST_PRECISION
    least = max(LEAST_TOXIC, LEAST_SHARE * sample.where("label = 1").count())
    best = counts.where(sure & (F.col("toxic") >= least)).orderBy(F.desc("toxic"), "term").limit(max_terms)
    return [bytes(r["term"]) for r in best.collect()]


def votes(text: str | None, place: dict[bytes, int]) -> list[int]:
    """The voters that fire: lexicon entries by ``place``, then patterns, then, if no entry does, the one for clean texts."""
    text = text or ""
    fired = sorted(place[t] for t in place.keys() & beginnings(text))
    quiet = [] if fired else [len(place) + len(_PATTERNS)]
    return fired + [len(place) + k for k, p in enumerate(_PATTERNS) if p.search(text)] + quiet


def posterior(fired: np.ndarray, n_terms: int, turns: int = 50) -> np.ndarray:
    """Each row's probability of being toxic, from a 0/1 matrix of votes alone.

    Expectation maximisation over how often each voter fires on either kind of
    document. It starts from any lexicon vote. A voter that doesn't fire
    abstains. A voter's evidence is divided by how many voters fire with it that
    say the same, measured by their correlations within kinds.
    """
    toxic = np.where(fired[:, :n_terms].any(1), 0.9, 0.02)
    for _ in range(turns):
        rates = [(w @ fired + 0.1) / (w.sum() + 1) for w in (toxic, 1 - toxic)]
        rates = np.clip(rates, 1e-4, 1 - 1e-4)
        rest = fired - toxic[:, None] * rates[0] - (1 - toxic)[:, None] * rates[1]
        spread = np.maximum(np.sqrt((rest**2).mean(0)), 1e-6)
        related = (rest.T @ rest) / len(fired) / spread[:, None] / spread[None, :]
        alike = np.maximum(1, fired @ np.where(related > 0.3, related, 0))
        logits = (fired / alike) @ np.log(rates[0] / rates[1])
        prior = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        new = 1 / (1 + np.exp(-np.clip(logits + np.log(prior / (1 - prior)), -30, 30)))
        done, toxic = np.abs(new - toxic).max() < 1e-4, new
        if done:
            break
    return toxic


def linear_classifier(features: np.ndarray, target: np.ndarray, ridge: float = 0.3, turns: int = 25) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on probabilities, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def scored(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` (``text``, ...) with ``score``, from 0 to 1: how likely the text is toxic.

    ``labels`` has ``doc_id`` and the label; ``usable`` is a condition on the
    doc_ids to learn from. Null texts score as empty ones. If no voter can be
    learned, every score is the share of toxic labels, or 0 without labels.
    """
    names = [c for c in docs.columns if c != "score"]
    docs = docs.select(names)
    sample = keep(labelled_texts(docs, labels, label, F.lit(True) if usable is None else usable, max_labelled))
    place = {t: k for k, t in enumerate(mined_lexicon(sample))}
    n = len(place) + len(_PATTERNS) + 1

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array([votes(t.as_py(), place) for t in batch["text"]], pa.list_(pa.int32()))], ["doc_id", "label", "votes"])

    voted = sample.mapInArrow(vote, "doc_id long, label double, votes array<int>").toArrow().sort_by("doc_id")
    fired = np.zeros((len(voted), n), np.float32)
    for row, found in enumerate(voted["votes"].to_pylist()):
        fired[row, found] = 1
    if place:
        weights = linear_classifier(fired, posterior(fired, len(place)))
    else:
        share = np.clip(np.mean(voted["label"].to_numpy()) if len(voted) else 0, 1e-9, 1 - 1e-9)
        weights = np.append(np.zeros(n), np.log(share / (1 - share)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([weights[-1] + weights[votes(t.as_py(), place)].sum() for t in batch["text"]], np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], [*names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0).cast("double")).schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 0
    found = scored(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), usable=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
