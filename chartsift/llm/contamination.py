"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of 13 words of a benchmark item is a pattern. The search looks at the
last two words of a window of the text. A shift table says how far the window
may move before these two could end up in place in any pattern, mostly its
whole length. Where they end a pattern, the patterns with that ending are
compared with the window word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.membership import chosen
from chartsift.llm.texts import WORD_BYTES
from chartsift.session import keep

WINDOW = 13
#: A document is contaminated if at least one word in so many lies in a benchmark passage.
ONE_WORD_IN = 20
#: Benchmark text searched for at once. A larger benchmark takes several passes.
PASS_BYTES = 8 << 20

_FOLDED = bytes(byte or 32 for byte in WORD_BYTES.tolist())


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLDED).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.farthest), self.length - end)
        self.ending[pattern[-self.block :]].setdefault(pattern, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence, in order, and the items it belongs to."""
        end, n, block, farthest, shift = self.length, len(words), self.block, self.farthest, self.shift
        while end <= n:
            last = tuple(words[end - block : end])
            if move := shift.get(last, farthest):
                end += move
                continue
            if items := self.ending[last].get(tuple(words[end - self.length : end])):
                yield end - self.length, items
            end += 1


def searches(items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> list[PatternSearch]:
    """Tables for all windows of the items; an item of fewer words, but not none, is one window."""
    by_length: dict[int, PatternSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, PatternSearch(length)).add(tuple(words[start : start + length]), item)
    return [*by_length.values()]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, some megabytes at a time."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null").toLocalIterator():
        if held and size + len(row[1]) > pass_bytes:
            yield held
            held, size = [], 0
        held.append((row[0], row[1]))
        size += len(row[1])
    yield held


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` (``text``, ...) with the benchmark passages found in each whole text.

    Adds ``n_words``; ``hits``, the merged stretches of words (``start``,
    ``end``, exclusive) inside any occurrence of a window of ``benchmark``
    (``item_id``, ``text``); and ``items``, the ids of the items these belong
    to, as sorted strings. Null texts have no words, and benchmark rows with a
    null take no part. Rows that share an item_id are one item.
    """
    names = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    found = docs.select(*names, F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start: int, end: int>>) as hits"), F.expr("cast(array() as array<string>) as items"))
    before = None
    for items in _passes(benchmark, pass_bytes):
        if before is not None:
            found = keep(before)
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            tables = searches(sent.value, window)
            for batch in batches:
                counts, hits, items = [], [], []
                for text, old_hits, old_items in zip(batch["text"], batch["hits"].to_pylist(), batch["items"].to_pylist()):
                    words = words_of(text.as_py())
                    spans, ids = [(h["start"], h["end"]) for h in old_hits], set(old_items)
                    for table in tables:
                        for start, found_items in table.occurrences(words):
                            spans.append((start, start + table.length))
                            ids |= found_items
                    counts.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in _merged(spans)])
                    items.append(sorted(ids))
                kept = [batch[c] for c in names]
                new = [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*kept, *new], [*names, "n_words", "hits", "items"])

        before = found.mapInArrow(run, found.schema)
    return before


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a passage), ``items`` and ``contaminated``."""
    found = passages(docs, benchmark, **options)
    found = found.withColumn("n_hit", F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"]))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words")))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, whole."""
    return chosen(docs, lambda rows: contamination(rows, benchmark), "not contaminated")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    ids = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), "contaminated")
