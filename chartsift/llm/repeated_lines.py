"""Remove lines that repeat earlier ones: an exact set-similarity join over lines.

The words of every line are put in order of rarity. Two lines of the wanted
Jaccard similarity must then share a word among the first few of each, so only
lines that meet at such a word are compared. Their lengths, the word's places
and a small parity map of each line's words rule out nearly all that meet; the
others are compared word by word. No filter can lose a similar pair. Lines meet
at 32 bits of a word's hash: words that share them only make more lines meet.

How rare a word is comes from a table of fixed size that counts hashed words
over all lines. Words that share a cell only look more common than they are;
the order is the same everywhere, which is all that the join needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.blocks import changes, in_blocks
from chartsift.llm.membership import chosen, listed
from chartsift.llm.near_duplicates import paired_parts, shared_counts
from chartsift.llm.texts import mixed, text_slices, word_hashes
from chartsift.session import keep

SIMILARITY = 0.8
#: Cells of the table that counts words.
CELL_BITS = 18
CELLS = 1 << CELL_BITS
#: Lines compared at once; more that meet at a word are cut into parts of about this size.
BLOCK_ROWS = 1024
#: Blocks of at most so many lines are compared together, pair by pair; larger ones each by a product of matrices.
FEW_LINES = 8

_PLACE = ["doc", "copy", "line"]


def _line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines in the bytes of some texts, each line's text, and its number there, from 0."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([breaks, bounds[:-1]])
    order = np.argsort(starts, kind="stable")
    opens = order >= len(breaks)
    text = np.cumsum(opens) - 1
    return np.append(starts[order], bounds[-1]), text, np.arange(len(order)) - np.flatnonzero(opens)[text]


def _cell(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % CELLS


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for _, _, data, bounds in text_slices(batch["text"]):
            counts += np.bincount(_cell(word_hashes(data, bounds)[0]), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def _word_sets(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each line, rarest first, and each line's bounds in them."""
    words, at = word_hashes(data, bounds)
    line, rank = np.repeat(np.arange(len(at) - 1), np.diff(at)), ranks[_cell(words)]
    # line, rank and some bits of the word make one number, which sorts much faster than three columns
    rest = min(40, 64 - CELL_BITS - len(at).bit_length())
    key = (line << CELL_BITS | rank).astype(np.uint64) << np.uint64(rest) | words & np.uint64((1 << rest) - 1)
    order = np.argsort(key)
    key, sorted_words = key[order], words[order]
    new = np.ones(len(words), bool)
    new[1:] = key[1:] != key[:-1]
    if (sorted_words[1:] != sorted_words[:-1])[~new[1:]].any():
        order = np.lexsort((words, rank, line))
        sorted_words = words[order]
        new[1:] = (sorted_words[1:] != sorted_words[:-1]) | (line[order][1:] != line[order][:-1])
    return sorted_words[new], np.searchsorted(line[order][new], np.arange(len(at)))


def _places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some runs, one run after the other, and each run's bounds in them."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes), ends


def _lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """For each line, ``sizes`` values from ``starts`` on."""
    picked, ends = _places(starts, sizes)
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values[picked]))


def _lines(ranks, similarity: float, whole: bool):
    """Each line with words: its place and all its words, or a digest of them, their number, first few and parity map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_slices(batch["text"]):
                bounds, text, number = _line_bounds(data, bounds)
                words, at = _word_sets(data, bounds, ranks.value)
                filled = np.flatnonzero(np.diff(at))
                starts, sizes = at[filled], np.diff(at)[filled]
                rows = pa.array(first + text[filled])
                place = [batch["doc"].take(rows), batch["copy"].take(rows), pa.array(number[filled], pa.int32())]
                if whole:
                    yield pa.RecordBatch.from_arrays([*place, _lists(words.view(np.int64), starts, sizes)], [*_PLACE, "words"])
                    continue
                few = np.where(sizes >= similarity * (sizes + 1) - 1e-9, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1, 0)
                bit, digests, parity = np.uint64(1) << (words & np.uint64(63)), np.zeros(0, np.uint64), [np.zeros(0, np.uint64)] * 2
                if len(filled):
                    upper = (words & np.uint64(64)) > 0
                    digests = mixed(np.add.reduceat(mixed(words), starts))
                    parity = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts) for half in (upper, ~upper)]
                columns = [pa.array(digests.view(np.int64)), pa.array(sizes, pa.int32()), _lists(words.astype(np.uint32).view(np.int32), starts, few), *(pa.array(p.view(np.int64)) for p in parity)]
                yield pa.RecordBatch.from_arrays([*place, *columns], [*_PLACE, "digest", "n", "few", "odd_a", "odd_b"])

    return run


def _may_match(similarity: float):
    """The lines that another line of their block may be similar to; a pair counts only where it first meets."""

    def run(table: pa.Table) -> pa.Table:
        # In order of length, a line is done with its block at the first one that is too long for it.
        table = table.combine_chunks().take(np.lexsort([table[c].to_numpy() for c in ("n", "block")]))
        line, n, at, part, before = (table[c].to_numpy() for c in ("line_id", "n", "at", "part", "before"))
        a, b = (table[c].to_numpy().view(np.uint64) for c in ("odd_a", "odd_b"))
        starts = changes(table, ["block"])
        ends = np.repeat(np.append(starts[1:], len(n)), np.diff(np.append(starts, len(n))))
        close, i, step = np.zeros(len(n), bool), np.arange(len(n)), 1
        while len(i := i[i + step < ends[i]]):
            i = i[n[i] >= similarity * n[i + step] - 1e-6]
            j = i + step
            both = n[i] + n[j]
            needed = np.ceil(both * (similarity / (1 + similarity)) - 1e-6)
            meets = np.minimum(at[i], at[j]) + np.minimum(n[i] - at[i], n[j] - at[j]) >= needed
            meets &= (before[i] != before[j]) | (at[i] == 0) | (at[j] == 0)
            meets &= ((part[i] < 0) | (part[i] != part[j])) & (line[i] != line[j])
            x, y = i[meets], j[meets]
            apart = np.bitwise_count(a[x] ^ a[y]).astype(np.int64) + np.bitwise_count(b[x] ^ b[y])
            may = apart <= (both - 2 * needed)[meets]
            close[x[may]] = close[y[may]] = True
            step += 1
        # A line is in a block twice if two of its words share their bits.
        return table.select(["line_id", "block"]).filter(pa.array(close)).group_by(["line_id", "block"]).aggregate([])

    return run


def _shared_words(codes: np.ndarray, at: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words line i[k] shares with line j[k], for every k; a line names no word twice."""
    lines = np.concatenate([i, j])
    sizes = np.diff(at)[lines]
    pair, width = np.repeat(np.tile(np.arange(len(i)), 2), sizes), int(codes.max(initial=0)) + 1
    both = np.sort(pair * width + codes[_places(at[lines], sizes)[0]])
    return np.bincount(both[1:][both[1:] == both[:-1]] // width, minlength=len(i))


def _earliest(similarity: float):
    """For each line of a block that has an earlier similar one, the first of these."""

    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.lexsort([table[c].to_numpy() for c in (*reversed(_PLACE), "block")])).combine_chunks()
        lists = table["words"].combine_chunks()
        n = pc.list_value_length(lists).to_numpy().astype(np.int64)
        at, codes = np.concatenate([[0], np.cumsum(n)]), np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        starts = changes(table, ["block"])
        ends = np.append(starts[1:], len(n))[: len(starts)]
        small, first = ends - starts <= FEW_LINES, np.full(len(n), -1)
        end, i, step = np.repeat(np.where(small, ends, starts), ends - starts), np.arange(len(n)), 1
        while len(i := i[i + step < end[i]]):
            near = i[np.minimum(n[i], n[i + step]) >= similarity * np.maximum(n[i], n[i + step]) - 1e-6]
            shared = _shared_words(codes, at, near, near + step)
            near = near[shared >= similarity * (n[near] + n[near + step] - shared) - 1e-6]
            first[near + step] = near
            step += 1
        for start, stop in zip(starts[~small], ends[~small]):
            shared, size = shared_counts([codes[at[k] : at[k + 1]] for k in range(start, stop)]), n[start:stop]
            similar = np.tril(shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6, -1)
            first[start:stop] = np.where(similar.any(1), start + similar.argmax(1), -1)
        later = np.flatnonzero(first >= 0)
        found = table.take(first[later])
        return pa.table([table["line_id"].take(later), *(found[c] for c in _PLACE)], ["line_id", *_PLACE])

    return run


def _place() -> Column:
    return F.struct(*_PLACE)


def _similar_earlier(texts: DataFrame, different: DataFrame, ranks, similarity: float) -> DataFrame:
    """``line_id`` and ``like``, the first earlier line that is similar, for the lines of ``different`` that have one."""
    meeting = different.select("*", F.posexplode("few").alias("at", "word"))
    meeting = meeting.select("line_id", "n", "odd_a", "odd_b", "at", "word", F.coalesce(F.get("few", F.col("at") - 1), F.lit(0)).alias("before"))
    # few words are in so many lines that these must be cut into parts
    crowds = keep(different.select(F.explode("few").alias("word")).groupBy("word").agg(F.count("*").alias("crowd")).where(F.col("crowd") > BLOCK_ROWS))
    parts = F.coalesce(F.ceil(F.col("crowd") / BLOCK_ROWS), F.lit(1)).cast("int")
    meeting = meeting.join(crowds, "word", "left").withColumn("parts", parts)
    meeting = paired_parts(meeting.withColumn("part", F.pmod(F.xxhash64("line_id"), F.col("parts")).cast("int")))
    # one number names a block: the word, or for crowded words also the two parts that meet
    split = F.col("parts") > 1
    meeting = meeting.withColumns({"block": F.when(split, F.xxhash64("word", "low", "high")).otherwise(F.col("word").cast("long")), "part": F.when(F.col("low") != F.col("high"), F.col("part")).otherwise(-1)})
    columns = ["line_id", "n", "at", "part", "before", "odd_a", "odd_b"]
    close = keep(in_blocks(meeting, ["block"], columns, _may_match(similarity), "line_id long, block long", together=True))

    words = texts.mapInArrow(_lines(ranks, similarity, True), "doc long, copy long, line int, words array<long>")
    words = listed(words.withColumn("doc_id", F.xxhash64(*_PLACE)), close.select(F.col("line_id").alias("doc_id")).distinct())
    words = words.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "line_id")
    found = in_blocks(close.join(words, "line_id"), ["block"], ["line_id", *_PLACE, "words"], _earliest(similarity), "line_id long, doc long, copy long, line int", together=True)
    return found.groupBy("line_id").agg(F.min(_place()).alias("like"))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with ``repeats``: the lines of each text that repeat an earlier line.

    Lines end at line feeds. Two lines are similar if their sets of words (runs
    of ASCII letters and digits and of all characters beyond ASCII, in lower
    case) have a Jaccard similarity of at least ``similarity``. Lines are
    ordered by doc_id, null last, then by their place in the text. Every line
    with a similar one before it is a repeat, in the same text too.

    ``repeats`` holds ``line``, its number from 0, and ``like_doc_id`` and
    ``like_line``, the first line similar to it, in the order of the lines.
    Lines without words are never repeats; null texts have none. Rows with the
    same doc_id and text are one document, and get the same repeats.
    """
    names = [c for c in docs.columns if c != "repeats"]
    last = F.lit((1 << 63) - 1)
    doc, copy = F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.xxhash64("text").alias("copy")
    texts = docs.select(doc, copy, F.col("text").cast("string").alias("text"))

    counts = np.zeros(CELLS, np.int64)
    table = texts.select("text").mapInArrow(_word_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    ranks = np.zeros(CELLS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CELLS)
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    schema = "doc long, copy long, line int, digest long, n int, few array<int>, odd_a long, odd_b long"
    lines = keep(texts.mapInArrow(_lines(ranks, similarity, False), schema))
    same = ["digest", "n"]
    different = lines.groupBy(*same).agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"), *(F.first(c).alias(c) for c in ("few", "odd_a", "odd_b")))
    different = keep(different.withColumn("line_id", F.xxhash64("first.doc", "first.copy", "first.line")))

    earlier = _similar_earlier(texts, different, ranks, similarity)
    known = different.select(*same, "line_id", "first", "last").join(earlier, "line_id", "left").where("like is not null or first != last")
    found = lines.select(*same, _place().alias("place")).join(known.select(*same, "first", "like"), same)
    found = found.withColumn("like", F.when(F.col("place") == F.col("first"), F.col("like")).otherwise(F.least("first", "like"))).where("like is not null")
    like_doc = F.when(F.col("like.doc") != last, F.col("like.doc"))
    repeat = F.struct(F.col("place.line").alias("line"), like_doc.alias("like_doc_id"), F.col("like.line").alias("like_line"))
    repeats = found.groupBy(F.col("place.doc").alias("_doc"), F.col("place.copy").alias("_copy")).agg(F.array_sort(F.collect_set(repeat)).alias("repeats"))

    joined = docs.select(*names, doc.alias("_doc"), copy.alias("_copy")).join(repeats, ["_doc", "_copy"], "left")
    return joined.select(*names, F.coalesce("repeats", F.array().cast(repeats.schema["repeats"].dataType)).alias("repeats"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with every line that repeats an earlier one removed from its text; a text may become empty, null stays null."""
    gone = F.transform("repeats", lambda r: r["line"])
    kept = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains(gone, number))
    return chosen(docs, lambda rows: repeated_lines(rows, similarity).withColumn("text", F.array_join(kept, "\n")), F.lit(True))


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repeated lines of every document: ``doc_id``, ``n_lines``, ``n_repeats`` and ``repeats``."""
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", n_lines)
    return repeated_lines(docs).select("doc_id", "n_lines", F.size("repeats").cast("long").alias("n_repeats"), "repeats")
