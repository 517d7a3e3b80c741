"""Find periodic runs: stretches of a text that repeat the same words over and over.

A run with period ``p`` agrees with itself ``p`` words on. Periods are looked at
by octaves, from ``P`` to ``2 P``. Every run of an octave holds a word whose
number is a multiple of ``P`` and which already agrees with the one a period on,
so only these boundaries are tried, against all periods of the octave at once.
From there, the values of the Z-function (how far the text at the boundary
agrees with the text a period on) forwards and backwards give the run.

Long texts are cut into overlapping tiles, short ones for short periods and
longer ones for each octave above, which other tasks solve by themselves. What
they find of one run is put together by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartsift.llm.membership import listed, unlisted
from chartsift.llm.texts import BYTE_VALUES, range_hashes, text_slices, word_ranges
from chartsift.session import keep

#: Words of the shortest run.
LEAST_WORDS = 12
#: Words of the shortest tile.
TILE_WORDS = 16384
#: Boundaries times periods compared at once.
_COMPARED = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Remainders by this prime are added and multiplied without overflow.
_PRIME = (1 << 31) - 1
_BASES = (1103515245, 69069069)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo the prime."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, _PRIME)) % np.uint64(_PRIME)
        done += step
    return out


class Agreement:
    """How far the words of some texts agree with those ``period`` words on."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        prime = np.uint64(_PRIME)
        for base, shift in zip(_BASES, (0, 32)):
            powers = _powers(base, len(words) + 1)
            values = (words >> np.uint64(shift)) % prime * powers[:-1] % prime
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]))
            self.powers.append(powers)

    def _same(self, start: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
        same, prime = np.ones(len(start), bool), np.uint64(_PRIME)
        for sums, powers in zip(self.sums, self.powers):
            here, there = ((sums[at + length] - sums[at]) % prime for at in (start, start + period))
            same &= here * powers[period] % prime == there
        return same

    def length(self, start: np.ndarray, period: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """Words from ``start`` on, or before it, that agree, up to ``room``."""
        found = np.zeros(len(start), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= room)
            at = start[fits] - found[fits] - step if back else start[fits] + found[fits]
            found[fits[self._same(at, period[fits], step)]] += step
        return found


def stretches(words: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Where texts agree with themselves for long enough to be a run, for periods from ``low`` to below ``high``.

    Returns the number of the text, the period, and the first and (exclusive)
    last word, counted from the text's start, that equals the one a period on.
    """
    found = [np.zeros((4, 0), np.int64)]
    sizes = np.diff(bounds)
    agreement = None
    padded = np.concatenate([words, np.zeros(int(sizes.max(initial=0)) + 1, np.uint64)])
    octave = 1
    while True:
        wanted = np.flatnonzero((sizes >= max(2 * octave, least)) & (low < 2 * octave))
        if not len(wanted):
            break
        wanted = wanted[high[wanted] > octave]
        tried = (sizes[wanted] - 1) // octave
        text = np.repeat(wanted, tried)
        start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(tried) - tried, tried)) * octave
        periods = np.arange(octave, 2 * octave)
        rows = max(1, _COMPARED // octave)
        for i in range(0, len(start), rows):
            at, period = np.nonzero(padded[start[i : i + rows, None] + periods] == padded[start[i : i + rows, None]])
            at, period = at + i, period + octave
            inside = start[at] + period < bounds[text[at] + 1]
            inside &= (period >= low[text[at]]) & (period < high[text[at]])
            at, period = at[inside], period[inside]
            # a word beside it must agree too, but in the shortest runs of one word; chance matches rarely get further
            here = start[at]
            near = (period == 1) & (least < 3) | (padded[here + 1] == padded[here + period + 1]) | (padded[here - 1] == padded[here + period - 1])
            at, period, here = text[at[near]], period[near], here[near]
            if not len(at):
                continue
            agreement = agreement or Agreement(words)
            last = here + agreement.length(here, period, bounds[at + 1] - here - period, False) - bounds[at]
            first = here - agreement.length(here, period, here - bounds[at], True) - bounds[at]
            runs = last - first >= np.maximum(period, least - period)
            found.append(np.unique(np.stack([at, period, first, last])[:, runs], axis=1))
        octave *= 2
    return tuple(np.concatenate(found, axis=1))


def tiles(size: int, shortest: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """(first word, last word, least period, greatest period) of the tiles of a text, both ends exclusive at the top.

    Tiles overlap by half, which is more than twice their longest period, so
    that what two of them find of one run touches.
    """
    low, length = 1, shortest
    while True:
        if length >= size:
            yield 0, size, low, size
            return
        high = length // 8
        for first in range(0, size - length // 2, length // 2):
            yield first, min(first + length, size), low, high
        low, length = high, 2 * length


def _solve(shortest: int, least: int):
    """Stretches of texts or tiles, and the tiles of texts that are too long for one."""
    names = ["doc", "period", "first", "last", "tile"]
    tile_type = pa.struct([("at", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, low, high = (batch[c].to_numpy() for c in ("at", "low", "high"))
            for row, end, data, bounds in text_slices(batch["text"]):
                begins, ends = word_ranges(~_SPACE[data], bounds)
                words, bounds = range_hashes(BYTE_VALUES[data], begins, ends), np.searchsorted(begins, bounds)
                whole = high[row:end] == 0
                long = np.flatnonzero(whole & (np.diff(bounds) > shortest))
                highest = np.where(whole, np.diff(bounds), high[row:end])
                highest[long] = 0
                text, *found = stretches(words, bounds, low[row:end], highest, least)
                first, last = (pa.array(value + at[row + text]) for value in found[1:])
                yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(row + text)), pa.array(found[0]), first, last, pa.nulls(len(text), tile_type)], names)
                for i in long:
                    for start, stop, least_period, most in tiles(int(bounds[i + 1] - bounds[i]), shortest):
                        piece = data[begins[bounds[i] + start] : ends[bounds[i] + stop - 1]].tobytes().decode()
                        tile = pa.array([{"at": start, "low": least_period, "high": most, "text": piece}], tile_type)
                        yield pa.RecordBatch.from_arrays([batch["doc"].slice(row + i, 1), *[pa.nulls(1, pa.int64())] * 3, tile], names)

    return run


def _runs(texts: DataFrame, shortest: int, least: int) -> DataFrame:
    """``doc`` and ``runs`` for each of ``texts`` (``doc``, ``text``) that has any."""
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, period long, first long, last long, tile struct<at: long, low: long, high: long, text: string>"
    solve = _solve(shortest, least)
    columns = [F.lit(n).cast("long").alias(c) for c, n in (("at", 0), ("low", 1), ("high", 0))]
    found = keep(texts.select("doc", "text", *columns).mapInArrow(solve, schema))
    cut = found.where("tile is not null").select("doc", "tile.*").repartition("doc", "at", "low")
    pieces = found.where("tile is null").drop("tile").union(cut.mapInArrow(solve, schema).drop("tile"))

    run = Window.partitionBy("doc", "period").orderBy("first", "last")
    before = F.max("last").over(run.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("part", F.sum("new").over(run.rowsBetween(Window.unboundedPreceding, 0)))
    whole = pieces.groupBy("doc", "period", "part").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    # a run agrees with itself at multiples of its period too
    whole = whole.groupBy("doc", "start", (F.col("last") + F.col("period") - F.col("start")).alias("length")).agg(F.min("period").alias("period"))
    return whole.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, tile_words: int = TILE_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with ``runs``: ``start``, ``length`` and ``period`` of each run, in this order.

    Words are what stands between spaces, tabs and line ends, and are numbered
    from 0. A run is a stretch of at least ``least`` words, and of two periods
    or more, in which words ``period`` apart are equal; it is as long, and its
    period as short, as can be. Null and empty texts have no runs. Rows with
    the same doc_id and text are one text. A column called ``runs`` is replaced.
    """
    names = [c for c in docs.columns if c != "runs"]
    key = F.struct("doc_id", F.xxhash64("text").alias("copy"))
    found = keep(_runs(docs.select(key.alias("doc"), F.col("text").cast("string").alias("text")), tile_words, least).withColumnRenamed("doc", "doc_id"))
    rows = docs.select(F.struct(*names).alias("row"), key.alias("doc_id"))
    none = F.array().cast(found.schema["runs"].dataType)
    every = listed(rows, found).select("row", "runs").union(unlisted(rows, found.select("doc_id")).select("row", none))
    return every.select("row.*", "runs")


@F.arrow_udf(StringType())
def collapsed(text: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text with the first period of every run alone, its words joined by single spaces; null texts become empty."""
    out = []
    for words, found in zip(text, runs):
        words = (words.as_py() or "").encode().split()
        if found.as_py():
            kept = np.ones(len(words), bool)
            for r in found.as_py():
                kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())
