"""Periodic runs against every period of every text, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from chartsift.llm.periodic_runs import collapsed, periodic_runs, tiles


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, repeated stretches, one word alone, and a sequence that never repeats three times."""
    draw = random.Random(4)
    made: list[str | None] = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "ab " * 700, "é\n" * 30 + "e\x0b" * 30]
    for n in (20, 90, 400):
        made.append(" ".join(draw.choice("ab") for _ in range(n)))
        part = [f"w{draw.randrange(50)}" for _ in range(n)]
        made.append("  ".join(part * 3 + part[: n // 2] + ["end"] + part))
    made.append(" ".join("xy"[k.bit_count() % 2] for k in range(4096)))
    return made


@pytest.mark.parametrize("tile_words", [64, 16384])
def test_runs_equal_all_periods(spark, texts, tile_words):
    rows = [(k if k else None, t, k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, period int")
    found = periodic_runs(docs, tile_words=tile_words).withColumn("short", collapsed("text", "runs")).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = (row["text"] or "").encode().split()
        want = all_runs(words, 12)
        assert [tuple(r) for r in row["runs"]] == want, row["doc_id"]
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row["short"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert texts[row["period"]] == row["text"]


def test_tiles_hold_every_run():
    for size in (1, 64, 65, 500, 1500):
        cut = list(tiles(size, 64))
        for period in range(1, size // 2 + 1):
            fitting = [(a, b) for a, b, low, high in cut if low <= period < high]
            for start in range(0, size - 2 * period + 1, max(1, period // 2)):
                assert any(a <= start and start + 2 * period <= b for a, b in fitting)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
