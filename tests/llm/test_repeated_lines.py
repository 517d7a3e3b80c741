"""Repeated lines against a comparison of all pairs, on small made-up texts with odd ones among them."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from chartsift.llm import repeated_lines
from chartsift.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, line int, repeats string, like string"


def brute_force(rows, similarity=0.8):
    """(doc_id, text, line): the first similar line before it, for every line that has one."""
    lines = []
    for doc_id, text in sorted({(d, t) for d, t in rows if t is not None}, key=lambda r: (r[0] is None, r[0] or 0)):
        for number, line in enumerate(text.split("\n")):
            if words := frozenset(re.findall(r"[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))):
                lines.append((doc_id, text, number, words))
    found = {}
    for i, (doc_id, text, number, words) in enumerate(lines):
        for d, _, n, other in lines[:i]:
            if len(words & other) >= similarity * len(words | other) - 1e-9:
                found[doc_id, text, number] = (d, n)
                break
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts whose lines are drawn from a few, with words left out, added and swapped."""
    draw = random.Random(3)
    stems = [[f"w{draw.randrange(60)}" for _ in range(draw.choice([1, 3, 5, 9, 20, 70]))] for _ in range(25)]

    def line():
        words = [w if draw.random() > 0.04 else f"x{draw.randrange(40)}" for w in draw.choice(stems)]
        return draw.choice([" ", ", "]).join(words[draw.randrange(2) :])

    texts = ["\n".join(line() for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    odd = ["", None, "\n\n", "...", "É a\n\nÉ A!\n", " ".join(f"long{i}" for i in range(20_000)), texts[3]]
    return [*enumerate([*texts, *odd]), (3, texts[3]), (None, texts[5]), (None, None)]


def found_lines(frame):
    return {(r["doc_id"], r["text"], x["line"]): (x["like_doc_id"], x["like_line"]) for r in frame.collect() for x in r["repeats"]}


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_repeats_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(repeated_lines, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame([(d, t, 1, "x", "y") for d, t in rows], SCHEMA)
    found = repeated_lines.repeated_lines(docs)
    assert sorted(found.columns) == sorted(SCHEMA.replace(",", "").split()[::2])
    assert found.count() == len(rows)
    assert found_lines(found) == brute_force(rows)


def test_a_line_that_meets_itself_has_no_match():
    """Two words of line 1 share the bits at which lines meet, so it stands twice in block 5; in block 6 line 2 is like it, line 3 too long."""
    rows = [(5, 1, 10, 0), (5, 1, 10, 1), (6, 3, 14, 0), (6, 1, 10, 0), (6, 1, 10, 1), (6, 2, 11, 0)]
    columns = dict(zip(("block", "line_id", "n", "at"), map(list, zip(*rows))))
    table = pa.table(columns | {"part": [-1] * 6, "before": [k + 1 for k in range(6)], "odd_a": [3] * 6, "odd_b": [0] * 6})
    found = repeated_lines._may_match(0.8)(table).to_pylist()
    assert sorted((r["block"], r["line_id"]) for r in found) == [(6, 1), (6, 2)]


def test_repeats_are_removed_from_texts(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, f"{line}\nkept"), (2, f"new\n{line} eleven\n\nlast"), (3, line), (4, None), (5, "")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(kept.collect()) == {1: f"{line}\nkept", 2: "new\n\nlast", 3: "", 4: None, 5: ""}


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
