"""Packing against plain tokenizing, and against best fit over single rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartsift.llm import packing


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


ODD = [
    None, "", " \n ", "Don't $$$ stop_it, 'S.", "İstanbul ΣΑΣ Straße ÿ µ ª x² ½ áb", "A\x1cB c\x00d", "<|endoftext|>x <|ENDOFTEXT|>", "日本語テスト foo日本",
    "Ünï,cödé.a'b'll 've", "word " * 50, "x" * 3000,
]


def test_pieces_hold_the_plain_tokens(spark, tokenizer):
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(ODD)], "doc_id int, text string, piece string")
    found = sorted(packing.token_pieces(docs, capacity=16).collect())
    for k, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = [r for r in found if r["doc_id"] == k]
        assert [np.frombuffer(r["ids"], "<u4").tolist() for r in pieces] == [ids[i : i + 16] for i in range(0, len(ids), 16)]
        assert [(r["piece"], r["start"], r["length"]) for r in pieces] == [(i, 16 * i, len(ids[16 * i : 16 * i + 16])) for i in range(len(pieces))]


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences needed when single rows, longest first, go where they leave the least room."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_equals_best_fit_over_single_rows():
    draw = random.Random(2)
    for _ in range(300):
        capacity = draw.randrange(1, 60)
        lengths = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(80))]
        plan = packing.planned_slots({n: lengths.count(n) for n in lengths}, capacity)
        assert len({s.sequence for s in plan} | {0}) <= len(lengths) + 1
        ends = [s.row for s in plan[1:]] + [len(lengths)]
        used: dict[int, set[int]] = {}
        for slot, end in zip(plan, ends):
            for rank in range(end - slot.row):
                at = slot.offset + rank % slot.each * slot.length
                taken = set(range(at, at + slot.length))
                assert at + slot.length <= capacity and not taken & used.setdefault(slot.sequence + rank // slot.each, set())
                used[slot.sequence + rank // slot.each] |= taken
        assert all(taken == set(range(len(taken))) for taken in used.values())
        assert len(used) == best_fit(lengths, capacity)


def test_sequences_are_filled_without_gaps(spark):
    docs = spark.createDataFrame([(k, "a b c " * (k % 40)) for k in range(300)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, capacity=64)
    rows = packing.packed(pieces, 64).orderBy("sequence_id", "offset").collect()
    filled: dict[int, bytes] = {}
    for r in rows:
        assert 4 * r["offset"] == len(filled.get(r["sequence_id"], b""))
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], b"") + bytes(r["ids"])
    assert len(rows) == pieces.count() and max(map(len, filled.values())) <= 256
    assert {r["sequence_id"]: bytes(r["ids"]) for r in packing.packed_sequences(docs, capacity=64).collect()} == filled
    assert packing.packed(pieces.limit(0)).collect() == []
