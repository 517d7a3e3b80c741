"""Pack token sequences for training by best fit over a histogram of lengths.

How documents are packed depends on their lengths alone, and these have no more
values than a sequence has tokens. So the plan is made from the number of
documents of each length: best fit, longest first, for all documents of one
length at once. It names runs of equal slots. Every document then takes the slot
that its rank among the documents of its length points to.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartsift.llm.numbering import numbered
from chartsift.llm.texts import text_slices
from chartsift.session import keep

VOCABULARY = "word_bpe_49k.json"
#: Tokens of a sequence.
CAPACITY = 4096
#: The id that ends every document.
END = 1
#: Words whose tokens a Python worker remembers.
_REMEMBERED = 1 << 20
#: Bytes of text tokenized together.
_SLICE_BYTES = 8 << 20
#: Where a word ends without a space. The vocabulary never joins what stands on both sides.
_WORD_END = r"([a-z0-9])([!-/:-@\[-`{-~])"
#: In texts with this, whole strings may stand for one token.
_SPECIAL = "<|"


class Words:
    """Tokens of whole texts, put together from those of their words, of which each is tokenized once.

    Made for lower-case vocabularies that drop white space and end every token
    run at a word's end.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()
        spelled = {c: tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in map(chr, range(128, 256))}
        self.letters = {}
        for char, parts in spelled.items():
            if len(parts) == 1:
                self.letters |= dict(zip(char.encode().decode("latin-1"), parts[0][0]))
        self.letters = str.maketrans(self.letters)

    def _tokens(self, word: str) -> list[int] | None:
        """Tokens of a word of letters alone, which need no cutting."""
        lower = word.lower()
        if lower.isalpha() and (lower.isascii() or (len(lower) == len(word) and all("\xdf" <= c <= "\xff" for c in lower if c > "\x7f"))):
            return [t.id for t in self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))]
        return None

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        #: All tokens of the known words, and where each word's end.
        self.tokens, self.ends = array("I"), array("q", [0])

    def _learn(self, words: list[str]) -> None:
        found = [self._tokens(word) for word in words]
        rest = [word for word, tokens in zip(words, found) if tokens is None]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        for word, tokens in zip(words, found):
            self.known[word] = len(self.known)
            self.tokens.extend(next(others).ids if tokens is None else tokens)
            self.ends.append(len(self.tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and each text's bounds in them."""
        if pc.any(pc.match_substring(texts, _SPECIAL)).as_py():
            tokens = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(tokens), np.uint32), np.cumsum([0, *map(len, tokens)])
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), _WORD_END, r"\1 \2")
        parts = pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        strings = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(strings) > _REMEMBERED:
            self._forget()
        self._learn([s for s in strings if s not in self.known])
        rows = np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))[words.indices.to_numpy()]
        word_ends = np.frombuffer(self.ends, np.int64)
        starts, sizes = word_ends[rows], word_ends[rows + 1] - word_ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        picked = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        ids = np.frombuffer(self.tokens, np.uint32)[picked] if len(picked) else np.zeros(0, np.uint32)
        return ids, ends[np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])]


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> Words:
    """One for each Python worker, which serves many tasks."""
    return Words(Tokenizer.from_str(vocabulary))


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The tokens of every text of ``docs`` (``doc_id``, ``text``), then ``end``, in pieces of at most ``capacity``.

    Only texts of more tokens are cut; their last piece may be shorter. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (the text's tokens before it),
    ``length`` and ``ids``, its tokens as little-endian unsigned 32-bit numbers.
    A null or empty text has the ending id alone. Other columns are ignored.
    ``vocabulary`` is a tokenizers file that the session's own machine can
    read, by default the one in the folder named by TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _words(sent.value)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for first, last, *_ in text_slices(texts, _SLICE_BYTES):
                ids, bounds = words.encode(texts.slice(first, last - first))
                ids = np.insert(ids, bounds[1:], end)
                bounds += np.arange(len(bounds))
                pieces = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = piece * capacity
                cuts = np.append(bounds[text] + starts, bounds[-1])
                data = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch["doc_id"].take(pa.array(first + text)), pa.array(piece, pa.int32()), pa.array(starts), pa.array(np.diff(cuts)), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


class Slots(NamedTuple):
    """A run of equal slots, for rows that stand together when sorted by length, longest first."""

    row: int
    #: The first of the sequences, and how many of the rows go into each.
    sequence: int
    each: int
    offset: int
    length: int


def planned_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Where best fit, longest first, puts ``counts[length]`` rows of each length."""
    plan: list[Slots] = []
    # sequences with the same room, as (first, number)
    groups: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def add(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((first, number))

    row = sequences = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = room // length
            full = min(number, left // each)
            if full:
                plan.append(Slots(row, first, each, capacity - room, length))
                add(room - each * length, first, full)
                row, left = row + full * each, left - full * each
            if left and full < number:
                plan.append(Slots(row, first + full, left, capacity - room, length))
                add(room - left * length, first + full, 1)
                row, left, full = row + left, 0, full + 1
            add(room, first + full, number - full)
    return plan



def packed(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` (``doc_id``, ``piece``, ``length`` of 1 to ``capacity``, ...) with ``sequence_id`` and ``offset``.

    The rows of a sequence follow one another without gaps from offset 0, and
    their lengths add up to ``capacity`` at most. The plan has a row for each
    run of slots, of which there are at most a few for each length.
    """
    names = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    rows = keep(rows.select(names))
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = np.array(planned_slots(counts, capacity), np.int64).reshape(-1, len(Slots._fields))
    sent = rows.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots(*sent.value.T)
        for batch in batches:
            row = batch["_row"].to_numpy()
            at = np.searchsorted(slots.row, row, "right") - 1
            rank, each = row - slots.row[at], slots.each[at]
            places = [pa.array(slots.sequence[at] + rank // each), pa.array(slots.offset[at] + rank % each * slots.length[at])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *places], [*names, "sequence_id", "offset"])

    ranked = numbered(rows, [F.desc("length"), "doc_id", "piece"], "_row")
    schema = rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(run, schema)


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``sequence_id`` and ``ids``: the packed sequences of ``docs`` themselves, as little-endian unsigned 32-bit numbers."""
    rows = packed(token_pieces(docs, vocabulary, capacity, end), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes when all are packed into sequences of 4,096 tokens."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
