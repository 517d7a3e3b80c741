"""Find secrets: credentials by pattern, and random strings by how badly a tokenizer compresses them.

A byte-pair vocabulary spends one token on several letters of a word or name,
but about one on every letter or two of a random string. Long strings without
spaces count as random if they have few characters for each token, unless they
are of a well-known kind that is no secret. Within a longer string, such as a
path, every stretch is looked at, so that words beside a secret don't hide it.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer cuts a string before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings with fewer characters for each token are random.
CHARS_PER_TOKEN = 2.0
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: Every access key and hexadecimal string found below lies in one such run.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Message digests (MD5 to SHA-512) and UUIDs.
_NAMED = r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
#: These in either case, and plain numbers.
_KNOWN = re.compile(rf"(?i)(?:{_NAMED}|[0-9+/_=-]+)")
#: Known ones within a longer string.
_KNOWN_PART = re.compile(rf"(?i)(?<![A-Za-z0-9])(?:{_NAMED})(?![A-Za-z0-9])")
_SEPARATORS = "/+=_-"
#: Words in capitals, which the vocabulary knows in lower case.
_CAPITALS = re.compile(r"(?<![A-Za-z0-9])[A-Z]+(?![A-Za-z0-9])")
LEAST_CHARS = 20
#: A longer string is tokenized in parts, as the tokenizer's time grows faster than a part's length.
_PART = 512


def read_vocabulary(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def chars_per_token(string: str, encoding: tiktoken.Encoding) -> float:
    return len(string) / sum(len(encoding.encode_ordinary(string[i : i + _PART])) for i in range(0, len(string), _PART))


def random_stretches(string: str, encoding: tiktoken.Encoding, least: float = CHARS_PER_TOKEN) -> Iterator[tuple[int, int]]:
    """Where a string without spaces has ``LEAST_CHARS`` or more letters and digits with few of them for each token.

    Tokens shorter than ``least`` speak for a stretch, longer ones against it.
    It ends where its sum is highest, and goes on to the separators around it if it stays random.
    """
    plain = _CAPITALS.sub(lambda m: m[0].lower(), string)
    ends, at = [0], 0
    for i in range(0, len(plain), _PART):
        for token in encoding.encode_ordinary(plain[i : i + _PART]):
            at += len(encoding.decode_single_token_bytes(token))
            ends.append(at)
    apart = [plain[i] in _SEPARATORS for i in ends[:-1]]

    def random(first: int, last: int) -> bool:
        inside = [ends[k + 1] - ends[k] for k in range(first, last) if not apart[k]]
        part = string[ends[first] : ends[last]]
        one_kind = part.isdigit() or not (any(c.isdigit() for c in part) or part.isalpha())
        return sum(inside) >= LEAST_CHARS and sum(inside) < least * len(inside) and not one_kind and not _KNOWN.fullmatch(part)

    first = peak = done = 0
    total = highest = 0.0
    for k in range(len(apart) + 1):
        total += -math.inf if k == len(apart) else 0 if apart[k] else least - (ends[k + 1] - ends[k])
        if total > highest:
            highest, peak = total, k + 1
        elif total <= 0:
            if highest:
                low, high = first, peak
                while low and not apart[low - 1] and ends[low - 1] >= done:
                    low -= 1
                while high < len(apart) and not apart[high]:
                    high += 1
                for i, j in ((low, high), (first, peak)):
                    while i < j and apart[i]:
                        i += 1
                    if random(i, j):
                        yield ends[i], ends[j]
                        done = ends[j]
                        break
            first, total, highest = k + 1, 0.0, 0.0


def find_secrets(text: str, encoding: tiktoken.Encoding, least: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret, in order, in code points; ``end`` is exclusive."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [*_RUN.finditer(text)]
    for run in runs:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(run.start() + m.start(), kind, run.start() + m.end()) for m in pattern.finditer(run[0])]
    known = found.copy()
    for run in runs:
        overlaps = any(start < run.end() and run.start() < end for start, _, end in known)
        mixed = any(c.isdigit() for c in run[0]) and any(c.isalpha() for c in run[0])
        if mixed and not overlaps and not _KNOWN.fullmatch(run[0]) and chars_per_token(run[0], encoding) < least:
            found.append((run.start(), 3, run.end()))
            continue
        taken = [(start - run.start(), end - run.start()) for start, _, end in known if start < run.end() and run.start() < end]
        start = 0
        for i, j in sorted([*taken, *(m.span() for m in _KNOWN_PART.finditer(run[0])), (len(run[0]), len(run[0]))]):
            if i - start >= LEAST_CHARS:
                found += [(run.start() + start + a, 3, run.start() + start + b) for a, b in random_stretches(run[0][start:i], encoding, least)]
            start = max(start, j)
    return sorted(found)


def secrets(docs: DataFrame, vocabulary: str | None = None, least: float = CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` (``text``, ...) with ``secrets``: ``kind``, ``start`` and ``end`` of each secret in the whole text.

    Kinds: ``assign``, a value of 6 or more characters given to a name such as
    password; ``access``, a cloud access key id; ``hex``, 24 or more lower-case
    hexadecimal digits; ``random``, other strings of 20 or more characters with
    fewer than ``least`` characters for each token. Null texts have none.
    ``vocabulary`` is a tiktoken file that the session's own machine can read,
    by default the one in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    names = [c for c in docs.columns if c != "secrets"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": i, "end": j} for i, k, j in find_secrets(t.as_py() or "", encoding, least)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found, kind)], [*names, "secrets"])

    schema = docs.select(*names, F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>) as secrets")).schema
    return docs.select(names).mapInArrow(run, schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind; no secret itself is returned."""
    found = secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = joined(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), count("random"))
