"""The lexicon matcher: every match of every lexicon rule in a note's text.

Lexicon patterns are written in Python regular-expression syntax (named
groups, Unicode ``\\b`` and word classes as Python defines them), so the
matcher runs Python's ``re`` inside an Arrow-batched scalar UDF. Only the text
column crosses into Python; the note's other columns stay in the JVM and the
returned ``array<struct>`` is exploded there with ``inline``. Patterns are
compiled once per Python worker.

Case-insensitive matching is the slow part of Python's ``re``: it cannot use
its fast literal search. For a pattern written in ASCII with no escape or
class that depends on letter case, matching it case-insensitively is the same
as matching its lower-cased form case-sensitively against a copy of the text
in which every character that ``re.IGNORECASE`` equates with an ASCII letter
is replaced by that letter in lower case. The copy has the same length, so
offsets and captures (taken from the original text) do not change; word
boundaries do not either, as only word characters are replaced. Such rules
take this path; every other rule runs with ``re.IGNORECASE`` on the text.

Most rules match nothing in most notes. Where every match of a case-sensitively
matched pattern must hold one of a few fixed strings, the text is searched for
these first, which is many times faster than running the pattern over it.

For each rule the matcher reports all non-overlapping matches, left to right;
zero-length matches are not hits. ``match_no`` numbers a rule's hits within
the text from 1, ``start``/``end`` are code-point offsets, and with a context
size ``n`` each hit also carries up to ``n`` characters before and after it,
clipped at the ends of the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from re import _constants as op
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartsift.functions.config import LexiconRule

_BASE_FIELDS = [
    ("rule_id", T.IntegerType(), pa.int32()),
    ("match_no", T.IntegerType(), pa.int32()),
    ("capture", T.StringType(), pa.string()),
    ("start", T.IntegerType(), pa.int32()),
    ("end", T.IntegerType(), pa.int32()),
]
_CONTEXT_FIELDS = [
    ("precontext", T.StringType(), pa.string()),
    ("postcontext", T.StringType(), pa.string()),
]


def hit_fields(context: int) -> list:
    return _BASE_FIELDS + (_CONTEXT_FIELDS if context > 0 else [])


def hits_type(context: int) -> T.ArrayType:
    """Spark type of the matcher's result for one note."""
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t, _ in hit_fields(context)]))


_FOLD_TABLE: dict | None = None


def ascii_fold_table() -> dict:
    """Code points that ``re.IGNORECASE`` equates with an ASCII letter -> that letter, lower case.

    Computed from Python's own matching rules (it includes, for instance, the
    Kelvin sign for ``k`` and the long s for ``s``).
    """
    global _FOLD_TABLE
    if _FOLD_TABLE is None:
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        table = {}
        for ch in set(re.findall("[a-z]", every, re.IGNORECASE)):
            for letter in "abcdefghijklmnopqrstuvwxyz":
                if re.fullmatch(letter, ch, re.IGNORECASE):
                    if ch != letter:
                        table[ord(ch)] = letter
                    break
        _FOLD_TABLE = table
    return _FOLD_TABLE


# Escapes whose meaning does not depend on letter case.
_CASE_FREE_ESCAPES = set("bBwWdDsSAZ")
# Group openers after "(?" that do not change matching flags or refer back.
_GROUP_OPENERS = (":", "P<", "=", "!", "<=", "<!")


def fold_safe(regex: str) -> bool:
    """True when ``regex`` may be matched case-insensitively by folding (see module doc).

    The pattern must be ASCII, its escapes must be case-free classes, anchors
    or escaped punctuation (no backreferences or character codes), it must
    set no inline flags, and its character classes must hold no upper-case
    letters and only ranges within a-z or 0-9, as others may span capitals.
    """
    if not regex.isascii():
        return False
    i, n, in_class = 0, len(regex), False
    while i < n:
        c = regex[i]
        if c == "\\":
            if i + 1 >= n:
                return False
            e = regex[i + 1]
            if e.isalnum() and e not in _CASE_FREE_ESCAPES:
                return False
            i += 2
            if in_class and regex[i:i + 1] == "-" and regex[i + 1:i + 2] != "]":
                return False
            continue
        if in_class:
            if c == "]":
                in_class = False
            elif c.isupper():
                return False
            elif regex[i + 1:i + 2] == "-" and regex[i + 2:i + 3] not in ("]", ""):
                ends = c + regex[i + 2]
                if not (ends.islower() and ends.isalpha() or ends.isdigit()):
                    return False
                i += 2
        elif c == "[":
            in_class = True
            if regex[i + 1:i + 2] == "]":
                i += 1
        elif c == "(" and regex[i + 1:i + 2] == "?":
            if not regex.startswith(_GROUP_OPENERS, i + 2):
                return False
        i += 1
    return not in_class


def folded_pattern(regex: str) -> str:
    """Lower-case the pattern's letters, leaving escapes and group names as they are."""
    out, i = [], 0
    while i < len(regex):
        if regex[i] == "\\" and i + 1 < len(regex):
            out.append(regex[i:i + 2])
            i += 2
        elif regex.startswith("(?P<", i):
            end = regex.index(">", i) + 1
            out.append(regex[i:end])
            i = end
        else:
            out.append(regex[i].lower())
            i += 1
    return "".join(out)


def fold_text(text: str, table: dict) -> str:
    """The case-folded copy of ``text`` used by folded rules (same length as ``text``).

    ``str.lower`` is exact where it maps one character to one and agrees with
    the table; the few characters where it does not are fixed afterwards, and
    a text holding a character whose lower case is longer falls back to the
    table itself.
    """
    if text.isascii():
        return text.lower()
    for code, letter in table.items():
        ch = chr(code)
        if ch in text:
            low = ch.lower()
            if len(low) != 1:
                return text.translate(table)
            if low != letter:
                text = text.replace(ch, letter)
    return text.lower()


def _needed(items) -> list[str]:
    """The longest strings of which any match of the parsed ``items``, one after another, holds at least one."""
    found, run = [], ""
    for kind, value in [*items, (None, None)]:
        if kind is op.LITERAL:
            run += chr(value)
            continue
        found.append([run])
        run = ""
        if kind is op.SUBPATTERN and not value[1]:
            found.append(_needed(value[3]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            found.append(_needed(value[2]))
        elif kind is op.BRANCH:
            each = [_needed(x) for x in value[1]]
            found.append([s for x in each for s in x] if all(each) else [])
    return max((x for x in found if x and all(x)), key=lambda x: (min(map(len, x)), -len(x)), default=[])


def needed_strings(regex: str, flags: int = 0) -> list[str]:
    """Strings of which every match of ``regex`` holds at least one; empty if none are known."""
    parsed = parser.parse(regex, flags)
    return [] if parsed.state.flags & re.IGNORECASE else _needed(parsed)


@lru_cache(maxsize=4)
def _compiled(specs: tuple, flags: int) -> tuple:
    """The lexicon's compiled rules, kept by the worker from batch to batch."""
    out = []
    for rule_id, regex, fold in specs:
        if fold:
            regex = folded_pattern(regex)
        rule_flags = 0 if fold else flags
        out.append((rule_id, re.compile(regex, rule_flags), fold, needed_strings(regex, rule_flags)))
    return tuple(out)


def match_texts(texts: list, specs: tuple, flags: int, context: int, fold_table: dict | None = None) -> pa.Array:
    """Match every rule against every text; one list of hit structs per text.

    ``specs`` holds ``(rule_id, regex, fold)``; rules with ``fold`` set are
    matched on the folded copy of the text (``fold_table``).
    """
    rules = _compiled(specs, flags)
    any_fold = any(r[2] for r in rules)
    with_ctx = context > 0
    offsets = [0]
    rid, mno, cap, st, en, pre, post = [], [], [], [], [], [], []
    for text in texts:
        if text:
            # Folding keeps every character's position, so offsets carry over.
            folded = fold_text(text, fold_table) if any_fold else None
            for rule_id, rx, fold, needed in rules:
                searched = folded if fold else text
                for string in needed:
                    if string in searched:
                        break
                else:
                    if needed:
                        continue
                k = 0
                for m in rx.finditer(searched):
                    a, b = m.span()
                    if a == b:
                        continue
                    k += 1
                    rid.append(rule_id)
                    mno.append(k)
                    cap.append(text[a:b])
                    st.append(a)
                    en.append(b)
                    if with_ctx:
                        pre.append(text[max(0, a - context):a])
                        post.append(text[b:b + context])
        offsets.append(len(rid))
    cols = [rid, mno, cap, st, en] + ([pre, post] if with_ctx else [])
    fields = hit_fields(context)
    struct = pa.StructArray.from_arrays(
        [pa.array(c, type=f[2]) for c, f in zip(cols, fields)],
        fields=[pa.field(f[0], f[2]) for f in fields],
    )
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), struct)


def find_hits(text: Column, rules: list[LexiconRule], ignore_case: bool = True, context: int = 0) -> Column:
    """Column of ``array<struct<rule_id, match_no, capture, start, end[, precontext, postcontext]>>``.

    The UDF is marked non-deterministic only so that the optimizer never
    copies it into a second place (a pushed-down filter, say) and runs the
    regular expressions twice.
    """
    flags = re.IGNORECASE if ignore_case else 0
    specs = tuple((r.rule_id, r.regex, ignore_case and fold_safe(r.regex)) for r in rules)
    table = ascii_fold_table() if any(s[2] for s in specs) else None

    def match(texts: pa.Array) -> pa.Array:
        return match_texts(texts.to_pylist(), specs, flags, context, table)

    udf = F.arrow_udf(match, hits_type(context)).asNondeterministic()
    return udf(text)


def check_pattern(regex: str) -> tuple[bool, bool | None]:
    """(parses, matches_empty) for one pattern, as the matcher reads it."""
    try:
        rx = re.compile(regex, re.IGNORECASE)
    except (re.error, TypeError, ValueError):
        return False, None
    return True, rx.search("") is not None
