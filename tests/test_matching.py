"""The lexicon matcher against a brute-force scan with Python's re."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartsift.functions.config import LexiconRule
from chartsift.functions.matching import check_pattern, match_texts, needed_strings
from chartsift.operators.extract import concept_hits

RULES = [
    LexiconRule(1, "MOOD", "sadness", r"(?:feels|feeling) (?:sad|down)"),
    LexiconRule(2, "RISK", "suicidal ideation", r"\bSI\b"),
    LexiconRule(3, "ENV_STRESS", "sibling bullying", r"(?P<sib>brother|sister) (?:is )?hitting"),
    LexiconRule(4, "MOOD", "tristeza", r"tristeza|triste"),
    LexiconRule(5, "MOOD", "sadness", r"(?:feels|feeling) (?:sad|down)"),
    LexiconRule(6, "X", "optional", r"a*"),
]

# Made-up note texts for the test, with accents, emoji and repeated matches.
TEXTS = [
    "Feels sad. FEELING DOWN today; feels sad again",
    "Pt denies SI. si, she said. SIN",
    "Brother is hitting him 😀 and sister hitting her",
    "Está triste, tristeza 😀😀 profunda",
    "",
    None,
]


def brute(text, rules, flags, context=0):
    out = []
    for r in rules:
        k = 0
        for m in re.finditer(r.regex, text or "", flags):
            if m.end() == m.start():
                continue
            k += 1
            pre = text[max(0, m.start() - context):m.start()]
            post = text[m.end():m.end() + context]
            out.append((r.rule_id, k, m.group(), m.start(), m.end(), pre, post))
    return out


def flatten(arr, context):
    rows = []
    for hits in arr.to_pylist():
        rows.append([(h["rule_id"], h["match_no"], h["capture"], h["start"], h["end"],
                      h.get("precontext", ""), h.get("postcontext", "")) for h in hits])
    return rows


@pytest.mark.parametrize("flags", [re.IGNORECASE, 0])
def test_matcher_equals_brute_force(flags):
    specs = tuple((r.rule_id, r.regex, False) for r in RULES)
    got = flatten(match_texts(TEXTS, specs, flags, 5), 5)
    assert got == [brute(t, RULES, flags, 5) for t in TEXTS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="sadfeliSI éñ😀\r\n.-", max_size=40), max_size=6))
def test_matcher_property(texts):
    specs = tuple((r.rule_id, r.regex, False) for r in RULES)
    got = flatten(match_texts(texts, specs, re.IGNORECASE, 3), 3)
    assert got == [brute(t, RULES, re.IGNORECASE, 3) for t in texts]
    for t, hits in zip(texts, got):
        for _, _, cap, a, b, pre, post in hits:
            assert t[a - len(pre):b + len(post)] == pre + cap + post


def test_pattern_check():
    assert check_pattern(r"(?P<x>a)b") == (True, False)
    assert check_pattern("a*") == (True, True)
    assert check_pattern("(unclosed") == (False, None)
    assert check_pattern("a{,2}") == (True, True)


def test_concept_hits_keep_note_columns_and_repeats(spark):
    notes = spark.createDataFrame(
        [(1, 7, None, 70, "feels sad, feels sad"), (1, 7, None, 70, "feels sad, feels sad"), (0, 8, 70, 71, "")],
        "is_index int, note_id bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, note_text string")
    rules = [RULES[0], RULES[4]]
    lex = spark.createDataFrame([(r.rule_id, r.concept, r.term, r.regex) for r in rules],
                                "rule_id int, concept string, term string, regex string")
    hits = concept_hits(notes, rules, lex).collect()
    # Two repeated rows x two matches x two identical lexicon lines.
    assert len(hits) == 8
    assert {(h["rule_id"], h["match_no"]) for h in hits} == {(1, 1), (1, 2), (5, 1), (5, 2)}
    assert all(h["concept"] == "MOOD" and h["note_id"] == 7 for h in hits)


FOLD_CASES = [
    r"(?:feels|feeling) (?:sad|down)", r"\bSI\b", r"self[- ]harm", r"(?P<sib>brother|sister) (?:is )?hitting",
    r"\badhd\b|attention deficit", r"k+\w*", r"[a-z]+s\b", r"\S+ing", r"tris.e",
]
NOT_FOLDABLE = [r"(?i)x", r"\x41", r"(a)\1", r"[A-Z]", "é", r"(?P<a>x)(?P=a)", r"\N{LATIN SMALL LETTER A}"]


def test_fold_safe_classification():
    from chartsift.functions.matching import fold_safe

    assert all(fold_safe(p) for p in FOLD_CASES)
    assert not any(fold_safe(p) for p in NOT_FOLDABLE)


def test_fold_table_has_the_special_equivalents():
    from chartsift.functions.matching import ascii_fold_table

    table = ascii_fold_table()
    assert table[ord("K")] == "k" and table[0x212A] == "k" and table[0x17F] == "s"
    assert all(len(v) == 1 for v in table.values())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="sSiIkKKſİıadhSI éÉñ😀-_.", max_size=30), max_size=5))
def test_folded_matching_equals_ignorecase(texts):
    from chartsift.functions.matching import ascii_fold_table

    rules = [LexiconRule(i, "C", "t", p) for i, p in enumerate(FOLD_CASES, start=1)]
    fast = tuple((r.rule_id, r.regex, True) for r in rules)
    slow = tuple((r.rule_id, r.regex, False) for r in rules)
    got = flatten(match_texts(texts, fast, re.IGNORECASE, 2, ascii_fold_table()), 2)
    want = flatten(match_texts(texts, slow, re.IGNORECASE, 2), 2)
    assert got == want


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aZkKKſİıΣσςÉé😀 .", max_size=25))
def test_fold_text_equals_table_translation(text):
    from chartsift.functions.matching import ascii_fold_table, fold_text

    table = ascii_fold_table()
    folded = fold_text(text, table)
    assert len(folded) == len(text)
    for a, b in zip(text, folded):
        # ASCII letters and their equivalents fold exactly as the table says;
        # other characters may only change to a non-ASCII character.
        if ord(a) in table or a.isascii():
            assert b == table.get(ord(a), a)
        else:
            assert not b.isascii()


def test_strings_that_every_match_needs():
    needed = {
        "(?:temper )?tantrums?": ["tantrum"],
        r"\badhd\b|attention deficit": ["adhd", "attention deficit"],
        "(?:feels|looks) (?:sad|down)": ["feels", "looks"],
        "(?:ab)*c+": ["c"],
        "(?<!no )pain(?! free)": ["pain"],
        "pain|y?": [],
        r"\d+ ?[a-c]": [],
        "(?i)pain": [],
        "(?i:pain) x": [" x"],
    }
    assert {regex: needed_strings(regex) for regex in needed} == needed
    for regex in needed:
        for text in ("no pain", "PAIN x", "two tantrums, looks sad", "adhd cc ababc 12 b", "Attention deficit attention deficit"):
            expected = [m.span() for m in re.finditer(regex, text) if m.group()]
            found = match_texts([text], ((1, regex, False),), 0, 0).to_pylist()[0]
            assert [(h["start"], h["end"]) for h in found] == expected, (regex, text)
