"""Cleaning rules: null and excluded notes, newlines, boilerplate and the counts."""

import pytest

from chartsift.functions.cleaning import is_portable
from chartsift.functions.config import CleaningRules
from chartsift.operators.cleaning import cleaning_counts, clean_notes, custom_clean

RULES = CleaningRules(exclude=("no show",), boilerplate=("printed by front desk: (?:copy one|copy two)",))
BOILER = "Printed by front DESK: copy-one today"

# Made-up note snippets for the test: null, line endings, exclusion phrases at
# the 100-character edge, and boilerplate once and twice.
CASES = [
    (None, "", None),
    ("a\nb", "a  b", None),
    ("a\r\nb", "a\r  b", None),
    ("NO SHOW today", "", "no show"),
    ("x" * 93 + "no show", "", "no show"),
    ("x" * 94 + "no show", "x" * 94 + "no show", None),
    ("no\nshow", "no  show", None),
    (BOILER, "  today", RULES.boilerplate[0]),
    (BOILER + " and " + BOILER, "  today and   today", RULES.boilerplate[0]),
]


@pytest.fixture(scope="module")
def notes(spark):
    rows = [(1, i, None, 10, t) for i, (t, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "is_index int, note_id bigint, index_pat_enc_csn_id bigint, "
                                       "pat_enc_csn_id bigint, note_text string")


def test_clean_text(notes):
    got = {r["note_id"]: r["note_text"] for r in clean_notes(notes, RULES).collect()}
    for i, (_, want, _) in enumerate(CASES):
        assert got[i] == want, (i, CASES[i])


def test_counts_count_notes_not_matches(notes):
    got = {(r["is_index"], r["pattern"]): r["frequency"] for r in cleaning_counts(notes, RULES).collect()}
    assert got == {(1, "no show"): 2, (1, RULES.boilerplate[0]): 2}


def test_portable_patterns():
    assert is_portable("screening template (?:reviewed|discussed) bullying")
    assert not is_portable(r"\bSI\b")
    assert not is_portable("(?P<x>a)")
    assert not is_portable("self[- ]harm")


def test_python_only_boilerplate_matches_python(spark):
    rules = CleaningRules(boilerplate=(r"fax\b cover",))
    df = spark.createDataFrame([(1, 1, None, 1, "FAX -- cover sheet")],
                               "is_index int, note_id bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, "
                               "note_text string")
    assert clean_notes(df, rules).first()["note_text"] == "  sheet"


def test_unicode_non_word_runs(spark):
    # A space in a boilerplate pattern stands for non-word characters; accented
    # letters are word characters, as in Python.
    rules = CleaningRules(boilerplate=("a b",))
    df = spark.createDataFrame([(1, 1, None, 1, "a é b a -- b")],
                               "is_index int, note_id bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, "
                               "note_text string")
    assert clean_notes(df, rules).first()["note_text"] == "a é b  "


def test_custom_cleaners(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "Hello\nWorld"), (2, None)], "note_id bigint, note_text string")
    col_clean = {r[0]: r[1] for r in custom_clean(df, lambda c: F.upper(F.coalesce(c, F.lit(""))), "column").collect()}
    txt_clean = {r[0]: r[1] for r in custom_clean(df, lambda s: s.lower(), "text").collect()}
    assert col_clean == {1: "HELLO\nWORLD", 2: ""}
    assert txt_clean == {1: "hello\nworld", 2: ""}
