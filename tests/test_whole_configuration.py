"""Configuration and reports come back whole; odd patterns follow Python's rules."""

import re

import pytest

from chartsift.functions.cleaning import with_clean_text
from chartsift.functions.config import CleaningRules
from chartsift.functions.matching import fold_safe, folded_pattern
from chartsift.operators.cleaning import read_cleaning_report, write_cleaning_report


def test_long_report_is_written_whole(spark, tmp_path):
    counts = spark.range(120_000).selectExpr("cast(id % 2 as int) as is_index", "concat('rule ', id) as pattern", "id as frequency")
    write_cleaning_report(spark, counts, str(tmp_path / "report"))
    assert read_cleaning_report(spark, str(tmp_path / "report")).count() == 120_000


def test_blank_notes_stay_blank(spark):
    """The texts and rules are made up; the boilerplate rule also matches empty text."""
    notes = spark.createDataFrame([(1, None), (2, "Wrong chart, ignore"), (3, "ok")], "note_id int, note_text string")
    rules = CleaningRules(exclude=("wrong chart",), boilerplate=("(?:zz)?",))
    found = {r["note_id"]: r for r in with_clean_text(notes, rules, track=True).collect()}
    assert found[1]["note_text"] == found[2]["note_text"] == "" and not found[1]["changed_1"] and not found[2]["changed_1"]
    assert found[3]["changed_1"]


@pytest.mark.parametrize("pattern", [r"self[ -_]harm", r"[^ -_]+", r"[a-z]+x", r"(?P<A>sad)|(?P<a>down)", r"[\--z]a", r"[a-]b", r"[0-9]k"])
def test_folding_equals_ignoring_case(pattern):
    text = "selfXharm self harm SAD Down ABX a-b 7K -A zA"
    expected = [m.span() for m in re.finditer(pattern, text, re.IGNORECASE)]
    if fold_safe(pattern):
        assert [m.span() for m in re.finditer(folded_pattern(pattern), text.lower())] == expected
    else:
        assert pattern not in (r"[a-z]+x", r"(?P<A>sad)|(?P<a>down)", r"[0-9]k")
