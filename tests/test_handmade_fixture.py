"""End-to-end feature build on a small hand-made fixture with known results."""

import datetime as dt

import pytest

from chartsift.plans.build import BuildOptions, FeatureBuild
from tests.helpers import rows_of

D = dt.date
START, END = D(2020, 6, 1), D(2021, 5, 31)
IDX_DATE = D(2021, 6, 1)

LEXICON = [
    (1, "MOOD", "depressed", "sad"),
    (2, "SCHOOL", "school anxiety", r"afraid\W+of\W+school"),
    (3, "BEHAV_SYMPT", "tantrum", "tantrum"),
    (4, "BEHAV_SYMPT", "anger outburst", "angry"),
    (5, "SLEEP", "insomnia", r"poor\W+sleep"),
]

# Made-up note texts for the test.
INDEX = [
    (1, 1, 100, IDX_DATE, "Sad and sad, then sad."),
    (2, 1, 100, IDX_DATE, "Afraid of\nschool."),
    (3, 2, 200, IDX_DATE, "Poor sleep."),
    (4, 3, 300, IDX_DATE, "Tantrum."),
    (5, 4, 400, IDX_DATE, "Angry."),
    (6, 5, 500, IDX_DATE, None),
]
HISTORY = [
    (11, 1, 100, 11, D(2021, 1, 10), "sad"),
    (12, 1, 100, 11, D(2021, 1, 10), "sad, angry"),
    (13, 1, 100, 12, D(2021, 2, 10), "poor sleep"),
    (14, 1, 100, 100, D(2021, 6, 1), "tantrum"),
    (15, 1, 100, 13, D(2019, 1, 1), "afraid of school"),
    (16, 1, 100, 14, None, "angry"),
    (17, 2, 200, 21, D(2021, 3, 1), "sad"),
    (18, 3, 300, 31, D(2021, 3, 1), "routine visit"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    idx = spark.createDataFrame(
        [(n, s, e, d, t, START, END) for n, s, e, d, t in INDEX],
        "note_id bigint, studyid bigint, pat_enc_csn_id bigint, note_date date, note_text string, "
        "start_date date, end_date date")
    hist = spark.createDataFrame(
        [(n, s, i, e, d, t, START, END) for n, s, i, e, d, t in HISTORY],
        "note_id bigint, studyid bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, note_date date, "
        "note_text string, start_date date, end_date date")
    lex = spark.createDataFrame(LEXICON, "rule_id int, concept string, term string, regex string")
    return idx, hist, lex


def make(inputs, **opts):
    idx, hist, lex = inputs
    return FeatureBuild(idx, hist, lex, options=BuildOptions(**opts))


def test_nlp_positive(inputs):
    assert rows_of(make(inputs).nlp_positive) == {(100, 4): 1, (300, 0): 1}


def test_nlp_model(inputs):
    assert rows_of(make(inputs).nlp_model) == {
        (100, D(2019, 1, 1), "anxiety"): 1,
        (100, D(2021, 1, 10), "anger"): 1,
        (100, D(2021, 1, 10), "depression"): 1,
        (100, None, "anger"): 1,
    }


def test_nlp_index(inputs):
    assert rows_of(make(inputs).nlp_index) == {
        (100, IDX_DATE, "anxiety", "Afraid of  school"): 1,
        (100, IDX_DATE, "depression", "Sad"): 1,
        (100, IDX_DATE, "depression", "sad"): 1,
        (300, IDX_DATE, "BEHAV_SYMPT", "Tantrum"): 1,
        (400, IDX_DATE, "anger", "Angry"): 1,
    }


def test_nlp_regex_counts(inputs):
    regex = make(inputs, context=30).nlp_regex
    by_origin = rows_of(regex, ["is_index"])
    assert by_origin == {(1,): 6, (0,): 6}


def test_multilabel(inputs):
    b = make(inputs, multilabel=True, context=30)
    assert rows_of(b.nlp_positive) == {(100, 4): 1, (300, 0): 1}
    assert b.nlp_model.count() == 7
    assert b.nlp_index.count() == 7
    assert rows_of(b.nlp_regex, ["is_index"]) == {(1,): 8, (0,): 9}


def test_all_cohort_switch_adds_encounter_without_history(inputs):
    assert rows_of(make(inputs, all_cohort=True).nlp_positive) == {(100, 4): 1, (300, 0): 1, (400, 0): 1}


def test_window_switch(inputs):
    b = make(inputs, window=True)
    # The 2019 note and the undated note fall outside the window; the leaked
    # index-date note is after the end date.
    assert rows_of(b.nlp_model) == {(100, D(2021, 1, 10), "anger"): 1, (100, D(2021, 1, 10), "depression"): 1}
    assert rows_of(b.nlp_positive) == {(100, 2): 1, (300, 0): 1}


def test_context_law(inputs):
    regex = make(inputs, context=3).nlp_regex.collect()
    for r in regex:
        joined = r["precontext"] + r["capture"] + r["postcontext"]
        start = r["note_text"].find(joined)
        assert start >= 0
        assert len(r["precontext"]) <= 3 and len(r["postcontext"]) <= 3
