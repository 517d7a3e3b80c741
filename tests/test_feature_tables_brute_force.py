"""The three feature tables against a plain pandas/re version of the whole build."""

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from chartsift import jobs
from tests.test_brute_force import cleaned_texts


def _none(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    return v


def brute_build(spark, folder):
    clean = cleaned_texts(spark, folder)
    lex = pd.read_parquet(f"{folder}/lexicon.parquet").sort_values("rule_id")
    tags = pd.read_parquet(f"{folder}/tag_rules.parquet").sort_values("rule_no")
    label = {}
    for r in lex.itertuples():
        best = None
        for t in tags.itertuples():
            ok = r.concept == t.needle if t.field == "concept" else t.needle in r.term
            if ok:
                best = t.label
        label[int(r.rule_id)] = best
    compiled = [(int(r.rule_id), re.compile(r.regex, re.I)) for r in lex.itertuples()]

    def hits(text):
        out = []
        for rule_id, rx in compiled:
            out += [(rule_id, m.group()) for m in rx.finditer(text) if m.end() > m.start()]
        return out

    index = pd.read_parquet(f"{folder}/index_notes.parquet")
    history = pd.read_parquet(f"{folder}/history_notes.parquet")
    nlp_index, cohort = set(), set()
    for r in index.itertuples():
        for rule_id, cap in hits(clean[r.note_text]):
            if label[rule_id]:
                cohort.add(r.pat_enc_csn_id)
                nlp_index.add((r.pat_enc_csn_id, _none(r.note_date), label[rule_id], cap))
    model, days, seen = set(), {}, set()
    for r in history.itertuples():
        if r.index_pat_enc_csn_id not in cohort:
            continue
        seen.add(r.index_pat_enc_csn_id)
        found = hits(clean[r.note_text])
        if found and _none(r.studyid) is not None:
            key = (r.studyid, r.index_pat_enc_csn_id)
            days.setdefault(key, set())
            if _none(r.note_date) is not None:
                days[key].add(r.note_date)
        leaked = r.pat_enc_csn_id == r.index_pat_enc_csn_id
        if not leaked:
            for rule_id, _ in found:
                if label[rule_id]:
                    model.add((r.index_pat_enc_csn_id, _none(r.note_date), label[rule_id]))
    positive = Counter((idx, len(d)) for (_, idx), d in days.items())
    counted = {idx for (_, idx) in days}
    for idx in seen - counted:
        positive[(idx, 0)] += 1
    return positive, model, nlp_index


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_feature_tables_equal_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    positive, model, nlp_index = brute_build(spark, folder)
    b = jobs.build(spark, folder)
    assert Counter(tuple(r) for r in b.nlp_positive.collect()) == positive
    assert {tuple(r) for r in b.nlp_model.collect()} == model
    assert b.nlp_model.count() == len(model)
    assert {tuple(r) for r in b.nlp_index.collect()} == nlp_index
    assert b.nlp_index.count() == len(nlp_index)
