"""Whole-table checks of cleaning and matching against a plain-Python version."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from chartsift import jobs
from chartsift.functions.cleaning import with_clean_text


def cleaned_texts(spark, folder):
    """Each note's text as given, and as the cleaning job returns it; hand-written notes test the cleaning itself."""
    notes = jobs.all_note_rows(spark, folder).select("note_text").distinct().withColumnRenamed("note_text", "raw")
    rows = with_clean_text(notes, jobs.cleaning_config(spark, folder), "raw", "clean").collect()
    return {r["raw"]: r["clean"] for r in rows}


def brute_hits(spark, folder, flags=re.IGNORECASE):
    clean = cleaned_texts(spark, folder)
    lex = pd.read_parquet(f"{folder}/lexicon.parquet").sort_values("rule_id")
    compiled = [(int(r.rule_id), re.compile(r.regex, flags)) for r in lex.itertuples()]
    out = Counter()
    for is_index, table in ((1, "index_notes"), (0, "history_notes")):
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        for row in df.itertuples():
            text = clean[row.note_text]
            for rule_id, rx in compiled:
                k = 0
                for m in rx.finditer(text):
                    if m.end() > m.start():
                        k += 1
                        out[(is_index, int(row.note_id), rule_id, k, m.group())] += 1
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("case_sensitive", [False, True])
def test_concept_hits_equal_brute_force(spark, data_root, folder_name, case_sensitive):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job = jobs.concept_hits_case_sensitive if case_sensitive else jobs.concept_hits
    got = Counter(
        (r["is_index"], r["note_id"], r["rule_id"], r["match_no"], r["capture"])
        for r in job(spark, folder).collect())
    assert got == brute_hits(spark, folder, 0 if case_sensitive else re.IGNORECASE)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_note_is_cleaned(spark, data_root, folder_name):
    """No note is lost or keeps a line feed, and only rules and line feeds change a text."""
    folder = os.path.join(data_root, folder_name)
    rules = pd.read_parquet(f"{folder}/cleaning_rules.parquet")
    touched = re.compile("|".join(p.replace(" ", r"\W+") for p in rules.pattern), re.IGNORECASE)
    got = Counter((r["is_index"], r["note_id"], r["note_text"]) for r in jobs.clean_notes(spark, folder).collect())
    rows = list(_notes(folder))
    assert Counter((i, n) for i, n, _ in got.elements()) == Counter((i, int(row.note_id)) for i, row in rows)
    assert not any("\n" in text for _, _, text in got)
    for is_index, row in rows:
        if not row.note_text or not touched.search(row.note_text):
            assert (is_index, int(row.note_id), (row.note_text or "").replace("\n", "  ")) in got


def _notes(folder):
    for is_index, table in ((1, "index_notes"), (0, "history_notes")):
        for row in pd.read_parquet(f"{folder}/{table}.parquet").itertuples():
            yield is_index, row


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_hit_context_equal_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    clean = cleaned_texts(spark, folder)
    lex = pd.read_parquet(f"{folder}/lexicon.parquet").sort_values("rule_id")
    compiled = [(int(r.rule_id), re.compile(r.regex, re.I)) for r in lex.itertuples()]
    want = Counter()
    for is_index, row in _notes(folder):
        text = clean[row.note_text]
        for rule_id, rx in compiled:
            k = 0
            for m in rx.finditer(text):
                if m.end() > m.start():
                    k += 1
                    want[(int(row.note_id), rule_id, k, text[max(0, m.start() - 30):m.start()],
                          m.group(), text[m.end():m.end() + 30])] += 1
    got = Counter((r["note_id"], r["rule_id"], r["match_no"], r["precontext"], r["capture"], r["postcontext"])
                  for r in jobs.hit_context(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_boilerplate_and_counts_equal_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rules = [(r.kind, r.pattern) for r in
             pd.read_parquet(f"{folder}/cleaning_rules.parquet").sort_values("rule_id").itertuples()]
    boiler = [p for k, p in rules if k == "boilerplate"]
    excl = [p for k, p in rules if k == "exclude"]
    want_text, want_counts = Counter(), Counter()
    for is_index, row in _notes(folder):
        text = row.note_text or ""
        for p in boiler:
            text = re.compile(p.replace(" ", r"\W+"), re.I).sub(" ", text)
        want_text[(is_index, int(row.note_id), text)] += 1
        if row.note_text is not None:
            head = row.note_text[:100].lower()
            hit = next((p for p in excl if p in head), None)
            if hit:
                want_counts[(is_index, hit)] += 1
                continue
            cur = "  ".join(row.note_text.split("\n"))
            for p in boiler:
                new = re.compile(p.replace(" ", r"\W+"), re.I).sub(" ", cur)
                if new != cur:
                    want_counts[(is_index, p)] += 1
                cur = new
    got_text = Counter((r["is_index"], r["note_id"], r["note_text"])
                       for r in jobs.boilerplate_removed(spark, folder).collect())
    got_counts = {(r["is_index"], r["pattern"]): r["frequency"] for r in jobs.cleaning_counts(spark, folder).collect()}
    assert got_text == want_text
    assert got_counts == dict(want_counts)


def test_attach_in_window_equals_naive_join(spark, sf001):
    from pyspark.sql import functions as F

    b = jobs.build(spark, sf001)
    enc = b.cohort_index_notes.select("studyid", "pat_enc_csn_id", "start_date", "end_date").distinct()
    tagged = jobs.tag_hits(b._hits(b.clean_history), b.single_labels).select(
        "studyid", "note_id", "note_date", "concept_term").distinct()
    naive = enc.join(tagged.withColumnRenamed("studyid", "sid"),
                     (F.col("studyid") == F.col("sid")) & F.col("note_date").between(F.col("start_date"), F.col("end_date"))
                     ).select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "note_id", "note_date",
                              "concept_term").distinct()
    got = jobs.attach_in_window(spark, sf001)
    cols = ["index_pat_enc_csn_id", "note_id", "note_date", "concept_term"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in naive.select(*cols).collect())
    assert got.count() > 0


def test_review_sample_is_bounded_deterministic_and_from_nlp_index(spark, sf001):
    a = jobs.review_sample_per_label(spark, sf001).collect()
    b = jobs.review_sample_per_label(spark, sf001).collect()
    idx = jobs.nlp_index(spark, sf001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert set(map(tuple, a)) <= set(map(tuple, idx))
    per_label = Counter(r["concept_term"] for r in idx)
    got = Counter(r["concept_term"] for r in a)
    assert got == {k: min(5, v) for k, v in per_label.items()}


def test_frequent_contexts_equal_brute_force(spark, sf001):
    from pyspark.sql import functions as F

    lex = jobs.lexicon_table(spark, sf001)
    labels = {r["rule_id"] for r in jobs.lexicon_labels(spark, sf001).filter(F.col("concept_term").isNotNull()).collect()}
    hits = [r for r in jobs.hit_context(spark, sf001).collect() if r["rule_id"] in labels]
    notes, count = {}, Counter()
    for r in hits:
        ctx = (r["precontext"] + r["capture"] + r["postcontext"]).lower()
        notes.setdefault(ctx, set()).add(r["note_id"])
        count[ctx] += 1
    ranked = sorted((len(v) for v in notes.values()), reverse=True)
    threshold = ranked[min(50, len(ranked)) - 1]
    want = {(c, len(v), count[c]) for c, v in notes.items() if len(v) >= threshold}
    got = {(r["context"], r["note_count"], r["hit_count"]) for r in jobs.frequent_hit_contexts(spark, sf001).collect()}
    assert got == want
    assert lex.count() > 0


def test_note_type_hit_rates_equal_brute_force(spark, sf001):
    import pandas as pd

    clean = cleaned_texts(spark, sf001)
    labelled = {r["rule_id"] for r in jobs.lexicon_labels(spark, sf001).collect() if r["concept_term"]}
    lex = pd.read_parquet(f"{sf001}/lexicon.parquet")
    compiled = [re.compile(r.regex, re.I) for r in lex.itertuples() if int(r.rule_id) in labelled]
    want = {}
    for source, table in (("index", "index_notes"), ("history", "history_notes")):
        for row in pd.read_parquet(f"{sf001}/{table}.parquet").itertuples():
            text = clean[row.note_text]
            hit = any(m.end() > m.start() for rx in compiled for m in rx.finditer(text))
            n, t = want.get((source, row.note_type), (0, 0))
            want[(source, row.note_type)] = (n + 1, t + int(hit))
    got = {(r["source"], r["note_type"]): (r["notes"], r["tagged_notes"])
           for r in jobs.note_type_hit_rates(spark, sf001).collect()}
    assert got == want


def test_label_first_documented_equals_brute_force(spark, sf001):
    model = [r for r in jobs.nlp_model(spark, sf001).collect() if r["note_date"] is not None]
    index = pd.read_parquet(f"{sf001}/index_notes.parquet")
    index_date = index.dropna(subset=["note_date"]).groupby("pat_enc_csn_id")["note_date"].min().to_dict()
    first = {}
    for r in model:
        k = (r["index_pat_enc_csn_id"], r["concept_term"])
        first[k] = min(first.get(k, r["note_date"]), r["note_date"])
    want = {(e, lab, d, (index_date[e] - d).days) for (e, lab), d in first.items() if e in index_date}
    got = {tuple(r) for r in jobs.label_first_documented(spark, sf001).collect()}
    assert got == want and len(got) > 0
