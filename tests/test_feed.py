"""Typing of the raw text note feed, against a plain-Python reading of its rules."""

import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest

from chartsift import jobs

ID = re.compile(r"^[0-9]+$")


def py_date(v):
    v = (v or "").strip()
    if not v:
        return None, False
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
                         (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pattern, v, re.ASCII):
            try:
                return dt.datetime.strptime(v, fmt).date(), False
            except ValueError:
                return None, True
    return None, True


def py_id(v):
    v = (v or "").strip()
    if not v:
        return None, False
    if ID.match(v) and int(v) < 2 ** 63:
        return int(v), False
    return None, True


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_feed_dates_and_ingest(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    feed = pd.read_parquet(f"{folder}/note_feed.parquet")
    want_dates, want_valid = Counter(), Counter()
    for r in feed.itertuples():
        parsed = {c: py_date(getattr(r, c)) for c in ("note_date", "start_date", "end_date")}
        bad = tuple(c for c in ("note_date", "start_date", "end_date") if parsed[c][1])
        want_dates[(r.note_id, int(r.revision), *[parsed[c][0] for c in parsed], bad)] += 1
        ids = {c: py_id(getattr(r, c)) for c in ("note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id")}
        if not bad and not any(v[1] for v in ids.values()):
            want_valid[(ids["note_id"][0], ids["pat_enc_csn_id"][0], parsed["note_date"][0],
                        r.note_text if r.note_text != "" else None, int(r.revision))] += 1
    got_dates = Counter((r["note_id"], r["revision"], r["note_date"], r["start_date"], r["end_date"],
                         tuple(r["bad_columns"])) for r in jobs.note_feed_dates(spark, folder).collect())
    assert got_dates == want_dates
    got_valid = Counter((r["note_id"], r["pat_enc_csn_id"], r["note_date"], r["note_text"], r["revision"])
                        for r in jobs.note_feed_ingest(spark, folder).collect())
    assert got_valid == want_valid


def test_feed_latest_keeps_newest_revision(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = jobs.note_feed_ingest(spark, folder).toPandas()
    latest = jobs.note_feed_latest(spark, folder).toPandas()
    assert latest["note_id"].is_unique
    best = valid.sort_values(["revision", "extracted_at"]).groupby("note_id").tail(1)
    merged = best.merge(latest, on="note_id", suffixes=("_w", "_g"))
    assert len(merged) == len(latest) == valid["note_id"].nunique()
    assert (merged["revision_w"] == merged["revision_g"]).all()
    assert (merged["extracted_at_w"] == merged["extracted_at_g"]).all()
