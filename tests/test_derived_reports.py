"""Features as live scoring saw them, and what the cleaning rules change, on made-up notes."""

import datetime as dt

import pytest

from chartsift import jobs
from chartsift.sources.notes import read_table


@pytest.fixture(scope="module")
def site(spark, data_root, tmp_path_factory):
    """Encounter 9 is found by its second note, signed on the 10th; 8 only by a note that its site blanks."""
    folder = str(tmp_path_factory.mktemp("site"))
    for table in ("lexicon", "tag_rules"):
        read_table(spark, f"{data_root}/sf0.001", table).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame([(1, "exclude", "entered in error")], "rule_id int, kind string, pattern string").write.parquet(f"{folder}/cleaning_rules.parquet")
    start, end, day = dt.date(2021, 1, 1), dt.date(2021, 12, 31), dt.date(2022, 1, 1)

    def signed(n: int) -> dt.datetime:
        return dt.datetime(2022, 1, n)

    columns = "note_id long, studyid long, pat_enc_csn_id long, note_date date, note_text string, start_date date, end_date date, note_type string, filed_at timestamp"
    index = [
        (1, 7, 9, day, "well child", start, end, "x", signed(5)),
        (2, 7, 9, day, "feels depressed", start, end, "x", signed(10)),
        (3, 6, 8, day, "note entered in error, depressed", start, end, "x", signed(5)),
    ]
    history = [
        (4, 7, 3, dt.date(2021, 5, 1), "depressed", start, end, "x", signed(1), 9),
        (5, 7, 3, dt.date(2021, 6, 1), "depressed", start, end, "x", signed(20), 9),
        (6, 6, 3, dt.date(2021, 7, 1), "depressed", start, end, "x", signed(1), 8),
    ]
    spark.createDataFrame(index, columns).write.parquet(f"{folder}/index_notes.parquet")
    spark.createDataFrame(history, f"{columns}, index_pat_enc_csn_id long").write.parquet(f"{folder}/history_notes.parquet")
    return folder


def test_only_signed_notes_count_when_scoring(spark, site):
    found = jobs.scoring_time_features(spark, site).collect()
    assert {(r["output"], r["pat_enc_csn_id"], r["scored_at"].day, r["note_count"], r["note_date"]) for r in found} == {
        ("nlp_positive", 9, 10, 1, None),
        ("nlp_model", 9, 10, None, dt.date(2021, 5, 1)),
    }
    assert len(found) == 2


def test_cleaning_removes_what_only_blanked_notes_say(spark, site):
    found = jobs.cleaning_rules_impact(spark, site).collect()
    assert {(r["output"], r["change"], r["pat_enc_csn_id"]) for r in found} == {(t, "removed", 8) for t in ("nlp_positive", "nlp_model", "nlp_index")}


def test_history_lacks_no_listed_note(spark, site):
    assert {tuple(r) for r in jobs.history_completeness(spark, site).collect()} == {(9, 2, 0), (8, 1, 0)}
