"""The note loader: header normalisation, required columns, typing."""

import pytest

from chartsift.sources.notes import MissingColumnsError, validate_notes


def test_lowercases_and_drops_extras(spark):
    df = spark.createDataFrame(
        [("1", "2", "3", "2021-01-02", "Text", "2020-01-02", "2021-01-01", "x")],
        "NOTE_ID string, StudyId string, PAT_ENC_CSN_ID string, Note_Date string, NOTE_TEXT string, "
        "start_date string, END_DATE string, note_type string")
    out = validate_notes(df)
    assert out.columns == ["note_id", "studyid", "pat_enc_csn_id", "note_date", "note_text", "start_date", "end_date"]
    row = out.first()
    assert row["note_id"] == 1 and str(row["note_date"]) == "2021-01-02" and row["note_text"] == "Text"


def test_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "note_id bigint, studyid bigint")
    with pytest.raises(MissingColumnsError) as err:
        validate_notes(df, history=True)
    msg = str(err.value)
    for c in ("index_pat_enc_csn_id", "pat_enc_csn_id", "note_date", "note_text", "start_date", "end_date"):
        assert c in msg


def test_text_dates_in_a_site_format(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("1", "2", "3", "01/02/2021", "t", "01/02/2020", "01/01/2021")],
        "note_id string, studyid string, pat_enc_csn_id string, note_date string, note_text string, "
        "start_date string, end_date string")
    row = validate_notes(df, date_format="MM/dd/yyyy").first()
    assert row["note_date"] == dt.date(2021, 1, 2) and row["end_date"] == dt.date(2021, 1, 1)


def test_bad_text_date_fails(spark):
    df = spark.createDataFrame(
        [("1", "2", "3", "2021-02-30", "t", "2020-01-02", "2021-01-01")],
        "note_id string, studyid string, pat_enc_csn_id string, note_date string, note_text string, "
        "start_date string, end_date string")
    with pytest.raises(Exception):
        validate_notes(df).collect()
