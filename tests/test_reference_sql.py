"""Spark results against the reference SQL run on DuckDB, on the test tables."""

import pytest

from chartsift import jobs
from chartsift.functions import tagging
from chartsift.operators import cleaning, quality
from chartsift.sources import feed, notes
from tests.helpers import duck_over, duck_rows, rows_of

TABLES = ["index_notes", "history_notes", "lexicon", "cleaning_rules", "tag_rules", "note_feed"]

CASES = [
    (jobs.validated_index_notes, notes.VALIDATED_INDEX_NOTES_SQL),
    (jobs.validated_history_notes, notes.VALIDATED_HISTORY_NOTES_SQL),
    (jobs.lexicon_labels, tagging.LEXICON_LABELS_SQL),
    (jobs.lexicon_labels_multilabel, tagging.LEXICON_LABELS_MULTILABEL_SQL),
    (jobs.excluded_notes, cleaning.EXCLUDED_NOTES_SQL),
    (jobs.history_note_fanout, quality.HISTORY_NOTE_FANOUT_SQL),
    (jobs.history_completeness, quality.HISTORY_COMPLETENESS_SQL),
    (jobs.history_index_leaks, quality.HISTORY_INDEX_LEAKS_SQL),
    (jobs.out_of_window_history, quality.OUT_OF_WINDOW_HISTORY_SQL),
    (jobs.window_bounds_mismatch, quality.WINDOW_BOUNDS_MISMATCH_SQL),
    (jobs.orphan_history, quality.ORPHAN_HISTORY_SQL),
    (jobs.duplicate_note_rows, quality.DUPLICATE_NOTE_ROWS_SQL),
    (jobs.encounter_patient_conflicts, quality.ENCOUNTER_PATIENT_CONFLICTS_SQL),
    (jobs.lexicon_duplicates, quality.LEXICON_DUPLICATES_SQL),
    (jobs.note_feed_dates, feed.NOTE_FEED_DATES_SQL),
    (jobs.note_feed_ingest, feed.NOTE_FEED_INGEST_SQL),
    (jobs.note_feed_latest, feed.NOTE_FEED_LATEST_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    import os

    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = job(spark, folder)
    con = duck_over(folder, TABLES)
    assert rows_of(got) == duck_rows(con, sql, got.columns)
