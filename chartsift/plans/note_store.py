"""The feature build from one store of patient notes and a list of index encounters.

A site that keeps all notes in one table needs no prepared history: an
encounter's history is what its patient's notes of the year before say. A note
lies in the look-back year of many encounters, so it is matched once, and only
its narrow hits are joined with the encounters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.operators.attach import in_windows
from chartsift.operators.cohort import in_cohort, without_index_encounter
from chartsift.plans.build import FeatureBuild
from chartsift.session import broadcast_rows_limit, keep
from chartsift.sources.notes import as_note_rows

STORE_COLUMNS = ["note_id", "studyid", "pat_enc_csn_id", "note_date", "note_text"]


def look_back(windows: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of a patient for each of the patient's encounters whose window holds their date, but for its own."""
    return without_index_encounter(in_windows(windows.withColumnRenamed("pat_enc_csn_id", "index_pat_enc_csn_id"), rows))


@dataclass
class NoteStoreBuild(FeatureBuild):
    """A feature build whose inputs are derived; make one with :meth:`over`."""

    store: DataFrame | None = None
    windows: DataFrame | None = None

    @classmethod
    def over(cls, store: DataFrame, encounters: DataFrame, days: int = 365, **configuration) -> NoteStoreBuild:
        """``store`` has one row for each note; ``encounters`` has ``studyid``, ``pat_enc_csn_id`` and ``index_date``.

        History is what is dated 1 to ``days`` days before the index date;
        undated notes are none. An encounter's own notes are its index notes.
        ``configuration`` is that of :class:`FeatureBuild`.
        """
        store = store.select(STORE_COLUMNS)
        bounds = [F.date_sub("index_date", n).alias(c) for c, n in (("start_date", days), ("end_date", 1))]
        windows = encounters.select("studyid", "pat_enc_csn_id", *bounds)
        own = windows.groupBy("pat_enc_csn_id").agg(F.min("start_date").alias("start_date"), F.min("end_date").alias("end_date"))
        return cls(index_notes=store.join(own, "pat_enc_csn_id"), history_notes=look_back(windows, store), store=store, windows=windows, **configuration)

    @cached_property
    def history_hits(self) -> DataFrame:
        if self.options.context > 0:
            # the audit table shows each history row with its text
            return self._hits(self.cohort_history)
        windows = in_cohort(self.windows, self.cohort_ids, "pat_enc_csn_id")
        patients = keep(windows.select("studyid").distinct())
        few = patients.count() <= broadcast_rows_limit(patients.sparkSession)
        notes = self.store.join(F.broadcast(patients), "studyid", "left_semi") if few else self.store
        unknown = {"index_pat_enc_csn_id": "bigint", "start_date": "date", "end_date": "date"}
        hits = self._hits(self._clean(as_note_rows(notes.withColumns({c: F.lit(None).cast(t) for c, t in unknown.items()}), is_index=False)))
        return look_back(windows, hits.drop(*unknown)).select(hits.columns)
