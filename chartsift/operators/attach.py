"""Attaching hits to encounters: by exact note keys, or by patient and look-back window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTACH_KEYS = ["studyid", "pat_enc_csn_id", "index_pat_enc_csn_id", "start_date", "end_date", "note_date"]


def attach_exact(history_rows: DataFrame, tagged_history_hits: DataFrame) -> DataFrame:
    """Every (history row, tagged hit) pair sharing the six note keys, nulls equal.

    A many-to-many equi-join: repeated rows and notes sharing the keys
    multiply. Adaptive execution splits a skewed key across tasks.
    """
    left = history_rows.select(*ATTACH_KEYS, "note_id")
    right = tagged_history_hits.select(
        *[F.col(k).alias(f"_r_{k}") for k in ATTACH_KEYS],
        F.col("note_id").alias("hit_note_id"), "rule_id", "match_no", "capture", "concept_term")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in ATTACH_KEYS])
    return left.join(right, cond, "inner").select(
        "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date", "start_date", "end_date",
        "note_id", "hit_note_id", "rule_id", "match_no", "capture", "concept_term")


def _month_no(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def in_windows(encounters: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row of a patient for each of the patient's encounters whose window holds its ``note_date``.

    ``encounters``: (studyid, index_pat_enc_csn_id, start_date, end_date);
    ``rows``: studyid, note_date and others. A pair matches on equal studyid
    and start_date <= note_date <= end_date.

    This is a range join. Each encounter's window is cut into the calendar
    months it spans (13 at most for a year), and the join key is (patient,
    month); each note falls in one month, so every matching pair is produced
    exactly once, and a patient with very many notes is spread over months
    instead of pairing every encounter with every note.
    """
    months = F.sequence(_month_no(F.col("start_date")), _month_no(F.col("end_date")))
    windows = encounters.where("start_date <= end_date").select(
        F.col("studyid").alias("_sid"), "index_pat_enc_csn_id", "start_date", "end_date", F.explode(months).alias("_month"))
    dated = rows.where("note_date is not null")
    return dated.join(
        windows,
        (dated["studyid"] == windows["_sid"]) & (_month_no(dated["note_date"]) == windows["_month"])
        & dated["note_date"].between(windows["start_date"], windows["end_date"]),
    ).drop("_sid", "_month")


def attach_in_window(encounters: DataFrame, tagged_notes: DataFrame) -> DataFrame:
    """Link encounters to their patient's tagged notes dated inside the look-back window.

    ``encounters``: (studyid, pat_enc_csn_id, start_date, end_date);
    ``tagged_notes``: (studyid, note_id, note_date, concept_term). See :func:`in_windows`.
    """
    windows = encounters.withColumnRenamed("pat_enc_csn_id", "index_pat_enc_csn_id")
    return in_windows(windows, tagged_notes).select("index_pat_enc_csn_id", "note_id", "note_date", "concept_term").distinct()
