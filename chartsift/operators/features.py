"""The feature tables: nlp_positive, nlp_model, nlp_index and the nlp_regex audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartsift.operators.cohort import without_index_encounter

REGEX_COLUMNS = [
    "is_index", "note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date",
    "note_text", "start_date", "end_date", "rule_id", "match_no", "concept", "term", "capture",
    "precontext", "postcontext", "concept_term",
]


def hit_days_per_encounter(history_hits: DataFrame) -> DataFrame:
    """(studyid, index_pat_enc_csn_id, hit_days): distinct non-null hit dates.

    Any hit counts, tagged or not. Groups exist only where there is a hit; rows
    with a null patient or encounter id form no group. The distinct count is
    planned as two partial aggregations, so a patient with very many notes
    is reduced to its distinct dates before any shuffle.
    """
    return (
        history_hits
        .filter(F.col("studyid").isNotNull() & F.col("index_pat_enc_csn_id").isNotNull())
        .groupBy("studyid", "index_pat_enc_csn_id")
        .agg(F.count_distinct("note_date").alias("hit_days"))
    )


def seen_encounters(cohort_history: DataFrame) -> DataFrame:
    """Distinct index encounters (as pat_enc_csn_id) that have history rows."""
    return cohort_history.filter(F.col("index_pat_enc_csn_id").isNotNull()).select(
        F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id")).distinct()


def with_zero_rows(counted: DataFrame, seen: DataFrame) -> DataFrame:
    """``counted`` (pat_enc_csn_id, note_count) plus a 0 row per ``seen`` encounter without one.

    Both inputs are unioned and each encounter's few rows (one per patient,
    plus its seen marker) are looked at together, so the counted rows are
    computed once rather than again for an anti join.
    """
    both = counted.select("pat_enc_csn_id", "note_count", F.lit(1).alias("_counted")).unionByName(
        seen.select("pat_enc_csn_id", F.lit(0).alias("note_count"), F.lit(0).alias("_counted")))
    any_counted = F.max("_counted").over(Window.partitionBy("pat_enc_csn_id"))
    return both.withColumn("_any", any_counted).filter(
        (F.col("_counted") == 1) | (F.col("_any") == 0)).select("pat_enc_csn_id", "note_count")


def nlp_positive(
    history_hits: DataFrame,
    cohort_history: DataFrame,
    cohort_ids: DataFrame | None = None,
    all_cohort: bool = False,
) -> DataFrame:
    """(pat_enc_csn_id, note_count) per cohort encounter with history.

    One row per (patient, encounter) group of ``hit_days_per_encounter``, plus a
    zero row for each encounter of the cohort's history without hits. With
    ``all_cohort`` a cohort encounter without any history also gets a zero row.
    """
    days = hit_days_per_encounter(history_hits)
    counted = days.select(
        F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"),
        F.col("hit_days").cast("int").alias("note_count"),
    )
    seen = seen_encounters(cohort_history)
    out = with_zero_rows(counted, seen)
    if all_cohort:
        if cohort_ids is None:
            raise ValueError("all_cohort needs the cohort")
        none = cohort_ids.select("pat_enc_csn_id").join(seen, "pat_enc_csn_id", "left_anti")
        out = out.unionByName(none.select("pat_enc_csn_id", F.lit(0).alias("note_count")))
    return out


def nlp_model(tagged_history_hits: DataFrame) -> DataFrame:
    """Distinct (index_pat_enc_csn_id, note_date, concept_term) of prior notes.

    Notes of the index encounter itself are dropped; null dates stay.
    """
    return (
        without_index_encounter(tagged_history_hits)
        .select("index_pat_enc_csn_id", "note_date", "concept_term")
        .distinct()
    )


def nlp_index(tagged_index_hits: DataFrame) -> DataFrame:
    """Distinct (pat_enc_csn_id, note_date, concept_term, text_string) of index notes."""
    return tagged_index_hits.select(
        "pat_enc_csn_id", "note_date", "concept_term", F.col("capture").alias("text_string")
    ).distinct()


def nlp_regex(tagged_index_hits: DataFrame, tagged_history_hits: DataFrame) -> DataFrame:
    """Every tagged hit with context, from index notes and the cohort's history.

    One row per hit occurrence (and label); the note's cleaned text is kept.
    """
    return tagged_index_hits.select(*REGEX_COLUMNS).unionByName(tagged_history_hits.select(*REGEX_COLUMNS))
