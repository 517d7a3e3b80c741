"""Cohort selection and the history filters that depend on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort(tagged_index_hits: DataFrame) -> DataFrame:
    """Distinct index encounters with at least one tagged hit in their own notes."""
    return tagged_index_hits.select("pat_enc_csn_id").distinct()


def in_cohort(df: DataFrame, cohort_ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a cohort encounter (null-safe semi join).

    The join strategy is left to the planner: with adaptive execution a small
    cohort is broadcast after its size is measured, a large one is shuffled,
    and a skewed encounter is split.
    """
    ids = cohort_ids.select(F.col("pat_enc_csn_id").alias("_cohort_id"))
    return df.join(ids, df[key].eqNullSafe(ids["_cohort_id"]), "left_semi")


def without_index_encounter(history: DataFrame) -> DataFrame:
    """Drop history rows that are notes of their own index encounter.

    A row where either id is null counts as a different encounter and stays.
    """
    differs = F.col("pat_enc_csn_id") != F.col("index_pat_enc_csn_id")
    return history.filter(F.coalesce(differs, F.lit(True)))


def in_lookback_window(history: DataFrame) -> DataFrame:
    """Keep rows with start_date <= note_date <= end_date (nulls fail)."""
    return history.filter(F.col("note_date").between(F.col("start_date"), F.col("end_date")))
