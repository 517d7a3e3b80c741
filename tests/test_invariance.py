"""Invariances of the feature tables: repeated and repartitioned notes, the exact attach join."""

from collections import Counter

from pyspark.sql import functions as F

from chartsift import jobs
from chartsift.operators.attach import attach_exact
from chartsift.plans.build import FeatureBuild


def tables(b):
    return {name: Counter(tuple(r) for r in df.collect())
            for name, df in (("positive", b.nlp_positive), ("model", b.nlp_model), ("index", b.nlp_index))}


def test_repeated_and_repartitioned_notes_change_nothing(spark, odd_dir):
    base = jobs.build(spark, odd_dir)
    doubled = FeatureBuild(
        index_notes=base.index_notes.unionByName(base.index_notes).repartition(5, "note_id"),
        history_notes=base.history_notes.unionByName(base.history_notes).repartition(3),
        lexicon=base.lexicon, cleaning_rules=base.cleaning_rules, tag_rules=base.tag_rules)
    assert tables(doubled) == tables(base)


def test_attaching_by_note_keys_changes_no_model_row(spark, odd_dir):
    b = jobs.build(spark, odd_dir)
    attached = attach_exact(b.cohort_history, b.tagged_history_hits)
    via_join = attached.filter(F.coalesce(F.col("pat_enc_csn_id") != F.col("index_pat_enc_csn_id"), F.lit(True))) \
        .select("index_pat_enc_csn_id", "note_date", "concept_term").distinct()
    assert Counter(tuple(r) for r in via_join.collect()) == Counter(tuple(r) for r in b.nlp_model.collect())
