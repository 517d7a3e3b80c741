"""Plan shape and edge cases: no pair-generating joins, matching once, empty inputs."""

import pytest
from pyspark.sql import functions as F

from chartsift import jobs
from chartsift.plans.build import FeatureBuild
from chartsift.session import scratch_dir


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "nlp_model", "nlp_positive", "nlp_index", "nlp_regex", "attach_in_window", "attach_exact",
    "label_cooccurrence", "frequent_hit_contexts", "review_sample_per_label", "duplicate_note_rows",
])
def test_no_pair_generating_joins(spark, odd_dir, name):
    text = plan_of(getattr(jobs, name)(spark, odd_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name,times", [("nlp_model", 1), ("nlp_positive", 1), ("nlp_index", 1)])
def test_matching_runs_once_per_note_table(spark, odd_dir, name, times):
    text = plan_of(getattr(jobs, name)(spark, odd_dir))
    assert text.count("ArrowEvalPython") == times


def test_note_text_never_shuffled_for_duplicates(spark, odd_dir):
    text = plan_of(jobs.duplicate_note_rows(spark, odd_dir))
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "note_text" not in line


def test_empty_inputs_give_typed_empty_tables(spark, odd_dir):
    b = jobs.build(spark, odd_dir, context=30)
    empty = FeatureBuild(
        index_notes=b.index_notes.limit(0), history_notes=b.history_notes.limit(0), lexicon=b.lexicon,
        cleaning_rules=b.cleaning_rules, tag_rules=b.tag_rules, options=b.options)
    for name, df in empty.outputs().items():
        assert df.count() == 0, name
    assert dict(empty.nlp_model.dtypes) == {
        "index_pat_enc_csn_id": "bigint", "note_date": "date", "concept_term": "string"}
    assert dict(empty.nlp_positive.dtypes) == {"pat_enc_csn_id": "bigint", "note_count": "int"}


def test_window_switch_drops_out_of_window_history(spark, odd_dir):
    windowed = jobs.build(spark, odd_dir, window=True).cohort_history
    outside = windowed.filter(~F.coalesce(
        F.col("note_date").between(F.col("start_date"), F.col("end_date")), F.lit(False)))
    assert outside.count() == 0
