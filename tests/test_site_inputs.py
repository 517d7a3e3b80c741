"""Builds with a site's own cleaner, notes without ids, and cohorts too large to broadcast."""

import pytest

from chartsift import jobs
from chartsift.plans.build import FeatureBuild
from chartsift.session import broadcast_rows_limit
from chartsift.sources.notes import with_note_ids
from tests.helpers import rows_of
from tests.test_handmade_fixture import inputs  # the small hand-made notes


@pytest.fixture
def broadcast_threshold(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    yield lambda value: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_site_cleaner_replaces_the_rules(inputs):
    idx, hist, lex = inputs
    # A made-up cleaner that turns one word into another and gives null for no text.
    build = FeatureBuild(idx, hist, lex, cleaner=lambda text: text and text.replace("angry", "sad"))
    plain = FeatureBuild(idx, hist, lex)
    labels = {r["concept_term"] for r in plain.nlp_model.collect()}
    cleaned = {r["concept_term"] for r in build.nlp_model.collect()}
    assert len(cleaned) < len(labels) and cleaned < labels
    assert rows_of(build.nlp_positive) == rows_of(plain.nlp_positive)


def test_site_cleaner_job_returns_every_row_written(spark, odd_dir):
    rows = jobs.feature_build_site_cleaner(spark, odd_dir)
    assert {r["output"] for r in rows.select("output").distinct().collect()} == {"nlp_positive", "nlp_model", "nlp_index"}
    assert rows.where("output = 'nlp_positive'").where("note_count is null or note_date is not null").count() == 0


def test_screening_lines_are_dropped():
    assert jobs.without_screening_lines(None) == ""
    assert jobs.without_screening_lines("a\nScreening template: x\n b ") == "a   b "


def test_note_ids_are_unique_and_stable(spark, odd_dir):
    notes = jobs.read_table(spark, odd_dir, "history_notes").drop("note_id")
    notes = notes.union(notes)
    ids = with_note_ids(notes)
    assert ids.where("note_id is null").count() == 0
    assert ids.select("note_id").distinct().count() == notes.count()
    assert rows_of(ids) == rows_of(with_note_ids(notes.repartition(5)))


def test_feature_tables_do_not_depend_on_note_ids(inputs):
    idx, hist, lex = inputs
    keyed = FeatureBuild(with_note_ids(idx.drop("note_id")), with_note_ids(hist.drop("note_id")), lex)
    given = FeatureBuild(idx, hist, lex)
    for name, table in given.outputs().items():
        assert rows_of(keyed.outputs()[name]) == rows_of(table), name


@pytest.mark.parametrize("value,rows", [("64MB", 2097152), ("100m", 3276800), ("10485760b", 327680), ("-1", 0)])
def test_broadcast_bound_reads_units(spark, broadcast_threshold, value, rows):
    broadcast_threshold(value)
    assert broadcast_rows_limit(spark) == rows


@pytest.mark.parametrize("name", ["nlp_model", "nlp_positive"])
def test_large_cohorts_never_shuffle_note_text(spark, inputs, broadcast_threshold, name):
    want = rows_of(getattr(FeatureBuild(*inputs), name))
    broadcast_threshold("-1")
    table = getattr(FeatureBuild(*inputs), name)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = table._jdf.queryExecution().explainString(mode).split("\n\n")
    exchanges = [s for s in steps if ") Exchange" in s and "Arguments: hashpartitioning" in s]
    assert exchanges and not any("note_text" in s or "_clean" in s for s in exchanges)
    assert rows_of(table) == want
