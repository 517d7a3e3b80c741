"""Tables that grow by batches, and builds whose inputs arrive or lie in other forms."""

import base64
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartsift import jobs
from chartsift.operators import features
from chartsift.plans.build import FeatureBuild
from chartsift.plans.incremental import FeatureStore, add_batch, newest
from chartsift.plans.note_store import NoteStoreBuild
from chartsift.session import scratch_dir
from chartsift.sources.notes import MissingColumnsError, read_notes, read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def configuration(spark, folder):
    tables = {name: read_table(spark, folder, name) for name in ("cleaning_rules", "tag_rules")}
    return {"lexicon": jobs.lexicon_table(spark, folder), **tables}


def test_batches_are_added_once_and_read_by_their_last_value(spark):
    table = scratch_dir(spark, "test-table")
    schema = "pattern string, frequency int"
    add_batch(spark.createDataFrame([("a", 1), (None, 1)], schema), table, 1)
    add_batch(spark.createDataFrame([("a", 5)], schema), table, 1)
    add_batch(spark.createDataFrame([("a", 2), ("b", None)], schema), table, 2)
    assert rows(newest(spark.read.parquet(table), "pattern")) == Counter([("a", 2), (None, 1), ("b", None)])


def test_late_encounters_bring_their_history(spark, configuration):
    """Made-up notes: encounter 9 has its first tagged note in batch 2, its history in batch 1; 8 has no hit at all."""
    index = "note_id long, studyid long, pat_enc_csn_id long, note_date date, note_text string, start_date date, end_date date"
    history = index.replace("pat_enc_csn_id long", "index_pat_enc_csn_id long, pat_enc_csn_id long")

    def made(schema, *found):
        notes = spark.createDataFrame([(*r, None, None) for r in found], schema.replace("note_date date", "note_date string"))
        return notes.withColumn("note_date", F.col("note_date").cast("date"))

    index_notes = [made(index, (1, 7, 8, "2022-01-01", "well child")), made(index, (2, 7, 9, "2022-02-01", "feels depressed"), (3, 6, 8, None, "sad and depressed"))]
    history_notes = [
        made(history, (4, 7, 9, 3, "2021-06-01", "depressed"), (5, 7, 9, 9, "2021-06-02", "depressed"), (4, 7, 9, 3, "2021-06-01", "depressed")),
        made(history, (6, 7, 8, 3, "2021-07-01", "height and weight")),
    ]
    build = FeatureBuild(index_notes=index_notes[0], history_notes=history_notes[0], **configuration)
    store = FeatureStore(build, scratch_dir(spark, "test-store"), key="int")
    for batch in (1, 2, 2):
        store.add_notes(F.lit(batch), index_notes[batch - 1], history_notes[batch - 1])
        store.update(batch)
        seen = FeatureBuild(
            index_notes=index_notes[0] if batch == 1 else index_notes[0].union(index_notes[1]),
            history_notes=history_notes[0] if batch == 1 else history_notes[0].union(history_notes[1]), **configuration)
        for name in ("nlp_positive", "nlp_model", "nlp_index"):
            assert rows(getattr(store, name)()) == rows(getattr(seen, name)), (batch, name)
    assert store.nlp_positive(1).count() == 0
    assert rows(store.nlp_positive()) == Counter([(9, 2), (8, 0)])


def test_note_store_build_equals_a_plain_join(spark, folder, configuration):
    columns = ["note_id", "studyid", "pat_enc_csn_id", "note_date", "note_text"]
    index = read_table(spark, folder, "index_notes")
    store = index.select(columns).union(read_table(spark, folder, "history_notes").select(columns)).distinct()
    encounters = index.groupBy("studyid", "pat_enc_csn_id").agg(F.date_add(F.min("start_date"), 365).alias("index_date"))
    build = NoteStoreBuild.over(store, encounters, **configuration)

    bounds = ["date_sub(index_date, 365) start_date", "date_sub(index_date, 1) end_date"]
    own = store.join(encounters.drop("studyid"), "pat_enc_csn_id").selectExpr(*columns, *bounds)
    year = "s.studyid = e.studyid and note_date >= date_sub(index_date, 365) and note_date < index_date and not s.pat_enc_csn_id <=> e.pat_enc_csn_id"
    history = store.alias("s").join(encounters.alias("e"), F.expr(year)).selectExpr("s.*", "e.pat_enc_csn_id index_pat_enc_csn_id", *bounds)
    plain = FeatureBuild(index_notes=own, history_notes=history, **configuration)
    for name in ("nlp_positive", "nlp_model", "nlp_index"):
        found = rows(getattr(build, name))
        assert found and found == rows(getattr(plain, name)), name


def test_notes_without_ids_load_when_asked(spark, folder, tmp_path, configuration):
    """CSV extracts with only the documented columns."""
    loaded = {}
    for table, history in (("index_notes", False), ("history_notes", True)):
        notes = read_table(spark, folder, table).drop("note_id", "note_type", "filed_at")
        path = str(tmp_path / f"{table}.csv")
        notes.write.option("header", "true").option("escape", '"').csv(path)
        with pytest.raises(MissingColumnsError, match="note_id"):
            read_notes(spark, path, history=history)
        loaded[table] = read_notes(spark, path, history=history, add_ids=True)
        assert loaded[table].select("note_id").distinct().count() == notes.count()
    build = FeatureBuild(**loaded, **configuration)
    assert features.nlp_model(build.tagged_history_hits).count() == jobs.nlp_model(spark, folder).count()


def test_sas_extracts_load(spark, folder, tmp_path):
    """Real SAS files of three encodings, against pandas reading them one by one."""
    import io

    import pandas as pd

    want = Counter()
    extracts = read_table(spark, folder, "sas_extracts").where("kind = 'history'").collect()
    for r in extracts:
        content = base64.b64decode(r["content"])
        (tmp_path / r["file_name"]).write_bytes(content)
        notes = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding=r["encoding"]).rename(columns=str.lower)
        for n in notes.itertuples():
            want[int(n.studyid), int(n.index_pat_enc_csn_id), None if pd.isna(n.note_date) else n.note_date.date(), None if pd.isna(n.note_text) else n.note_text] += 1
    found = read_notes(spark, str(tmp_path), history=True, fmt="sas7bdat", add_ids=True)
    assert rows(found.select("studyid", "index_pat_enc_csn_id", "note_date", "note_text")) == want
    assert len({r["encoding"] for r in extracts}) > 1 and any(text and not text.isascii() for *_, text in want)
    with pytest.raises(Exception, match="lacks the columns department"):
        read_notes(spark, str(tmp_path), "department", history=True, fmt="sas7bdat", add_ids=True).count()


def test_resume_mode_never_needs_deleting(spark):
    from chartsift.plans.sinks import resume_mode, write_text_file

    root = scratch_dir(spark, "test-resume")
    assert resume_mode(spark, f"{root}/new") == "errorifexists"
    write_text_file(spark, f"{root}/cut/_temporary/0/part-0", "x")
    assert resume_mode(spark, f"{root}/cut") == "append"
    write_text_file(spark, f"{root}/half/part-00000.csv", "x")
    with pytest.raises(RuntimeError):
        resume_mode(spark, f"{root}/half")
    spark.range(1).write.parquet(f"{root}/done")
    assert resume_mode(spark, f"{root}/done") is None
