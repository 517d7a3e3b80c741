"""Notes that arrive in batches: how a batch is dealt out."""

import datetime as dt

from pyspark.sql import functions as F

from chartsift.plans.build import FeatureBuild
from chartsift.session import deal_out, scratch_dir
from chartsift.streaming import read_history_stream, stream_nlp_model


def test_notes_of_one_file_are_dealt_out_evenly(spark):
    run = scratch_dir(spark, "test-stream")
    notes = spark.range(0, 8_000, 1, 1)
    notes.write.parquet(f"{run}/landing")
    arrived = read_history_stream(spark, f"{run}/landing", notes.schema).withColumn("task", F.spark_partition_id())
    query = arrived.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
    query.start(f"{run}/out").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    assert out.select("id").distinct().count() == out.count() == 8_000
    sizes = [r["count"] for r in out.groupBy("task").count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    assert max(sizes) <= 2 * min(sizes)


def test_a_period_in_few_of_many_splits_is_dealt_out_evenly(spark):
    period = spark.range(0, 320_000, 1, 32).where("id < 8000")
    sizes = [r["count"] for r in deal_out(period).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    assert sum(sizes) == 8_000 and max(sizes) <= 2 * min(sizes)


def test_streams_clean_only_the_notes_of_a_large_cohort(spark):
    """Made-up notes; the cohort counts as large, and a note outside it cannot be cleaned."""

    def clean(text):
        if text == "unreadable":
            raise ValueError(text)
        return text

    day = dt.date(2020, 1, 5)
    index = spark.createDataFrame([(1, 7, 10, day, "has anxiety", day, day), (2, 8, 20, day, "well", day, day)],
                                  "note_id long, studyid long, pat_enc_csn_id long, note_date date, note_text string, start_date date, end_date date")
    history = spark.createDataFrame([(3, 7, 10, 11, day, "anxiety", day, day), (4, 8, 20, 21, day, "unreadable", day, day)],
                                    "note_id long, studyid long, index_pat_enc_csn_id long, pat_enc_csn_id long, note_date date, note_text string, start_date date, end_date date")
    lexicon = spark.createDataFrame([(1, "symptom", "anxiety", "anxiety")], "rule_id int, concept string, term string, regex string")
    run = scratch_dir(spark, "test-stream-cohort")
    history.write.parquet(f"{run}/landing")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build = FeatureBuild(index, history, lexicon, cleaner=clean)
        stream_nlp_model(spark, build, f"{run}/landing", history.schema, f"{run}/model", f"{run}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [tuple(r) for r in spark.read.parquet(f"{run}/model").select("index_pat_enc_csn_id", "note_date").collect()] == [(10, day)]
