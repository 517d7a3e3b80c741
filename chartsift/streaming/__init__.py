"""Structured Streaming jobs over history notes that arrive as files.

History rows land as files in a folder, in filing order. Each job reads that
folder as a stream, with progress kept in a checkpoint folder so that a stop
and restart neither loses nor repeats a row:

* ``stream_concept_hits`` appends hits through the file sink, which commits
  each micro-batch exactly once;
* ``stream_cleaning_counts`` keeps running counts in Spark's state store;
* ``stream_nlp_model`` drops triples it has already seen with streaming
  deduplication (the keys live in the state store) and appends only new ones
  through the file sink;
* ``stream_nlp_positive`` keeps de-duplicated hit dates and their counts in
  the state store.

Counts that changed in a micro-batch are added to a table under the batch id,
so a replayed batch is skipped; readers take each count's last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartsift.functions.config import CleaningRules, lexicon_rules
from chartsift.operators.cleaning import clean_notes, fired_rules
from chartsift.operators.extract import concept_hits
from chartsift.operators.features import with_zero_rows
from chartsift.plans.build import FeatureBuild
from chartsift.plans.incremental import add_batch, newest
from chartsift.session import deal_out
from chartsift.sources.notes import as_note_rows, validate_notes

STREAM_HIT_COLUMNS = ["note_id", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date",
                      "rule_id", "match_no", "concept", "term", "capture"]


def read_history_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None, deal: bool = True) -> DataFrame:
    """History notes landing as Parquet files in ``source``, as a stream.

    Files may be few and of very different sizes, so each micro-batch's notes
    are dealt out evenly over the cluster's cores before any text work, unless
    ``deal`` is false because the caller first drops notes and then does so.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrived = reader.parquet(source)
    return deal_out(arrived) if deal else arrived


def stream_concept_hits(
    spark: SparkSession, source: str, schema, lexicon: DataFrame, cleaning_rules: DataFrame | None,
    sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every lexicon hit of arriving history notes to the Parquet table ``sink``."""
    rules = CleaningRules.from_df(cleaning_rules)
    lex = lexicon.select(F.col("rule_id").cast("int").alias("rule_id"), "concept", "term", "regex")
    entries = lexicon_rules(lex)
    rows = as_note_rows(validate_notes(read_history_stream(spark, source, schema, max_files_per_trigger),
                                       history=True), False)
    hits = concept_hits(clean_notes(rows, rules), entries, F.broadcast(lex)).select(*STREAM_HIT_COLUMNS)
    return (hits.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink))


def stream_cleaning_counts(
    spark: SparkSession, source: str, schema, cleaning_rules: DataFrame, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-rule counts of arriving history notes, kept in the state store.

    Each micro-batch adds the counts that it changed to the table ``store``;
    :func:`cleaning_counts` reads it.
    """
    rules = CleaningRules.from_df(cleaning_rules)
    rows = as_note_rows(validate_notes(read_history_stream(spark, source, schema, max_files_per_trigger),
                                       history=True), False)
    counts = fired_rules(rows, rules).groupBy("pattern").agg(F.count(F.lit(1)).alias("frequency"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.select("pattern", "frequency"), store, batch_id)

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(commit).trigger(availableNow=True).start())


def stream_nlp_model(spark, build: FeatureBuild, source: str, schema, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append to the Parquet table ``sink`` every nlp_model triple the first time it appears.

    The cohort is fixed before the stream starts (a static side of the gate).
    Arriving history rows are gated, cleaned, matched and tagged; leaked notes
    of the index encounter are dropped; ``dropDuplicates`` keeps each
    (encounter, date, label) once across all micro-batches and restarts.
    """
    _ = build.cohort_ids
    arrived = read_history_stream(spark, source, schema, max_files_per_trigger, deal=False)
    triples = build.with_history(arrived, deal=True).nlp_model_rows
    return (triples.dropDuplicates(["index_pat_enc_csn_id", "note_date", "concept_term"])
            .writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink))


def cleaning_counts(spark: SparkSession, store: str) -> DataFrame:
    """``pattern`` and ``frequency`` as last written by ``stream_cleaning_counts``."""
    return newest(spark.read.parquet(store), "pattern")


def stream_nlp_positive(spark, build: FeatureBuild, source: str, schema, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(encounter, patient) hit-date counts of arriving history in the state store.

    Arriving rows are gated to the fixed cohort. Each (encounter, patient,
    date) with a hit, and each encounter with history (a 'seen' marker), is
    kept once by streaming de-duplication, so a repeated or late row never
    counts a date twice; the counts per group are then a streaming
    aggregation. Each micro-batch adds the counts that it changed to the table
    ``store``; :func:`positive_counts` turns them into nlp_positive rows.
    """
    _ = build.cohort_ids
    arrived = build.with_history(read_history_stream(spark, source, schema, max_files_per_trigger, deal=False), deal=True)
    dated = arrived.history_hits.filter(
        F.col("studyid").isNotNull() & F.col("index_pat_enc_csn_id").isNotNull()
    ).select("index_pat_enc_csn_id", "studyid", F.lit("date").alias("kind"), "note_date")
    seen = arrived.cohort_history.filter(F.col("index_pat_enc_csn_id").isNotNull()).select(
        "index_pat_enc_csn_id", F.lit(None).cast("bigint").alias("studyid"), F.lit("seen").alias("kind"),
        F.lit(None).cast("date").alias("note_date"))
    groups = (dated.unionByName(seen)
              .dropDuplicates(["index_pat_enc_csn_id", "studyid", "kind", "note_date"])
              .groupBy("index_pat_enc_csn_id", "studyid", "kind")
              .agg(F.count("note_date").alias("dates")))

    def commit(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, store, batch_id)

    return (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(commit).trigger(availableNow=True).start())


def positive_counts(spark: SparkSession, store: str) -> DataFrame:
    """nlp_positive rows from the group counts kept by ``stream_nlp_positive``."""
    groups = newest(spark.read.parquet(store), "index_pat_enc_csn_id", "studyid", "kind")
    counted = groups.filter(F.col("kind") == "date").select(
        F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"), F.col("dates").cast("int").alias("note_count"))
    seen = groups.filter(F.col("kind") == "seen").select(
        F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id")).distinct()
    return with_zero_rows(counted, seen)
