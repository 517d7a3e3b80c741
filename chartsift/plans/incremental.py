"""Feature tables that are kept current as notes arrive in batches.

Every table is a folder of Parquet files partitioned by ``batch``. A batch only
adds files; what counts now is worked out when a table is read: repeated rows
count once, and a value that was written again is taken from its last batch.
Nothing is rewritten or deleted, and a batch that is applied again adds nothing
or only repeats.

:class:`FeatureStore` matches each note once, when it arrives, and keeps a
narrow row for it, whether its encounter is in the cohort or not. So an
encounter that joins the cohort late finds its history from earlier batches
without any text being read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.matching import find_hits
from chartsift.operators.cohort import without_index_encounter
from chartsift.operators.features import with_zero_rows
from chartsift.plans.build import FeatureBuild
from chartsift.plans.sinks import is_complete, path_exists
from chartsift.sources.notes import validate_notes


def add_batch(rows: DataFrame, table: str, batch) -> None:
    """Add ``rows`` to ``table`` as one batch, unless that batch is already there whole."""
    path = f"{table.rstrip('/')}/batch={batch}"
    if not is_complete(rows.sparkSession, path):
        rows.write.mode("append").parquet(path)


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The values that each key's last ``batch`` gave it, without ``batch``."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.select(*keys, "last.*")


def filing_month(history: DataFrame) -> Column:
    """The calendar month in which a note was signed."""
    return F.trunc(F.col("filed_at").cast("date"), "month")


_SCHEMAS = {
    "history": "studyid long, index_pat_enc_csn_id long, pat_enc_csn_id long, note_date date, hit boolean, labels array<string>",
    "nlp_index": "pat_enc_csn_id long, note_date date, concept_term string, text_string string",
    "nlp_model": "index_pat_enc_csn_id long, note_date date, concept_term string",
    "nlp_positive": "pat_enc_csn_id long, studyid long, note_count int",
}


class FeatureStore:
    """nlp_positive, nlp_model and nlp_index below one folder, for the configuration of ``build``.

    Notes are handed over with :meth:`add_notes`, in any portions; then
    :meth:`update` brings the feature tables up to a batch. Batches are applied
    in the order of their keys, which are of type ``key``.
    """

    def __init__(self, build: FeatureBuild, folder: str, key: str = "date"):
        self.key = key
        self.build = build
        self.folder = folder.rstrip("/")
        self.spark = build.lexicon.sparkSession
        found: dict[int, list[str]] = {}
        for r in build.labels.select("rule_id", "concept_term").collect():
            found.setdefault(r["rule_id"], []).append(r["concept_term"])
        entries = [x for rule, labels in found.items() for x in (F.lit(rule), F.array(*map(F.lit, labels)))]
        self._labels = F.create_map(*entries) if entries else F.lit(None).cast("map<int, array<string>>")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _read(self, table: str, until=None) -> DataFrame:
        schema = f"{_SCHEMAS[table]}, batch {self.key}"
        known = path_exists(self.spark, self._path(table))
        rows = self.spark.read.schema(schema).parquet(self._path(table)) if known else self.spark.createDataFrame([], schema)
        return rows if until is None else rows.where(F.col("batch") <= F.lit(until))

    def _matched(self, notes: DataFrame, batch: Column, history: bool) -> DataFrame:
        notes = validate_notes(notes.withColumn("batch", batch), "batch", history=history)
        hits = find_hits(F.col("note_text"), self.build.lexicon_entries, self.build.options.ignore_case)
        return self.build._clean(notes).withColumn("hits", hits).drop("note_text")

    def add_notes(self, batch: Column, index_notes: DataFrame | None = None, history_notes: DataFrame | None = None) -> None:
        """Match new notes; ``batch``, an expression over their rows, says which batch each belongs to."""
        if index_notes is not None:
            hits = self._matched(index_notes, batch, False).select("batch", "pat_enc_csn_id", "note_date", F.explode("hits").alias("hit"))
            rows = hits.select("batch", "pat_enc_csn_id", "note_date", F.explode(self._labels[F.col("hit.rule_id")]).alias("concept_term"), F.col("hit.capture").alias("text_string"))
            rows.distinct().write.mode("append").partitionBy("batch").parquet(self._path("nlp_index"))
        if history_notes is not None:
            rows = self._matched(history_notes, batch, True)
            if self.build.options.window:
                rows = rows.where(F.col("note_date").between(F.col("start_date"), F.col("end_date")))
            labels = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.coalesce(self._labels[h["rule_id"]], F.array().cast("array<string>")))))
            rows = rows.select("batch", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date", (F.size("hits") > 0).alias("hit"), labels.alias("labels"))
            rows.write.mode("append").partitionBy("batch").parquet(self._path("history"))

    def update(self, batch, outputs: tuple[str, ...] = ("nlp_positive", "nlp_model")) -> None:
        """Add to the feature tables what ``batch`` brings: its own history, and that of encounters new in the cohort."""
        cohort = self._read("nlp_index", batch).groupBy(F.col("pat_enc_csn_id").alias("encounter")).agg(F.min("batch").alias("since"))
        history = self._read("history", batch).join(cohort, F.col("index_pat_enc_csn_id") == F.col("encounter"))
        new = history.where(F.greatest("batch", "since") == F.lit(batch))
        if "nlp_model" in outputs:
            rows = without_index_encounter(new).select("index_pat_enc_csn_id", "note_date", F.explode("labels").alias("concept_term"))
            add_batch(rows.distinct(), self._path("nlp_model"), batch)
        if "nlp_positive" in outputs:
            touched = new.select("encounter").distinct()
            days = F.count_distinct(F.when(F.col("hit"), F.col("note_date"))).cast("int")
            counts = history.join(touched, "encounter", "left_semi").groupBy(F.col("encounter").alias("pat_enc_csn_id"), "studyid")
            counts = counts.agg(F.when(F.max("hit") & F.col("studyid").isNotNull(), days).alias("note_count"))
            add_batch(counts, self._path("nlp_positive"), batch)

    def nlp_index(self, until=None) -> DataFrame:
        return self._read("nlp_index", until).drop("batch").distinct()

    def nlp_model(self, until=None) -> DataFrame:
        return self._read("nlp_model", until).drop("batch").distinct()

    def nlp_positive(self, until=None) -> DataFrame:
        """Counts by patient and encounter; an encounter without any hit has one row with 0."""
        groups = newest(self._read("nlp_positive", until), "pat_enc_csn_id", "studyid")
        return with_zero_rows(groups.where("note_count is not null"), groups.select("pat_enc_csn_id").distinct())
