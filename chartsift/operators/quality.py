"""Data-quality reports on the note inputs and the lexicon.

They find what silently changes feature values: duplicated rows, notes of the
index encounter leaked into its history, out-of-window notes, encounters
under two patients, repeated lexicon lines and patterns that cannot work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.functions.matching import check_pattern
from chartsift.operators.attach import in_windows


def history_note_fanout(history: DataFrame, index: DataFrame) -> DataFrame:
    """Notes listed under more than one index encounter, and whether they are index notes."""
    fan = history.groupBy("note_id").agg(F.count_distinct("index_pat_enc_csn_id").alias("index_encounters")) \
        .filter(F.col("index_encounters") > 1)
    idx_ids = index.select("note_id").distinct().withColumn("_is_index", F.lit(True))
    return fan.join(idx_ids, "note_id", "left").select(
        "note_id", "index_encounters", F.coalesce("_is_index", F.lit(False)).alias("also_index"))


def history_completeness(index: DataFrame, history: DataFrame) -> DataFrame:
    """Per index encounter: the patient's notes of its look-back window, and how many of them its history lacks.

    A note is known from either table, whatever encounter it is listed under.
    """
    columns = ["note_id", "studyid", "pat_enc_csn_id", "note_date"]
    known = index.select(columns).union(history.select(columns)).distinct()
    windows = index.select("studyid", F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "start_date", "end_date").distinct()
    keys = ["index_pat_enc_csn_id", "note_id"]
    expected = in_windows(windows, known).where("pat_enc_csn_id != index_pat_enc_csn_id").select(keys).distinct()
    listed = history.select(keys).distinct().withColumn("listed", F.lit(True))
    counts = expected.join(listed, keys, "left").groupBy(F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id")).agg(
        F.count("*").alias("expected_notes"), F.count_if(F.col("listed").isNull()).alias("missing_notes"))
    return index.select("pat_enc_csn_id").distinct().join(counts, "pat_enc_csn_id", "left").fillna(0, ["expected_notes", "missing_notes"])


HISTORY_COMPLETENESS_SQL = """
WITH known AS (
    SELECT note_id, studyid, pat_enc_csn_id, note_date FROM index_notes
    UNION SELECT note_id, studyid, pat_enc_csn_id, note_date FROM history_notes
), expected AS (
    SELECT DISTINCT e.pat_enc_csn_id, k.note_id
    FROM index_notes e JOIN known k
    ON k.studyid = e.studyid AND k.pat_enc_csn_id <> e.pat_enc_csn_id AND k.note_date BETWEEN e.start_date AND e.end_date
), missing AS (
    SELECT * FROM expected EXCEPT SELECT index_pat_enc_csn_id, note_id FROM history_notes
)
SELECT pat_enc_csn_id,
    (SELECT count(*) FROM expected x WHERE x.pat_enc_csn_id = e.pat_enc_csn_id) AS expected_notes,
    (SELECT count(*) FROM missing x WHERE x.pat_enc_csn_id = e.pat_enc_csn_id) AS missing_notes
FROM (SELECT DISTINCT pat_enc_csn_id FROM index_notes) e
"""


def history_index_leaks(history: DataFrame) -> DataFrame:
    """Per index encounter: history rows that are notes of that encounter itself."""
    leaks = history.filter(F.col("pat_enc_csn_id") == F.col("index_pat_enc_csn_id"))
    return leaks.groupBy("index_pat_enc_csn_id").agg(
        F.count(F.lit(1)).alias("leaked_rows"), F.count_distinct("note_id").alias("leaked_notes"))


def out_of_window_history(history: DataFrame) -> DataFrame:
    """Per index encounter: rows before, after their look-back window, or undated."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    out = history.groupBy("index_pat_enc_csn_id").agg(
        n(F.col("note_date") < F.col("start_date")).alias("before_window"),
        n(F.col("note_date") > F.col("end_date")).alias("after_window"),
        n(F.col("note_date").isNull()).alias("no_date"),
    )
    return out.filter((F.col("before_window") + F.col("after_window") + F.col("no_date")) > 0)


def window_bounds_mismatch(index: DataFrame, history: DataFrame, span_days: int = 364) -> DataFrame:
    """Encounters whose look-back bounds disagree across rows or do not span a year."""
    pairs = index.select("pat_enc_csn_id", "start_date", "end_date").unionByName(
        history.select(F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"), "start_date", "end_date")
    ).distinct()
    agg = pairs.groupBy("pat_enc_csn_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("start_date").alias("min_start"),
        F.max("end_date").alias("max_end"),
        F.max(F.coalesce(F.datediff("end_date", "start_date") != span_days, F.lit(True)).cast("int")).alias("_bad"),
    )
    return agg.filter((F.col("pairs") > 1) | (F.col("_bad") == 1)).drop("_bad")


def orphan_history(history: DataFrame, index: DataFrame) -> DataFrame:
    """History rows whose index encounter has no notes in the index table."""
    ids = index.select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id")).distinct()
    orphans = history.join(ids, "index_pat_enc_csn_id", "left_anti")
    return orphans.groupBy("index_pat_enc_csn_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("studyid").alias("patients"))


def duplicate_rows(df: DataFrame, source: str, text_col: str = "note_text") -> DataFrame:
    """Full rows delivered more than once: (source, note_id, index_pat_enc_csn_id, copies).

    Rows are compared on every column. The note text is compared through its
    SHA-256 digest and length, so the long text column is never shuffled.
    """
    keys = [F.col(c) for c in df.columns if c != text_col]
    text = F.col(text_col)
    digest = [F.sha2(text, 256).alias("_text_sha"), F.length(text).alias("_text_len"), text.isNull().alias("_text_null")]
    grouped = df.groupBy(*keys, *digest).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    idx = F.col("index_pat_enc_csn_id") if "index_pat_enc_csn_id" in df.columns else F.lit(None).cast("bigint")
    return grouped.select(F.lit(source).alias("source"), "note_id", idx.alias("index_pat_enc_csn_id"), "copies")


def encounter_patient_conflicts(index: DataFrame, history: DataFrame) -> DataFrame:
    """Index encounters whose rows name more than one patient."""
    pats = index.select("pat_enc_csn_id", "studyid").unionByName(
        history.select(F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"), "studyid")
    ).filter(F.col("studyid").isNotNull()).distinct()
    agg = pats.groupBy("pat_enc_csn_id").agg(
        F.count(F.lit(1)).alias("patients"), F.sort_array(F.collect_list("studyid")).alias("studyids"))
    return agg.filter(F.col("patients") > 1)


def lexicon_duplicates(lexicon: DataFrame) -> DataFrame:
    """Lexicon lines repeated with the same concept, term and pattern."""
    agg = lexicon.groupBy("concept", "term", "regex").agg(F.sort_array(F.collect_list("rule_id")).alias("rule_ids"))
    return agg.filter(F.size("rule_ids") > 1)


def lexicon_pattern_check(lexicon: DataFrame) -> DataFrame:
    """Per lexicon rule: does the pattern parse, and can it match empty text."""
    @F.pandas_udf("parses boolean, matches_empty boolean")
    def check(patterns: pd.Series) -> pd.DataFrame:
        res = [check_pattern(p) for p in patterns]
        return pd.DataFrame({"parses": [r[0] for r in res], "matches_empty": [r[1] for r in res]})

    return lexicon.select("rule_id", check(F.col("regex")).alias("c")).select("rule_id", "c.parses", "c.matches_empty")


def note_text_profile(notes: DataFrame, excluded: DataFrame, source: str) -> DataFrame:
    """One row profiling an input's note texts (nulls, blanks, exclusions, lengths)."""
    text = F.col("note_text")
    prof = notes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(text.isNull(), 1).otherwise(0)).cast("bigint").alias("null_text"),
        F.sum(F.when(text.rlike(r"(?U)^\s*$"), 1).otherwise(0)).cast("bigint").alias("blank_text"),
        F.sum(F.when(text.contains("\r\n"), 1).otherwise(0)).cast("bigint").alias("with_crlf"),
        F.max(F.length(text)).cast("bigint").alias("max_chars"),
        F.avg(F.length(text)).cast("double").alias("mean_chars"),
    )
    n_excluded = excluded.agg(F.count(F.lit(1))).scalar()
    return prof.select(
        F.lit(source).alias("source"), "rows", "null_text", "blank_text",
        n_excluded.cast("bigint").alias("excluded"), "with_crlf", "max_chars", "mean_chars")


def note_length_quantiles(notes: DataFrame, source: str, accuracy: int = 10000) -> DataFrame:
    """Per note type: text count and approximate 50/90/99th length percentiles.

    The rank error is at most n / ``accuracy``, and every value is a length
    that occurs in the group.
    """
    length = F.length("note_text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = notes.filter(F.col("note_text").isNotNull()).groupBy("note_type").agg(
        F.count(F.lit(1)).alias("notes"), q.alias("q"))
    return agg.select(
        F.lit(source).alias("source"), "note_type", "notes",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


# Reference SQL for the reports above, over tables registered under their own
# names. Tests run it on DuckDB and compare with the Spark results.

HISTORY_NOTE_FANOUT_SQL = """
SELECT f.note_id, f.index_encounters,
       f.note_id IN (SELECT note_id FROM index_notes) AS also_index
FROM (SELECT note_id, count(DISTINCT index_pat_enc_csn_id) AS index_encounters
      FROM history_notes GROUP BY note_id
      HAVING count(DISTINCT index_pat_enc_csn_id) > 1) f
"""

HISTORY_INDEX_LEAKS_SQL = """
SELECT index_pat_enc_csn_id, count(*) AS leaked_rows, count(DISTINCT note_id) AS leaked_notes
FROM history_notes
WHERE pat_enc_csn_id = index_pat_enc_csn_id
GROUP BY index_pat_enc_csn_id
"""

OUT_OF_WINDOW_HISTORY_SQL = """
SELECT index_pat_enc_csn_id,
       count(*) FILTER (WHERE note_date < start_date) AS before_window,
       count(*) FILTER (WHERE note_date > end_date) AS after_window,
       count(*) FILTER (WHERE note_date IS NULL) AS no_date
FROM history_notes
GROUP BY index_pat_enc_csn_id
HAVING count(*) FILTER (WHERE note_date < start_date OR note_date > end_date OR note_date IS NULL) > 0
"""

WINDOW_BOUNDS_MISMATCH_SQL = """
WITH pairs AS (
  SELECT pat_enc_csn_id, start_date, end_date FROM index_notes
  UNION
  SELECT index_pat_enc_csn_id, start_date, end_date FROM history_notes
)
SELECT pat_enc_csn_id, count(*) AS pairs, min(start_date) AS min_start, max(end_date) AS max_end
FROM pairs
GROUP BY pat_enc_csn_id
HAVING count(*) > 1 OR bool_or(coalesce(end_date - start_date <> 364, true))
"""

ORPHAN_HISTORY_SQL = """
SELECT index_pat_enc_csn_id, count(*) AS rows, count(DISTINCT studyid) AS patients
FROM history_notes h
WHERE NOT EXISTS (SELECT 1 FROM index_notes i WHERE i.pat_enc_csn_id = h.index_pat_enc_csn_id)
GROUP BY index_pat_enc_csn_id
"""

DUPLICATE_NOTE_ROWS_SQL = """
SELECT 'index' AS source, note_id, CAST(NULL AS BIGINT) AS index_pat_enc_csn_id, count(*) AS copies
FROM index_notes
GROUP BY note_id, studyid, pat_enc_csn_id, note_date, note_text, start_date, end_date, note_type, filed_at
HAVING count(*) > 1
UNION ALL
SELECT 'history', note_id, index_pat_enc_csn_id, count(*)
FROM history_notes
GROUP BY note_id, studyid, index_pat_enc_csn_id, pat_enc_csn_id, note_date, note_text, start_date, end_date,
         note_type, filed_at
HAVING count(*) > 1
"""

ENCOUNTER_PATIENT_CONFLICTS_SQL = """
WITH p AS (
  SELECT DISTINCT pat_enc_csn_id, studyid FROM (
    SELECT pat_enc_csn_id, studyid FROM index_notes
    UNION ALL
    SELECT index_pat_enc_csn_id, studyid FROM history_notes) u
  WHERE studyid IS NOT NULL
)
SELECT pat_enc_csn_id, count(*) AS patients, list_sort(list(studyid)) AS studyids
FROM p GROUP BY pat_enc_csn_id HAVING count(*) > 1
"""

LEXICON_DUPLICATES_SQL = """
SELECT concept, term, regex, list_sort(list(rule_id)) AS rule_ids
FROM lexicon GROUP BY concept, term, regex HAVING count(*) > 1
"""
