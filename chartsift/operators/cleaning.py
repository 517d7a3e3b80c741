"""Cleaning operators over unified note rows (see ``sources.notes.NOTE_COLUMNS``)."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.cleaning import with_boilerplate_removed, with_clean_text
from chartsift.functions.config import CleaningRules


def clean_notes(notes: DataFrame, rules: CleaningRules) -> DataFrame:
    """Replace ``note_text`` by the cleaned text; all other columns are copied."""
    cols = notes.columns
    return with_clean_text(notes, rules).select(*cols)


def excluded_notes(notes: DataFrame, rules: CleaningRules) -> DataFrame:
    """One row per excluded note row, with the first excluding phrase."""
    return (
        with_clean_text(notes.select("is_index", "note_id", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_text"),
                        CleaningRules(rules.exclude, ()), track=True)
        .filter(F.col("excluded_by").isNotNull())
        .select("is_index", "note_id", "index_pat_enc_csn_id", "pat_enc_csn_id",
                F.col("excluded_by").alias("phrase"))
    )


def boilerplate_removed(notes: DataFrame, rules: CleaningRules) -> DataFrame:
    """Every note with its boilerplate removed (no exclusion, no newline handling)."""
    df = notes.select("is_index", "note_id", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_text")
    return with_boilerplate_removed(df, rules)


def fired_rules(notes: DataFrame, rules: CleaningRules) -> DataFrame:
    """(is_index, pattern) once per note row for every rule that fired on it.

    An exclusion counts its first phrase only; a boilerplate rule counts when
    it changed the text of a non-excluded note, applied in sequence.
    """
    tracked = with_clean_text(notes.select("is_index", "note_text"), rules, track=True)
    labels = [F.col("excluded_by")] + [
        F.when(F.col(f"changed_{k}"), F.lit(p)) for k, p in enumerate(rules.boilerplate, start=1)
    ]
    return tracked.select(
        "is_index", F.explode(F.array_compact(F.array(*labels))).alias("pattern")
    )


def cleaning_counts(notes: DataFrame, rules: CleaningRules) -> DataFrame:
    """(is_index, pattern, frequency): notes each rule excluded or changed, per input."""
    return fired_rules(notes, rules).groupBy("is_index", "pattern").agg(F.count(F.lit(1)).alias("frequency"))


def custom_clean(notes: DataFrame, cleaner: Callable, kind: str = "text", nulls: bool = False) -> DataFrame:
    """Clean ``note_text`` with a site-supplied function instead of a rule table.

    ``kind="column"``: ``cleaner`` maps a ``Column`` to a ``Column`` and stays in
    the JVM. ``kind="text"``: ``cleaner`` maps one text to its cleaned text,
    over Arrow batches; for a null text it receives '', or None with ``nulls``.
    A null result counts as ''.
    """
    if kind == "column":
        text = cleaner(F.col("note_text"))
        if not isinstance(text, Column):
            raise TypeError("a column cleaner must return a Column")
    elif kind == "text":
        missing = None if nulls else ""

        @F.pandas_udf("string")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([cleaner(t if isinstance(t, str) else missing) for t in texts], dtype=object)

        text = run(F.col("note_text"))
    else:
        raise ValueError(f"unknown cleaner kind: {kind}")
    return notes.withColumn("note_text", F.coalesce(text, F.lit("")))


# Reference SQL for ``excluded_notes`` over ``index_notes``, ``history_notes``
# and ``cleaning_rules``: the first phrase (by rule_id) found in the first 100
# characters of the lower-cased raw text.
EXCLUDED_NOTES_SQL = """
WITH notes AS (
  SELECT 1 AS is_index, note_id, CAST(NULL AS BIGINT) AS index_pat_enc_csn_id, pat_enc_csn_id, note_text
  FROM index_notes
  UNION ALL
  SELECT 0, note_id, index_pat_enc_csn_id, pat_enc_csn_id, note_text FROM history_notes
), numbered AS (
  SELECT *, row_number() OVER () AS row_no FROM notes
), found AS (
  SELECT n.row_no, n.is_index, n.note_id, n.index_pat_enc_csn_id, n.pat_enc_csn_id, r.pattern, r.rule_id
  FROM numbered n JOIN cleaning_rules r
    ON r.kind = 'exclude' AND contains(lower(substring(n.note_text, 1, 100)), r.pattern)
)
SELECT is_index, note_id, index_pat_enc_csn_id, pat_enc_csn_id, arg_min(pattern, rule_id) AS phrase
FROM found
GROUP BY row_no, is_index, note_id, index_pat_enc_csn_id, pat_enc_csn_id
"""


def write_cleaning_report(spark, counts: DataFrame, folder: str) -> None:
    """Write each input's counts to ``index.tsv`` / ``history.tsv`` with a header line.

    A report has one line per rule that fired (bounded by the rule table), so
    it is gathered and written as one small text file each, with patterns
    exactly as written: no quoting or escaping.
    """
    from chartsift.plans.sinks import write_text_file

    rows = [*counts.orderBy("is_index", "pattern").toLocalIterator()]
    for is_index, name in ((1, "index"), (0, "history")):
        lines = ["pattern\tfrequency"] + [
            f"{r['pattern']}\t{r['frequency']}" for r in rows if r["is_index"] == is_index]
        write_text_file(spark, f"{folder.rstrip('/')}/{name}.tsv", "\n".join(lines) + "\n")


def read_cleaning_report(spark, folder: str) -> DataFrame:
    """Read both report files back as (report, pattern, frequency)."""
    out = None
    for name in ("index", "history"):
        df = (spark.read.option("sep", "\t").option("header", "true").option("quote", "\u0000")
              .option("escape", "\u0000").schema("pattern string, frequency bigint")
              .csv(f"{folder.rstrip('/')}/{name}.tsv"))
        df = df.select(F.lit(name).alias("report"), "pattern", "frequency")
        out = df if out is None else out.unionByName(df)
    return out
