"""Concept extraction: lexicon hits per note row, and their concept labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.functions.config import LexiconRule, TagRule
from chartsift.functions.matching import find_hits
from chartsift.functions.tagging import lexicon_labels, lexicon_labels_multilabel

HIT_COLUMNS = ["rule_id", "match_no", "concept", "term", "capture"]
CONTEXT_COLUMNS = ["precontext", "postcontext"]


def concept_hits(
    notes: DataFrame,
    rules: list[LexiconRule],
    lexicon: DataFrame,
    ignore_case: bool = True,
    context: int = 0,
    keep_text: bool = False,
) -> DataFrame:
    """One row per (note row, lexicon rule, match) of the cleaned ``note_text``.

    The note's columns are kept (``note_text`` only with ``keep_text``), then
    ``rule_id, match_no, concept, term, capture, start, end`` and, with a
    context size, ``precontext, postcontext``. The lexicon's concept and term
    come from a broadcast join on ``rule_id``; the lexicon is a configuration
    table, whose rules every task holds anyway.
    """
    note_cols = [c for c in notes.columns if keep_text or c != "note_text"]
    hits = notes.withColumn("_hits", find_hits(F.col("note_text"), rules, ignore_case, context))
    exploded = hits.select(*note_cols, F.inline("_hits"))
    lex = F.broadcast(lexicon.select("rule_id", "concept", "term"))
    extra = CONTEXT_COLUMNS if context > 0 else []
    return exploded.join(lex, "rule_id").select(
        *note_cols, "rule_id", "match_no", "concept", "term", "capture", *extra, "start", "end"
    )


def labels_table(lexicon: DataFrame, tag_rules: tuple[TagRule, ...], multilabel: bool = False) -> DataFrame:
    """(rule_id, concept, term, concept_term) for every labelled lexicon entry."""
    if multilabel:
        return lexicon_labels_multilabel(lexicon, tag_rules)
    return lexicon_labels(lexicon, tag_rules).filter(F.col("concept_term").isNotNull())


def tag_hits(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep hits of labelled entries, adding ``concept_term`` (one row per label)."""
    lab = F.broadcast(labels.select("rule_id", "concept_term"))
    return hits.join(lab, "rule_id").select(*hits.columns, "concept_term")
