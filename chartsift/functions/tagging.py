"""Tagging: the concept label of a lexicon entry, from its concept and term.

Tagging reads only the entry's ``concept`` and ``term``, never the matched
text, so labels are computed once per lexicon entry and attached to hits by
``rule_id``. A tag rule matches an entry when its field is ``concept`` and
the concept equals the needle, or its field is ``term`` and the term contains
the needle (case-sensitive, no word boundaries).

* Default mode: the label of the matching rule with the highest ``rule_no``
  wins ("school anxiety" is anxiety, not academic).
* Multi-label mode: every distinct label of a matching rule counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.config import TagRule


def _condition(rule: TagRule, concept: Column, term: Column) -> Column:
    if rule.field == "concept":
        return concept == F.lit(rule.needle)
    return term.contains(F.lit(rule.needle))


def label_expr(rules: tuple[TagRule, ...], concept: Column, term: Column) -> Column:
    """The winning label (highest matching rule number), or null."""
    expr = None
    for rule in sorted(rules, key=lambda r: -r.rule_no):
        cond = _condition(rule, concept, term)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr if expr is not None else F.lit(None).cast("string")


def labels_expr(rules: tuple[TagRule, ...], concept: Column, term: Column) -> Column:
    """All distinct labels of matching rules, as an array (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    parts = [F.when(_condition(r, concept, term), F.lit(r.label)) for r in rules]
    return F.array_distinct(F.array_compact(F.array(*parts)))


def lexicon_labels(lexicon: DataFrame, rules: tuple[TagRule, ...]) -> DataFrame:
    """(rule_id, concept, term, concept_term): one row per lexicon entry."""
    return lexicon.select(
        "rule_id", "concept", "term",
        label_expr(rules, F.col("concept"), F.col("term")).alias("concept_term"),
    )


def lexicon_labels_multilabel(lexicon: DataFrame, rules: tuple[TagRule, ...]) -> DataFrame:
    """(rule_id, concept, term, concept_term): one row per entry and label."""
    return lexicon.select(
        "rule_id", "concept", "term",
        F.explode(labels_expr(rules, F.col("concept"), F.col("term"))).alias("concept_term"),
    )


# Reference SQL for the two label tables, over ``lexicon`` and ``tag_rules``.
LEXICON_LABELS_SQL = """
SELECT l.rule_id, l.concept, l.term,
       (SELECT t.label FROM tag_rules t
        WHERE (t.field = 'concept' AND l.concept = t.needle)
           OR (t.field = 'term' AND contains(l.term, t.needle))
        ORDER BY t.rule_no DESC LIMIT 1) AS concept_term
FROM lexicon l
"""

LEXICON_LABELS_MULTILABEL_SQL = """
SELECT DISTINCT l.rule_id, t.label AS concept_term
FROM lexicon l JOIN tag_rules t
  ON (t.field = 'concept' AND l.concept = t.needle)
  OR (t.field = 'term' AND contains(l.term, t.needle))
"""
