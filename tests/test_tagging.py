"""Tagging rules: last matching rule wins, or every label in multi-label mode."""

from chartsift.functions.config import DEFAULT_TAG_RULES
from chartsift.functions.tagging import lexicon_labels, lexicon_labels_multilabel

ENTRIES = [
    (1, "SCHOOL", "school anxiety"),
    (2, "SUBSTANCE", "alcohol addiction"),
    (3, "RISK", "danger to others"),
    (4, "PEER", "bullied by peers"),
    (5, "BEHAV_SYMPT", "anger outburst"),
    (6, "SLEEP", "insomnia"),
    (7, "MOOD", "Depressed"),
]


def test_last_rule_wins(spark):
    lex = spark.createDataFrame(ENTRIES, "rule_id int, concept string, term string")
    got = {r["rule_id"]: r["concept_term"] for r in lexicon_labels(lex, DEFAULT_TAG_RULES).collect()}
    assert got == {1: "anxiety", 2: "adhd", 3: "anger", 4: None, 5: "anger", 6: None, 7: None}


def test_multilabel(spark):
    lex = spark.createDataFrame(ENTRIES, "rule_id int, concept string, term string")
    got = sorted((r["rule_id"], r["concept_term"]) for r in lexicon_labels_multilabel(lex, DEFAULT_TAG_RULES).collect())
    assert got == [(1, "academic"), (1, "anxiety"), (2, "adhd"), (3, "anger"),
                   (5, "BEHAV_SYMPT"), (5, "anger")]
