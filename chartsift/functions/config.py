"""Small configuration tables (lexicon, cleaning rules, tag rules) on the driver.

Each table is what a site's staff write by hand, so it is collected whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


def collect_config(df: DataFrame, order_by: list[str]) -> list:
    """Collect a whole configuration table in order."""
    return df.orderBy(*order_by).collect()


@dataclass(frozen=True)
class CleaningRules:
    """Site cleaning rules, in application order.

    ``exclude``: lower-case phrases that blank a note when found in its first
    100 characters. ``boilerplate``: patterns removed wherever they occur, a
    space standing for a run of non-word characters.
    """

    exclude: tuple[str, ...] = ()
    boilerplate: tuple[str, ...] = ()

    @staticmethod
    def from_df(df: DataFrame | None) -> "CleaningRules":
        if df is None:
            return CleaningRules()
        rows = collect_config(df.select("rule_id", "kind", "pattern"), ["rule_id"])
        exclude, boiler = [], []
        for r in rows:
            kind = (r["kind"] or "").strip().lower()
            if kind == "exclude":
                exclude.append(r["pattern"])
            elif kind == "boilerplate":
                boiler.append(r["pattern"])
            else:
                raise ValueError(f"cleaning rule {r['rule_id']}: unknown kind {r['kind']!r}")
        return CleaningRules(tuple(exclude), tuple(boiler))


@dataclass(frozen=True)
class LexiconRule:
    rule_id: int
    concept: str
    term: str
    regex: str


def lexicon_rules(lexicon: DataFrame) -> list[LexiconRule]:
    """The lexicon as a list of rules, in rule_id order."""
    rows = collect_config(lexicon.select("rule_id", "concept", "term", "regex"), ["rule_id"])
    return [LexiconRule(int(r[0]), r[1], r[2], r[3]) for r in rows]


@dataclass(frozen=True)
class TagRule:
    rule_no: int
    field: str
    needle: str
    label: str


#: The default tagging rules. A lexicon entry gets the label of the matching
#: rule with the highest number (later rules override earlier ones). Rule 1
#: compares the entry's concept; rules 2 to 11 test whether its term contains
#: the needle (case-sensitive, no word boundaries).
DEFAULT_TAG_RULES: tuple[TagRule, ...] = (
    TagRule(1, "concept", "BEHAV_SYMPT", "BEHAV_SYMPT"),
    TagRule(1, "concept", "ENV_STRESS", "ENV_STRESS"),
    TagRule(1, "concept", "MH_REFERRAL", "MH_REFERRAL"),
    TagRule(2, "term", "depres", "depression"),
    TagRule(3, "term", "academ", "academic"),
    TagRule(3, "term", "grade", "academic"),
    TagRule(3, "term", "school", "academic"),
    TagRule(4, "term", "add", "adhd"),
    TagRule(4, "term", "adhd", "adhd"),
    TagRule(4, "term", "attention", "adhd"),
    TagRule(5, "term", "anger", "anger"),
    TagRule(6, "term", "anx", "anxiety"),
    TagRule(7, "term", "bully", "bully"),
    TagRule(8, "term", "defia", "defiant"),
    TagRule(8, "term", "oppositional", "defiant"),
    TagRule(9, "term", "drug", "drug"),
    TagRule(9, "term", "substance", "drug"),
    TagRule(10, "term", "meds", "meds"),
    TagRule(11, "term", "suic", "suicide"),
)

#: The 13 concept labels of the default rules, in rule order.
DEFAULT_LABELS: tuple[str, ...] = (
    "BEHAV_SYMPT", "ENV_STRESS", "MH_REFERRAL", "depression", "academic", "adhd",
    "anger", "anxiety", "bully", "defiant", "drug", "meds", "suicide",
)


def tag_rules(df: DataFrame | None) -> tuple[TagRule, ...]:
    """Tag rules from a (rule_no, field, needle, label) table, or the defaults."""
    if df is None:
        return DEFAULT_TAG_RULES
    rows = collect_config(
        df.select("rule_no", "field", "needle", "label").distinct(),
        ["rule_no", "field", "needle", "label"],
    )
    out = []
    for r in rows:
        field = (r["field"] or "").strip().lower()
        if field not in ("concept", "term"):
            raise ValueError(f"tag rule {r['rule_no']}: unknown field {r['field']!r}")
        out.append(TagRule(int(r["rule_no"]), field, r["needle"], r["label"]))
    return tuple(out)
