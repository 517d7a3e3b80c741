"""Note-cleaning expressions, built from the site's cleaning rules.

Cleaning a note, in order:

1. a null text becomes empty;
2. an *excluded* note (an exclusion phrase within the first 100 characters of
   the lower-cased text) becomes empty; it is blanked, not dropped;
3. every line feed becomes two spaces (carriage returns stay);
4. each boilerplate pattern, in rule order, is replaced by one space wherever
   it matches, ignoring case, a space in the pattern standing for a run of
   non-word characters.

Everything stays inside the JVM as ``Column`` expressions. Boilerplate
patterns are written in Python regular-expression syntax; those that use only
the syntax Python and Java read alike run as ``regexp_replace``, and the rest
run through a small vectorised Python step.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.config import CleaningRules

#: Python's ``\W+`` for text patterns, written as a Java class: one or more
#: characters that are neither letters, digits (any Unicode number) nor ``_``.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"

# Characters whose meaning differs between Python and Java patterns (escapes,
# classes, repetition bounds, anchors, inline flags and named groups).
_DIALECT_SENSITIVE = re.compile(r"[\\\[\]{}.^$#]|\((?!\?:)\?")


def is_portable(pattern: str) -> bool:
    """True when ``pattern`` uses only syntax that Python and Java read alike.

    That is literal text, spaces, alternation, ``?``/``*``/``+`` repetition and
    plain or non-capturing groups.
    """
    return _DIALECT_SENSITIVE.search(pattern) is None


def boilerplate_regex(pattern: str) -> str:
    """The Java form of a portable boilerplate pattern (case-insensitive)."""
    return "(?iu)" + pattern.replace(" ", NON_WORD_RUN)


def _python_boilerplate_udf(pattern: str):
    regex_text = pattern.replace(" ", r"\W+")

    @F.pandas_udf("string")
    def strip(texts: pd.Series) -> pd.Series:
        rx = re.compile(regex_text, re.IGNORECASE)
        return texts.map(lambda t: None if t is None else rx.sub(" ", t))

    return strip


def remove_one(text: Column, pattern: str) -> Column:
    """Replace every match of one boilerplate pattern by a single space."""
    if is_portable(pattern):
        return F.regexp_replace(text, F.lit(boilerplate_regex(pattern)), F.lit(" "))
    return _python_boilerplate_udf(pattern)(text)


def exclusion_phrase(raw_text: Column, phrases: tuple[str, ...]) -> Column:
    """The first phrase, in rule order, found in the note's first 100 characters.

    The phrase is compared as written with the lower-cased start of the raw
    text; null when no phrase is found or the text is null.
    """
    if not phrases:
        return F.lit(None).cast("string")
    head = F.lower(F.substring(raw_text, 1, 100))
    expr = None
    for p in phrases:
        cond = head.contains(F.lit(p))
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def flatten_newlines(text: Column) -> Column:
    """Each line feed becomes two spaces; carriage returns stay."""
    return F.replace(text, F.lit("\n"), F.lit("  "))


def with_clean_text(
    df: DataFrame,
    rules: CleaningRules,
    text_col: str = "note_text",
    out_col: str = "note_text",
    track: bool = False,
) -> DataFrame:
    """Add the cleaned text as ``out_col``.

    With ``track=True`` the frame also gets ``excluded_by`` (the excluding
    phrase or null) and one boolean ``changed_<k>`` column per boilerplate rule,
    true when that rule changed the (non-excluded) text as applied in sequence.
    Each cleaning step is its own projection so that every regular expression
    runs once per note even when its result is looked at twice.
    """
    raw = F.col(text_col)
    df = df.withColumn("excluded_by", exclusion_phrase(raw, rules.exclude))
    blank = raw.isNull() | F.col("excluded_by").isNotNull()
    df = df.withColumn("_clean_0", F.when(blank, F.lit("")).otherwise(flatten_newlines(raw)))
    for k, pattern in enumerate(rules.boilerplate, start=1):
        prev = F.col(f"_clean_{k - 1}")
        # A pattern may match empty text; blank notes stay blank all the same.
        df = df.withColumn(f"_clean_{k}", F.when(blank, prev).otherwise(remove_one(prev, pattern)))
        if track:
            df = df.withColumn(f"changed_{k}", F.col(f"_clean_{k}") != prev)
    last = f"_clean_{len(rules.boilerplate)}"
    df = df.withColumn(out_col, F.col(last))
    drop = [f"_clean_{k}" for k in range(len(rules.boilerplate) + 1) if f"_clean_{k}" != out_col]
    if not track:
        drop.append("excluded_by")
    return df.drop(*drop)


def with_boilerplate_removed(df: DataFrame, rules: CleaningRules, text_col: str = "note_text") -> DataFrame:
    """Null text becomes empty, then the boilerplate rules apply in order.

    Exclusion phrases and line-feed flattening do not apply here.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    for pattern in rules.boilerplate:
        df = df.withColumn(text_col, text)
        text = remove_one(F.col(text_col), pattern)
    return df.withColumn(text_col, text)
