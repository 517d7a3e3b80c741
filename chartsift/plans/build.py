"""The feature build: notes in, feature tables out, as one lazy plan.

Stages (each a DataFrame, nothing computed until an output is written):

1. validate both note inputs and clean their text;
2. match the lexicon in the index notes and tag the hits;
3. the cohort: index encounters with a tagged hit;
4. cut the history to the cohort *before* matching it (a semi join, so the
   expensive text work only runs on the notes that matter), optionally also
   to the look-back window;
5. match and tag the cohort's history;
6. build nlp_positive, nlp_model and nlp_index, and with a context size the
   nlp_regex audit table.

The two hit tables are narrow (no note text unless the audit needs it) and
are the only intermediates worth keeping between outputs; ``materialize``
persists them, or writes them to a folder so a restarted run reuses them.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.functions.config import CleaningRules, lexicon_rules, tag_rules
from chartsift.functions.matching import check_pattern
from chartsift.operators.cleaning import clean_notes, custom_clean
from chartsift.operators.cohort import cohort, in_cohort, in_lookback_window, without_index_encounter
from chartsift.operators.extract import concept_hits, labels_table, tag_hits
from chartsift.operators import features
from chartsift.session import broadcast_rows_limit, deal_out, keep
from chartsift.sources.notes import as_note_rows, validate_notes


class LexiconError(ValueError):
    """The lexicon has patterns that do not parse or that match empty text."""


@dataclass(frozen=True)
class BuildOptions:
    """Switches of the feature build.

    ``multilabel``: every label a lexicon entry satisfies counts, instead of
    the last matching tag rule. ``context``: characters of context kept around
    each hit; above 0 the nlp_regex audit table is built. ``window``: keep only
    history notes inside their look-back window. ``all_cohort``: give cohort
    encounters without any history a zero row in nlp_positive.
    ``ignore_case``: case-insensitive lexicon matching.
    """

    multilabel: bool = False
    context: int = 0
    window: bool = False
    all_cohort: bool = False
    ignore_case: bool = True


@dataclass
class FeatureBuild:
    """A lazily planned feature build over two note inputs and the site configuration.

    ``cleaner``, the site's own function from a raw note text, None if null, to
    its cleaned text, replaces the cleaning rules (see ``operators.cleaning.custom_clean``).
    """

    index_notes: DataFrame
    history_notes: DataFrame
    lexicon: DataFrame
    cleaning_rules: DataFrame | None = None
    tag_rules: DataFrame | None = None
    options: BuildOptions = field(default_factory=BuildOptions)
    check_lexicon: bool = True
    cleaner: Callable | None = None
    cleaner_kind: str = "text"

    #: Whether the cohort's history is dealt out over all cores before its text is cleaned and matched.
    deals_history = False

    def __post_init__(self):
        self.rules = CleaningRules.from_df(self.cleaning_rules)
        self.lexicon_entries = lexicon_rules(self.lexicon)
        self.tags = tag_rules(self.tag_rules)
        if self.check_lexicon:
            bad = []
            for r in self.lexicon_entries:
                parses, empty = check_pattern(r.regex)
                if not parses or empty:
                    bad.append(f"rule {r.rule_id} ({'does not parse' if not parses else 'matches empty text'})")
            if bad:
                raise LexiconError("lexicon errors: " + "; ".join(bad))
        self._lexicon_df = self.lexicon.select(
            F.col("rule_id").cast("int").alias("rule_id"), "concept", "term")

    # -- stage 1: validated, cleaned notes ------------------------------------
    @cached_property
    def index_rows(self) -> DataFrame:
        return as_note_rows(validate_notes(self.index_notes), is_index=True)

    @cached_property
    def history_rows(self) -> DataFrame:
        return as_note_rows(validate_notes(self.history_notes, history=True), is_index=False)

    def _clean(self, notes: DataFrame) -> DataFrame:
        if self.cleaner is not None:
            return custom_clean(notes, self.cleaner, self.cleaner_kind, nulls=True)
        return clean_notes(notes, self.rules)

    @cached_property
    def clean_index(self) -> DataFrame:
        return self._clean(self.index_rows)

    @cached_property
    def clean_history(self) -> DataFrame:
        return self._clean(self.history_rows)

    # -- labels ----------------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        return labels_table(self._lexicon_df, self.tags, self.options.multilabel)

    @cached_property
    def single_labels(self) -> DataFrame:
        return labels_table(self._lexicon_df, self.tags, False)

    # -- stage 2, 3: index hits and the cohort ----------------------------------
    def _hits(self, notes: DataFrame) -> DataFrame:
        return concept_hits(
            notes, self.lexicon_entries, self._lexicon_df,
            ignore_case=self.options.ignore_case, context=self.options.context,
            keep_text=self.options.context > 0,
        )

    @cached_property
    def index_hits(self) -> DataFrame:
        return self._hits(self.clean_index)

    @cached_property
    def tagged_index_hits(self) -> DataFrame:
        return tag_hits(self.index_hits, self.labels)

    @cached_property
    def cohort(self) -> DataFrame:
        # An entry is labelled in one tagging mode exactly when it is in the
        # other, so the cohort never depends on the mode.
        return cohort(self.index_hits.join(
            F.broadcast(self.single_labels.select("rule_id")), "rule_id", "left_semi"))

    @cached_property
    def cohort_ids(self) -> DataFrame:
        """The cohort, computed once, with its measured size deciding the gate.

        The cohort is kept (checkpointed) and counted. When its hash table fits
        the session's broadcast threshold it is broadcast, so the note tables
        are gated where they are read and their text is never shuffled;
        otherwise the gate is a shuffled semi join, which adaptive execution
        can split when an encounter is skewed.
        """
        ids = keep(self.cohort)
        self.gated_at_scan = ids.count() <= broadcast_rows_limit(ids.sparkSession)
        return F.broadcast(ids) if self.gated_at_scan else ids

    @cached_property
    def cohort_index_notes(self) -> DataFrame:
        return in_cohort(self.clean_index, self.cohort_ids, "pat_enc_csn_id")

    # -- stage 4, 5: the cohort's history ---------------------------------------
    @cached_property
    def cohort_history(self) -> DataFrame:
        gated = in_cohort(self.history_rows, self.cohort_ids, "index_pat_enc_csn_id")
        if self.options.window:
            gated = in_lookback_window(gated)
        return self._clean(deal_out(gated) if self.deals_history else gated)

    @cached_property
    def history_hits(self) -> DataFrame:
        ids = self.cohort_ids
        if self.gated_at_scan or self.deals_history or self.options.context > 0:
            return self._hits(self.cohort_history)
        # A cohort too large to broadcast gates the narrow hits, so that no note text is shuffled where it stays in place.
        rows = in_lookback_window(self.history_rows) if self.options.window else self.history_rows
        return in_cohort(self._hits(self._clean(rows)), ids, "index_pat_enc_csn_id")

    @cached_property
    def tagged_history_hits(self) -> DataFrame:
        return tag_hits(self.history_hits, self.labels)

    # -- stage 6: outputs --------------------------------------------------------
    @property
    def nlp_positive(self) -> DataFrame:
        return features.nlp_positive(
            self.history_hits, self.cohort_history, self.cohort_ids, all_cohort=self.options.all_cohort)

    @property
    def nlp_model(self) -> DataFrame:
        return features.nlp_model(self.tagged_history_hits)

    @property
    def nlp_model_rows(self) -> DataFrame:
        """nlp_model's (encounter, date, label) rows before de-duplication."""
        return without_index_encounter(self.tagged_history_hits).select(
            "index_pat_enc_csn_id", "note_date", "concept_term")

    @property
    def nlp_index(self) -> DataFrame:
        return features.nlp_index(self.tagged_index_hits)

    @property
    def nlp_regex(self) -> DataFrame:
        if self.options.context <= 0:
            raise ValueError("nlp_regex needs a context size above 0")
        return features.nlp_regex(self.tagged_index_hits, self.tagged_history_hits)

    @property
    def history_without_index(self) -> DataFrame:
        return without_index_encounter(self.cohort_history)

    def with_history(self, history_notes: DataFrame, deal: bool = False) -> "FeatureBuild":
        """The same build (configuration, index notes, cohort) over other history rows.

        Used for batches of history arriving over time: the cohort is computed
        once from the index notes and shared by every batch. ``deal`` is for
        batches that sit in few files: their notes are cut to the cohort, and
        only what is left is dealt out over all cores and matched.
        """
        _ = self.cohort_ids  # computed once here and shared by the copies
        other = copy.copy(self)
        other.__dict__ = dict(self.__dict__)
        other.history_notes = history_notes
        other.deals_history = deal
        for name in ("history_rows", "clean_history", "cohort_history", "history_hits", "tagged_history_hits"):
            other.__dict__.pop(name, None)
        return other

    def outputs(self) -> dict[str, DataFrame]:
        """The output tables of this build, by name."""
        out = {"nlp_positive": self.nlp_positive, "nlp_model": self.nlp_model, "nlp_index": self.nlp_index}
        if self.options.context > 0:
            out["nlp_regex"] = self.nlp_regex
        return out

    def materialize(self, folder: str | None = None) -> "FeatureBuild":
        """Compute the two hit tables once, for builds that produce several outputs.

        Without a folder they are checkpointed (``session.keep``). With a
        folder they are written there as Parquet once and read back; a
        restarted run finds them complete and skips the matching.
        """
        spark = self.index_notes.sparkSession

        def hold(df: DataFrame, name: str) -> DataFrame:
            if folder is None:
                return keep(df)
            from chartsift.plans.sinks import write_once

            return write_once(spark, df, f"{folder}/{name}")

        self.__dict__["index_hits"] = hold(self.index_hits, "index_hits")
        for name in ("tagged_index_hits", "cohort", "cohort_ids", "cohort_index_notes", "cohort_history",
                     "history_hits", "tagged_history_hits"):
            self.__dict__.pop(name, None)
        self.__dict__["history_hits"] = hold(self.history_hits, "history_hits")
        self.__dict__.pop("tagged_history_hits", None)
        return self
