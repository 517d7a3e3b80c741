"""Ready-made jobs over a folder of note tables.

Each job takes a ``SparkSession`` and a folder holding the site's tables as
Parquet (``index_notes``, ``history_notes``, ``lexicon``, ``cleaning_rules``,
``tag_rules`` and, for the raw feed, ``note_feed``) and returns a lazy
``DataFrame``. They are thin: the work lives in ``operators`` and
``plans.build``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.config import DEFAULT_LABELS, CleaningRules, lexicon_rules, tag_rules
from chartsift.functions.tagging import lexicon_labels as _lexicon_labels
from chartsift.functions.tagging import lexicon_labels_multilabel as _lexicon_labels_multilabel
from chartsift.operators import attach as _attach
from chartsift.operators import cleaning as _cleaning
from chartsift.operators import quality as _quality
from chartsift.operators import reports as _reports
from chartsift.operators.cohort import in_lookback_window, without_index_encounter
from chartsift.operators.extract import concept_hits as _concept_hits
from chartsift.operators.extract import labels_table, tag_hits
from chartsift.operators.features import hit_days_per_encounter as _hit_days
from chartsift.plans.build import BuildOptions, FeatureBuild
from chartsift.plans.incremental import FeatureStore, filing_month
from chartsift.session import broadcast_rows_limit, deal_out, keep, scratch_dir, spread
from chartsift.sources.notes import HISTORY_COLUMNS, INDEX_COLUMNS, as_note_rows, read_table, validate_notes

HIT_OUTPUT = ["is_index", "note_id", "index_pat_enc_csn_id", "pat_enc_csn_id", "note_date",
              "rule_id", "match_no", "concept", "term", "capture"]
NOTE_ROW_OUTPUT = ["is_index", "note_id", "studyid", "index_pat_enc_csn_id", "pat_enc_csn_id",
                   "note_date", "note_text", "start_date", "end_date"]


# -- inputs ------------------------------------------------------------------------
def index_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Index notes, validated, spread over the cluster's cores when small."""
    return spread(validate_notes(read_table(spark, folder, "index_notes")))


def history_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Historical notes, validated, spread over the cluster's cores when small."""
    return spread(validate_notes(read_table(spark, folder, "history_notes"), history=True))


def all_note_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Index and historical notes as unified note rows (``is_index`` 1 and 0)."""
    return as_note_rows(index_notes(spark, folder), True).unionByName(
        as_note_rows(history_notes(spark, folder), False))


def cleaning_config(spark: SparkSession, folder: str) -> CleaningRules:
    return CleaningRules.from_df(read_table(spark, folder, "cleaning_rules"))


def lexicon_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon").select(
        F.col("rule_id").cast("int").alias("rule_id"), "concept", "term", "regex")


def build(spark: SparkSession, folder: str, **options) -> FeatureBuild:
    """The feature build over the folder's tables with the given ``BuildOptions``."""
    return FeatureBuild(
        index_notes=index_notes(spark, folder),
        history_notes=history_notes(spark, folder),
        lexicon=lexicon_table(spark, folder),
        cleaning_rules=read_table(spark, folder, "cleaning_rules"),
        tag_rules=read_table(spark, folder, "tag_rules"),
        options=BuildOptions(**options),
    )


# -- loading and cleaning ---------------------------------------------------------
def validated_index_notes(spark: SparkSession, folder: str) -> DataFrame:
    return validate_notes(read_table(spark, folder, "index_notes")).select(*INDEX_COLUMNS)


def validated_history_notes(spark: SparkSession, folder: str) -> DataFrame:
    return validate_notes(read_table(spark, folder, "history_notes"), history=True).select(*HISTORY_COLUMNS)


def clean_notes(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning.clean_notes(all_note_rows(spark, folder), cleaning_config(spark, folder)).select(
        *NOTE_ROW_OUTPUT)


def excluded_notes(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning.excluded_notes(all_note_rows(spark, folder), cleaning_config(spark, folder))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning.boilerplate_removed(all_note_rows(spark, folder), cleaning_config(spark, folder))


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning.cleaning_counts(all_note_rows(spark, folder), cleaning_config(spark, folder))


# -- lexicon and tagging ------------------------------------------------------------
def lexicon_labels(spark: SparkSession, folder: str) -> DataFrame:
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    return _lexicon_labels(lexicon_table(spark, folder), tags)


def lexicon_labels_multilabel(spark: SparkSession, folder: str) -> DataFrame:
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    return _lexicon_labels_multilabel(lexicon_table(spark, folder), tags).select("rule_id", "concept_term")


def _all_hits(spark: SparkSession, folder: str, ignore_case: bool = True, context: int = 0) -> DataFrame:
    lex = lexicon_table(spark, folder)
    notes = _cleaning.clean_notes(all_note_rows(spark, folder), cleaning_config(spark, folder))
    return _concept_hits(notes, lexicon_rules(lex), lex, ignore_case=ignore_case, context=context)


def concept_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every lexicon match in every cleaned note, index and history, no cohort gate."""
    return _all_hits(spark, folder).select(*HIT_OUTPUT)


def concept_hits_case_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    return _all_hits(spark, folder, ignore_case=False).select(*HIT_OUTPUT)


def hit_context(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return _all_hits(spark, folder, context=n).select(*HIT_OUTPUT, "precontext", "postcontext")


def _tagged_all(spark: SparkSession, folder: str, multilabel: bool) -> DataFrame:
    lex = lexicon_table(spark, folder)
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    return tag_hits(_all_hits(spark, folder), labels_table(lex, tags, multilabel))


def tagged_hits(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged_all(spark, folder, False).select(*HIT_OUTPUT, "concept_term")


def tagged_hits_multilabel(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged_all(spark, folder, True).select(*HIT_OUTPUT, "concept_term")


# -- cohort and history ---------------------------------------------------------------
def cohort(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).cohort


def cohort_index_notes(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).cohort_index_notes.select(*INDEX_COLUMNS)


def cohort_history(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).cohort_history.select(*HISTORY_COLUMNS)


def history_without_index(spark: SparkSession, folder: str) -> DataFrame:
    return without_index_encounter(build(spark, folder).cohort_history).select(*HISTORY_COLUMNS)


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    return in_lookback_window(build(spark, folder).cohort_history).select(*HISTORY_COLUMNS)


def hit_days_per_encounter(spark: SparkSession, folder: str) -> DataFrame:
    return _hit_days(build(spark, folder).history_hits)


# -- feature tables ------------------------------------------------------------------------
def nlp_positive(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).nlp_positive


def nlp_positive_all_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder, all_cohort=True).nlp_positive


def nlp_model(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).nlp_model


def nlp_model_multilabel(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder, multilabel=True).nlp_model


def nlp_index(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder).nlp_index


def nlp_index_multilabel(spark: SparkSession, folder: str) -> DataFrame:
    return build(spark, folder, multilabel=True).nlp_index


def nlp_regex(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return build(spark, folder, context=n).nlp_regex


def nlp_regex_multilabel(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return build(spark, folder, context=n, multilabel=True).nlp_regex


# -- lexicon tuning reports -----------------------------------------------------------------


def _labelled_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    return _lexicon_labels(lexicon_table(spark, folder), tags)


def hits_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.hits_per_rule(_all_hits(spark, folder), _labelled_lexicon(spark, folder))


def capture_variants(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.capture_variants(_all_hits(spark, folder))


def untagged_hit_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.untagged_hit_rules(_all_hits(spark, folder), _labelled_lexicon(spark, folder))


def frequent_hit_contexts(spark: SparkSession, folder: str, n: int = 30, top: int = 50) -> DataFrame:
    lex = lexicon_table(spark, folder)
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    tagged = tag_hits(_all_hits(spark, folder, context=n), labels_table(lex, tags, False))
    return _reports.frequent_hit_contexts(tagged, top=top)


def review_sample_per_label(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    return _reports.review_sample(build(spark, folder).nlp_index, k=k, seed=seed)


def _count(df: DataFrame, distinct_col: str | None = None) -> DataFrame:
    if distinct_col is None:
        return df.agg(F.count(F.lit(1)))
    return df.agg(F.count_distinct(distinct_col))


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Index encounters at each stage: input, with a hit, cohort, with history, positive, modelled."""
    b = build(spark, folder).materialize()
    stages = {
        "index_encounters": _count(b.index_rows, "pat_enc_csn_id"),
        "with_hit": _count(b.index_hits, "pat_enc_csn_id"),
        "cohort": _count(b.cohort),
        "with_history": _count(b.cohort_history, "index_pat_enc_csn_id"),
        "positive": _count(b.nlp_positive.filter(F.col("note_count") > 0), "pat_enc_csn_id"),
        "in_model": _count(b.nlp_model, "index_pat_enc_csn_id"),
    }
    return spark.range(1).select(*[df.scalar().cast("bigint").alias(k) for k, df in stages.items()])


def run_summary(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The run's counts as (metric, value) rows; the hit tables are computed once."""
    b = build(spark, folder, context=n).materialize()
    pos = b.nlp_positive
    model = b.nlp_model
    idx = b.nlp_index
    counts = {
        "index_rows": _count(b.index_rows),
        "history_rows": _count(b.history_rows),
        "cohort_history_rows": _count(b.cohort_history),
        "nlp_positive_rows": _count(pos),
        "nlp_positive_encounters": _count(pos, "pat_enc_csn_id"),
        "note_count_sum": pos.agg(F.sum("note_count")),
        "nlp_model_rows": _count(model),
        "nlp_model_encounters": _count(model, "index_pat_enc_csn_id"),
        "nlp_index_rows": _count(idx),
        "nlp_index_encounters": _count(idx, "pat_enc_csn_id"),
        "nlp_regex_rows": _count(b.nlp_regex),
    }
    return _reports.run_summary(counts)


# -- label analytics -----------------------------------------------------------------------------
def encounter_label_days(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.encounter_label_days(build(spark, folder).nlp_model)


def encounter_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder).materialize()
    return _reports.encounter_feature_matrix(
        b.cohort, b.nlp_positive, _reports.encounter_label_days(b.nlp_model), list(DEFAULT_LABELS))


def label_first_documented(spark: SparkSession, folder: str) -> DataFrame:
    """How long before the index date each label was first documented, per cohort encounter."""
    b = build(spark, folder)
    return _reports.label_first_documented(b.nlp_model, _reports.index_dates(b.index_rows))


def label_recency(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder)
    return _reports.label_recency(b.nlp_model, _reports.index_dates(b.index_rows))


def rolling_label_days(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder)
    return _reports.rolling_label_days(b.nlp_model, _reports.index_dates(b.index_rows))


def label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder).materialize()
    return _reports.label_prevalence(b.nlp_model, b.nlp_index, b.cohort)


def label_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.label_cooccurrence(build(spark, folder).nlp_model)


def label_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.label_trend_monthly(build(spark, folder).nlp_model)


def patient_label_timeline(spark: SparkSession, folder: str) -> DataFrame:
    lex = lexicon_table(spark, folder)
    tags = tag_rules(read_table(spark, folder, "tag_rules"))
    notes = _cleaning.clean_notes(all_note_rows(spark, folder), cleaning_config(spark, folder))
    hits = _concept_hits(notes, lexicon_rules(lex), lex)
    return _reports.patient_label_timeline(tag_hits(hits, labels_table(lex, tags, False)))


def index_vs_history_labels(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder).materialize()
    return _reports.index_vs_history_labels(b.nlp_index, b.nlp_model)


def approx_patients_per_label(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.approx_patients_per_label(build(spark, folder).tagged_history_hits)


def scoring_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """nlp_positive and nlp_model as live scoring saw them: from notes signed when the encounter entered the cohort.

    An encounter enters it when the first of its notes with a tagged hit is signed.
    """
    b = build(spark, folder)
    signed = read_table(spark, folder, "index_notes").select("note_id", "pat_enc_csn_id", "filed_at")
    tagged = b.tagged_index_hits.select("note_id", "pat_enc_csn_id").distinct()
    scored = keep(signed.join(tagged, ["note_id", "pat_enc_csn_id"]).groupBy("pat_enc_csn_id").agg(F.min("filed_at").alias("scored_at")))
    history = read_table(spark, folder, "history_notes")
    entered = scored.select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "scored_at")
    known = b.with_history(spread(history.join(entered, "index_pat_enc_csn_id").where("filed_at <= scored_at").select(history.columns)))
    known.__dict__["history_hits"] = keep(known.history_hits)
    model = known.nlp_model.withColumnRenamed("index_pat_enc_csn_id", "pat_enc_csn_id").withColumn("output", F.lit("nlp_model"))
    both = known.nlp_positive.withColumn("output", F.lit("nlp_positive")).unionByName(model, allowMissingColumns=True)
    return both.join(scored, "pat_enc_csn_id").select("output", "pat_enc_csn_id", "scored_at", "note_count", "note_date", "concept_term")


def cleaning_rules_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three feature tables that the cleaning rules remove or add."""
    cleaned = build(spark, folder)
    plain = FeatureBuild(cleaned.index_notes, cleaned.history_notes, cleaned.lexicon, tag_rules=cleaned.tag_rules)
    cleaned, plain = cleaned.materialize().outputs(), plain.materialize().outputs()
    changed = None
    for output in cleaned:
        for change, one, other in (("removed", plain, cleaned), ("added", cleaned, plain)):
            rows = one[output].subtract(other[output]).withColumnRenamed("index_pat_enc_csn_id", "pat_enc_csn_id")
            rows = rows.withColumns({"output": F.lit(output), "change": F.lit(change)})
            changed = rows if changed is None else changed.unionByName(rows, allowMissingColumns=True)
    return changed.select("output", "change", "pat_enc_csn_id", "note_count", "note_date", "concept_term", "text_string")


def lexicon_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each lexicon entry contributes to the cohort and the feature tables that no other entry does."""
    b = build(spark, folder).materialize()
    return _reports.lexicon_rule_impact(b.lexicon, b.tagged_index_hits, b.history_hits, b.tagged_history_hits)


# -- data quality -------------------------------------------------------------------------------------
def history_note_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.history_note_fanout(
        read_table(spark, folder, "history_notes"), read_table(spark, folder, "index_notes"))


def history_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.history_completeness(read_table(spark, folder, "index_notes"), read_table(spark, folder, "history_notes"))


def history_index_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.history_index_leaks(read_table(spark, folder, "history_notes"))


def out_of_window_history(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.out_of_window_history(read_table(spark, folder, "history_notes"))


def window_bounds_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.window_bounds_mismatch(
        read_table(spark, folder, "index_notes"), read_table(spark, folder, "history_notes"))


def orphan_history(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.orphan_history(read_table(spark, folder, "history_notes"), read_table(spark, folder, "index_notes"))


def duplicate_note_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.duplicate_rows(read_table(spark, folder, "index_notes"), "index").unionByName(
        _quality.duplicate_rows(read_table(spark, folder, "history_notes"), "history"))


def encounter_patient_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.encounter_patient_conflicts(
        read_table(spark, folder, "index_notes"), read_table(spark, folder, "history_notes"))


def lexicon_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.lexicon_duplicates(lexicon_table(spark, folder))


def lexicon_pattern_check(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.lexicon_pattern_check(lexicon_table(spark, folder))


def note_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    rules = cleaning_config(spark, folder)
    out = None
    for source, is_index in (("index", True), ("history", False)):
        raw = read_table(spark, folder, "index_notes" if is_index else "history_notes")
        rows = as_note_rows(validate_notes(raw, history=not is_index), is_index)
        prof = _quality.note_text_profile(rows, _cleaning.excluded_notes(rows, rules), source)
        out = prof if out is None else out.unionByName(prof)
    return out


def approx_note_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.note_length_quantiles(read_table(spark, folder, "index_notes"), "index").unionByName(
        _quality.note_length_quantiles(read_table(spark, folder, "history_notes"), "history"))


# -- attaching hits to encounters -------------------------------------------------------------------


def attach_exact(spark: SparkSession, folder: str) -> DataFrame:
    b = build(spark, folder)
    return _attach.attach_exact(b.cohort_history, b.tagged_history_hits)


def attach_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort encounters linked to their patient's tagged notes inside the window.

    Notes come from the whole history table, whatever encounter listed them.
    """
    b = build(spark, folder)
    encounters = b.cohort_index_notes.select("studyid", "pat_enc_csn_id", "start_date", "end_date").distinct()
    patients = keep(encounters.select("studyid").distinct())
    history = b.history_rows
    if patients.count() <= broadcast_rows_limit(spark):
        # Other patients' notes can't be linked, so they need no matching.
        history = history.join(F.broadcast(patients), "studyid", "left_semi")
    tagged = tag_hits(b._hits(b._clean(history)), b.single_labels).select(
        "studyid", "note_id", "note_date", "concept_term").distinct()
    return _attach.attach_in_window(encounters, tagged)


# -- incremental builds -----------------------------------------------------------------------------
def _by_month(spark: SparkSession, folder: str, store_dir: str, output: str) -> FeatureStore:
    """Apply history month by month, with the cohort of all index notes; the last month comes twice, which changes nothing."""
    store = FeatureStore(build(spark, folder), store_dir)
    history = read_table(spark, folder, "history_notes")
    month = filing_month(history)
    months = [r["month"] for r in history.select(month.alias("month")).distinct().orderBy("month").collect()]
    store.add_notes(F.lit(months[0] if months else None).cast("date"), index_notes=index_notes(spark, folder))
    store.add_notes(month, history_notes=spread(history))
    for batch in months + months[-1:]:
        store.update(batch, (output,))
    return store


def nlp_model_merge(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Merge each filing month's history into a stored nlp_model, in month order."""
    return _by_month(spark, folder, store_dir or scratch_dir(spark, "nlp_model_merge"), "nlp_model").nlp_model()


def nlp_positive_upsert(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Update stored positive-day counts with each filing month's history, in month order."""
    return _by_month(spark, folder, store_dir or scratch_dir(spark, "nlp_positive_upsert"), "nlp_positive").nlp_positive()


def feature_build_incremental(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Keep the three feature tables current as index and history notes arrive by quarter of signing.

    The cohort grows with each quarter. Returns the size of each stored table
    right after each quarter; the last quarter is applied twice, which changes
    nothing.
    """
    store = FeatureStore(build(spark, folder), store_dir or scratch_dir(spark, "feature_build_incremental"))
    quarter = F.trunc(F.to_utc_timestamp("filed_at", F.current_timezone()).cast("date"), "quarter")
    notes = [read_table(spark, folder, t) for t in ("index_notes", "history_notes")]
    filed = notes[0].select(quarter.alias("quarter")).union(notes[1].select(quarter))
    quarters = [r["quarter"] for r in filed.distinct().orderBy("quarter").collect()]
    sizes = []
    for day in quarters + quarters[-1:]:
        store.add_notes(F.lit(day), *(deal_out(n.where(quarter == F.lit(day))) for n in notes))
        store.update(day)
        tables = {"nlp_positive": store.nlp_positive(day), "nlp_model": store.nlp_model(day), "nlp_index": store.nlp_index(day)}
        counts = [_table_size(name, table) for name, table in tables.items()]
        sizes = [s for s in sizes if s[0] != day] + [(day, *r) for r in counts[0].union(counts[1]).union(counts[2]).collect()]
    return spark.createDataFrame(sizes, "quarter date, output string, row_count bigint, encounters bigint, note_count_sum bigint")


def _table_size(name: str, table: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("note_count"), F.lit(0)) if "note_count" in table.columns else F.lit(None)
    return table.agg(F.lit(name), F.count("*"), F.count_distinct(table.columns[0]), total.cast("long"))


# -- whole builds with outputs ------------------------------------------------------------------------------
def _run(spark: SparkSession, folder: str, job: str, targets=None, **options) -> DataFrame:
    from chartsift.plans.run import OutputTargets, run_build

    targets = targets or OutputTargets(outpath=scratch_dir(spark, job))
    return run_build(spark, build(spark, folder, **options), targets)


def feature_build_files(spark: SparkSession, folder: str) -> DataFrame:
    """The default build written as CSV files in a run folder; (output, row_count)."""
    return _run(spark, folder, "feature_build_files")


def feature_build_with_audit(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return _run(spark, folder, "feature_build_with_audit", context=n)


def feature_build_multilabel(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return _run(spark, folder, "feature_build_multilabel", context=n, multilabel=True)


def feature_build_windowed(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "feature_build_windowed", window=True)


def feature_build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The default build written as catalog tables of a database located in the run folder."""
    from chartsift.plans.run import OutputTargets
    from chartsift.plans.sinks import run_stamp

    location = scratch_dir(spark, "feature_build_catalog")
    stamp = run_stamp()
    db = f"chartsift_{stamp}_{location.rsplit('/', 1)[-1][:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    names = {o: f"{db}.{o}_{stamp}" for o in ("nlp_positive", "nlp_model", "nlp_index")}
    targets = OutputTargets(csv=False, catalog=True, table_names=names, stamp=stamp)
    return _run(spark, folder, "feature_build_catalog", targets=targets)


def without_screening_lines(text: str | None) -> str:
    """An example site cleaner: drops screening templates and joins the other lines."""
    return "  ".join(line for line in (text or "").split("\n") if not line.startswith("Screening template:"))


def feature_build_site_cleaner(spark: SparkSession, folder: str) -> DataFrame:
    """The default build with the site's own text cleaner in place of the cleaning rules.

    Returns the rows of the three tables it wrote, named by ``output``.
    """
    from chartsift.plans.run import OUTPUT_SCHEMAS, OutputTargets, csv_path, run_build
    from chartsift.plans.sinks import read_csv_table, run_stamp

    site = FeatureBuild(
        index_notes=index_notes(spark, folder),
        history_notes=history_notes(spark, folder),
        lexicon=lexicon_table(spark, folder),
        tag_rules=read_table(spark, folder, "tag_rules"),
        cleaner=without_screening_lines,
    )
    targets = OutputTargets(outpath=scratch_dir(spark, "feature_build_site_cleaner"), stamp=run_stamp())
    run_build(spark, site, targets)
    positive, model, index = (
        read_csv_table(spark, csv_path(targets.outpath, o, targets.stamp), OUTPUT_SCHEMAS[o]).withColumn("output", F.lit(o))
        for o in ("nlp_positive", "nlp_model", "nlp_index"))
    model = model.withColumnRenamed("index_pat_enc_csn_id", "pat_enc_csn_id")
    rows = positive.unionByName(model, allowMissingColumns=True).unionByName(index, allowMissingColumns=True)
    return rows.select("output", "pat_enc_csn_id", "note_count", "note_date", "concept_term", "text_string")


def cleaning_report_tsv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write index.tsv and history.tsv cleaning reports and read them back."""

    out_dir = out_dir or scratch_dir(spark, "cleaning_report_tsv")
    _cleaning.write_cleaning_report(spark, cleaning_counts(spark, folder), out_dir)
    return _cleaning.read_cleaning_report(spark, out_dir)


def site_text_cleaner(text: str) -> str:
    """An example site cleaner: every run of white space becomes one space."""
    return " ".join(text.split()) if text else ""


def clean_notes_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Notes cleaned by a site-supplied Python function instead of the rule table."""
    return _cleaning.custom_clean(all_note_rows(spark, folder), site_text_cleaner, kind="text").select(
        *NOTE_ROW_OUTPUT)


# -- the raw note feed -------------------------------------------------------------------------------------------
def note_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    from chartsift.sources.feed import feed_dates

    return feed_dates(read_table(spark, folder, "note_feed"))


def note_feed_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Type the feed; write typed notes and the quarantine; return the typed notes as written."""
    from chartsift.session import keep as _keep
    from chartsift.sources.feed import quarantine, typed_feed, valid_notes

    out_dir = (out_dir or scratch_dir(spark, "note_feed_ingest")).rstrip("/")
    typed = _keep(typed_feed(read_table(spark, folder, "note_feed")))
    valid_notes(typed).write.parquet(f"{out_dir}/notes")
    quarantine(typed).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/notes")


def note_feed_latest(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Add the feed's valid rows to a notes table; the newest revision of each note counts."""
    from chartsift.sources.feed import latest_revisions, typed_feed, valid_notes

    table = store_dir or scratch_dir(spark, "note_feed_latest")
    valid_notes(typed_feed(read_table(spark, folder, "note_feed"))).write.mode("append").parquet(table)
    return latest_revisions(spark.read.parquet(table))


# -- own additions -----------------------------------------------------------------------------------------
def note_type_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of notes carry the features: per input and note type, the share with a tagged hit."""
    from chartsift.functions.matching import find_hits

    lex = lexicon_table(spark, folder)
    entries = lexicon_rules(lex)
    labelled = [r["rule_id"] for r in _labelled_lexicon(spark, folder).filter(
        F.col("concept_term").isNotNull()).select("rule_id").collect()]
    rules = cleaning_config(spark, folder)
    parts = []
    for source, table, history in (("index", "index_notes", False), ("history", "history_notes", True)):
        notes = spread(validate_notes(read_table(spark, folder, table), "note_type", history=history))
        cleaned = _cleaning.clean_notes(notes, rules)
        parts.append(cleaned.select(F.lit(source).alias("source"), "note_type",
                                    find_hits(F.col("note_text"), entries).alias("hits")))
    return _reports.note_type_hit_rates(parts[0].unionByName(parts[1]), labelled)
