"""Reports over hits and feature tables: lexicon tuning, label analytics, run counts.

All of them are aggregations planned by Catalyst with partial (map-side)
aggregation, so a hot rule, label or patient is reduced before any shuffle.
Where a report needs the largest values (top contexts, a per-label sample) it
uses ordered limits that Spark evaluates per partition first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartsift.operators.cohort import without_index_encounter
from chartsift.session import keep


# -- lexicon tuning --------------------------------------------------------------------
def hits_per_rule(hits: DataFrame, labelled_lexicon: DataFrame) -> DataFrame:
    """Per lexicon rule: hit rows, distinct notes with a hit, index hit rows, label."""
    per_rule = hits.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("hit_count"),
        F.count_distinct("note_id").alias("note_count"),
        F.sum(F.when(F.col("is_index") == 1, 1).otherwise(0)).alias("index_hit_count"),
    )
    return labelled_lexicon.join(per_rule, "rule_id", "left").select(
        "rule_id", "concept", "term", "concept_term",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hit_count", "note_count", "index_hit_count")],
    )


def capture_variants(hits: DataFrame) -> DataFrame:
    """(rule_id, capture, occurrences): each distinct matched string of a rule."""
    return hits.groupBy("rule_id", "capture").agg(F.count(F.lit(1)).alias("occurrences"))


def untagged_hit_rules(hits: DataFrame, labelled_lexicon: DataFrame) -> DataFrame:
    """Rules without a label that still match notes, with their hit rows."""
    unlabelled = labelled_lexicon.filter(F.col("concept_term").isNull()).select("rule_id", "concept", "term")
    per_rule = hits.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hit_count"))
    return unlabelled.join(per_rule, "rule_id").select("rule_id", "concept", "term", "hit_count")


def frequent_hit_contexts(tagged_context_hits: DataFrame, top: int = 50) -> DataFrame:
    """Lower-cased contexts (pre + capture + post) of tagged hits that recur most.

    Keeps every context whose distinct-note count reaches the ``top``-th
    largest such count, ties included. The threshold is a scalar subquery
    over an ordered limit, which Spark computes as per-partition top lists.
    """
    ctx = F.lower(F.concat(F.col("precontext"), F.col("capture"), F.col("postcontext")))
    per_context = tagged_context_hits.groupBy(ctx.alias("context")).agg(
        F.count_distinct("note_id").alias("note_count"),
        F.count(F.lit(1)).alias("hit_count"),
    )
    per_context = keep(per_context)
    threshold = (
        per_context.select("note_count").orderBy(F.col("note_count").desc()).limit(top)
        .agg(F.min("note_count"))
    )
    return per_context.filter(F.col("note_count") >= threshold.scalar())


def review_sample(nlp_index: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct nlp_index rows per concept label, chosen by a seeded hash.

    The same input and seed give the same sample. Rows are ranked by a hash of
    their values; the ``row_number() <= k`` filter lets Spark keep only ``k``
    rows per label in each partition before the shuffle, so a label holding
    most of the rows never lands whole in one task.
    """
    cols = ["pat_enc_csn_id", "note_date", "concept_term", "text_string"]
    rows = nlp_index.select(*cols).distinct()
    rank_key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    w = Window.partitionBy("concept_term").orderBy(rank_key, *cols)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


# -- label analytics over nlp_model / nlp_index ---------------------------------------
def index_dates(index_notes: DataFrame) -> DataFrame:
    """(pat_enc_csn_id, index_date): the earliest non-null note date of each encounter."""
    return index_notes.filter(F.col("note_date").isNotNull()).groupBy("pat_enc_csn_id").agg(
        F.min("note_date").alias("index_date"))


def encounter_label_days(nlp_model: DataFrame) -> DataFrame:
    """(index_pat_enc_csn_id, concept_term, label_days): distinct non-null dates."""
    return nlp_model.groupBy("index_pat_enc_csn_id", "concept_term").agg(
        F.count_distinct("note_date").alias("label_days"))


def encounter_feature_matrix(
    cohort_ids: DataFrame, nlp_positive: DataFrame, label_days: DataFrame, labels: list[str]
) -> DataFrame:
    """One row per cohort encounter: note_count and days per label, zeros for absent."""
    positive = nlp_positive.groupBy("pat_enc_csn_id").agg(F.max("note_count").alias("note_count"))
    wide = (
        label_days.groupBy(F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"))
        .pivot("concept_term", labels)
        .agg(F.first("label_days"))
    )
    out = cohort_ids.select("pat_enc_csn_id").join(positive, "pat_enc_csn_id", "left").join(
        wide, "pat_enc_csn_id", "left")
    return out.select(
        "pat_enc_csn_id",
        F.coalesce("note_count", F.lit(0)).cast("int").alias("note_count"),
        *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("int").alias(f"days_{lab.lower()}") for lab in labels],
    )


def label_recency(nlp_model: DataFrame, dates: DataFrame) -> DataFrame:
    """Per encounter and label: last labelled date and days before the index date."""
    last = nlp_model.filter(F.col("note_date").isNotNull()).groupBy(
        "index_pat_enc_csn_id", "concept_term").agg(F.max("note_date").alias("last_date"))
    d = dates.select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "index_date")
    return last.join(d, "index_pat_enc_csn_id").select(
        "index_pat_enc_csn_id", "concept_term", "last_date",
        F.datediff("index_date", "last_date").cast("int").alias("days_before"))


def rolling_label_days(nlp_model: DataFrame, dates: DataFrame, spans=(30, 90, 365)) -> DataFrame:
    """Per encounter and label: distinct labelled dates 1..N days before the index date."""
    d = dates.select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "index_date")
    rows = nlp_model.filter(F.col("note_date").isNotNull()).select(
        "index_pat_enc_csn_id", "concept_term", "note_date").distinct().join(d, "index_pat_enc_csn_id")
    gap = F.datediff("index_date", "note_date")
    return rows.groupBy("index_pat_enc_csn_id", "concept_term").agg(*[
        F.sum(F.when((gap >= 1) & (gap <= n), 1).otherwise(0)).cast("bigint").alias(f"days_{n}")
        for n in spans
    ])


def label_prevalence(nlp_model: DataFrame, nlp_index: DataFrame, cohort_ids: DataFrame) -> DataFrame:
    """Per label: cohort encounters showing it in history and in index notes."""
    hist = nlp_model.groupBy("concept_term").agg(
        F.count_distinct("index_pat_enc_csn_id").alias("history_encounters"))
    idx = nlp_index.groupBy("concept_term").agg(F.count_distinct("pat_enc_csn_id").alias("index_encounters"))
    cohort_size = cohort_ids.agg(F.count(F.lit(1))).scalar()
    out = hist.join(idx, "concept_term", "full")
    he = F.coalesce("history_encounters", F.lit(0)).cast("bigint")
    return out.select(
        "concept_term",
        he.alias("history_encounters"),
        F.coalesce("index_encounters", F.lit(0)).cast("bigint").alias("index_encounters"),
        (he / cohort_size).cast("double").alias("history_share"),
    )


def label_cooccurrence(nlp_model: DataFrame) -> DataFrame:
    """(label_a, label_b, encounters): encounters whose history shows both labels, for each unordered pair that occurs.

    Pairs come from one encounter's set of labels, which the tag rules bound.
    """
    per_enc = nlp_model.groupBy("index_pat_enc_csn_id").agg(F.collect_set("concept_term").alias("labels"))
    pairs = per_enc.select("labels", F.explode("labels").alias("label_a")).select(
        "label_a", F.explode(F.filter("labels", lambda label: label > F.col("label_a"))).alias("label_b"))
    return pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("encounters"))


def label_trend_monthly(nlp_model: DataFrame) -> DataFrame:
    """Per month and label: distinct encounters and distinct (encounter, date) pairs."""
    rows = nlp_model.filter(F.col("note_date").isNotNull()).select(
        F.trunc("note_date", "month").alias("month"), "concept_term", "index_pat_enc_csn_id", "note_date").distinct()
    return rows.groupBy("month", "concept_term").agg(
        F.count_distinct("index_pat_enc_csn_id").alias("encounters"),
        F.count(F.lit(1)).alias("note_days"),
    )


def patient_label_timeline(tagged_hits: DataFrame) -> DataFrame:
    """Per patient and label: first and last labelled date, and distinct dates."""
    rows = tagged_hits.filter(F.col("note_date").isNotNull()).select("studyid", "concept_term", "note_date").distinct()
    return rows.groupBy("studyid", "concept_term").agg(
        F.min("note_date").alias("first_date"),
        F.max("note_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
    )


def index_vs_history_labels(nlp_index: DataFrame, nlp_model: DataFrame) -> DataFrame:
    """Per encounter and label: found in index notes, in prior notes, or both."""
    idx = nlp_index.select("pat_enc_csn_id", "concept_term").distinct().withColumn("in_index", F.lit(True))
    hist = nlp_model.select(F.col("index_pat_enc_csn_id").alias("pat_enc_csn_id"), "concept_term").distinct() \
        .withColumn("in_history", F.lit(True))
    both = idx.join(hist, ["pat_enc_csn_id", "concept_term"], "full")
    return both.select(
        "pat_enc_csn_id", "concept_term",
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
    )


def approx_patients_per_label(tagged_history_hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per label (HyperLogLog++, ``rsd`` relative error)."""
    return tagged_history_hits.groupBy("concept_term").agg(
        F.approx_count_distinct("studyid", rsd=rsd).cast("double").alias("patients"))


# -- run counts ------------------------------------------------------------------------------
def run_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """(metric, value) from one-row, one-column count frames, as scalar subqueries."""
    spark = next(iter(counts.values())).sparkSession
    one = spark.range(1).select(*[
        F.struct(F.lit(name).alias("metric"), F.coalesce(df.scalar(), F.lit(0)).cast("bigint").alias("value"))
        .alias(f"m{i}") for i, (name, df) in enumerate(counts.items())
    ])
    return one.select(F.explode(F.array(*[F.col(f"m{i}") for i in range(len(counts))])).alias("m")).select("m.*")


def note_type_hit_rates(notes_with_hits: DataFrame, labelled_rule_ids: list[int]) -> DataFrame:
    """Per input and note type: note rows, rows with a tagged hit, and their share.

    ``notes_with_hits`` holds ``source``, ``note_type`` and the matcher's
    per-note ``hits`` array; a row counts when any hit's rule carries a label,
    which is tested on the array itself, so hits are never exploded.
    """
    labelled = F.array(*[F.lit(int(r)) for r in labelled_rule_ids]) if labelled_rule_ids \
        else F.array().cast("array<int>")
    tagged = F.exists("hits", lambda h: F.array_contains(labelled, h["rule_id"]))
    return notes_with_hits.groupBy("source", "note_type").agg(
        F.count(F.lit(1)).alias("notes"),
        F.sum(F.when(tagged, 1).otherwise(0)).cast("bigint").alias("tagged_notes"),
    ).withColumn("tagged_share", (F.col("tagged_notes") / F.col("notes")).cast("double"))


def label_first_documented(nlp_model: DataFrame, dates: DataFrame) -> DataFrame:
    """Per encounter and label: the earliest labelled prior date and its distance to the index date."""
    first = nlp_model.filter(F.col("note_date").isNotNull()).groupBy(
        "index_pat_enc_csn_id", "concept_term").agg(F.min("note_date").alias("first_date"))
    d = dates.select(F.col("pat_enc_csn_id").alias("index_pat_enc_csn_id"), "index_date")
    return first.join(d, "index_pat_enc_csn_id").select(
        "index_pat_enc_csn_id", "concept_term", "first_date",
        F.datediff("index_date", "first_date").cast("int").alias("days_before"))


def lexicon_rule_impact(
    lexicon: DataFrame, tagged_index_hits: DataFrame, history_hits: DataFrame, tagged_history_hits: DataFrame
) -> DataFrame:
    """Per lexicon rule: what the cohort and the feature tables would lose without it.

    A row of an output is lost with a rule if only that rule's hits lead to it,
    or if the rule alone brings its encounter into the cohort. Both are read off
    one build's hits, so nothing is matched again for each rule.
    """

    def only_rule(hits: DataFrame, *row) -> DataFrame:
        """Each output row with its rule, null where several rules lead to it."""
        return hits.groupBy(*row).agg(F.when(F.min("rule_id") == F.max("rule_id"), F.min("rule_id")).alias("row_rule"))

    entered = keep(only_rule(tagged_index_hits, F.col("pat_enc_csn_id").alias("encounter")).withColumnRenamed("row_rule", "entry_rule"))

    def lost(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy(F.col("encounter").alias("of"), "row_rule").agg(F.count(F.lit(1)).alias("rows"))
        rules = F.array_distinct(F.array_compact(F.array("row_rule", "entry_rule")))
        both = counts.join(entered, F.col("of").eqNullSafe(F.col("encounter")))
        return both.select(F.explode(rules).alias("rule_id"), F.col("rows").alias(name))

    history = F.col("index_pat_enc_csn_id").alias("encounter")
    days = history_hits.where("studyid is not null and index_pat_enc_csn_id is not null and note_date is not null")
    losses = [
        entered.where("entry_rule is not null").select(F.col("entry_rule").alias("rule_id"), F.lit(1).alias("encounters_lost")),
        lost(only_rule(days, history, "studyid", "note_date"), "note_days_lost"),
        lost(only_rule(without_index_encounter(tagged_history_hits), history, "note_date", "concept_term"), "model_rows_lost"),
        lost(only_rule(tagged_index_hits, F.col("pat_enc_csn_id").alias("encounter"), "note_date", "concept_term", "capture"), "index_rows_lost"),
    ]
    names = [df.columns[1] for df in losses]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), losses)
    summed = every.groupBy("rule_id").agg(*(F.sum(name).alias(name) for name in names))
    return lexicon.select("rule_id").join(summed, "rule_id", "left").select(
        "rule_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names))
