"""What each lexicon entry contributes alone, against builds that leave one entry out."""

import pytest
from pyspark.sql import functions as F

from chartsift import jobs
from chartsift.plans.build import FeatureBuild
from chartsift.sources.notes import read_table


def _sizes(build: FeatureBuild) -> tuple[int, ...]:
    build.materialize()
    days = build.nlp_positive.agg(F.coalesce(F.sum("note_count"), F.lit(0))).first()[0]
    return build.cohort.count(), days, build.nlp_model.count(), build.nlp_index.count()


@pytest.fixture(scope="module")
def site(spark, data_root, tmp_path_factory):
    """Given notes with a short lexicon: labelled entries, one without a label, one without hits, and a repeated line."""
    folder = str(tmp_path_factory.mktemp("impact"))
    for table in ("index_notes", "history_notes", "cleaning_rules", "tag_rules"):
        read_table(spark, f"{data_root}/sf0.001", table).write.parquet(f"{folder}/{table}.parquet")
    hits = jobs.hits_per_rule(spark, f"{data_root}/sf0.001").collect()
    hits.sort(key=lambda r: (-r["index_hit_count"], r["rule_id"]))
    labelled = [r["rule_id"] for r in hits if r["concept_term"]][:4]
    plain = next(r["rule_id"] for r in hits if not r["concept_term"])
    given = read_table(spark, f"{data_root}/sf0.001", "lexicon")
    lexicon = given.where(F.col("rule_id").isin([*labelled, plain]))
    again = given.where(F.col("rule_id") == labelled[3]).withColumn("rule_id", F.lit(9001))
    silent = given.where(F.col("rule_id") == labelled[0]).withColumns({"rule_id": F.lit(9002), "regex": F.lit("qqzzqq")})
    lexicon.unionByName(again).unionByName(silent).write.parquet(f"{folder}/lexicon.parquet")
    return folder, plain, labelled[3]


def test_impact_equals_builds_without_the_entry(spark, site):
    folder, plain, repeated = site
    found = {r["rule_id"]: tuple(r)[1:] for r in jobs.lexicon_rule_impact(spark, folder).collect()}
    whole = jobs.build(spark, folder)
    before = _sizes(whole)
    expected = {}
    for rule in found:
        less = FeatureBuild(whole.index_notes, whole.history_notes, whole.lexicon.where(F.col("rule_id") != rule), whole.cleaning_rules, whole.tag_rules)
        expected[rule] = tuple(a - b for a, b in zip(before, _sizes(less)))
    assert found == expected and len(found) == 7
    assert not any(found[9001] + found[9002] + found[repeated])
    assert found[plain][0] == found[plain][2] == found[plain][3] == 0 and any(n[0] for n in found.values())
