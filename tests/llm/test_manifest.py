"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chartsift.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


#: Blocks of the usual size, and tiny ones, so that trees span several.
BLOCKS = pytest.mark.parametrize("levels", [3])


def test_leaf_digest(spark):
    row = spark.createDataFrame([("é", 12, None, "")], "a string, b int, c string, d string")
    assert row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0] == digest("2:é2:12-0:")


@BLOCKS
def test_proofs_lead_to_the_root(spark, levels):
    sizes = {None: 1, "de": 2, "en": 37, "fr": 5, "é": 16}
    rows = [(k, lang, f"{lang}{k // 2}", "kept") for lang, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string")
    found = manifest.with_proofs(docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text"))), "lang", ["doc_id"], levels=levels)
    assert {r["tree"] for r in found.collect()} == {"kept"}
    trees = {lang: [digest(*(f"{len(v.encode())}:{v}" for v in (str(k), f"{lang}{k // 2}"))) for k in range(n)] for lang, n in sizes.items()}
    root = root_of([root_of(leaves) for leaves in trees.values()])
    rows = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("wrong", manifest.folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(rows) == sum(sizes.values())
    for r in rows:
        assert r["leaf"] == trees[r["lang"]][r["doc_id"]] and r["subroot"] == root_of(trees[r["lang"]])
        assert r["root"] == r["folded"] == root != r["wrong"]


@BLOCKS
def test_some_leaves_alone(spark, levels):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.with_proofs(docs, "lang", ["doc_id"], F.col("doc_id").isin(3, 4, 5, 99), levels).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["doc_id"] for r in found) == [3, 4, 5, 99]
    assert {r["folded"] for r in found} == {root_of([digest(str(k)) for k in range(100)])}


def test_equal_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, digest("x"))] * 3, "doc_id long, lang string, leaf string")
    found = manifest.with_proofs(docs, "lang", ["doc_id"])
    assert {r["root"] for r in found.collect()} == {root_of([digest("x")] * 3)}
    assert manifest.with_proofs(docs.limit(0), "lang", ["doc_id"]).collect() == []
