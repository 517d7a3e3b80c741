"""The whole pipeline over a small made-up collection whose columns have names that the stages use themselves."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_leave_the_documents_columns_alone(spark, tmp_path):
    draw = random.Random(8)
    words = [f"word{k}" for k in range(3000)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    item = prose(40)
    texts = {k: prose(60) for k in range(200)} | {k: prose(30).upper() + "!!! $$$" for k in range(200, 240)}
    texts |= {240: texts[3], 241: texts[4] + " end", 242: prose(20) + " " + item, 243: "", 244: None}
    rows = [(k, text, ("en", None)[k % 9 == 0], f"s{k % 2}", len(text or ""), k / 2, -k, f"i{k}", [k], "own") for k, text in texts.items()]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words long, items string, repeats array<long>, contaminated string"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(0, 240, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*(part.split()[0] for part in names.split(", ")), "shard"]
    known = {r[0]: r for r in rows}
    kept = [tuple(r)[:-1] for r in found.collect()]
    assert all(r == known[r[0]] for r in kept)
    ids = {r[0] for r in kept}
    assert len(ids & set(range(200))) > 120 and not ids & {*range(200, 243)}
