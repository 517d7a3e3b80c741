"""Each job against brute force, held-out labels or its own law, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartsift.llm import contamination, language_model, mixing, near_duplicates, neighbours, quality, secrets, shards, toxicity
from chartsift.llm.membership import listed, unlisted
from chartsift.session import checkpoint_root

DOCS = "doc_id long, text string, source string, lang string, score double, part int, shard int"


def prose(seed: int, n: int = 60, words: int = 4000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain ones, copies, near copies, empty, null, short and very long ones."""
    found: dict[int, str | None] = {k: prose(k) for k in range(20)}
    found |= {20: found[3], 21: found[3].replace(" ", "\n").upper(), 22: found[4] + " more words", 23: "", 24: None, 25: "two words", 26: "Two, words!", 27: prose(99, 30_000)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", "en", 0.5, 1, 2) for k, t in texts.items()], DOCS)


def test_near_duplicates_are_grouped(docs):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(found) == 28
    groups = {k: r["class_id"] for k, r in found.items()}
    assert groups[20] == groups[21] == 3 and groups[22] == 4 and groups[24] == 23 and groups[26] == 25
    assert all(groups[k] == k for k in [*range(20), 23, 25, 27])
    assert {k for k, r in found.items() if r["n_links"]} == {4, 22}
    kept = near_duplicates.one_of_each_group(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [*range(20), 23, 25, 27]


def test_near_duplicates_match_all_pairs(spark):
    """Variants of one text that differ in a few words; blocks are small, so the group is cut."""
    draw = random.Random(1)
    words = prose(5, 120).split()
    rows = [(k, " ".join(f"x{k}{i}" if draw.random() < 0.02 else w for i, w in enumerate(words))) for k in range(60)]
    runs = {k: {tuple(t.split()[i : i + 5]) for i in range(116)} for k, t in rows}
    links = {k: sum(a != runs[k] and len(a & runs[k]) >= 0.8 * len(a | runs[k]) for a in {frozenset(r) for r in runs.values()}) for k in runs}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == links


def test_near_duplicates_find_pairs_at_the_least_similarity(spark):
    """Pairs just above 0.8, which mostly differ in their longest prefixes; half of them have a close copy, too."""
    rows = []
    for k in range(300):
        words = prose(1000 + k, 104).split()
        near = [*words[:50], "other", *words[51:], *(f"y{k}x{i}" for i in range(10))]
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join(near))]
        if k % 2:
            rows.append((3 * k + 2, " ".join([*words, "end"])))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(v // 3 == k // 3 for k, v in found.items())
    assert sum(found[3 * k + 1] == 3 * k for k in range(300)) >= 0.98 * 300


def test_prefixes_shorten_until_groups_meet():
    """Signatures of two labels of four values: rows that agree enough and share two values or more are one group."""
    draw = np.random.default_rng(4)
    for _ in range(200):
        rows = draw.integers(0, 2, (12, 8))
        rows = rows[np.lexsort(rows[:, 3::-1].T)]
        found = near_duplicates.trie_groups(rows[:, :4], rows, 2, 0.7)
        linked = ((rows[:, None] == rows[None]).sum(2) >= 0.7 * 8) & (rows[:, None, :2] == rows[None, :, :2]).all(2)
        expected = np.arange(12)
        for _ in range(12):
            expected = np.where(linked, expected[None], 12).min(1)
        assert (found == expected).all()


def test_ids_are_selected_without_loss(spark):
    rows = spark.createDataFrame([(k,) for k in [None, 1, 2, 2, 3]], "doc_id long")
    ids = spark.createDataFrame([(2,), (9,)], "doc_id long")
    assert [r[0] for r in listed(rows, ids).collect()] == [2, 2]
    assert {r[0] for r in unlisted(rows, ids).collect()} == {None, 1, 3}


def test_benchmark_passages(spark, docs):
    item, short = prose(7).split()[10:40], "two words"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (2, short), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.contamination(docs, benchmark, pass_bytes=20).collect()}
    assert (found[7]["n_hit"], found[7]["items"], found[7]["contaminated"]) == (30, ["1"], True)
    assert (found[26]["n_hit"], found[26]["items"]) == (2, ["2"])
    assert {k for k, r in found.items() if r["n_hit"]} == {7, 25, 26} and found[24]["n_words"] == 0
    assert contamination.uncontaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_search_finds_every_occurrence():
    draw = random.Random(3)
    for _ in range(200):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(40)]
        length = draw.randrange(1, 6)
        search = contamination.PatternSearch(length)
        patterns = {tuple(draw.choice([b"a", b"b", b"c"]) for _ in range(length)) for _ in range(3)}
        for p in patterns:
            search.add(p, "x")
        assert [i for i, _ in search.occurrences(words)] == [i for i in range(41 - length) if tuple(words[i : i + length]) in patterns]


def test_mixture_meets_targets(docs, texts):
    found = mixing.mixture(docs).collect()
    assert len(found) == len(texts) and all(r["taken"] <= 2 * r["size"] for r in found)
    taken, target = Counter(), {}
    for r in found:
        source = None if r["doc_id"] % 5 == 0 else r["doc_id"] % 3
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[k] - target[k]) <= 1 for k in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in found))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    words, longest = Counter(), Counter()
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]]
        words[r["source"]] += len((r["text"] or "").split())
    for k, t in texts.items():
        source = None if k % 5 == 0 else f"s{k % 3}"
        longest[source] = max(longest[source], len((t or "").split()))
    assert all(abs(words[k if k is None else f"s{k}"] - target[k]) <= longest[k if k is None else f"s{k}"] / 2 + 1 for k in target)
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mix_places_rows_without_id_by_text(spark):
    rows = [(None, prose(k), "a" if k < 50 else "b") for k in range(100)]
    found = Counter(r["text"] for r in mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).collect())
    assert found.keys() <= {t for _, t, _ in rows} and sum(found.values()) == 50
    assert 0 < sum(found[t] for _, t, s in rows if s == "b") < 50


def test_targets_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 3,015 words: a stops at 20; 2,995 by weights 2 and 1, where b reaches its cap as well.
    assert found == {"a": 20, "b": pytest.approx(1996.6667, abs=1e-3), None: pytest.approx(998.3333, abs=1e-3)}


def test_shards_are_even(spark):
    rows = [(k, None if k == 5 else "same text" if k % 3 == 0 else prose(k, 5 + k % 40)) for k in range(3000)]
    found = shards.shards(spark.createDataFrame(rows, "doc_id long, text string"), 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 6 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(g) == [*range(len(g))] for _, g in found.groupby("shard")["slot"])
    assert shards.shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_quality_and_toxicity_on_held_out_texts(spark):
    """Made-up texts: shouted ones are bad, ones with an invented insult are toxic."""
    rows = [(k, (prose(k).upper() + "!!") if k % 4 == 0 else prose(k) + (" zorgnak you" if k % 5 == 0 else "")) for k in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 5 == 0 and k % 4 != 0)) for k in range(400)] + [(7, None, None)], "doc_id long, quality int, toxic int")
    for job, label in ((quality, 1), (toxicity, 2)):
        found = {r["doc_id"]: r["score"] for r in job.scored(docs, labels, F.col("doc_id") < 300).collect()}
        truth = {k: (k % 4 != 0, k % 5 == 0 and k % 4 != 0)[label - 1] for k in range(300, 400)}
        assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
        assert np.mean([(found[k] >= 0.5) == t for k, t in truth.items()]) > 0.95
        assert job.scored(docs, labels.limit(0)).count() == 402


def test_secrets(spark):
    """All credentials here are made up for the test."""
    key, digest = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    rows = [(1, f'é Password = "hunter22" and {key}'), (2, f"digest {digest} id 4111111111111111"), (3, "token=abc plain_words_with_underscores_1"), (4, None), (5, "x9Qz7Lk2Vw8Rt4Np6Bj3Hs")]
    found = {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[2]] for r in secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("assign", 2, 22), ("access", 28, 48)], 2: [("hex", 7, 39)], 3: [], 4: [], 5: [("random", 0, 22)]}


def test_words_beside_a_random_string_do_not_hide_it(spark):
    """The random strings are made up for the test."""
    random_, letters = "x9Qz7Lk2Vw8Rt4Np6Bj3Hs", "xQzvLkJwVwGRtqNpYBjfHs"
    path, name = "/static/documentation/configuration/international/", "name_of_setting_for_international_documents="
    plain = ["getInternationalizedDocumentConfigurationById", "/users/550e8400-e29b-41d4-a716-446655440000/profile/settings", name + "documentation"]
    rows = [*enumerate([path + random_, name + random_, path + letters, letters, *plain])]
    found = {r[0]: [(s["kind"], r[1][s["start"] : s["end"]]) for s in r[2]] for r in secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: [("random", random_)], 1: [("random", name + random_)], 2: [("random", letters)], 3: [("random", letters)], 4: [], 5: [], 6: []}


def test_language_model_base_and_gain(spark):
    rows = [(k, prose(k, 200, 60) if k % 2 else prose(k, 200, 60).replace("w", "de v")) for k in range(200)] + [(200, None), (201, "never seen")]
    found = {r["doc_id"]: r for r in language_model.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 150).collect()}
    known = Counter(w for k, t in rows[:150] for w in [*t.lower().split(), None])
    total = sum(known.values())
    for k, text in rows:
        words = [*re.findall(r"\S+", text or ""), None]
        assert found[k]["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words))
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(words), sum(w in known for w in words))
        bits = -found[k]["score"] / math.log10(2)
        assert found[k]["bits_per_byte"] == (pytest.approx(bits / len(text.encode())) if text else None)
    assert sum(found[k]["score"] for k in range(150, 200)) > sum(found[k]["base_score"] for k in range(150, 200))


def test_rare_words_follow_their_context(spark):
    """Of more words than fit in memory's share, rare ones that only follow "de" or "le" are likelier there."""
    common = [f"c{k}" for k in range(66_000)] * 3
    rare = [f"de x{k} le y{k}" for k in range(3000)] * 2
    rows = [(k, " ".join(part)) for k, part in enumerate([*(common[i::20] for i in range(20)), *(rare[i::20] for i in range(20))])]
    rows += [(100, " ".join(f"de x{k} le y{k}" for k in range(500))), (101, " ".join(f"de y{k} le x{k}" for k in range(500)))]
    found = {r["doc_id"]: r for r in language_model.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 100


def test_rare_words_are_dealt_to_blocks_in_little_room(spark, monkeypatch):
    """Words that are not common are counted right in any number of blocks, and kept tables stay about as small as the texts."""
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 1000)
    rows = [(k, prose(k, 2000, 20_000)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {*folder.rglob("*.parquet")}
    found = {r["doc_id"]: r for r in language_model.scores(docs, F.col("doc_id") < 100, held_scores=500 * language_model.KINDS).collect()}
    assert sum(x.stat().st_size for x in {*folder.rglob("*.parquet")} - before) < 1.25 * sum(len(t) for _, t in rows)
    known = {w for _, t in rows[:100] for w in t.split()}
    assert all(found[k]["n_known"] == 1 + sum(w in known for w in t.split()) for k, t in rows)
    assert all(-20_000 < found[k]["score"] < -5000 for k, _ in rows)


def test_code_probabilities_add_up():
    draw = np.random.default_rng(4)
    code, kind = np.divmod(np.arange(37 * 64), 64)
    n = draw.poisson(3 / (1 + code)) + (kind == 5)
    found = 10 ** language_model.code_scores(code, kind, n, 7)
    assert np.allclose(np.bincount(kind, found), 1)


def test_words_follow_the_whole_word_before(spark):
    """Words that each follow one long word are likelier after it than after another."""
    filler = " ".join(f"w{k}" for k in range(70))
    pairs = [f"forerunner{k} follower{k}" for k in range(300)]
    rows = [(k, " ".join([filler, filler, *pairs])) for k in range(20)]
    rows += [(100, " ".join(pairs)), (101, " ".join(f"forerunner{k} follower{(k + 7) % 300}" for k in range(300)))]
    found = {r["doc_id"]: r for r in language_model.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 100


def test_probabilities_after_a_word_add_up():
    draw = np.random.default_rng(5)
    code, kind = np.divmod(np.arange(37 * language_model.KINDS), language_model.KINDS)
    first = language_model.code_scores(code, kind, draw.poisson(3 / (1 + code)) + (kind == 5), language_model.CLASSES)
    before = np.repeat(np.arange(4), len(code))
    found = 10 ** language_model.following_scores(before, np.tile(code, 4), np.tile(kind, 4), draw.poisson(0.1 * before), language_model.prediction_tree(first))
    assert np.allclose(np.bincount(before * language_model.KINDS + np.tile(kind, 4), found), 1, atol=1e-5)


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 16)).astype(np.float32)
    x[10] = x[20]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    exact = x[::20].astype(float) @ x.astype(float).T
    hits = 0
    for q in range(0, 1500, 20):
        own = [r for r in found if r["query_id"] == q]
        assert [r["rank"] for r in sorted(own, key=lambda r: (-r["score"], r["vec_id"]))] == [*range(1, 21)]
        exact[q // 20, q] = -np.inf
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-exact[q // 20])[:20].tolist()))
    assert len(found) == 1500 and hits / 1500 >= 0.9


def test_one_very_long_vector_hides_no_neighbours(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(4000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 300
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    exact = x[::20] @ x.T
    exact[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = {(q * 20, v) for q, row in enumerate(exact) for v in np.argsort(-row)[:20].tolist()}
    assert len({(r["query_id"], r["vec_id"]) for r in found} & best) >= 0.9 * len(best)
