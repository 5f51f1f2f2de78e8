"""Quality, language, private data, benchmark overlap, sharding and vector search on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqweave.llm import benchmark_overlap as overlap
from aqweave.llm.benchmark_overlap import benchmark_overlap, without_benchmark_text
from aqweave.llm.inner_product import top_inner_products
from aqweave.llm.jobs import fold
from aqweave.llm.language import identify_language, train_language_model
from aqweave.llm.private_data import find_private_data, learn_secrets, redact_private_data
from aqweave.llm.quality import score_quality, train_quality_model
from aqweave.llm.sharding import balanced_shards
from aqweave.sources.tables import load_table


def test_quality_on_held_out_labels(spark, small_dir):
    base = small_dir.replace("sf0.001", "sf0.1")
    docs, labels = load_table(spark, base, "documents"), load_table(spark, base, "labels")
    model = train_quality_model(docs, labels, learn_from=fold(3) != 1)
    held = score_quality(docs, model).join(labels, "doc_id").where(fold(3) == 1)
    right = held.groupBy("quality").agg(F.avg(((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).collect()
    assert min(r[1] for r in right) > 0.95


def test_quality_by_wording_alone(spark, documents):
    # Made-up texts: all words have the same shape, and only their choice tells good from bad.
    rng = random.Random(6)
    kinds = (["spam", "deal", "cash", "wins"], ["tree", "lake", "bird", "moss"])
    both = ["this", "that", "with", "from", "over", "into"]
    df = documents(*((i, " ".join(rng.choice(both + kinds[i % 2]) for _ in range(20))) for i in range(300)))
    labels = df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = score_quality(df, train_quality_model(df, labels, F.col("doc_id") < 200)).where("doc_id >= 200").collect()
    assert sum((r["quality_score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored) >= 95


def test_quality_of_odd_rows(spark, documents):
    df = documents((1, None), (2, ""), (3, "A good text."), (3, "A good text."), (None, "x " * 9999)).withColumn("quality_score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 1), (4, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = [r["quality_score"] for r in score_quality(df, train_quality_model(df, known, F.lit(True))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(df.where("false"), train_quality_model(df, labels, F.lit(True))).count() == 0


def test_language_on_held_out_texts(spark, small_dir):
    docs = load_table(spark, small_dir.replace("sf0.001", "sf0.1"), "documents")
    model = train_language_model(docs.where(fold(4) != 2))
    found = identify_language(docs, model).where(fold(4) == 2)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_related_languages_in_a_script_of_long_characters(spark):
    # Made-up words: both languages use the same letters equally often and differ in which follow each other.
    rng, letters = random.Random(7), "कखगघचछजझ"
    pairs = [[letters[i] + letters[(i + step) % 8] for i in range(8)] for step in (1, 3)]
    rows = [(i, " ".join("".join(rng.choice(pairs[i % 2]) for _ in range(2)) for _ in range(6)), "ab"[i % 2]) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    right = {depth: identify_language(df.where("doc_id >= 200"), train_language_model(df.where("doc_id < 200"), depth)).where("lang = lang_pred").count() for depth in (0, 2, 4)}
    assert right[4] >= 198 > right[2] + 20 and right[0] < 140


def test_language_of_odd_rows(documents):
    df = documents((1, None), (2, ""), (3, "12 !?"), (4, "the text"), (5, "日本"), (6, "a" * 300_000)).withColumn("lang_pred", F.lit("clash"))
    trained = identify_language(df, train_language_model(df)).collect()
    assert [r["lang_pred"] for r in trained] == ["und", "und", "und", "en", "en", "en"]
    assert all(0 <= r["lang_score"] <= 1 for r in trained)
    assert {r["lang_pred"] for r in identify_language(df, train_language_model(df.where("false"))).collect()} == {"und"}


def test_private_data_places(documents):
    # All addresses, numbers and keys here are made up for the test.
    text = "é mail a.b@c.example.org, ip 10.0.0.300 or 10.0.0.30 card 4111 1111 1111 1111 tel +1 (555) 010-9999."
    secrets = [f"w{'ord ' * i}password={random.Random(i).getrandbits(80):020x} end version 3." for i in range(40)]
    rows = [(1, text), (2, None), (3, ""), (4, "1 " * 20_000), (5, "a@" * 20_000), (6, "9" * 50_000), *((100 + i, s) for i, s in enumerate(secrets))]
    df = documents(*rows).withColumn("_email", F.lit("clash")).withColumn("private_spans", F.lit("clash"))
    model = learn_secrets(df)
    found = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["private_spans"]] for r in find_private_data(df, model).collect()}
    assert found[1] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(found[i] == [] for i in range(2, 7))
    caught = sum(any(kind == "secret" and value in s for kind, value in found[100 + i]) for i, s in enumerate(secrets))
    assert caught >= 36 and not any("3" == value for spans in found.values() for _, value in spans)
    clean = {r["doc_id"]: r["text"] for r in redact_private_data(df, model).collect()}
    assert clean[1] == "é mail [EMAIL], ip 10.0.0.300 or [IP] card [CARD] tel [PHONE]." and clean[2] is None
    assert redact_private_data(df, model).columns == df.columns
    assert find_private_data(df.where("false")).count() == 0


def test_benchmark_words_against_a_direct_search(spark, documents):
    rng = random.Random(1)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = ["a", "b", "É", "7", "cd"]
    items = [(f"i{k}", " ".join(rng.choice(words) for _ in range(n))) for k, n in enumerate([3, 4, 6, 9, 6, 0])] + [("i9", None), ("i0", "a b")]
    rows = [(i, rng.choice([" ", ", ", "\n--"]).join(rng.choice(words).upper() for _ in range(rng.randrange(40)))) for i in range(80)] + [(90, None), (91, "")]
    df, benchmark = documents(*rows).withColumn("items", F.lit("clash")), spark.createDataFrame(items, "item_id string, text string")
    clean = set()
    for row in benchmark_overlap(df, benchmark, 5).collect():
        text = split(row["text"])
        hit, seen = set(), set()
        for item, passage in items:
            p = split(passage)
            for w in ([p[i : i + 5] for i in range(len(p) - 4)] or [p]) if p else []:
                for at in range(len(text) - len(w) + 1):
                    if text[at : at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        seen.add(item)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(text), len(hit), sorted(seen))
        assert [w for s in row["hits"] for w in split(row["text"][s["start"] : s["end"]])] == [text[i] for i in sorted(hit)]
        clean |= set() if hit else {row["doc_id"]}
    assert {r["doc_id"] for r in without_benchmark_text(df, benchmark, 5).collect()} == clean
    assert without_benchmark_text(df, benchmark.where("false"), 5).count() == len(rows)


def test_benchmark_larger_than_one_automaton(spark, documents):
    rng = random.Random(4)
    long = [f"{rng.getrandbits(40):x}" for _ in range(200_000)]  # 1.9 million characters, 20 million in patterns
    benchmark = spark.createDataFrame([("long", " ".join(long)), ("short", "only four words here")], "item_id string, text string")
    df = documents((1, " ".join(long[:12])), (2, " ".join(["so", *long[-11:], "and", *long[5:15]])), (3, "Only four words, here!"), (4, " ".join(long[50:59])))
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap(df, benchmark).collect()}
    assert found == {1: (12, 12, ["long"]), 2: (23, 21, ["long"]), 3: (4, 4, ["short"]), 4: (9, 0, [])}


@pytest.mark.parametrize("limit", [1, 40, 300])
def test_benchmark_in_parts_finds_the_same(spark, documents, monkeypatch, limit):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "cd"]) for _ in range(n))
    df = documents(*((i, text(rng.randrange(40))) for i in range(60)), (90, None))
    benchmark = spark.createDataFrame([(f"i{k}", text(n)) for k, n in enumerate([3, 4, 5, 6, 9, 30, 0])], "item_id string, text string")
    whole = sorted(benchmark_overlap(df, benchmark, 5).collect())
    monkeypatch.setattr(overlap, "AUTOMATON_CHARS", limit)
    assert sorted(benchmark_overlap(df, benchmark, 5).collect()) == whole


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(3000), rng.randrange(1, 200)) for _ in range(3000)] + [(None, 5), (7, None), (8, 4000)]
    placed = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(5), 8).collect()
    assert len(placed) == len(rows)
    placed.sort(key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in placed]
    assert ids == sorted(ids)
    sizes = []
    for shard in range(8):
        own = [r for r in placed if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        sizes.append(sum(r["size"] or 0 for r in own))
    assert max(sizes) - min(sizes) <= 2 * 4000
    assert balanced_shards(spark.createDataFrame([], "doc_id long, size long"), 8).count() == 0


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_top_products_against_all_products(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)) * np.exp(spread * rng.normal(size=(300, 1)))
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    got = sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 20 == 0, k=15).collect()))
    whole, expected = np.floor(64 * vectors), []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:15]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == expected
    few = top_inner_products(df.where("vec_id < 3"), F.lit(True), k=15)
    assert few.count() == 6
    assert top_inner_products(df.where("false"), F.lit(True)).count() == 0
