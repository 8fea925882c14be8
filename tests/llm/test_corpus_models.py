"""Source mix, tokens, quality grades, URL filter and vector search."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from expected_outcomes.llm import bpe, mixing, quality, url_filter, vectors


def test_mix_takes_about_its_target_from_each_source(docs, rows, no_docs):
    plan = mixing.plan_copies(docs, F.col("source")).collect()
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
    taken, targets, largest = Counter(), {}, Counter()
    for r in plan:
        assert r["source_size"] == sizes[r["doc"]] and 0 <= r["copies"] <= 3
        taken[r["doc"]] += r["size"] * r["copies"]
        targets[r["doc"]] = r["target"]
        largest[r["doc"]] = max(largest[r["doc"]], r["size"])
    # All small sources stop at three times their size, so the large one gives the rest.
    assert targets == {s: 3.0 * n if s != "hot" else pytest.approx(sum(sizes.values()) - 3 * (sum(sizes.values()) - n))
                       for s, n in sizes.items()}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    copies = Counter((r["id"], r["size"]) for r in plan for _ in range(r["copies"]))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(copies.values())
    assert mixing.mix(no_docs).count() == 0


def test_weights_share_out_what_capped_sources_leave(spark):
    totals = spark.createDataFrame([("a", 100, 1.0), ("b", 10, 2.0), ("c", 190, 3.0), (None, 0, 1.0)],
                                   "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.targets(totals).collect()}
    assert found == pytest.approx({"a": 67.5, "b": 30.0, "c": 202.5, None: 0.0})


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("block_chars", [40, bpe.BLOCK_CHARS])
def test_token_ids_equal_those_of_the_tokenizer(docs, rows, tokenizer_path, block_chars):
    own = bpe.read_tokenizer(tokenizer_path)
    plain = Tokenizer.from_file(tokenizer_path)
    plain.no_truncation()
    plain.no_padding()
    expected = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    coded = bpe.encode(docs, own, F.col("doc_id"), block_chars=block_chars)
    found = coded.select("doc", "ids", bpe.decode(F.col("ids"), own).alias("text")).collect()
    assert Counter((r["doc"], tuple(r["ids"])) for r in found) == expected
    assert Counter(r["text"] for r in found) == Counter(r[1] or "" for r in rows)


def test_texts_of_mixed_scripts_and_spaces_encode_alike(spark, tokenizer_path):
    rand = np.random.default_rng(3)
    alphabet = list("ab Z09'.,-_  \t\n\r\x0b\x0c\x1c\x85\u00a0\u1680\u2003\u2028\u3000\u200b\ufeffäßñ東京е́🙂'sté½²ǅ") + ["'ll", "<|endoftext|>"]
    texts = ["".join(rand.choice(alphabet, size=int(rand.integers(1, 60)))) for _ in range(800)]
    plain = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = bpe.encode(docs, bpe.read_tokenizer(tokenizer_path), F.col("doc_id")).collect()
    assert len(coded) == len(texts)
    for r in coded:
        assert r["ids"] == plain.encode(texts[r["doc"]], add_special_tokens=False).ids, repr(texts[r["doc"]])


def test_grades_hold_on_texts_left_out_of_the_fit(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality is not null").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("grade"), (F.xxhash64("doc_id") % 3 == 0).alias("held_out"))
    model = quality.fit(docs, labels.where("not held_out"), levels=2)
    judged = docs.join(labels.where("held_out"), docs.doc_id == labels.id).select(
        "grade", (quality.reaches(F.col("text"), model)[0] >= 0.5).cast("int").alias("found")).collect()
    assert len(judged) > 50
    assert sum(r["grade"] == r["found"] for r in judged) / len(judged) >= 0.95


def test_ordinal_fit_orders_three_grades_and_its_thresholds():
    grades = np.array([0, 1, 2] * 60)
    texts = [["bad bad", "plain text", "very fine prose"][g] + f" filler {i % 7}" for i, g in enumerate(grades)]
    model = quality.fit_ordinal([quality.features(t) for t in texts], grades, 3)
    expected = model.tails(["bad bad filler", "plain text filler", "very fine prose filler"]).sum(axis=1)
    assert expected[0] < 0.5 < expected[1] < 1.5 < expected[2]
    assert model.thresholds[0] < model.thresholds[1]
    nothing = quality.fit_ordinal([], np.zeros(0, dtype=int), 3)
    assert nothing.tails([None, ""])[0] == pytest.approx([2 / 3, 1 / 3])


def test_url_parts_rules_and_verdicts(spark):
    cases = {
        "https://Sub.Example.COM/de/1?x=1": ("sub.example.com", "/de/1", "example.com/de/"),
        "http://a.example.net/en/": ("a.example.net", "/en/", "example.net/en/"),
        "http://a.example.net/fr/#x": ("a.example.net", "/fr/", "net/"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None),
        "http://example.com?q=/de/": ("example.com", "", None), "x://y://z/a": ("y:", "//z/a", None),
        "no scheme": ("", "", None), None: ("", "", None), "http://x.org/fr/": ("x.org", "/fr/", "org/fr/"),
        "http://net/": ("net", "/", "net/"), "http://net": ("net", "", None), "": ("", "", None),
    }
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    # Host names made up for the test.
    labelled = spark.createDataFrame(
        [(f"http://{n}{i}.com/a", b) for i in range(12) for n, b in (("garden", 0), ("casino", 1))], "url string, blocked int")
    model = url_filter.train(labelled)
    urls = spark.createDataFrame(list(enumerate([*cases, "http://my-casino.com/b", "http://my-garden.com/b"])),
                                 "page_id long, url string")
    found = {r["id"]: r for r in url_filter.judge(urls, model, rules).collect()}
    for i, expected in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == expected
        assert expected[2] is None or found[i]["verdict"] == rules[expected[2]]
    assert [found[len(cases) + i]["verdict"] for i in (0, 1)] == ["block", "allow"]


def test_nearest_vectors_reach_the_recall_and_order(spark):
    rand = np.random.default_rng(1)
    points = rand.normal(size=(4000, 16))
    points[50:90] = points[50]  # copies
    table = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16), (None, table[0][1])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vectors.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 4000, 50):
        score = points @ points[q]
        order = [i for i in np.lexsort((np.arange(4000), -score.round(9))) if i != q][:20]
        assert len(got[q]) == 20 and len({i for i, _ in got[q]}) == 20
        assert [s for _, s in got[q]] == pytest.approx([score[i] for i, _ in got[q]])
        hits += len(set(order) & {i for i, _ in got[q]})
    assert set(got) == set(range(0, 4000, 50))
    assert hits / (20 * 80) >= 0.9
    assert vectors.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    few = vectors.nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).collect()
    assert Counter(r["query_id"] for r in few) == {0: 2, 1: 2, 2: 2}


def test_toxic_texts_left_out_of_the_fit_are_found_and_clean_ones_kept(spark, data_root):
    from expected_outcomes.llm.queries import LEAST_CLEAN, grades

    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rated = grades(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")).where("grade is not null").withColumn(
        "held_out", F.xxhash64("id") % 4 == 0)
    model = quality.fit(docs, rated.where("not held_out"), levels=3)
    judged = docs.join(rated.where("held_out"), docs.doc_id == rated.id).select(
        "grade", (quality.reaches(F.col("text"), model)[1] >= LEAST_CLEAN).alias("kept")).groupBy("grade").agg(
        F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, judged))
    # About a quarter of the toxic texts hold no word that would tell.
    assert kept[0] < 0.03 and kept[1] < 0.45 and kept[2] > 0.97
