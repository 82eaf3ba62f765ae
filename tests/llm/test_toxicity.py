"""Toxicity: the field against an enumeration of all labellings, and held-out texts."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from throttlescope.llm import toxicity


def test_marginals_match_an_enumeration():
    rng = np.random.default_rng(2)
    for n, places in ((1, [0]), (6, [2]), (9, [0, 1, 5]), (10, [3, 9]), (8, list(range(8)))):
        weights, chain = rng.normal(0, 2, len(places)), rng.normal(0, 1, (2, 2))
        field = toxicity.Field(np.zeros(0, np.int64), np.zeros(0), -1.0, chain)
        nodes = np.full(n, -1.0)
        nodes[places] += weights
        odds, total = np.zeros(n), 0.0
        for y in itertools.product((0, 1), repeat=n):
            p = np.exp(nodes @ y + sum(chain[a, b] for a, b in zip(y, y[1:])))
            odds, total = odds + p * np.array(y), total + p
        assert np.allclose(field.marginals(np.array(places), weights, n), (odds / total)[places])


def made_up_rows(seed=4, copies=400):
    """Invented texts; those with a made-up insult are marked as toxic, and one of them has very many copies."""
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}{c}" for a in ("lo", "mi", "tar", "é") for b in ("ra", "ne", "sto") for c in ("n", "ver", "")]
    out = []
    for i in range(1500):
        text = list(rng.choice(words, rng.integers(5, 60)))
        if toxic := i % 8 == 0:
            text.insert(int(rng.integers(0, len(text) + 1)), str(rng.choice(["blurghead", "Blurgface", "ÉZOK", "blurghead!"])))
        out.append((i, " ".join(text), int(toxic)))
    rare = "onlyhere " + " ".join(rng.choice(words, 40)) + " blurghead"
    return out + [(2000 + i, rare, 1) for i in range(copies)]


def test_learned_words_are_found_with_their_offsets(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id % 5 <> 0 or doc_id >= 2000").select("doc_id", "toxic"))
    held = toxicity.score(frame.where("doc_id % 5 = 0"), model)
    assert held.where((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count() == 0
    odd = ["é漢 lora Blurghead. blurgface, nestor", None, "", "12 !", "onlyhere lora", "lora " * 50_000 + "ézok", "lora " * 30 + "ézok"]
    scored = {r.id: r for r in toxicity.score(spark.createDataFrame([(i, t, 9) for i, t in enumerate(odd)], "id int, text string, Score int"), model).collect()}
    assert [tuple(s)[:2] for s in scored[0].toxic_spans] == [(8, 28)] and odd[0][8:28] == "Blurghead. blurgface"
    assert [scored[i].score for i in (1, 2, 3)] == [0, 0, 0] and scored[4].score < 0.5 < scored[6].score
    assert [tuple(s)[:2] for s in scored[5].toxic_spans] == [(250_000, 250_004)]


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(i, "some text", 0) for i in range(5)], "doc_id long, text string, toxic int")
    for labels in (frame, frame.where("doc_id < 0"), frame.select("doc_id", F.lit(None).cast("int").alias("toxic"))):
        assert all(r.score < 0.5 for r in toxicity.score(frame, toxicity.fit(frame, labels)).collect())
    assert toxicity.score(frame.where("doc_id < 0"), toxicity.fit(frame, frame)).count() == 0


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    model = toxicity.fit(docs, labels.where("doc_id % 5 <> 0"))
    held = toxicity.score(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id").groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("double")).alias("p")).collect()
    shares = {r.toxic: r.p for r in held}
    assert shares[0] < 0.02 and shares[1] > 0.95
