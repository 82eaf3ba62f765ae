"""Duplicate finders against brute force on small made-up rows."""

import os
import random
import re
import tempfile
import uuid

import numpy as np
import pyarrow as pa
import pytest

from throttlescope.llm import contamination, lattice, passages, similar
from throttlescope.llm.groups import components, likely_among, smallest_linked

BLANKS = r"[^ \t-\r]+"


def made_up_documents(seed=3):
    """Invented texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["x", "Y", "é", "."])
    fresh = lambda n: [word() for _ in range(n)]
    out, passage = [None, "", " \n", "one", "One", "two words", "four words in all", "same same same same same same"], fresh(70)
    for _ in range(12):
        base = fresh(rng.randint(5, 300))
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = word()
            out.append("\n".join(copy))
    for _ in range(8):
        out.append(" ".join(fresh(rng.randint(0, 60)) + passage + fresh(rng.randint(0, 60))))
    rng.shuffle(out)
    return out


def linked_components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if linked(i, j) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (5, 0.8)])
def test_jaccard_components(spark, size, threshold):
    texts = made_up_documents()
    sets = []
    for t in texts:
        words = re.findall(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    linked = lambda i, j: bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= round(100 * threshold) * len(sets[i] | sets[j])
    expected = linked_components(len(texts), linked)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in similar.near_duplicates(frame, words=size, threshold=threshold).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert len(set(expected)) < len(texts) - 10


def test_no_documents(spark):
    assert similar.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 200), (200, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 10 for i in range(11, 61)}, **{i: 100 for i in range(101, 140)}, 200: 3}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    texts = [*made_up_documents(seed), "the " * 200, "x the " * 90, "the " * 130]
    size = 50
    words = [re.findall(BLANKS, t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - size + 1):
            first.setdefault(tuple(w[j : j + size]), i)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in passages.remove_repeats(frame).collect()}
    assert len(rows) == len(texts)
    removed = 0
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - size + 1) if first[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(w), len(gone), " ".join(kept)), i
        removed += len(gone)
    assert removed > 500


def test_leaks_in_any_order(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(6))
    fresh = lambda n: [word() for _ in range(n)]
    item, other = fresh(40), fresh(30)
    texts = {
        0: fresh(50) + item + fresh(50), 1: fresh(9) + item[20:] + fresh(9) + item[:20] + fresh(3), 2: item[:25] + fresh(100), 3: [w.upper() for w in item],
        4: fresh(500), 5: other + item, 6: sum(([*item[i : i + 4], "cut"] for i in range(0, 40, 4)), []),
    }
    rows = [(i, " ".join(t), "mine") for i, t in texts.items()] + [(7, None, ""), (8, "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (4, None), (5, "")], "item_id long, text string")
    found = {r.doc_id: {x.item: (round(x.coverage, 3), x.tiles) for x in r.leaks} for r in contamination.find_leaks(frame, benchmark).collect()}
    assert found == {0: {1: (1.0, 1)}, 1: {1: (1.0, 2)}, 2: {}, 3: {1: (1.0, 1)}, 4: {}, 5: {1: (1.0, 1), 2: (1.0, 1)}, 6: {}, 7: {}, 8: {}}
    none = contamination.find_leaks(frame, benchmark.where("item_id > 9"))
    assert none.where("size(leaks) > 0").count() == 0 and none.count() == 9


def test_short_leaks_with_a_changed_word(spark):
    item, around = [f"w{i}" for i in range(15)], [f"other{i}" for i in range(30)]
    texts = {
        "changed": [*item[:4], "new", *item[5:]], "inserted": [*item[:4], "new", *item[4:]], "left out": [*item[:4], *item[5:]],
        "half": [*item[:8], *around[:7]], "far apart": [*item[:4], *around, *item[5:]],
    }
    frame = spark.createDataFrame([(k, " ".join(around + t + around)) for k, t in texts.items()], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: [(round(15 * x.coverage), x.tiles) for x in r.leaks] for r in contamination.find_leaks(frame, benchmark).collect()}
    assert found == {"changed": [(14, 2)], "inserted": [(15, 2)], "left out": [(14, 2)], "half": [], "far apart": []}


def test_leaks_in_texts_that_repeat_themselves(spark):
    texts = {"same": ["la"] * 20_000, "turns": ["la", "lo"] * 6_000, "few": ["la"] * 7_000, "broken": (["la"] * 4_999 + ["stop"]) * 2}
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, " ".join(["la"] * 10_000)), (2, " ".join(["la", "lo"] * 5_000))], "item_id long, text string")
    found = {r.doc_id: {x.item: (x.coverage, x.tiles) for x in r.leaks} for r in contamination.find_leaks(frame, benchmark).collect()}
    assert found == {"same": {1: (1.0, 1)}, "turns": {2: (1.0, 1)}, "few": {}, "broken": {1: (0.9998, 2)}}


def test_seed_tiles_are_the_longest_common_runs():
    rng = np.random.default_rng(7)
    for _ in range(300):
        text, item = (rng.integers(0, rng.integers(2, 6), rng.integers(5, 40)) for _ in range(2))
        words = contamination.Words(*contamination.byte_view(pa.array([" ".join(map(str, text)), " ".join(map(str, item))])), lower=True)
        n, end = len(text), len(text) + len(item)
        got = contamination.seed_tiles(contamination._Free(words, np.arange(n - 2), n), contamination._Free(words, np.arange(n, end - 2), end), 3)
        mine, theirs, want = np.zeros(n, bool), np.zeros(len(item), bool), []
        while True:  # one tile at a time, from all pairs of places
            runs = []
            for j in range(len(item)):
                for i in range(n):
                    k = 0
                    while i + k < n and j + k < len(item) and text[i + k] == item[j + k] and not mine[i + k] and not theirs[j + k]:
                        k += 1
                    runs.append((-k, j, i))
            k, j, i = min(runs)
            if -k < 3:
                break
            want.append((i, j + n, -k))
            mine[i : i - k] = theirs[j : j - k] = True
        assert got == want


def test_near_vectors(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    odd = [(-1, None), (-2, []), (-3, [0.0] * 64), (-4, [1.0, None] * 32), (-5, [float("nan")] * 64), (-6, [float("inf")] * 64), (-7, [1.0, 2.0]), (-8, [2.0, 4.0]), (-9, [1e-200] * 64)]
    both = table.withColumn("embedding", table.embedding.cast("array<double>")).unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<double>"))
    rows = {r.vec_id: r for r in lattice.near_vectors(both).collect()}
    data = sorted((r.vec_id, r.embedding) for r in table.collect())
    ids, x = [i for i, _ in data], np.array([v for _, v in data], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    assert len(rows) == len(data) + len(odd)
    assert [rows[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    assert [rows[i].component_id for i in ids] == smallest_linked(np.array(ids), linked).tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(-6, 0)) and rows[-7].component_id == -8


def count_rows(monkeypatch, module, name):
    """Has a comparing function note its rows in a folder; returns the function that adds them up."""
    compare, folder = getattr(module, name), tempfile.mkdtemp(prefix="throttlescope-test-")

    def counted(table, threshold):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
            out.write(str(table.num_rows))
        return compare(table, threshold)

    monkeypatch.setattr(module, name, counted)
    return lambda: sum(int(open(os.path.join(folder, f)).read()) for f in os.listdir(folder))


def test_equal_vectors_are_compared_as_one(spark, monkeypatch):
    """Made-up vectors: 30,000 copies of one, 3 of a near one and one far from both."""
    near, far = [1.0, 0.1] + [0.0] * 6, [0.0] * 7 + [1.0]
    rows = [(i, near) for i in (40_000, 5, 40_001)] + [(50_000, far), (50_000, far)]
    many = spark.range(10, 30_010).selectExpr("id as vec_id", "array(1D, 0D, 0D, 0D, 0D, 0D, 0D, 0D) as embedding")
    compared = count_rows(monkeypatch, lattice, "count_links")
    found = lattice.near_vectors(many.unionByName(spark.createDataFrame(rows, many.schema)).repartition(7))
    counts = {tuple(r)[:3]: r[3] for r in found.groupBy("n_links", "component_id", "kept").count().collect()}
    assert counts == {(30_002, 5, False): 30_002, (30_002, 5, True): 1, (1, 50_000, True): 2}
    assert 0 < compared() < 10


def test_large_family_is_compared_in_proportion(spark, monkeypatch):
    """6,000 made-up texts that differ from each other in one word are compared with their family's first text, not all with all."""
    common = " ".join(f"w{i}" for i in range(200))
    texts = spark.range(0, 6000).selectExpr("id as doc_id", f"concat('{common} ', 'own', id) as text")
    compared = count_rows(monkeypatch, similar, "link_sets")
    found = similar.near_duplicates(texts.repartition(7))
    assert found.where("component_id = 0").count() == 6000
    assert 0 < compared() < 2 * 6000


def test_texts_are_read_twice_and_never_moved(spark, monkeypatch):
    """Once to measure all of them and once for the sets of those with a group, however many comparisons follow."""
    read, plain = [], similar.map_text
    monkeypatch.setattr(similar, "map_text", lambda df, *more: read.append(df) or plain(df, *more))
    texts = [(i, t) for i, t in enumerate(made_up_documents())]
    found = similar.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("component_id <> doc_id").count() > 0 and len(read) == 2
    for df in read:
        texts_side = df._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert "Exchange" not in texts_side


def test_rows_likely_among_ids(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "id * 2 as twice")
    found = {r.id: r.twice for r in likely_among(rows, spark.range(-5000, 5000, 7)).collect()}
    assert set(range(-5000, 5000, 7)) <= set(found) and len(found) < 1500 and all(b == 2 * a for a, b in found.items())


def test_nearest_lattice_point():
    rng = np.random.default_rng(2)
    x = rng.uniform(-3, 3, (400, 8))
    point = lattice.nearest_point(x)
    own = ((x - point) ** 2).sum(axis=1)
    others = ((x[:, None] - point[:, None] - lattice.NEIGHBOURS[None]) ** 2).sum(axis=2).min(axis=1)
    assert len(lattice.NEIGHBOURS) == 240 and (own <= others + 1e-9).all() and own.max() <= 1 + 1e-9
