"""Spelling variants against a comparison of all pairs of small made-up vocabularies."""

import random
import re
from collections import Counter

import pytest

from throttlescope.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped_plainly(texts, least_count, ratio):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 7)
    words = {w: n for w, n in counts.items() if n >= least_count}
    forms, out = {}, {}
    for w, n in words.items():
        others = sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v))
        forms[w] = others[0] if others and words[others[0]] >= ratio * n else None
        out[w] = [forms[w], len(others), words.get(forms[w])]
    for w, row in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        row.append(root)
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    letters = "abÉé" if seed % 2 else "ab"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 12))) for _ in range(25)] + ["aaaaaaaa", "a" * 300, "a" * 301]
    out = [None, "", "12 ×÷", "short words only"]
    for w in base:
        for _ in range(6):
            v = list(w)
            for _ in range(rng.choice([0, 1, 1, 2])):
                i = rng.randrange(len(v))
                v[i:i + 1] = rng.choice([[], [rng.choice(letters)], [v[i], rng.choice(letters)]])
            out.append(" ".join(["".join(v)] * rng.choice([1, 2, 3, 20, 40, 300])))
    return out


@pytest.mark.parametrize("seed, index_words", [(1, 8192), (2, 8192), (4, 20)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, seed, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    texts = made_up_texts(seed)
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: [r.form, r.n_near, r.form_n, r.root] for r in spelling.group_variants(frame, least_count=2, ratio=3).collect()}
    assert found == grouped_plainly(texts, 2, 3)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None,), ("once upon",)], "text string")).count() == 0
