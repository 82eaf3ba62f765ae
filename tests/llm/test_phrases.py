"""Phrase mining against a plain count of all phrases of small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from throttlescope.llm import phrases

COLUMNS = ("rank", "phrase", "a", "l", "r", "n", "score")


def made_up_texts(seed=5):
    rng = random.Random(seed)
    word = lambda: rng.choice(["New", "york", "the", "a", "of", "Éa", "x y", "\x01", "city", "is"])
    texts = [("en", None), ("en", ""), (None, " .,\n"), (None, "one two one two one two one two"), ("de", "ha " * 40)]
    for _ in range(60):
        parts = [rng.choice(["new york city", "United States of America", word(), word(), word()]) for _ in range(rng.randint(1, 60))]
        texts.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", "\t ", ", ", ".\n", "  "]) for p in parts)))
    return texts


def mined_plainly(texts, least, top, longest=5):
    counts, total = Counter(), Counter()
    for lang, text in texts:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            counts.update((lang, words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = {}
    for lang in total:
        mine = {p: a for (group, p), a in counts.items() if group == lang and len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in mine.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= mine[q[i:i + k]]}
        rows = []
        for p, a in mine.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p), counts[lang, p[:k]], counts[lang, p[k:]]))
        out[lang] = [(i + 1, p, -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2].encode())))][:top]
    return {lang: rows for lang, rows in out.items() if rows}


def test_phrases_match_a_plain_count(spark, monkeypatch):
    texts = made_up_texts()
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, score int").repartition(5)
    for shard, ranged in ((1 << 20, 1 << 22), (50, 100)):  # also with automata that are handed on early and cut into many ranges
        monkeypatch.setattr(phrases, "SHARD_PATHS", shard)
        monkeypatch.setattr(phrases, "RANGE_WORDS", ranged)
        found = {}
        for row in phrases.mine(frame, least=4, top=30).orderBy("rank").collect():
            found.setdefault(row.lang, []).append(tuple(row[c] for c in COLUMNS))
        assert found == mined_plainly(texts, 4, 30)


def test_no_texts(spark):
    assert phrases.mine(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.mine(spark.createDataFrame([(None, None), ("rare words", "en")], "text string, lang string")).count() == 0


def test_automata_unite_to_the_sum_of_their_paths():
    rng = np.random.default_rng(1)
    paths = [np.where(np.arange(4) < rng.integers(1, 5, (200, 1)), rng.integers(1, 4, (200, 4)), 0) for _ in range(3)]
    plain = Counter(map(tuple, np.concatenate(paths).tolist()))
    rows, counts = phrases.united([phrases.Automaton(p, np.ones(200, np.int64)) for p in paths], 4).paths(4)
    assert dict(zip(map(tuple, rows.tolist()), counts.tolist())) == plain
