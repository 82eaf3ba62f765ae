"""Toxic words and texts by a linear-chain conditional random field.

Only whole texts are labelled, so labels of words are derived first: a word of a toxic text is toxic if it, or its beginning, stands in toxic texts in
many more surroundings than in others. Surroundings are counted rather than texts, because copies of a text add none. The field has potentials for these
words and beginnings and for neighbouring labels, learned by pseudo-likelihood, which needs no more than counts of labelled neighbourhoods. The
forward-backward algorithm then gives each word's probability. How much toxic words say about a text depends on its length; two more weights, learned from
the labelled texts, turn the evidence of all its words into its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from ..session import ship_package
from .frames import column, map_text
from .text import Words, mix, runs

#: Labelled texts that the field learns from at most, those with the smallest hashes of their keys, and words and beginnings with a potential of their own.
SAMPLE_ROWS, CLUES = 20_000, 1000
#: A clue has at least this share of its surroundings in toxic texts, and this log-likelihood ratio against chance.
SHARE, LIKELIHOOD_RATIO = 0.8, 30.0
RIDGE = 0.01
#: No word is surer to be toxic than this leaves room for.
LEAST_DOUBT = 1e-6
BEGINNINGS = (4, 6)  # bytes

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _upper, _lower in zip(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
    _LETTERS[[_upper, _lower]] = _lower


def letter_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The runs of letters in texts, with letters up to U+00FF in lower case."""
    folded = _LETTERS[data]
    accented = (folded[:-1] == 0xC3) & (folded[1:] < 0x9F) & (folded[1:] >= 0x80) & (folded[1:] != 0x97)
    folded[1:][accented] += 0x20
    return Words(folded, bounds)


def clues(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, a row for each kind; 0 if the word is no longer than the beginning."""
    data = np.append(words.data, np.zeros(max(BEGINNINGS), np.uint8))
    value, rows, size = np.zeros(len(words.starts), np.uint64), [words.hashes], words.ends - words.starts
    for i in range(max(BEGINNINGS)):
        value = value * np.uint64(256) + data[words.starts + i]
        if i + 1 in BEGINNINGS:
            rows.append(np.where(size > i + 1, mix(value + (np.uint64(i + 1) << np.uint64(56))), 0))
    return np.array(rows).view(np.int64)


@dataclass
class Field:
    """``marks`` are the sorted hashes of the clues, with a log potential each; ``base`` and ``chain`` those of the toxic label by itself and of neighbouring labels.

    ``of_text`` weighs a constant, the evidence of a text's words and their number, both as logarithms.
    """

    marks: np.ndarray
    weights: np.ndarray
    base: float
    chain: np.ndarray
    of_text: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0.0, 0.0]))

    def __post_init__(self):
        self.step = np.exp(self.chain)
        plain = self.step * self.node(0.0)
        self.plain = plain / np.abs(np.linalg.eigvals(plain)).max()

    def node(self, weight: float) -> np.ndarray:
        return np.exp([0.0, self.base + weight])

    def found(self, words: Words) -> np.ndarray:
        """For each kind of clue and word, the clue's number, or -1."""
        rows = clues(words)
        if not len(self.marks):
            return np.full(rows.shape, -1)
        at = np.minimum(np.searchsorted(self.marks, rows), len(self.marks) - 1)
        return np.where((self.marks[at] == rows) & (rows != 0), at, -1)

    def marginals(self, places: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """Probability of the toxic label for the words at ``places`` of a text of ``n`` words. All others have no clue; powers of one matrix step over them."""
        over = lambda count: np.linalg.matrix_power(self.plain, count)
        nodes, forward, backward = [self.node(w) for w in weights], [], []
        gaps = np.diff(places) - 1
        for i, node in enumerate(nodes):
            if i:
                before = forward[-1] @ over(gaps[i - 1])
            else:
                before = self.node(0.0) @ over(places[0] - 1) if places[0] else None
            now = node if before is None else (before @ self.step) * node
            forward.append(now / now.sum())
        for i in reversed(range(len(nodes))):
            now = over(n - 1 - places[-1]) @ np.ones(2) if i + 1 == len(nodes) else over(gaps[i]) @ (self.step @ (nodes[i + 1] * backward[-1]))
            backward.append(now / now.sum())
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(axis=1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """For each text, the evidence of its words and their number, and its toxic passages as (start, end, probability) in characters.

        A word's evidence is how unlikely it is to be harmless, as a negative logarithm.
        """
        statistics, spans = np.zeros((len(texts), 2)), [[] for _ in range(len(texts))]
        for at, _, data, bounds in runs(texts):
            words = letter_words(data, bounds)
            sizes = np.diff(words.offsets)
            statistics[at:at + len(sizes), 1] = sizes
            found = self.found(words)
            clued = np.flatnonzero((found >= 0).any(axis=0))
            weights = np.where(found[:, clued] >= 0, self.weights[found[:, clued]], 0).sum(axis=0) if len(clued) else np.zeros(0)
            text = words.text_of(clued)
            for first, last in _stretches(text):
                row, own = text[first], clued[first:last]
                odds = self.marginals(own - words.offsets[row], weights[first:last], sizes[row])
                statistics[at + row, 0] = -np.log(1 - odds + LEAST_DOUBT).sum()
                toxic = np.flatnonzero(odds >= 0.5)
                if len(toxic):
                    characters = np.cumsum((data[bounds[row]:bounds[row + 1]] & 0xC0) != 0x80)
                    place = lambda byte: int(characters[byte - bounds[row] - 1]) if byte > bounds[row] else 0
                    for i, j in _stretches(own[toxic] - np.arange(len(toxic))):
                        spans[at + row].append({"start": place(words.starts[own[toxic[i]]]), "end": place(words.ends[own[toxic[j - 1]]]), "p": float(odds[toxic[i:j]].max())})
        return statistics, spans

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Each text's score and toxic passages; texts without words score 0."""
        statistics, spans = self.read(texts)
        return np.where(statistics[:, 1] > 0, _chance(_with_constant(statistics) @ self.of_text), 0.0), spans


def _with_constant(statistics: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(statistics)), np.log1p(np.maximum(statistics, 0))])


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end index of each stretch of equal values."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


def logistic_weights(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of rows that occur ``n`` times, by Newton's method with halved steps."""
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, np.where(toxic, -1, 1) * (x @ w)) + RIDGE / 2 * w @ w)

    for _ in range(100):
        p = _chance(x @ weights)
        slope = x.T @ (n * (p - toxic)) + RIDGE * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(weights)), slope)
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return weights


def fit_field(marks: np.ndarray, rows: np.ndarray, n: np.ndarray) -> Field:
    """Learns the potentials from counted neighbourhoods.

    A row holds the numbers of a word's clues (-1 for none), then the labels of the word before and after it (-1 at the ends of a text) and its own; it occurred ``n`` times.
    """
    k, kinds = len(marks), rows.shape[1] - 3
    x = np.zeros((len(rows), k + 3))
    for i in range(kinds):
        has = rows[:, i] >= 0
        x[np.flatnonzero(has), rows[has, i]] = 1
    x[:, k] = 1
    neighbours = rows[:, kinds:kinds + 2]
    x[:, k + 1], x[:, k + 2] = (neighbours == 1).sum(axis=1), (neighbours == 0).sum(axis=1)
    weights = logistic_weights(x, rows[:, -1] == 1, n)
    base, beside_toxic, beside_other = weights[k:]
    return Field(marks, weights[:k], float(base), np.array([[0.0, beside_other], [beside_other, beside_toxic + beside_other]]))


def _table(rows: DataFrame, schema: str, count: Callable[[Words, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Rows that are counted from the words of each run of texts and their labels."""

    def task(batches):
        for batch in batches:
            for at, end, data, bounds in runs(batch.column(0)):
                words = letter_words(data, bounds)
                if len(words.starts):
                    toxic = batch.column(1).to_numpy()[at:end][words.text_of(np.arange(len(words.starts)))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in count(words, toxic)], names=[f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(task, schema)


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Field:
    """Learns from the texts that ``labels`` marks 0 or 1; other labels and null keys teach nothing. Without toxic texts, nothing is toxic.

    At most ``sample_rows`` labelled texts are used, chosen by a hash of their keys.
    """
    ship_package(texts.sparkSession)
    known = labels.where(column(label).isin(0, 1)).select(column(key).alias("key"), column(label).cast("long").alias("label")).distinct()
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(sample_rows)
    rows = materialize(texts.select(column(key).alias("key"), column(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key").select("text", "label"))

    def surroundings(words: Words, toxic: np.ndarray) -> list[np.ndarray]:
        padded = np.concatenate([[np.uint64(0)], words.hashes, [np.uint64(0)]])
        bit = np.uint64(1) << (mix(padded[:-2] + padded[2:] * np.uint64(3)) & np.uint64(63))
        out = []
        for kind, marks in enumerate(clues(words)):
            order = np.lexsort((toxic, marks))
            marks, own = marks[order], toxic[order]
            at = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (own[1:] != own[:-1])))
            out.append((marks[at], own[at], np.bitwise_or.reduceat(bit[order], at).view(np.int64), np.full(len(at), kind)))
        return [np.concatenate(x) for x in zip(*out)]

    seen = _table(rows, "mark long, toxic long, bits long, kind long", surroundings).where("mark <> 0").groupBy("mark", "toxic").agg(F.bit_or("bits").alias("bits"), F.min("kind").alias("kind"))
    many = -64 * F.log(1 - F.least(F.bit_count("bits"), F.lit(63.5)) / 64)  # surroundings, from the bits that they hit
    seen = materialize(seen.withColumn("many", many).groupBy("mark").agg(
        F.min("kind").alias("kind"), F.sum(F.col("many") * F.col("toxic")).alias("a"), F.sum(F.col("many") * (1 - F.col("toxic"))).alias("b")))
    share = seen.where("kind = 0").agg(F.sum("a") / F.sum(F.col("a") + F.col("b"))).first()[0] or 0.0
    if share in (0.0, 1.0):
        return Field(np.zeros(0, np.int64), np.zeros(0), 0.0, np.zeros((2, 2)), np.array([40.0 * share - 20.0, 0.0, 0.0]))
    part = lambda x, expected: F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / ((F.col("a") + F.col("b")) * expected))).otherwise(0.0)
    ratio = 2 * (part("a", share) + part("b", 1 - share))
    strong = seen.withColumn("ratio", ratio).where((F.col("a") >= SHARE * (F.col("a") + F.col("b"))) & (F.col("ratio") >= LIKELIHOOD_RATIO))
    marks = np.sort(np.array([r["mark"] for r in strong.orderBy(F.desc("ratio"), "mark").limit(CLUES).select("mark").collect()], np.int64))
    blank = Field(marks, np.zeros(len(marks)), 0.0, np.zeros((2, 2)))

    def neighbourhoods(words: Words, toxic: np.ndarray) -> list[np.ndarray]:
        found = blank.found(words)
        own = ((found >= 0).any(axis=0) & (toxic == 1)).astype(np.int64)
        before, after = np.append(-1, own[:-1]), np.append(own[1:], -1)
        ends = words.offsets[1:-1]
        ends = ends[(ends > 0) & (ends < len(own))]
        before[ends], after[ends - 1] = -1, -1
        rows, n = np.unique(np.vstack([found, before, after, own]), axis=1, return_counts=True)
        return [*rows.astype(np.int64), n]

    names = [f"c{i}" for i in range(len(BEGINNINGS) + 1)] + ["before", "after", "own"]
    counted = _table(rows, ", ".join(f"{c} long" for c in [*names, "n"]), neighbourhoods).groupBy(*names).agg(F.sum("n").alias("n")).toPandas()
    model = fit_field(marks, counted[names].to_numpy(), counted["n"].to_numpy(float))

    def evidence():
        return lambda array: [pa.array(list(model.read(array)[0]), pa.list_(pa.float64()))]

    texts_read = map_text(rows, "text", "statistics array<double>", evidence).toPandas()
    return replace(model, of_text=logistic_weights(_with_constant(np.stack(texts_read["statistics"])), texts_read["label"].to_numpy() == 1, np.ones(len(texts_read))))


def score(texts: DataFrame, model: Field, text: str = "text", into: str = "score", spans: str = "toxic_spans", keep_text: bool = True) -> DataFrame:
    """Adds ``into``, the probability that a text is toxic, and ``spans``, its toxic passages (``start``, ``end`` in characters, ``p``).

    Texts without words, null ones too, score 0 and have no passages. Columns of these names are replaced.
    """

    def scorer():
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))

        def compute(array: pa.Array) -> list:
            scores, found = model.score(array)
            return [pa.array(scores), pa.array(found, kind)]
        return compute

    return map_text(texts, text, f"`{into}` double, `{spans}` array<struct<start:int,end:int,p:double>>", scorer, keep_text)
