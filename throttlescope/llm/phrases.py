"""Phrases that stand together more often than their parts explain, counted by weighted acyclic automata.

Every task sorts the word sequences of its texts and builds an automaton from them: a transition carries a word's label and the number
of sequences that pass it, which is how often the phrase that leads there occurs. Automata are cut by ranges of their first two words;
for each range, one task unites those of all tasks and adds up their weights. Frequent phrases consist of frequent ones, so counting
goes in three steps (words, pairs, longer phrases), and each step only follows words and pairs that the step before found frequent.
The parts of a phrase are then looked up among the united automata's paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from ..session import ship_package
from .frames import column, slices
from .text import Words, mix, runs

#: Distinct sequences that a task's automaton holds before it is handed on, and words of the corpus for each range of the united automata.
SHARD_PATHS, RANGE_WORDS = 1 << 20, 1 << 22
#: A filter has this many 64-bit cells whatever it holds. A fuller filter lets more sequences be counted, but never hides a frequent one.
FILTER_CELLS = 1 << 20
_BREAK = 10
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*b".,;:!?", *range(10, 14)]] = _BREAK
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def pair_mark(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two labels in their order."""
    return mix(first.view(np.uint64) * _PAIR + second.view(np.uint64))


class Automaton:
    """Sequences of labels with their counts, merged where they begin alike.

    ``levels`` holds, for each depth, the transitions sorted by source state and label: source (a row of the level before), label,
    and weight, the number of sequences that pass. Label 0 ends a sequence early.
    """

    def __init__(self, paths: np.ndarray, counts: np.ndarray):
        order = np.lexsort(paths.T[::-1])
        paths, counts, self.levels = paths[order], counts[order], []
        source = np.zeros(len(paths), np.int64)
        for depth in range(paths.shape[1]):
            live = paths[:, depth] != 0
            paths, counts, source = paths[live], counts[live], source[live]
            if not len(paths):
                break
            label = paths[:, depth]
            fresh = np.ones(len(paths), bool)
            fresh[1:] = (label[1:] != label[:-1]) | (source[1:] != source[:-1])
            at = np.flatnonzero(fresh)
            self.levels.append((source[at], label[at], np.add.reduceat(counts, at)))
            source = np.cumsum(fresh) - 1

    @classmethod
    def of_levels(cls, levels: list) -> Automaton:
        self = cls.__new__(cls)
        self.levels = levels
        return self

    def states(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the sequences of labels that lead to its states, and their weights."""
        before = np.zeros((1, 0), np.int64)
        for source, label, weight in self.levels:
            before = np.column_stack([before[source], label])
            yield before, weight

    def paths(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The sequences with their counts, as the automaton was built from."""
        rows, counts = [np.zeros((0, depth), np.int64)], [np.zeros(0, np.int64)]
        for i, (found, weight) in enumerate(self.states()):
            if i + 1 < len(self.levels):
                source, _, onward = self.levels[i + 1]
                weight = weight.copy()
                np.subtract.at(weight, source, onward)
            ends = weight > 0
            rows.append(np.pad(found[ends], ((0, 0), (0, depth - i - 1))))
            counts.append(weight[ends])
        return np.concatenate(rows), np.concatenate(counts)


def united(automata: list[Automaton], depth: int) -> Automaton:
    """One automaton with the summed weights of all."""
    parts = [a.paths(depth) for a in automata]
    return Automaton(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))


def labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """For runs of texts: bytes in lower case, words, labels (of word and group), whether the next word follows in the same piece, and the rows."""
    for batch in batches:
        for part in slices(batch, batch.column(2)):
            for at, end, data, bounds in runs(part.column(2)):
                data = _FOLD[data]
                words = Words(data, bounds)
                if not len(words.starts):
                    continue
                text = np.repeat(np.arange(end - at), np.diff(words.offsets))
                piece = np.cumsum(data == _BREAK)[words.starts]
                follows = np.zeros(len(text), bool)
                follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
                marks = part.column(1).to_numpy()[at:end].view(np.uint64)
                yield data, words, mix(words.hashes ^ marks[text]).view(np.int64), follows, part.slice(at, end - at)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` in each ``group``, with its ``label``."""

    def count(batches):
        for data, words, labels, _, rows in labelled_words(batches):
            _, first, n = np.unique(labels, return_index=True, return_counts=True)
            bounds = np.column_stack([words.starts, words.ends]).ravel()  # words and the gaps between them, in turns
            spans = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
            groups = rows.column(0).take(pa.array(words.text_of(first)))
            yield pa.RecordBatch.from_arrays([groups, spans.take(pa.array(2 * first)).cast(pa.string()), pa.array(labels[first]), pa.array(n)], names=["group", "word", "label", "n"])

    return texts.mapInArrow(count, "group string, word string, label long, n long").groupBy("group", "word", "label").agg(F.sum("n").alias("n"))


def filter_of(marks: DataFrame) -> np.ndarray:
    """A bit for each ``mark``, in a table of fixed size that Spark puts together."""
    cells = marks.select(F.shiftrightunsigned("mark", 44).alias("cell"), F.expr("shiftleft(1L, cast(shiftrightunsigned(mark, 38) & 63 as int))").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_CELLS, np.int64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each mark; true for all that it was built from."""
    marks = marks.view(np.uint64)
    return (table[marks >> np.uint64(44)] >> ((marks >> np.uint64(38)) & np.uint64(63)) & np.uint64(1)).astype(bool)


def sequences(labels: np.ndarray, linked: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """From each word on, the labels of the up to ``longest`` words that are linked to each other; those under ``shortest`` are left out."""
    linked = np.append(linked, np.zeros(longest, bool))
    size, alive = np.ones(len(labels), np.int64), np.ones(len(labels), bool)
    for i in range(longest - 1):
        alive = alive & linked[i:i + len(labels)]
        size += alive
    start = np.flatnonzero(size >= shortest)
    padded = np.append(labels, np.zeros(longest, np.int64))
    return np.column_stack([np.where(i < size[start], padded[start + i], 0) for i in range(longest)])


def count_phrases(texts: DataFrame, frequent: np.ndarray, shortest: int, longest: int, least: int, ranges: int) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words that occur ``least`` times or more, as ``labels``, with their count ``n`` and the ``mark`` of their first two words.

    ``frequent`` is the filter of frequent words, or of frequent pairs if phrases have more than two.
    """
    table, most = texts.sparkSession.sparkContext.broadcast(frequent), SHARD_PATHS

    def hand_on(automaton: Automaton) -> Iterator[pa.RecordBatch]:
        paths, counts = automaton.paths(longest)
        part = ((pair_mark(paths[:, 0], paths[:, 1]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        rows = []
        for at, end in zip(cuts, [*cuts[1:], len(order)]):
            own = order[at:end]
            levels = Automaton(paths[own], counts[own]).levels
            rows.append({"part": part[own[0]], "sizes": [len(x) for x, _, _ in levels], **{
                name: np.concatenate([level[i] for level in levels]).astype(kind).tobytes() for i, (name, kind) in enumerate(_STORED)}})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SHARD)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, held = [], 0
        for _, _, labels, follows, _ in labelled_words(batches):
            if longest == 2:
                known = passes(table.value, labels)
                linked = follows[:-1] & known[:-1] & known[1:]
            else:
                linked = follows[:-1] & passes(table.value, pair_mark(labels[:-1], labels[1:]))
            paths = sequences(labels, linked, shortest, longest)
            if not len(paths):
                continue
            grown.append(Automaton(paths, np.ones(len(paths), np.int64)))
            held += len(grown[-1].levels[-1][0])
            if held > most:
                grown = [united(grown, longest)]
                held = len(grown[0].levels[-1][0])
                if held > most // 2:
                    yield from hand_on(grown[0])
                    grown, held = [], 0
        if grown:
            yield from hand_on(united(grown, longest))

    def unite(shards: pa.Table) -> pa.Table:
        automata = []
        for row in shards.to_pylist():
            cuts = np.cumsum(row["sizes"])[:-1]
            automata.append(Automaton.of_levels(list(zip(*(np.split(np.frombuffer(row[name], kind).astype(np.int64), cuts) for name, kind in _STORED)))))
        labels, n, marks = [], [], []
        for found, weight in united(automata, longest).states():
            if found.shape[1] >= shortest:
                often = weight >= least
                labels += found[often].tolist()
                n.append(weight[often])
                marks.append(pair_mark(found[often, 0], found[often, 1]).view(np.int64))
        return pa.table([pa.array(labels, pa.list_(pa.int64())), pa.array(np.concatenate(n)), pa.array(np.concatenate(marks))], names=["labels", "n", "mark"])

    shards = texts.mapInArrow(build, "part long, sizes array<int>, sources binary, labels binary, weights binary")
    return shards.groupBy("part").applyInArrow(unite, "labels array<long>, n long, mark long")


_STORED = (("sources", np.int32), ("labels", np.int64), ("weights", np.int64))
_SHARD = pa.schema([("part", pa.int64()), ("sizes", pa.list_(pa.int32())), *((name, pa.binary()) for name, _ in _STORED)])


def mine(texts: DataFrame, text: str = "text", group: str = "lang", longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each group, by how much more often they occur than their parts explain.

    Texts are split at ``.,;:!?`` and line ends, then at blanks; A-Z are lower-cased. ``n`` is the number of the group's words. A phrase that occurs
    ``a`` times, with parts that occur ``l`` and ``r`` times, scores ``floor(1000 * a * n / (l * r))`` at its worst cut. Phrases within a longer
    one that occurs as often are left out. Returns ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null texts are empty, a null group is ``und``; rows may repeat, and count each time. Other columns are not read.
    """
    ship_package(texts.sparkSession)
    texts = texts.select(F.coalesce(column(group).cast("string"), F.lit("und")).alias("group"), column(text).alias("text"))
    texts = texts.select("group", F.xxhash64("group").alias("mark"), "text")
    words = materialize(count_words(texts))
    totals = words.groupBy("group").agg(F.sum("n").alias("total"))
    ranges = 1 + (words.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS
    words = words.where(F.col("n") >= least)
    pairs = materialize(count_phrases(texts, filter_of(words.select(F.col("label").alias("mark"))), 2, 2, least, ranges))
    longer = materialize(count_phrases(texts, filter_of(pairs.select("mark")), 3, longest, least, ranges)) if longest > 2 else pairs.limit(0)
    phrases = pairs.unionByName(longer).select("labels", F.col("n").alias("a"), F.size("labels").alias("words"))
    known = phrases.select("labels", "a").unionByName(words.select(F.array("label").alias("labels"), F.col("n").alias("a")))
    cuts = phrases.join(words.select(F.col("label").alias("first"), "group"), F.col("labels")[0] == F.col("first")).join(totals, "group").select(
        "group", "total", "labels", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("labels", F.lit(1), F.col("k"))).withColumn("right", F.slice("labels", F.col("k") + 1, F.col("words")))
    cuts = cuts.join(known.select(F.col("labels").alias("left"), F.col("a").alias("l")), "left").join(known.select(F.col("labels").alias("right"), F.col("a").alias("r")), "right")
    whole = lambda name: f"cast({name} as decimal(38, 0))"
    cuts = materialize(cuts.withColumn("score", F.expr(f"{whole('a')} * {whole('total')} * 1000 div ({whole('l')} * {whole('r')})")))
    # A phrase is never rarer than a longer one around it, so one that occurs as often also has such a neighbour of just one word more.
    within = cuts.where("words > 2 and k = words - 1 and l = a").select(F.col("left").alias("labels")).unionByName(cuts.where("words > 2 and k = 1 and r = a").select(F.col("right").alias("labels")))
    worst = cuts.groupBy("group", "total", "labels", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).join(within, "labels", "left_anti")
    spelled = worst.select("labels", F.posexplode("labels").alias("at", "label")).join(words.select("label", "word"), "label").groupBy("labels").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    found = worst.join(spelled, "labels").select("group", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    ranked = found.selectExpr("*", "row_number() over (partition by group order by score desc, a desc, phrase) as rank").where(F.col("rank") <= top)
    return ranked.select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
