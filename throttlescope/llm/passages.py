"""Repeated passages across documents, by compaction of a De Bruijn graph of word sequences.

Nodes are the sequences of ``NODE_WORDS`` words with the smallest hash in some window, so every window holds one, and equal windows the same one.
Edges are the texts from node to node. Spark counts each node's documents and edges. Where every occurrence of a node goes on with one
edge, path and node stand for each other: all windows along such unbranched paths share the node's first document, and need not be looked at singly.
Only windows that reach past a branch are compared by themselves, by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from .frames import column, map_text
from .text import Words, word_runs

WINDOW, NODE_WORDS = 50, 12


def _slide(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """The least or greatest of ``size`` values from each on."""
    pick, width = (np.minimum if least else np.maximum), 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values if width == size else pick(values[: len(values) - (size - width)], values[size - width :])


class Nodes:
    """Nodes of some texts: ``at`` word positions, ``hashes``, and ``least``, the node hash of each window of ``starts``."""

    def __init__(self, words: Words, window: int):
        reach = window - NODE_WORDS + 1
        self.window, self.words = window, words
        grams = words.windows(NODE_WORDS)
        whole = words.whole(window)
        if not whole.any():
            self.at, self.hashes, self.starts, self.least = (np.zeros(0, t) for t in (int, np.uint64, int, np.uint64))
            return
        least = _slide(grams, reach, True)[: len(whole)]
        asked = np.where(whole, least, 0)
        asked = np.concatenate([np.zeros(reach - 1, np.uint64), asked, np.zeros(reach - 1, np.uint64)])
        self.at = np.flatnonzero(_slide(asked, reach, False)[: len(grams)] == grams)
        self.hashes = grams[self.at]
        self.starts = np.flatnonzero(whole)
        self.least = least[self.starts]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the text up to each node from the one before or the text's start, and on to the next one or the end."""
        owner, offsets = self.words.text_of(self.at), self.words.offsets
        begin, end = offsets[owner], offsets[owner + 1]
        ends = self.at + NODE_WORDS
        first = np.ones(len(owner), bool)
        first[1:] = owner[1:] != owner[:-1]
        last = np.roll(first, -1)
        left, right = np.where(first, begin, np.roll(self.at, 1)), np.where(last, end, np.roll(ends, -1))
        mark = np.uint64(1)
        return self.words.spans(left, ends - left) ^ first * mark, self.words.spans(self.at, right - self.at) ^ last * mark


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, pa.int64())


def _lists(parts: list[np.ndarray], n: np.ndarray, kinds: list[str]) -> pa.Array:
    """Lists of structs of longs: ``n`` items for each row."""
    items = pa.StructArray.from_arrays([_longs(p) for p in parts], kinds)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), items)


def graph(texts: pa.Array, window: int) -> pa.Array:
    """The nodes of each text with their edges."""
    parts, counts = [], []
    for _, _, words in word_runs(texts):
        nodes = Nodes(words, window)
        parts.append((nodes.hashes, *nodes.edges()) if len(nodes.at) else (np.zeros(0, np.uint64),) * 3)
        counts.append(np.diff(np.searchsorted(nodes.at, words.offsets)))
    if not parts:
        return pa.array([], pa.list_(pa.struct([(k, pa.int64()) for k in ("node", "back", "on")])))
    return _lists([np.concatenate(p) for p in zip(*parts)], np.concatenate(counts), ["node", "back", "on"])


def settle(text: pa.Array, known: dict[str, np.ndarray], document: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decides the windows of one document along unbranched paths.

    ``known`` has the nodes that other documents share: sorted ``node``, ``first`` document, and whether all occurrences agree on the edge ``back`` and ``on``.
    Returns the windows that a smaller document has, and the hashes and starts of those that must be compared by themselves.
    """
    words = next(word_runs(text))[2]
    nodes = Nodes(words, window)
    find = lambda hashes: np.minimum(np.searchsorted(known["node"], hashes.view(np.int64)), len(known["node"]) - 1)
    row = find(nodes.hashes)
    shared = known["node"][row] == nodes.hashes.view(np.int64)
    on, back = shared & known["on"][row], shared & known["back"][row]
    n = len(nodes.at)
    stop = np.minimum.accumulate(np.where(on, n, np.arange(n))[::-1])[::-1]
    to = np.append(nodes.at + NODE_WORDS, len(words.hashes))[stop]
    stop = np.maximum.accumulate(np.where(back, -1, np.arange(n)))
    since = np.where(stop < 0, 0, nodes.at[stop])
    holder = np.searchsorted(nodes.at, nodes.starts)
    while (wrong := nodes.hashes[holder] != nodes.least).any():
        holder[wrong] += 1
    repeated = shared[holder]
    sure = repeated & (since[holder] <= nodes.starts) & (nodes.starts + window <= to[holder])
    taken = nodes.starts[sure & (known["first"][row[holder]] < document)]
    open_ = nodes.starts[repeated & ~sure]
    return taken, words.spans(open_, window), open_


def remove_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Takes out every word that lies in a window of ``window`` words which also starts in a document with a smaller key.

    Returns ``key``, ``kept`` (the remaining words joined by one blank), ``n_words`` and ``n_removed``. Windows are judged on the texts as they come. Texts that are
    null or shorter than a window lose nothing, nor do rows with a null key; keys should not repeat.
    """
    plain = texts.select(column(key).cast("long").alias("id"), column(text).alias("text"))
    usable = plain.where(f"id is not null and length(text) >= {2 * window - 1}")
    nodes = materialize(map_text(usable, "text", "nodes array<struct<node:long,back:long,on:long>>", lambda: lambda array: [graph(array, window)]).select("id", F.explode("nodes").alias("x")).select("id", "x.*"))
    same = lambda name: (F.min(name) == F.max(name)).alias(name)
    shared = nodes.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last"), same("back"), same("on")).where("first < last").drop("last")
    known = nodes.select("id", "node").distinct().join(shared, "node").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("node", "first", "back", "on"))).alias("known"))

    def decide(batches):
        for batch in batches:
            taken, opened = [], []
            for i, document in enumerate(batch.column(0).to_pylist()):
                items = batch.column(2)[i].values
                found = {k: items.field(k).to_numpy(zero_copy_only=False) for k in ("node", "first", "back", "on")}
                windows, hashes, at = settle(batch.column(1).slice(i, 1), found, document, window)
                taken.append(windows)
                opened.append((hashes, at))
            n = np.array([len(a) for _, a in opened])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(spans_of, taken), pa.list_(pa.int32())), _lists([np.concatenate(x) for x in zip(*opened)], n, ["hash", "at"])], names=["id", "taken", "opened"])

    settled = materialize(usable.join(known, "id").mapInArrow(decide, "id long, taken array<int>, opened array<struct<hash:long,at:long>>"))
    opened = settled.select("id", F.explode("opened").alias("x")).select("id", "x.hash", "x.at")
    firsts = opened.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("hash", "first")
    more = opened.join(firsts, "hash").where("first < id").groupBy("id").agg(F.collect_list(F.col("at").cast("int")).alias("starts"))
    cuts = settled.select("id", "taken").join(more, "id", "left").where("size(taken) > 0 or starts is not null")

    def cut(batches):
        for batch in batches:
            kept, total, removed = [], [], []
            bodies, rows = batch.column(1), list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            for first, end, words in word_runs(bodies):
                data = words.data.tobytes()
                gone = np.zeros(len(words.hashes) + 1, int)
                for i in range(first, end):
                    begin = words.offsets[i - first]
                    spans, starts = np.array(rows[i][0] or [], int), np.array(rows[i][1] or [], int)
                    np.add.at(gone, begin + np.concatenate([spans[::2], starts]), 1)
                    np.add.at(gone, begin + np.concatenate([spans[1::2] + window - 1, starts + window]), -1)
                stay = np.cumsum(gone)[:-1] == 0
                for i in range(first, end):
                    a, b = words.offsets[i - first], words.offsets[i - first + 1]
                    left = stay[a:b]
                    kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[a:b][left].tolist(), words.ends[a:b][left].tolist())]))
                    total.append(b - a)
                    removed.append(b - a - left.sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], names=["id", "kept", "n_words", "n_removed"])

    out = plain.join(cuts, "id", "left").select("id", "text", "taken", "starts").mapInArrow(cut, "id long, kept string, n_words long, n_removed long")
    return out.select(F.col("id").alias(key), "kept", "n_words", "n_removed")


def spans_of(starts: np.ndarray) -> np.ndarray:
    """Runs of consecutive window starts, as first start and end of each."""
    if not len(starts):
        return np.zeros(0, np.int32)
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return np.column_stack([starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)] + 1]).ravel().astype(np.int32)
