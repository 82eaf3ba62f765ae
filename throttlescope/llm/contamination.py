"""Benchmark items inside documents, found by greedy string tiling.

Documents and items meet where they share a seed of ``words`` words. Each such pair is tiled: the longest common run of words that no
tile covers yet becomes a tile, again and again, found from the running hashes of the seeds. Shorter runs become tiles only beside those,
so that a changed word costs an item no more than itself. An item leaked into a document if tiles cover enough of it, in whatever order its
passages come.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text
from .text import Words, byte_view, word_runs

#: Text of benchmark items that is sent to all tasks at once; a larger benchmark is taken in several such blocks.
BLOCK_BYTES = 16 << 20
_BITS = 22


class Items:
    """A block of benchmark items: their words and an index of the items that hold each seed."""

    def __init__(self, ids: list[int], texts: list[str], words: int):
        found = Words(*byte_view(pa.array(texts, pa.string())), lower=True)
        seeds = found.windows(words)
        at = np.flatnonzero(found.whole(words))
        order = at[np.argsort(seeds[at], kind="stable")]
        seeds, owners = seeds[order], found.text_of(order)
        once = np.append(True, (seeds[1:] != seeds[:-1]) | (owners[1:] != owners[:-1]))[: len(seeds)]
        found.data = found.starts = found.ends = None  # only hashes are needed from here on
        self.ids, self.found, self.seeds, self.owners = ids, found, seeds[once], owners[once]
        self.hint = np.zeros(1 << _BITS, bool)
        self.hint[(self.seeds >> np.uint64(64 - _BITS)).astype(np.intp)] = True

    def meetings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a seed of the texts, by its position, and an item that holds it."""
        maybe = np.flatnonzero(self.hint[(seeds >> np.uint64(64 - _BITS)).astype(np.intp)])
        low, high = (np.searchsorted(self.seeds, seeds[maybe], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(maybe, n), self.owners[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]


class _Free:
    """Places in one of two word sequences where a tile may begin, and how far each may reach."""

    def __init__(self, words: Words, places: np.ndarray, end: int):
        self.words, self.places, self.stops = words, places, np.full(len(places), end)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places with ``size`` free words, and the hashes of those."""
        places = self.places[self.stops - self.places >= size]
        return places, self.words.spans(places, size)

    def cover(self, start: int, size: int) -> None:
        left = (self.places < start) | (self.places >= start + size)
        self.places, self.stops = self.places[left], self.stops[left]
        self.stops = np.where(self.places < start, np.minimum(self.stops, start), self.stops)


def seed_tiles(text: _Free, item: _Free, words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (first word in the text, in the item, length) of at least ``words`` words.

    The longest common run of free words is found by comparing hashes of runs of one length, for ever closer lengths. So the work grows with
    the places, not with their pairs, of which texts that repeat themselves have very many. Of equally long runs the item's first counts.
    """
    tiles, longest = [], None
    while len(text.places) and len(item.places):
        best, low = None, words
        high = longest or int(min((text.stops - text.places).max(), (item.stops - item.places).max()))
        size = low
        while low <= high:
            (places, hashes), (item_places, item_hashes) = text.runs(size), item.runs(size)
            common = np.isin(item_hashes, hashes)
            if common.any():
                first = common.argmax()
                best = int(places[(hashes == item_hashes[first]).argmax()]), int(item_places[first]), size
                low = size + 1
                size = min(2 * size, (low + high + 1) // 2)  # most runs are short
            else:
                high = size - 1
                size = (low + high + 1) // 2
        if best is None:
            break
        tiles.append(best)
        longest = best[2]
        text.cover(best[0], longest)
        item.cover(best[1], longest)
    return tiles


def word_tiles(place: np.ndarray, item_place: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Greedy tiles of any length from pairs of places with equal words, beside the ``known`` tiles."""
    order = np.lexsort((item_place, place - item_place))
    place, item_place = place[order], item_place[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place - item_place) != 0) | (np.diff(item_place) != 1)
    start = np.flatnonzero(new)
    length = np.diff([*start, len(place)])
    runs = [(-int(n), int(item_place[i]), int(place[i])) for i, n in zip(start, length)]
    heapq.heapify(runs)
    mine = {i + k for i, _, n in known for k in range(n)}
    theirs = {j + k for _, j, n in known for k in range(n)}
    tiles = []
    while runs:
        n, j, i = heapq.heappop(runs)
        free = [i + k not in mine and j + k not in theirs for k in range(-n)]
        if all(free):
            tiles.append((i, j, -n))
            mine.update(range(i, i - n))
            theirs.update(range(j, j - n))
            continue
        k = 0
        while k < -n:  # what is left of a partly covered run waits for its turn
            end = k
            while end < -n and free[end]:
                end += 1
            if end > k:
                heapq.heappush(runs, (k - end, j + k, i + k))
            k = end + 1
    return tiles


def beside(tiles: list[tuple[int, int, int]], text: np.ndarray, item: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words in a text and an item, between the item's tiles and at most ``reach`` words off the place that continues one of them."""
    tiles = sorted(tiles, key=lambda t: t[1])
    ends = [0, *(j + n for _, j, n in tiles)]
    starts = [*(j for _, j, _ in tiles), len(item)]
    found = []
    for k, (i, j, n) in enumerate(tiles):
        gaps = np.concatenate([np.arange(ends[k], j), np.arange(j + n, starts[k + 1])])
        places = gaps[:, None] + (i - j) + np.arange(-reach, reach + 1)
        equal = (places >= 0) & (places < len(text))
        equal &= text[np.where(equal, places, 0)] == item[gaps][:, None]
        found.append(np.stack([places[equal], np.repeat(gaps, equal.sum(axis=1))], axis=1))
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def find_leaks(texts: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", into: str = "leaks",
               words: int = 5, coverage: float = 0.8, keep_text: bool = False) -> DataFrame:
    """Adds ``into``: the benchmark items that leaked into each text, as (item, coverage, tiles), a null or empty text having none.

    Words are compared with A-Z in lower case. Items of fewer than ``words`` words, and those without a key or text, are never found. The benchmark is sent to all tasks
    in blocks of bounded size, each compared with all texts.
    """
    items = benchmark.select(column(item).cast("long").alias("id"), column(item_text).alias("text")).where("id is not null and text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    names = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        known = texts.sparkSession.sparkContext.broadcast(Items([r["id"] for r in rows], [r["text"] for r in rows], words))

        def matcher(known=known):
            index = known.value

            def compute(array: pa.Array) -> list:
                out: list[list[dict]] = [[] for _ in range(len(array))]
                for first, _, found in word_runs(array, lower=True):
                    seeds = found.windows(words)
                    place, item_of = index.meetings(seeds)
                    whole = found.text_of(place) == found.text_of(place + words - 1)
                    place, item_of = place[whole], item_of[whole]
                    owner = found.text_of(place)
                    order = np.lexsort((place, item_of, owner))
                    cuts = np.flatnonzero((np.diff(owner[order]) != 0) | (np.diff(item_of[order]) != 0)) + 1
                    for part in np.split(order, cuts) if len(order) else ():
                        which = int(item_of[part[0]])
                        start, end = found.offsets[owner[part[0]]:][:2]
                        item_start, item_end = index.found.offsets[which:][:2]
                        size = int(item_end - item_start)
                        if end - start < coverage * size:
                            continue
                        tiles = seed_tiles(_Free(found, place[part], end), _Free(index.found, np.arange(item_start, item_end - words + 1), item_end), words)
                        tiles = [(int(i - start), int(j - item_start), n) for i, j, n in tiles]
                        if sum(n for *_, n in tiles) < size:
                            places = beside(tiles, found.hashes[start:end], index.found.hashes[item_start:item_end], words - 1)
                            tiles += word_tiles(*places, tiles)
                        share = sum(n for *_, n in tiles) / size
                        if share >= coverage:
                            out[first + int(owner[part[0]])].append({"item": index.ids[which], "coverage": share, "tiles": len(tiles)})
                return [pa.array(out, pa.list_(pa.struct([("item", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])))]
            return compute

        names.append(f"{into}{block}" if blocks > 1 else into)
        texts = map_text(texts, text, f"`{names[-1]}` array<struct<item:long,coverage:double,tiles:int>>", matcher, keep_text or block < blocks - 1)
    return texts if blocks == 1 else texts.withColumn(into, F.concat(*map(column, names))).drop(*names)
