"""Groups spelling variants: rare words that differ by one character from a much more frequent one.

Two words that differ by one inserted, deleted or replaced character have the same first or the same last half. Each word is filed under its halves,
and a task searches the words of a half through a bit-sliced index: for every position and letter, a bitset of the words that have that letter there.
All words are read against the index at once, letter by letter; sets of the words that agree so far, with no error or with one, are updated by a few
word-parallel operations. An extra letter on either side shifts the position that the index is asked for. Bits are ordered by frequency, so the lowest
bit of the last set is the most frequent neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small, materialize
from ..session import ship_package
from .frames import column, slices

LEAST_LETTERS, LEAST_COUNT, RATIO = 7, 2, 10
#: Words that one index holds at most about; halves with more are searched in several indexes.
INDEX_WORDS = 8192
#: 64-bit cells in one set of a search, which bounds its memory.
SEARCH_CELLS = 1 << 18


def count_words(texts: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every ``word`` of at least ``least_letters`` letters (runs of Latin-1 letters, A-Z in lower case) with its occurrences ``n``."""
    ship_package(texts.sparkSession)
    pattern = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(0)):
                found: Counter = Counter()
                for body in pc.ascii_lower(part.column(0)).to_pylist():
                    found.update(pattern.findall(body or ""))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.select(column(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of code points for each word, padded with -1, and the words' lengths."""
    sizes = np.array([len(w) for w in words])
    letters = np.full((len(words), sizes.max()), -1, np.int64)
    letters[np.arange(sizes.max()) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return letters, sizes


def packed(rows: np.ndarray, bits: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bitsets of ``width`` 64-bit cells, one for each of ``height`` rows, with the given bits set."""
    table = np.zeros((height, width), np.uint64)
    np.bitwise_or.at(table, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64))
    return table


class SlicedIndex:
    """For each position and letter, the bitset of the indexed words that have it there; words are numbered in the order given."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        self.width = -(-len(sizes) // 64)
        word, place = np.nonzero(letters >= 0)
        self.span = int(letters.max(initial=0)) + 1
        self.cells, row = np.unique(place * self.span + letters[word, place], return_inverse=True)
        self.table = packed(row, word, len(self.cells) + 1, self.width)  # the last row is empty
        self.sizes, of_size = np.unique(sizes, return_inverse=True)
        self.of_size = packed(of_size, np.arange(len(sizes)), len(self.sizes) + 1, self.width)

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at the place."""
        wanted = place * self.span + letters
        at = np.minimum(np.searchsorted(self.cells, wanted), len(self.cells) - 1)
        return self.table[np.where((self.cells[at] == wanted) & (letters < self.span) & (place >= 0), at, -1)]

    def sized(self, size: int) -> np.ndarray:
        at = np.searchsorted(self.sizes, size)
        return self.of_size[at if at < len(self.sizes) and self.sizes[at] == size else -1]

    def near(self, letters: np.ndarray, among: np.ndarray, half: int, last: bool) -> np.ndarray:
        """For words of one length, the sets of those ``among`` the indexed that are exactly one error away and have the same half.

        ``half`` is the halves' length. A pair counts only where it is half the shorter word's length, and, for ``last`` halves, only if
        the first ones differ, so that no pair is found twice.
        """
        size = letters.shape[1]
        exact, replaced = among, np.zeros_like(among)
        longer, shorter, same_first = replaced, replaced, None
        for i in range(size):
            here = self.having(i, letters[:, i])
            longer = (longer | exact) & self.having(i + 1, letters[:, i])
            shorter = shorter & self.having(i - 1, letters[:, i]) | exact
            replaced = replaced & here | exact & ~here
            exact = exact & here
            if i + 1 == half:
                same_first = exact
        found = np.zeros_like(among)
        if size // 2 == half:
            found |= replaced & self.sized(size) | (longer | exact) & self.sized(size + 1)
        if (size - 1) // 2 == half:
            found |= shorter & self.sized(size - 1)
        return found & ~same_first if last else found


def search(halves: list[str], words: list[str], n: np.ndarray, indexed: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of the words with near ones, how many those are, and the row number of the first by frequency and order.

    A half begins with ``^`` for a first and ``$`` for a last one; only words with the same half are compared.
    """
    order = np.array(sorted(np.flatnonzero(indexed), key=lambda i: (-n[i], words[i])), int)
    none = np.zeros(0, int)
    if not len(order):
        return none, none, none
    letters, sizes = letters_of(words)
    index = SlicedIndex(letters[order], sizes[order])
    keys, key = np.unique(halves, return_inverse=True)
    fellows = packed(key[order], np.arange(len(order)), len(keys), index.width)
    last = np.array([h[0] == "$" for h in keys])[key]
    out = []
    for size in np.unique(sizes):
        for side in (False, True):
            asked = np.flatnonzero((sizes == size) & (last == side))
            step = max(1, SEARCH_CELLS // index.width)
            for at in range(0, len(asked), step):
                rows = asked[at:at + step]
                found = index.near(letters[rows, :size], fellows[key[rows]], half, side)
                count = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
                rows, found, count = rows[count > 0], found[count > 0], count[count > 0]
                cell = (found != 0).argmax(axis=1)
                bits = found[np.arange(len(rows)), cell]
                lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                out.append((rows, count, order[cell * 64 + lowest]))
    return tuple(np.concatenate(x) if out else none for x in zip(*out)) if out else (none, none, none)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` that has near ones: their number ``n_near``, and the most frequent of them (``near``, of equal ones the first) with its count ``near_n``.

    ``words`` has one row for each word, with its count ``n``. A half that very many words share is searched in parts: each part indexes some of
    the words, and all of them are asked.
    """
    size = F.length("word")
    lengths = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2))).cast("array<int>")
    filed = words.where(size > 1).select("word", "n", F.explode(lengths).alias("half")).select(
        "word", "n", "half", F.explode(F.array(F.concat(F.lit("^"), F.expr("left(word, half)")), F.concat(F.lit("$"), F.expr("right(word, half)")))).alias("key"))
    filed = materialize(filed)
    crowded = filed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    placed = filed.join(broadcast_if_small(materialize(crowded)), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("word"), "parts")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    indexes = 1 + 2 * filed.count() // INDEX_WORDS
    spread = F.when(F.col("parts") > 1, F.concat_ws(" ", "key", "part")).otherwise(F.pmod(F.xxhash64("key"), F.lit(indexes)).cast("string"))
    placed = placed.select("half", spread.alias("index"), "key", "word", "n", (F.col("own") == F.col("part")).alias("indexed"))

    def compare(rows: pa.Table) -> pa.Table:
        names, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        at, count, best = search(rows["key"].to_pylist(), names, n, rows["indexed"].to_numpy(), rows["half"][0].as_py())
        return pa.table([pa.array([names[i] for i in at], pa.string()), pa.array(count, pa.int64()), pa.array([names[i] for i in best], pa.string()), pa.array(n[best], pa.int64())],
                        names=["word", "n_near", "near", "near_n"])

    found = placed.groupBy("half", "index").applyInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def group_variants(texts: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of the texts with their usual spelling.

    Words have ``least_letters`` letters or more and occur ``least_count`` times or more (``n``). A word's ``form`` is its most frequent near word (of equal ones the first
    in code-point order), if that occurs at least ``ratio`` times as often (``form_n``), else null; ``n_near`` counts its near words, and ``root`` is where the forms
    lead, the word itself if it has none. Null and empty texts have no words, repeated rows count each time, and other columns are not read.
    """
    words = materialize(count_words(texts, text, least_letters).where(F.col("n") >= least_count))
    usual = F.col("near_n") >= ratio * F.col("n")
    known = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")))
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    reach, most = 1, known.agg(F.max("n")).first()[0] or 1
    while ratio**reach < most:  # each form is that much more frequent, which bounds their number; every turn doubles the steps taken
        steps = materialize(steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        reach *= 2
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
