"""Jaccard join of documents on word n-grams through a token-group matrix.

Documents with the same set of n-grams are one to begin with. Of each remaining set, tokens are drawn
(triples of its smallest hashes in fixed ranges) that two sets above the threshold almost surely share. Similar documents form
groups, which are compared within themselves first; the matrix of tokens and groups then bounds what a document can share with a group's union, and only groups that share enough and
have sets of fitting size are opened to it. There all intersections are counted exactly, with one product of matrices over the union of
the n-grams that occur more than once.

Of ``BANDS`` triples, a pair at a similarity of 0.85 shares 15 on average and fewer than ``LEAST_SHARED`` with a chance of about 1e-7; at 0.8
that is 1e-5. More similar pairs are missed far less. All pairs that are compared are decided exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from .frames import column, map_text
from .groups import components, groups_to_ask, likely_among, place_rows, similar_groups, smallest_linked
from .text import mix, word_runs

BANDS, PER_BAND = 24, 3
#: Tokens that a set must share with a group's union for the group to be opened to it.
LEAST_SHARED = 3
_NONE = np.uint64(2**64 - 1)


def gram_sets(texts: pa.Array, words: int):
    """The sorted distinct hashes of each text's word n-grams, letters A-Z in lower case; the whole text if it has fewer words."""
    for first, end, found in word_runs(texts, lower=True):
        grams = found.windows(words)
        for i in range(end - first):
            start, stop = found.offsets[i], found.offsets[i + 1]
            if stop - start >= words:
                yield np.unique(grams[start : stop - words + 1])
            else:
                yield found.spans(np.array([start]), stop - start) if stop > start else np.zeros(0, np.uint64)


def tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The tokens of each set, a row each: ranges without a hash borrow that of the next range that has one."""
    size = BANDS * PER_BAND
    least = np.full((len(sets), size), _NONE)
    for row, grams in zip(least, sets):
        row[(grams % np.uint64(size)).astype(np.intp)[::-1]] = grams[::-1]
    twice = np.concatenate([least, least], axis=1)
    at = np.where(twice != _NONE, np.arange(2 * size), 2 * size - 1)
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :size]
    least = (np.take_along_axis(twice, at, axis=1) + (at - np.arange(size)).astype(np.uint64)).reshape(len(sets), BANDS, PER_BAND)
    out = np.arange(BANDS, dtype=np.uint64)[None]
    for i in range(PER_BAND):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + least[:, :, i])
    return out.view(np.int64)


def link_sets(batch: pa.Table, threshold: float) -> pa.Table:
    """Links among the sets of a pair of groups, as each document with the smallest it is linked to within them."""
    ids = batch["id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in batch["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets], float)
    grams, column_of, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row_of, shared = np.repeat(np.arange(len(sets)), sizes.astype(int)), seen > 1
    place = np.cumsum(shared) - 1
    keep = shared[column_of]
    row_of, column_of = row_of[keep], place[column_of[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column_of, kind="stable")
    row_of, column_of = row_of[order], column_of[order]
    for at in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(column_of, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row_of[i:j], column_of[i:j] - at] = 1
        common += has @ has.T
    linked = 100 * common.astype(float) >= round(100 * threshold) * (sizes[:, None] + sizes[None] - common)
    label = smallest_linked(ids, linked)
    far = label != ids
    return pa.table({"u": pa.array(ids[far], pa.int64()), "v": pa.array(label[far], pa.int64())})


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Returns ``key``, ``n_shingles`` and ``component_id`` for each row: the size of its set and the smallest key that links lead to.

    Documents link when the Jaccard similarity of their sets is ``threshold`` (in hundredths) or more. Null, blank and empty texts have an
    empty set and link with nothing; so do rows with a null key. Repeated keys are one document with all their links.
    """
    def measure():
        def compute(array: pa.Array) -> list:
            sets = list(gram_sets(array, words))
            marks = [(int(s.sum()), int(mix(s).sum())) if len(s) else (0, 0) for s in sets]
            same = pa.array([f"{a:x}-{b:x}" for a, b in marks])
            rows = tokens(sets)
            return [pa.array([len(s) for s in sets], pa.int64()), same, pa.array([r if len(s) else [] for r, s in zip(rows, sets)], pa.list_(pa.int64()))]
        return compute

    plain = texts.select(column(key).cast("long").alias("id"), column(text).alias("text"))
    measured = materialize(map_text(plain, "text", "n long, same string, keys array<long>", measure))
    full = measured.where("n > 0 and id is not null")
    firsts = materialize(full.groupBy("n", "same").agg(F.min("id").alias("first")))
    alone = full.join(firsts.select(F.col("first").alias("id"), "n", "same"), ["id", "n", "same"]).dropDuplicates(["id", "n", "same"])
    alone = materialize(alone.select("id", "keys", "n"))
    held, groups = similar_groups(alone, least_shared=LEAST_SHARED)

    def sets():
        return lambda array: [pa.array([s.tobytes() for s in gram_sets(array, words)], pa.binary())]

    # Each group is compared within itself and with its family's hub first, which joins the parts of a large family.
    with_hub = groups.select("id", "group").unionByName(groups.select(F.col("hub").alias("id"), "group")).distinct()
    # Texts stay where they are: only the sets of the few that have a group are kept, for both comparisons, and moved.
    members = materialize(map_text(likely_among(plain.where("text is not null"), with_hub), "text", "grams binary", sets))

    def link(placed: DataFrame) -> DataFrame:
        opened = members.join(placed, "id").select("group", "part", "id", "grams")
        return opened.groupBy("group", "part").applyInArrow(lambda table: link_sets(table, threshold), "u long, v long")

    near = components(link(with_hub.withColumn("part", F.lit(0))))
    asks = groups_to_ask(alone, held, groups, least_shared=LEAST_SHARED, size_ratio=threshold, linked=near)
    asked = groups.join(asks.select("group").distinct(), "group", "left_semi")
    links = link(place_rows(asked, asks)).unionByName(near.select(F.col("id").alias("u"), F.col("component").alias("v")))
    same = full.join(firsts, ["n", "same"]).where("id <> first").select(F.col("id").alias("u"), F.col("first").alias("v"))
    found = components(links.unionByName(same))
    return measured.select("id", "n").join(found, "id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
