"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors to eight random dimensions per block and decodes these to the nearest point of the E8 lattice, the
densest packing there is. Near vectors mostly fall into one cell; others are met by also probing, block by block, the nearest neighbouring cell.
Vectors that share cells form groups, whose members are compared by their exact cosine in double precision. Equal vectors are compared as one that counts
as often as it occurs.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from ..session import ship_package
from .frames import column
from .groups import components, groups_to_ask, place_rows, similar_groups, smallest_linked
from .text import mix

#: Three blocks keep unrelated vectors apart: with two, the chance that they share a cell is some thirty times as high.
TABLES, BLOCKS = 12, 3
#: Cell size against vectors of length 1: two vectors at a cosine of 0.95 lie about half a cell apart in each block.
CELL = 0.32


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two coordinates of one, or eight of a half with an even number of minus signs."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            whole.append(v)
    return np.array(whole + [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0])


NEIGHBOURS = shortest_vectors()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point whose coordinates are whole and add up to an even number."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: of its whole points or of those moved by a half, whichever is nearer."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _key(table: int, points: np.ndarray) -> np.ndarray:
    out = np.full(len(points), table + 1, np.uint64)
    for coordinate in (2 * points).astype(np.int64).T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + coordinate.view(np.uint64))
    return out.view(np.int64)


def cells(vectors: np.ndarray, tables: int = TABLES, blocks: int = BLOCKS, cell: float = CELL) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the cells that unit vectors lie in, one a table, and of the neighbouring cells to probe."""
    rng = np.random.Generator(np.random.PCG64(8))
    width = 8 * blocks
    own, near = [], []
    for table in range(tables):
        directions = np.linalg.qr(rng.normal(size=(max(vectors.shape[1], width), width)))[0][: vectors.shape[1]]
        shift = rng.uniform(0, 2, width)
        x = vectors @ directions / cell + shift
        point = np.concatenate([nearest_point(x[:, i : i + 8]) for i in range(0, width, 8)], axis=1)
        own.append(_key(table, point))
        for i in range(0, width, 8):
            moved = point.copy()
            moved[:, i : i + 8] += NEIGHBOURS[((x - point)[:, i : i + 8] @ NEIGHBOURS.T).argmax(axis=1)]
            near.append(_key(table, moved))
    return np.column_stack(own), np.column_stack(near)


def count_links(table: pa.Table, least: float) -> pa.Table:
    """For the rows of an opened group: how many others each links to, copies of them included, and the smallest id that leads to.

    Members are compared with each other in the group's first part alone, so that no pair counts twice.
    """
    ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
    vectors = np.stack(table["unit"].to_numpy())
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    linked &= ~(asks[:, None] & asks[None])
    if table["part"][0].as_py():
        linked &= asks[:, None] | asks[None]
    n = linked @ table["copies"].to_numpy()
    some = n > 0
    label = smallest_linked(ids, linked)
    return pa.table({"id": pa.array(ids[some], pa.int64()), "n": pa.array(n[some], pa.int64()), "least": pa.array(label[some], pa.int64())})


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Returns ``key``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors link when their cosine is ``cosine`` or more. Vectors that are null or zero, hold a null, an infinity or a NaN, or have no length
    link with nothing, and neither do vectors of unlike lengths or without a key. Repeated rows link with each other, and unlike
    vectors of one key share their links. The component is the smallest key that links lead to, and one vector of each is kept.
    """
    ship_package(vectors.sparkSession)
    plain = vectors.select(column(key).cast("long").alias("id"), column(vector).cast("array<double>").alias("v"))
    usable = "id is not null and v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"

    def hashed(batches):
        for batch in batches:
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                unit = np.stack(rows[at])
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                own, near = cells(unit)
                own, near = own ^ int(length), near ^ int(length)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *(pa.array(list(x)) for x in (unit, own, near))], names=["id", "unit", "keys", "near"])

    hashes = F.struct(*(F.xxhash64(F.lit(i), "v").alias(f"hash{i}") for i in range(2)))
    marked = plain.withColumn("mark", F.when(F.expr(usable), hashes))
    marks = materialize(marked.select("id", "mark"))
    classes = materialize(marks.where("mark is not null").groupBy("mark").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    firsts = marked.join(classes.withColumnRenamed("first", "id"), ["id", "mark"]).dropDuplicates(["id", "mark"]).select("id", "v", "copies")

    def hashed(batches):
        for batch in batches:
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                unit = np.stack(rows[at])
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                own, near = cells(unit)
                own, near = own ^ int(length), near ^ int(length)
                same = [batch.column(i).take(pa.array(at)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*same, *(pa.array(list(x)) for x in (unit, own, near))], names=["id", "copies", "unit", "keys", "near"])

    found = materialize(firsts.mapInArrow(hashed, "id long, copies long, unit array<double>, keys array<long>, near array<long>"))
    held, groups = similar_groups(found, asked="near")
    places = place_rows(groups, groups_to_ask(found, held, groups, repeated=True))
    opened = found.select("id", "copies", "unit").join(places, "id")
    links = materialize(opened.groupBy("group", "part").applyInArrow(lambda table: count_links(table, cosine), "id long, n long, least long"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "first")
    reached = components(links.select(F.col("id").alias("u"), F.col("least").alias("v"))).withColumnRenamed("id", "first")
    answers = materialize(classes.join(counts, "first", "left").join(reached, "first", "left").select(
        "mark", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return marks.join(answers, "mark", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
