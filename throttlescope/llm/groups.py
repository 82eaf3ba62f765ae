"""Finding similar rows through bounded groups, and the connected components of their links.

Rows that might be similar share keys. They are parted into groups of at most about ``GROUP_ROWS`` rows around the smallest row
that they share several keys with, so that a large family of similar rows makes few groups. A matrix of keys and groups then tells which other groups a row must be compared with. Every candidate pair
meets in one task, as a row and a member of the group it asks, and no pair of rows is ever shuffled. Where only components are wanted, links within the groups
come first, and a row asks no group that it is linked with as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize

GROUP_ROWS = 512
#: Bits of the table that tells which rows are worth reading again: 8 MB, however many rows there are.
ID_BITS = 1 << 26


def similar_groups(rows: DataFrame, own: str = "keys", asked: str | None = None, least_shared: int = 1, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Parts rows (``id``, array ``own``) into groups of rows that share keys.

    With ``asked``, rows also look for those keys among the others' own. Rows that share fewer than ``least_shared`` keys with others are in no group.
    Returns the keys that rows share, and (``id``, ``hub``, ``group``) of the rows; the hub is the smallest row of the family that a group is a part of.
    """
    keys = rows.select("id", F.explode(own).alias("key"), F.lit(True).alias("own")).distinct()
    if asked:
        keys = keys.unionByName(rows.select("id", F.explode(asked).alias("key"), F.lit(False).alias("own")).distinct())
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.max("own").alias("held")).where("hub < last and held")
    held = materialize(keys.join(materialize(shared.select("key", "hub")), "key"))
    near = held.groupBy("id", "hub").agg(_keys(asked is not None)).groupBy("id")
    few = F.greatest(F.lit(max(2, least_shared)) - F.col("n"), F.lit(0))
    closest = near.agg(F.min(F.struct(few.alias("few"), "hub"))["hub"].alias("hub"), F.sum("n").alias("n")).where(F.col("n") >= least_shared).select("id", "hub")
    closest = materialize(closest)
    sizes = materialize(closest.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("parts")))
    return held, materialize(closest.join(sizes, "hub").select("id", "hub", F.xxhash64("hub", F.pmod(F.xxhash64("id"), "parts")).alias("group")))


def _keys(repeated: bool):
    """The number of keys; ``repeated`` if a row may hold one both as its own and as one it looks for."""
    return (F.count_distinct("key") if repeated else F.count(F.lit(1))).alias("n")


def groups_to_ask(rows: DataFrame, held: DataFrame, groups: DataFrame, repeated: bool = False, least_shared: int = 1, size_ratio: float = 0.0, linked: DataFrame | None = None) -> DataFrame:
    """The other groups that each row must be compared with, as (``id``, ``group``).

    With ``size_ratio``, rows have a size ``n``, and only rows whose sizes differ by no more than that ratio match. A row cannot match in a group whose union of
    keys shares fewer than ``least_shared`` with it. Of two rows in different groups that share enough keys just one asks. With ``linked``, components found so far
    (``id``, ``component``), rows ask no group that lies in their own component as a whole.
    """
    matrix = held.join(groups.select("id", "group"), "id").select("key", "group", "own").distinct()
    if linked:
        labels = materialize(groups.join(linked, "id", "left").select("id", "group", F.coalesce("component", "id").alias("component")))
        least, most = F.min("component"), F.max("component")
        whole = materialize(labels.groupBy("group").agg(F.when(least == most, least).alias("whole")))
        matrix = matrix.join(whole, "group")
    else:
        matrix = matrix.withColumn("whole", F.lit(None).cast("long"))
    matrix = materialize(matrix)
    others = matrix.select("key", F.col("group").alias("other"), F.col("own").alias("other_own"), F.col("whole").alias("other_whole"))
    apart = F.coalesce(F.col("whole") != F.col("other_whole"), F.lit(True))
    meets = matrix.withColumnRenamed("key", "k").join(others, (F.col("k") == F.col("key")) & (F.col("group") < F.col("other")) & (F.col("own") | F.col("other_own")) & apart)
    pairs = meets.groupBy("group", "other").agg(_keys(repeated)).where(F.col("n") >= least_shared).select("group", "other")
    members = groups.select("id", "group")
    if size_ratio:
        sizes = rows.select("id", "n").distinct()
        members = materialize(members.join(sizes, "id"))
        ranges = materialize(members.groupBy("group").agg(F.min("n").alias("low"), F.max("n").alias("high")))
        of_other = ranges.select(F.col("group").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
        pairs = pairs.join(ranges, "group").join(of_other, "other").where((F.col("high") >= size_ratio * F.col("other_low")) & (F.col("other_high") >= size_ratio * F.col("low")))
        pairs = pairs.select("group", "other", "other_low", "other_high")
        fitting = members.join(pairs, "group").where((F.col("n") >= size_ratio * F.col("other_low")) & (F.col("other_high") >= size_ratio * F.col("n")))
    else:
        fitting = members.join(pairs, "group")
    asks = fitting.select("id", F.col("other").alias("group"))
    if linked:
        asks = asks.join(labels.select("id", "component"), "id").join(whole, "group").where(F.coalesce(F.col("component") != F.col("whole"), F.lit(True))).select("id", "group")
    unions = matrix.groupBy("group").agg(F.collect_set("key").alias("union"))
    mine = held.groupBy("id").agg(F.collect_set("key").alias("mine"))
    bound = F.size(F.array_intersect("mine", "union"))
    return materialize(asks.join(mine, "id").join(unions, "group").where(bound >= least_shared).select("id", "group"))


def place_rows(groups: DataFrame, asks: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where the rows of each group and those that ask it meet: (``id``, ``group``, ``part``, ``asks``).

    A group that many rows ask is opened in several parts, each with all its members and some of the askers, so that no
    task gets more than about twice ``group_rows`` rows.
    """
    parts = materialize(asks.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("parts")))
    askers = asks.join(parts, "group").select("id", "group", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(True).alias("asks"))
    own = groups.join(parts, "group", "left").select("id", "group", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), F.lit(False).alias("asks"))
    return own.unionByName(askers)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, and a few others whose id has the same hash, found without moving any row.

    With many millions of ids more others pass; none of those asked for is ever missed.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)) + 1
    marks = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def smallest_linked(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each of a few rows the smallest id that its links (a symmetric table) lead to."""
    label = ids.copy()
    rows, others = np.nonzero(links)
    while True:
        new = label.copy()
        np.minimum.at(new, rows, label[others])
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of (``u``, ``v``): each linked ``id`` with the smallest id it can reach, ``component``.

    Every round hangs the neighbours of each node on the smallest of them, larger and smaller ones in turn, until the links are stars around the
    components' smallest ids; that takes few rounds even for long chains. Links are only grouped by partial minima and joined, never gathered.
    """
    edges = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = materialize(small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u <> v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
