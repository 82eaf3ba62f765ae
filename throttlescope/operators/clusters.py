"""Hierarchical clustering of ISPs by Ward's criterion.

Each round, Spark's tasks find for every cluster the one whose union with it costs least, and all pairs that choose each other merge.
For Ward's criterion this builds the same tree as merging one pair at a time, in far fewer rounds. The tree is then cut where the wanted
number of clusters is left. There is one small row per ISP, so the table of clusters travels with the tasks; the comparisons,
which grow with its square, are spread over them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package


def cheapest_partners(ids: np.ndarray, sizes: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cluster of ``ids`` the cluster that it joins at the least rise of the sum of squares, the first of equals, and that rise."""
    squares = np.zeros((len(ids), len(sizes)))
    for feature in means.T:  # one at a time, so that both directions of a pair give the same number
        squares += (feature[ids, None] - feature[None, :]) ** 2
    cost = squares * (sizes[ids, None] * sizes[None, :] / (sizes[ids, None] + sizes[None, :]))
    cost[np.arange(len(ids)), ids] = np.inf
    best = cost.argmin(axis=1)
    return best, cost[np.arange(len(ids)), best]


def _search(spark: SparkSession, sizes: np.ndarray, means: np.ndarray, rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    def search(batches):
        for batch in batches:
            for at in range(0, len(batch), rows):
                ids = batch["id"].to_numpy()[at:at + rows]
                best, cost = cheapest_partners(ids, sizes, means)
                yield pd.DataFrame({"id": ids, "best": best, "cost": cost})

    parts = min(-(-len(sizes) // rows), spark.sparkContext.defaultParallelism * 4)
    found = spark.range(0, len(sizes), 1, parts).mapInPandas(search, "id long, best long, cost double").toPandas().sort_values("id")
    return found["best"].to_numpy(), found["cost"].to_numpy()


def ward_merges(spark: SparkSession, points: np.ndarray) -> list[tuple[float, int, int]]:
    """The merges of the whole tree, cheapest first, as (cost, a point of one side, a point of the other)."""
    sizes, means = np.ones(len(points)), points.copy()
    member, height = np.arange(len(points)), np.zeros(len(points))  # a point of each cluster, and the cost of its last merge
    merges = []
    while len(sizes) > 1:
        best, cost = _search(spark, sizes, means)
        first = np.flatnonzero((best[best] == np.arange(len(best))) & (np.arange(len(best)) < best))
        second = best[first]
        # Rounding must not put a merge before those that made its sides.
        height[first] = np.maximum(cost[first], np.maximum(height[first], height[second]))
        merges += zip(height[first].tolist(), member[first].tolist(), member[second].tolist())
        both = sizes[first] + sizes[second]
        means[first] = (means[first] * sizes[first, None] + means[second] * sizes[second, None]) / both[:, None]
        sizes[first] = both
        sizes, means, member, height = (np.delete(a, second, axis=0) for a in (sizes, means, member, height))
    return sorted(merges, key=lambda merge: merge[0])


def ward_clusters(profiles: DataFrame, name: str, clusters: int) -> DataFrame:
    """Groups the rows of ``profiles`` (one per ``name``, all other columns numbers, NULL as 0) into ``clusters`` groups.

    Clusters are numbered from 1 by their first name, NULL first. ``distance`` is that of a row to its cluster's mean. With no more rows
    than clusters, each row is a cluster. The result does not depend on the order of the rows.
    """
    spark = profiles.sparkSession
    ship_package(spark)
    rows = sorted((tuple(r) for r in profiles.select(name, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in profiles.columns if c != name]).collect()),
                  key=lambda row: (row[0] is not None, row))
    points = np.array([row[1:] for row in rows], dtype=float)
    label = np.arange(len(rows))
    for _, a, b in ward_merges(spark, points)[:max(len(rows) - clusters, 0)]:
        label[label == max(label[a], label[b])] = min(label[a], label[b])
    numbers = {first: i for i, first in enumerate(sorted(set(label.tolist())), 1)}
    out = []
    for row, point, own in zip(rows, points, label):
        same = points[label == own]
        out.append((row[0], numbers[int(own)], len(same), float(np.linalg.norm(point - same.mean(axis=0)))))
    return spark.createDataFrame(out, f"{name} string, cluster int, size long, distance double")
