"""Document quality by regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of a text (shares of character
kinds, word lengths, repetition). Its covariance is shrunk towards the average variance, so that
it can be inverted whatever the sample. The Cholesky factors are computed once and sent to all
tasks; a text's score is the probability that follows from the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text
from .text import Words, runs

#: Rows that the classifier is fitted on at most: the labelled rows with the smallest hashes of their ids.
SAMPLE_ROWS = 40_000
SHRINKAGE = 0.05

_KINDS = 7  # upper case, lower case, digits, blanks, closing marks, other ASCII marks, bytes beyond ASCII
_KIND = np.full(256, 6, np.uint8)
_KIND[:128] = 5
for _i, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), (32, *range(9, 14)), b".,;:?'")):
    _KIND[list(_chars)] = _i


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; empty texts have the values of no characters and no words."""
    out = []
    for _, _, data, bounds in runs(texts):
        words, n = Words(data, bounds), len(bounds) - 1
        size = np.diff(bounds)
        text = np.repeat(np.arange(n), size)
        kinds = np.bincount(text * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS) / np.maximum(size, 1)[:, None]
        count = np.diff(words.offsets)
        many = np.maximum(count, 1)
        owner = np.repeat(np.arange(n), count)
        length = (words.ends - words.starts).astype(float)
        mean = np.bincount(owner, length, n) / many
        spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / many - mean**2, 0))
        again = np.zeros(len(owner))
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        last = data[words.ends - 1] if len(owner) else np.zeros(0, np.uint8)
        marked = (_KIND[last] == 5).astype(float)
        order = np.lexsort((words.hashes, owner))
        fresh = np.ones(len(owner))
        fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[1:] != owner[:-1])
        distinct = np.bincount(owner, fresh, n)
        share = lambda x: np.arcsin(np.sqrt(np.clip(x, 0, 1)))
        out.append(np.column_stack([
            share(kinds), np.log1p(count), np.log1p(mean), np.log1p(spread), share(np.bincount(owner, again, n) / many),
            share(np.bincount(owner, marked, n) / many), np.log1p(distinct) / np.log1p(many)]))
    return np.concatenate(out) if out else np.zeros((0, _KINDS + 6))


@dataclass
class Discriminant:
    """Two normal distributions: ``centres``, inverses of the covariances' Cholesky factors, and log weights."""

    centres: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        logs = [c - 0.5 * np.sum(((rows - m) @ f.T) ** 2, axis=1) for m, f, c in zip(self.centres, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fits the two classes; a class without rows takes the mean and covariance of all."""
    if not len(rows):
        rows, labels = np.zeros((1, _KINDS + 6)), np.zeros(1, int)
    scale = rows.var(axis=0) + 1e-6
    centres, factors, constants = [], [], []
    for k in (0, 1):
        own = rows[labels == k] if (labels == k).any() else rows
        centre = own.mean(axis=0)
        covariance = (own - centre).T @ (own - centre) / len(own)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(scale)
        factor = np.linalg.cholesky(covariance)
        centres.append(centre)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(((labels == k).sum() + 1) / (len(labels) + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(centres), np.array(factors), np.array(constants))


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Discriminant:
    """Learns from the texts that ``labels`` marks 0 or 1; other labels and null keys teach nothing.

    At most ``sample_rows`` rows are used, chosen by a hash of the key: some forty parameters of each class need no more, and the driver
    gets only their statistics.
    """
    known = labels.where(column(label).isin(0, 1)).select(column(key).alias("key"), column(label).cast("int").alias("label")).distinct()
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(sample_rows)
    found = texts.select(column(key).alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key")

    def measure():
        return lambda array: [pa.array(list(statistics(array)), pa.list_(pa.float64()))]

    rows = map_text(found, "text", "stats array<double>", measure).toPandas()
    if not len(rows):
        return fit_discriminant(np.zeros((0, 0)), np.zeros(0, int))
    return fit_discriminant(np.stack(rows["stats"].to_numpy()), rows["label"].to_numpy())


def score(texts: DataFrame, model: Discriminant, text: str = "text", into: str = "score", keep_text: bool = True) -> DataFrame:
    """Adds ``into``, the probability that a text is of class 1. Null texts are scored as empty ones; a column of that name is replaced."""

    def scorer():
        return lambda array: [pa.array(model.score(statistics(array)), pa.float64())]

    return map_text(texts, text, f"`{into}` double", scorer, keep_text)
