"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit one binary classifier over byte trigrams learns to tell the languages with
a 1 there from those with a 0. A text gets the language whose codeword costs least: each bit adds a logistic loss,
weighted by how well its classifier did in training. A second language almost as cheap makes the result ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text
from .text import runs

#: Rows that the classifiers are fitted on at most: the labelled rows with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
BUCKETS = 1 << 16
AMBIGUOUS = 0.7
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes up to each byte, letters in lower case and all other ASCII as blanks."""
    letters = np.where(_LETTER[data], _LOWER[data], 32).astype(np.uint32)
    value = letters.copy()
    value[1:] |= letters[:-1] << 8
    value[2:] |= letters[:-2] << 16
    return (value * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages, a row each: all distinct ways to part up to five, else random bits that are fixed for each ``n``."""
    if n <= 5:
        parts = [(1, *bits) for bits in product((1, -1), repeat=max(0, n - 1))][1:]
        return np.array(parts, np.float32).reshape(len(parts), n).T
    return np.random.Generator(np.random.PCG64(n)).choice(np.array([-1, 1], np.float32), (n, 12 * int(np.ceil(np.log2(n)))))


@dataclass
class LanguageModel:
    """``names`` of the languages, their ``codes``, and each bit's trigram ``weights``, ``bias`` and ``trust``."""

    names: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The mean trigram weight of every text and bit."""
        out = []
        for _, _, data, bounds in runs(texts):
            sums = np.zeros((len(bounds) - 1, self.weights.shape[1]), np.float32)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                grams = trigrams(data)
                for bit in range(sums.shape[1]):
                    sums[full, bit] = np.add.reduceat(self.weights[:, bit][grams], bounds[full])
            out.append(sums / np.maximum(np.diff(bounds), 1)[:, None])
        return np.concatenate(out) if out else np.zeros((0, self.weights.shape[1]), np.float32)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest codeword, and how far ahead of the others it is (0 to 1)."""
        loss = np.log1p(np.exp(-np.clip(12 * margins[:, None, :] * self.codes[None], -30, 30))) @ self.trust
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / odds.sum(axis=1)


def fit(texts: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from the rows whose language is known. The driver gets one count for each language and trigram bucket."""
    known = texts.where(column(lang).isNotNull() & column(text).isNotNull())
    chosen = known.select(column(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(sample_rows).distinct()
    sample = known.select(column(key).alias("key"), column(lang).alias("lang"), column(text).alias("text")).join(F.broadcast(chosen), "key").select("lang", "text")

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for name in dict.fromkeys(langs):
                total = np.zeros(BUCKETS, np.int64)
                for _, _, data, _ in runs(batch.column(1).filter(pa.array(langs == name))):
                    total += np.bincount(trigrams(data), minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    codes = codewords(len(names))
    shares = np.full((len(names), BUCKETS), 0.5)
    np.add.at(shares, ([names.index(x) for x in counts["lang"]], counts["gram"].to_numpy(int)), counts["n"].to_numpy(float))
    shares /= shares.sum(axis=1, keepdims=True)
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    trust = np.ones(codes.shape[1], np.float32)
    for bit, side in enumerate(codes.T):
        weights[:, bit] = np.log(shares[side > 0].mean(axis=0)) - np.log(shares[side < 0].mean(axis=0))
        trust[bit] = max(0.05, min(side * (shares @ weights[:, bit])))  # the mean margin of the language it knows least
    return LanguageModel(names, codes, weights, trust / max(trust.sum(), 1e-9) * 8 if len(trust) else trust)


def predict(texts: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, read from the whole text alone.

    Texts that are null or without a letter get ``und`` with a score of 0, and so do all if no language was learned.
    """

    def predictor():
        def compute(array: pa.Array) -> list:
            best, score = model.decode(model.margins(array)) if model.names else (np.zeros(len(array), int), np.zeros(len(array)))
            lettered = np.zeros(len(array), bool)
            for first, end, data, bounds in runs(array):
                at = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])[bounds]
                lettered[first:end] = np.diff(at) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, array[i].as_py() or ""))
            lettered &= bool(model.names)
            names = [model.names[b] if ok else "und" for b, ok in zip(best, lettered)]
            score = np.where(lettered, score, 0.0)
            return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(score < AMBIGUOUS, pa.bool_())]
        return compute

    return map_text(texts, text, "lang_pred string, score double, ambiguous boolean", predictor, keep_text)
