"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or vector with digests of
the operator's full output, so that runs can be compared without keeping the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import bpe, contamination, language, lattice, passages, personal, phrases, quality, secrets, similar, token_counts, toxicity

MAX_TOKENS = 1024
GOOD = 0.7


def vocabulary_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    vocabulary = vocabulary_path("word_bpe_49k.json")
    tokens = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return bpe.decode(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def _fold(folds: int):
    """A fold of documents that depends on their ids alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _joined(spans):
    """Spans as text: kind:start:end, separated by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan_document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, each distinct text scanned once; with the path of a ledger, once over all runs that share it."""
    documents = _documents(spark, data_dir)
    found = secrets.scan_with_ledger(documents, ledger) if ledger else secrets.scan_versions(documents)[0]
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *(_count(base, kind) for kind in secrets.BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    documents = _documents(spark, data_dir, "lang")
    model = language.fit(documents.where(_fold(3) != 1))
    predicted = language.predict(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones; ``held_out`` marks the others."""
    documents = _documents(spark, data_dir)
    model = quality.fit(documents, read_table(spark, data_dir, "labels").where(_fold(4) != 2))
    return quality.score(documents, model, keep_text=False).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = _documents(spark, data_dir)
    found = personal.find(documents, personal.fit(documents))
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *(_count(base, kind) for kind in personal.KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), "settled")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more, as connected components."""
    return similar.near_duplicates(_documents(spark, data_dir), words=4, threshold=0.85)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier document has."""
    return passages.remove_repeats(_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, with the items."""
    found = contamination.find_leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.coverage", "leak.tiles")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, as connected components of which one vector is kept."""
    return lattice.near_vectors(read_table(spark, data_dir, "embeddings"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages, learned from four fifths of the labelled ones; ``held_out`` marks the others."""
    documents = _documents(spark, data_dir)
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    return toxicity.score(documents, model, keep_text=False).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def mine_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.mine(_documents(spark, data_dir, "lang"))
