"""From raw documents to the tokens of a training corpus, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` whose result is written as Parquet and read again as the next one's ``docs``. All but the last return
the columns of ``documents``: poor texts, near copies and leaked benchmark items leave, personal data is masked, and what stays is encoded.
Further columns of the documents are carried along unchanged, whatever their names. Every stage takes an empty table, and repeated rows that it keeps stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throttlescope.functions.sizing import materialize
from throttlescope.llm import bpe, contamination, personal, quality, similar
from throttlescope.llm.frames import column, unused
from throttlescope.llm.queries import GOOD, vocabulary_path
from throttlescope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, scores as good. A null text is scored as an empty one."""
    model, score = quality.fit(docs, read_table(spark, data_dir, "labels")), unused(docs, "quality_score")
    return quality.score(docs, model, into=score).where(column(score) >= GOOD).select(*map(column, docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Texts without words are no copies of each other; rows without an id stay."""
    copies = similar.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*map(column, docs.columns))


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    leaks = unused(docs, "benchmark_leaks")
    found = contamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), into=leaks, keep_text=True)
    return found.where(F.size(column(leaks)) == 0).select(*map(column, docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay as they are."""
    return personal.mask(docs, personal.fit(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in place of their texts; null and empty texts have none."""
    return bpe.encode(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
