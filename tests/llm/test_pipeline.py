"""The corpus pipeline over a small table."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, data_dir).cache()
        assert after.columns == docs.columns, name
        assert 0.6 * before.count() < after.count() <= before.count(), name
        before = after
    assert before.join(docs, ["doc_id", "text"]).count() > 0.8 * before.count()
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.count() == before.count() and dict(tokens.dtypes)["ids"] == "array<int>"


def test_odd_and_empty_documents(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() > 0
        assert stage(spark, docs.where("doc_id < 0"), data_dir).count() == 0


def test_other_columns_are_carried_along(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr("*", "doc_id as quality_score", "-doc_id as Benchmark_Leaks", "doc_id as `a.b`")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns and kept.where("quality_score <> doc_id or benchmark_leaks <> -doc_id or `a.b` <> doc_id").count() == 0, name
