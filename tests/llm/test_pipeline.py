import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_decide_and_pass_on_documents(spark, tmp_path):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, tables)
        path = str(tmp_path / name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        if name == "packing":
            assert {"doc_id", "sequence_id", "token_ids"} <= set(docs.columns)
            assert docs.select("doc_id").distinct().count() == before
        else:
            assert docs.columns == columns
            assert (docs.count() == before) == (name == "secrets")
            assert docs.count() > 0.8 * before


def test_empty_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("sf0.001")).count() == 0
